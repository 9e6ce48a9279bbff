"""Build an SCD Type 2 history for a table that has no change tracking."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from keyfan.arguments import require_non_blank_strings, require_no_column_conflicts
from keyfan.functions.keys import columns
from keyfan.operators.scan import keyed_scan
from keyfan.plans.marks import watermark_from_json, watermark_to_json
from keyfan.plans.scan import Scan
from keyfan.sinks.stored_table import StoredTable
from keyfan.sources.base import Source

SEEN_FROM, SEEN_UNTIL = "seen_from", "seen_until"


def record_history(
    source: Source,
    scan: Scan,
    target: StoredTable,
    primary_key: Sequence[str],
    now: datetime,
) -> None:
    """Scan the table and record new and expired row versions in ``target`` as of the wall-clock time ``now``.

    The history has the table's columns, ``seen_from``, and ``seen_until``, which is null for current versions. Only
    new and expired versions are written, in one commit. The run is a no-op unless ``now`` is after the previous run.
    """
    require_non_blank_strings("primary_key", primary_key)
    if target.exists and now <= watermark_from_json(target.notes["seen_at"]):
        return
    snapshot_df = keyed_scan(source, scan)
    require_no_column_conflicts(snapshot_df.columns, SEEN_FROM, SEEN_UNTIL)
    snapshot_ts = lit(str(now)).cast("timestamp_ntz")
    metadata = {"seen_at": watermark_to_json(now)}
    versions_df = snapshot_df.withColumns(
        {SEEN_FROM: snapshot_ts, SEEN_UNTIL: lit(None).cast("timestamp_ntz")}
    )
    if target.exists:
        versions_df = versions_df.unionByName(
            target.read().filter(col(SEEN_UNTIL).isNull())
        )

    # A version is new if it is only in the snapshot, expired if only in the target, and unchanged if in both.
    grouped = versions_df.groupBy(*columns(snapshot_df.columns))
    intervals_df = grouped.agg(
        F.min(SEEN_FROM).alias(SEEN_FROM), F.max(SEEN_FROM).alias(SEEN_UNTIL)
    )
    changes_df = intervals_df.filter(col(SEEN_FROM) == col(SEEN_UNTIL))
    changes_df = changes_df.withColumn(
        SEEN_UNTIL, when(col(SEEN_FROM) < snapshot_ts, snapshot_ts)
    )
    target.upsert(changes_df, [*primary_key, SEEN_FROM], notes=metadata)
