"""Run database lookups for the rows of a stream."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from keyfan.arguments import require_non_blank_strings
from keyfan.cluster import checkpoint
from keyfan.functions.keys import columns
from keyfan.operators.lookup import look_up
from keyfan.operators.sync import refresh_keys
from keyfan.plans.lookup import AnyLookup
from keyfan.plans.scan import Scan
from keyfan.sinks.stored_table import StoredTable
from keyfan.sources.base import Source
from keyfan.streaming.runner import Trigger, start


def answer_requests(
    source: Source,
    lookup: AnyLookup,
    requests: DataFrame,
    identity: Sequence[str],
    target: StoredTable,
    *,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Look up each distinct request once and append its ``identity`` columns and result to ``target``.

    Requests are deduplicated on ``identity`` however late they arrive, at the cost of one state entry per request.
    """
    require_non_blank_strings("identity", identity)
    required_columns = list(dict.fromkeys([*identity, *lookup.bind]))
    deduplicated_df = requests.select(*columns(required_columns)).dropDuplicates(
        list(identity)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > target.notes["micro_batch"]:
            # Checkpoint because the lookup samples its input first, and stateful deduplication must run only once.
            results_df = look_up(source, lookup, checkpoint(batch_df), keep=identity)
            target.append(results_df, notes={"micro_batch": batch_id})
        else:
            # This batch was written just before the query stopped. It must still be consumed to update the state store.
            batch_df.write.format("noop").mode("append").save()

    if not target.exists:
        empty_df = source.spark.createDataFrame([], deduplicated_df.schema).limit(0)
        target.create_if_missing(
            look_up(source, lookup, empty_df, keep=identity).schema,
            notes={"micro_batch": -1},
        )
    return start(
        requests.sparkSession,
        deduplicated_df.writeStream.foreachBatch(process_batch),
        target.path,
        trigger,
    )


def follow_changes(
    source: Source,
    scan: Scan,
    change_events: DataFrame,
    target: StoredTable,
    *,
    audit: Mapping[str, Column] | None = None,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Keep an existing extract up to date by refetching every key in a stream of change events.

    Events only identify keys; the current rows come from the database. Events may therefore be late, duplicated or
    out of order, the stream is stateless, and replaying a micro-batch after a restart is safe.
    """
    if not target.exists:
        raise FileNotFoundError(f"no complete table at {target.path}; export one first")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        refresh_keys(source, scan, target, batch_df, audit=audit)

    writer = change_events.select(*columns(scan.key_names)).writeStream.foreachBatch(
        process_batch
    )
    return start(change_events.sparkSession, writer, target.path, trigger)
