"""Maintain a catalog of a table's keys from a stream of its rows, so that reads can skip key discovery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from keyfan.arguments import require_non_blank_strings
from keyfan.functions.keys import column, columns
from keyfan.operators.discovery import N_ROWS_COL
from keyfan.sinks.stored_table import StoredTable
from keyfan.streaming.runner import Trigger, start


def maintain_key_catalog(
    stream_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    catalog: StoredTable,
    *,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Maintain one row per key tuple in ``catalog``: ``n_rows``, ``first_<time_col>`` and ``last_<time_col>``.

    Each micro-batch upserts only the keys it updated. It writes running totals rather than increments, so replays
    are idempotent. The catalog can be passed to :func:`fetch_keys`.
    """
    key_stats_df = stream_df.groupBy(
        *columns(require_non_blank_strings("keys", keys))
    ).agg(
        count("*").alias(N_ROWS_COL),
        F.min(column(time_col)).alias(f"first_{time_col}"),
        F.max(column(time_col)).alias(f"last_{time_col}"),
    )
    catalog.create_if_missing(key_stats_df.schema)
    writer = key_stats_df.writeStream.outputMode("update").foreachBatch(
        lambda updates_df, _: catalog.upsert(updates_df, keys)
    )
    return start(stream_df.sparkSession, writer, catalog.path, trigger)
