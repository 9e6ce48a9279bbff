"""Rows grouped into numbered batches, the unit of work for a source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from keyfan.functions.keys import column, columns

BATCH_ID_COL = "batch_id"


@dataclass(frozen=True)
class Batches:
    """``n_rows`` rows or keys grouped by a ``batch_id`` that spans ``n_batches`` values.

    ``rows`` is stable across recomputation, so a retried task sees the same batches.
    """

    rows: DataFrame
    n_rows: int
    n_batches: int


def sort_partitions_by_batch(df: DataFrame, tag_col: str | None) -> DataFrame:
    """Sort each partition by batch id and select the batch id, the tag and the remaining columns, in that order."""
    value_cols = columns([name for name in df.columns if name != BATCH_ID_COL])
    return df.sortWithinPartitions(BATCH_ID_COL).select(
        BATCH_ID_COL, column(tag_col or BATCH_ID_COL).alias("_tag"), *value_cols
    )
