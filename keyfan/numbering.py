"""Assign row numbers without moving a whole table or a hot key into a single task.

All functions use the same approach. Rows are numbered within their partitions and checkpointed, which keeps those
numbers stable across retries. Each partition's offset is then computed from the partition sizes and added.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from keyfan.arguments import require_non_blank_strings, require_no_column_conflicts
from keyfan.cluster import checkpoint
from keyfan.functions.keys import columns, null_safe_join, tuple_hash
from keyfan.functions.numbers import integer_divide
from keyfan.plans.batches import BATCH_ID_COL, Batches

POSITION_COL = "_position"

# monotonically_increasing_id() stores the row index in its lower 33 bits and the partition ID in the upper bits.
_ROW_INDEX_BITS = 33
_ROW_ID_COL = "_row_id"


@dataclass(frozen=True)
class NumberedRows:
    """Rows with a zero-based ``_position`` column. ``total`` is the next position after the last row."""

    rows: DataFrame
    total: int

    def in_batches(self, size: int, keep_position: bool = False) -> Batches:
        require_no_column_conflicts(self.rows.columns, BATCH_ID_COL)
        batched_df = self.rows.withColumn(
            BATCH_ID_COL, integer_divide(col(POSITION_COL), size)
        )
        return Batches(
            batched_df if keep_position else batched_df.drop(POSITION_COL),
            self.total,
            -(-self.total // size),
        )


def number_as_stored(df: DataFrame) -> NumberedRows:
    """Number the rows in their existing order, without a shuffle."""
    indexed_df = _with_row_ids(df)
    last_id = max(
        (row[0] for row in indexed_df.select(_ROW_ID_COL).tail(1)), default=-1
    )
    if last_id >= 1 << _ROW_INDEX_BITS:
        return _add_partition_offsets(indexed_df)
    # All rows are in the first partition, as with a single query's result, so the row IDs are already the positions.
    return NumberedRows(
        indexed_df.withColumnRenamed(_ROW_ID_COL, POSITION_COL), last_id + 1
    )


def number_in_order(df: DataFrame, order_by: Sequence[str]) -> NumberedRows:
    """Number the rows in ascending order of ``order_by``. The result is independent of the input order."""
    sort_cols = [
        *columns(require_non_blank_strings("order_by", order_by)),
        tuple_hash(df.columns),
    ]
    # A unique tiebreaker lets range partitioning split any number of identical rows. It is assigned after a
    # local sort, so that a retried task sends the same rows to the same ranges.
    with_tiebreaker_df = df.sortWithinPartitions(*sort_cols).withColumn(
        "_serial", monotonically_increasing_id()
    )
    return _add_partition_offsets(
        _with_row_ids(with_tiebreaker_df.orderBy(*sort_cols, "_serial").drop("_serial"))
    )


def number_by_weight(
    df: DataFrame, sort_cols: Sequence[Column], weight: Column
) -> NumberedRows:
    """Set each row's position to the total weight of the preceding rows. ``sort_cols`` must not produce ties."""
    indexed_df = _with_row_ids(df.orderBy(*sort_cols))
    offset, total = _partition_offsets(indexed_df, weight)
    running_window = (
        Window.partitionBy(_partition_id())
        .orderBy(_ROW_ID_COL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return NumberedRows(
        indexed_df.withColumn(
            POSITION_COL, offset + F.sum(weight).over(running_window) - weight
        ).drop(_ROW_ID_COL),
        total,
    )


def number_within_keys(
    df: DataFrame, keys: Sequence[str], start_positions_df: DataFrame | None = None
) -> DataFrame:
    """Number each key's rows in arbitrary order, from 0 or from the key's ``_position`` in ``start_positions_df``.

    The window processes one row per key and partition, and the join is on key and partition, so a hot key stays
    distributed across tasks.
    """
    indexed_df = _with_row_ids(df.sortWithinPartitions(*columns(keys))).withColumn(
        "_run", _partition_id()
    )
    counts_df = indexed_df.groupBy(*columns(keys), "_run").agg(
        count("*").alias("_size"), F.min(_ROW_ID_COL).alias("_first")
    )
    if start_positions_df is not None:
        initial_offsets_df = start_positions_df.select(
            *columns(keys), lit(-1).alias("_run"), col(POSITION_COL).alias("_size")
        )
        counts_df = counts_df.unionByName(initial_offsets_df, allowMissingColumns=True)
    preceding_count = F.sum("_size").over(
        Window.partitionBy(*columns(keys)).orderBy("_run")
    ) - col("_size")
    offsets_df = counts_df.select(
        *columns(keys), "_run", (preceding_count - col("_first")).alias("_shift")
    )
    joined_df = null_safe_join(indexed_df, offsets_df, [*keys, "_run"])
    return joined_df.select(
        *columns(df.columns), (col(_ROW_ID_COL) + col("_shift")).alias(POSITION_COL)
    )


def _with_row_ids(df: DataFrame) -> DataFrame:
    return checkpoint(df.withColumn(_ROW_ID_COL, monotonically_increasing_id()))


def _add_partition_offsets(indexed_df: DataFrame) -> NumberedRows:
    offset, total = _partition_offsets(indexed_df, lit(1))
    row_index = col(_ROW_ID_COL).bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    return NumberedRows(
        indexed_df.withColumn(POSITION_COL, offset + row_index).drop(_ROW_ID_COL), total
    )


def _partition_id() -> Column:
    return shiftright(_ROW_ID_COL, _ROW_INDEX_BITS).cast("int")


def _partition_offsets(indexed_df: DataFrame, weight: Column) -> tuple[Column, int]:
    """Return the weight of all preceding partitions for each row, and the total. Collects one value per partition."""
    weights = dict(indexed_df.groupBy(_partition_id()).agg(F.sum(weight)).collect())
    offsets = list(
        accumulate(
            (weights.get(index, 0) for index in range(max(weights, default=0) + 1)),
            initial=0,
        )
    )
    # A JSON string reaches the JVM in a single call, whereas an array literal needs one call per element.
    return (
        get(from_json(lit(json.dumps(offsets)), "array<bigint>"), _partition_id()),
        offsets[-1],
    )
