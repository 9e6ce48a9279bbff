"""Compute running totals within arbitrarily large groups.

A window over an entire group would run in a single task. Instead, the sort order is split into buckets. A small lookup
table stores each bucket's offset within its group, and the window is partitioned by (group, bucket). Buckets are
derived from row values rather than sampled range boundaries, so task retries are deterministic and the number of
buckets does not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, struct

from keyfan.cluster import stage_to_parquet
from keyfan.llm.frames import get_shuffle_partitions, temp_column_names, with_join_key

_BUCKETS_PER_TASK = 8


def bucket_bits(df: DataFrame) -> int:
    """Return log2 of a bucket count large enough to spread rows evenly across shuffle partitions."""
    return (_BUCKETS_PER_TASK * get_shuffle_partitions(df) - 1).bit_length()


def hash_bucket(df: DataFrame, hash_value: Column) -> Column:
    """Map a 64-bit hash to a bucket, preserving sort order."""
    return shiftright(hash_value, 64 - bucket_bits(df))


def group_bucket_key(group: Column, bucket: Column) -> Column:
    """Build a composite (group, bucket) key. Null is treated as a regular group."""
    return struct(group.alias("group"), bucket.cast("bigint").alias("bucket"))


def compute_bucket_offsets(
    df: DataFrame, bucket_key: Column, weight: Column
) -> DataFrame:
    """Compute each bucket's ``size``, offset in its group (``before``) and group ``total``, staged to Parquet."""
    bucket_sizes = (
        df.select(bucket_key.alias("cell"), weight.alias("size"))
        .groupBy("cell")
        .agg(F.sum("size").alias("size"))
    )
    group_window = Window.partitionBy("cell.group")
    offset = F.sum("size").over(group_window.orderBy("cell.bucket")) - col("size")
    return stage_to_parquet(
        bucket_sizes.select(
            "cell",
            "size",
            offset.alias("before"),
            F.sum("size").over(group_window).alias("total"),
        )
    )


def with_running_total(
    df: DataFrame,
    output_column: str,
    offsets: DataFrame,
    bucket_key: Column,
    order_by: Sequence[Column],
    weight: Column,
) -> DataFrame:
    """Add a struct column with the row's exclusive running total in its group (``before``) and the group ``total``.

    Buckets must be non-decreasing in ``order_by`` order. The join and window use the same key, so only one shuffle is
    needed. ``order_by`` and ``weight`` are evaluated after that shuffle, so any text-derived values they use must be
    precomputed as columns.
    """
    (key_col,) = temp_column_names(df, "cell")
    offset_lookup = offsets.select(
        col("cell").alias(key_col), struct("before", "total").alias(output_column)
    )
    preceding_window = (
        Window.partitionBy(key_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_total = col(output_column)["before"] + coalesce(
        F.sum(weight).over(preceding_window), lit(0)
    )
    joined = with_join_key(df, key_col, bucket_key, offset_lookup).join(
        offset_lookup, key_col, "left"
    )
    return joined.withColumn(
        output_column,
        struct(
            running_total.alias("before"), col(output_column)["total"].alias("total")
        ),
    ).drop(key_col)
