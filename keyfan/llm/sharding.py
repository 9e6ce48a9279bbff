"""Proportional stratified sharding: every shard preserves the source distribution of the corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
)

from keyfan.arguments import require_positive_int
from keyfan.cluster import stage_to_parquet
from keyfan.functions.keys import column
from keyfan.functions.numbers import integer_divide
from keyfan.llm.frames import row_hash, get_shuffle_partitions, temp_column_names
from keyfan.llm.running import (
    bucket_bits,
    group_bucket_key,
    compute_bucket_offsets,
    hash_bucket,
    with_running_total,
)

# A prime larger than any row count, so multiplying by it modulo a source's size permutes that source's ranks.
_STRIDE = 2**61 - 1
# Slots are generated in chunks of this size to bound array length regardless of bucket size.
_SLOTS_PER_RUN = 1 << 16


def interleave_into_shards(
    docs: DataFrame,
    shards: int,
    *,
    seed: int = 0,
    shuffle_by: Sequence[str] | None = None,
    source_column: str = "source",
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Rows are shuffled and ranked within each source. Rank r of n has the fractional rank (r + 1/2) / n. All rows are
    ordered by fractional rank and split into shards whose sizes differ by at most one. Any contiguous range of that
    order preserves the source proportions, so every shard does too, as does every batch read from a shard.

    The shuffle order is a seeded hash of the ``shuffle_by`` columns (all columns by default). Passing an id column
    avoids reading the text in the counting pass. Only rows that are equal on all those columns must be colocated, so a
    source of any size is distributed across all tasks. Rows cross the network only once, because slot assignments are
    computed from counts alone. The result is independent of input order and partitioning.

    Null is treated as a separate source. Ties in fractional rank are broken by source name, nulls first. Other values,
    including null or very long ones, pass through unchanged. Duplicate rows each get their own slot. If there are fewer
    rows than shards, some shards are empty. Empty input returns an empty result. Existing ``shard`` and ``slot``
    columns are overwritten.
    """
    require_positive_int("shards", shards)
    bucket_col, hash_col, tiebreak_col, rank_col, assignment_col = temp_column_names(
        docs, "cell", "draw", "tie", "turn", "seat"
    )
    keyed_df = docs.withColumns(
        {
            hash_col: row_hash(docs, shuffle_by, seed),
            tiebreak_col: row_hash(docs, seed=seed),
        }
    )
    keyed_df = keyed_df.withColumn(
        bucket_col,
        group_bucket_key(column(source_column), hash_bucket(docs, col(hash_col))),
    )
    slots_df = _assign_shard_slots(
        compute_bucket_offsets(keyed_df, col(bucket_col), lit(1)), shards
    ).toDF(bucket_col, rank_col, assignment_col)

    # Union assignments with the rows to colocate them by bucket. Joining on bucket and rank would reshuffle the rows.
    combined_df = keyed_df.unionByName(slots_df, allowMissingColumns=True)
    preceding_window = (
        Window.partitionBy(bucket_col)
        .orderBy(asc_nulls_last(hash_col), tiebreak_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    combined_df = combined_df.withColumn(
        rank_col, coalesce(rank_col, count("*").over(preceding_window))
    )
    assigned_df = combined_df.withColumn(
        assignment_col,
        F.max(assignment_col).over(Window.partitionBy(rank_col, bucket_col)),
    ).filter(col(hash_col).isNotNull())
    return assigned_df.withColumns(
        {name: col(assignment_col)[name] for name in ("shard", "slot")}
    ).drop(bucket_col, hash_col, tiebreak_col, rank_col, assignment_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard, using all tasks. Each file is sorted by ``slot``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _assign_shard_slots(offsets_df: DataFrame, shards: int) -> DataFrame:
    """Map each bucket (``cell``) and rank within it (``turn``) to a struct of shard and slot (``seat``)."""
    chunks_df = offsets_df.withColumn(
        "first", explode(sequence(lit(0), col("size") - 1, lit(_SLOTS_PER_RUN)))
    )
    bucket_ranks = explode(
        sequence("first", least(col("first") + _SLOTS_PER_RUN, col("size")) - 1)
    )
    slots_df = chunks_df.repartition(
        get_shuffle_partitions(offsets_df), "cell", "first"
    ).withColumn("turn", bucket_ranks)

    # Duplicate rows have the same hash and so get adjacent ranks. The stride permutation spreads them out.
    source_size = col("total")
    rank = (
        (col("before") + col("turn")).cast("decimal(16,0)") * _STRIDE % source_size
    ).cast("bigint")
    slots_df = slots_df.select(
        "cell", "turn", "total", (2 * rank + 1).alias("half_rank")
    )

    num_slices = 2 ** bucket_bits(offsets_df)
    slice_key = group_bucket_key(
        lit(0), integer_divide(col("half_rank") * num_slices, 2 * source_size)
    )
    sort_keys = [col("half_rank") / source_size, col("cell.group")]
    slots_df = with_running_total(
        slots_df,
        "overall",
        _slice_offsets(offsets_df, num_slices),
        slice_key,
        sort_keys,
        lit(1),
    )

    position = col("overall.before")
    total = col("overall.total")
    shard = integer_divide(position * shards, total)
    slot = position - integer_divide(shard * total + (shards - 1), shards)
    return slots_df.select(
        "cell",
        "turn",
        struct(shard.cast("int").alias("shard"), slot.alias("slot")).alias("seat"),
    )


def _slice_offsets(source_offsets_df: DataFrame, num_slices: int) -> DataFrame:
    """Compute the row offset of each equal-width slice of fractional ranks from source sizes, without a data scan."""
    sizes_df = (
        source_offsets_df.select("cell.group", "total")
        .distinct()
        .groupBy("total")
        .count()
    )
    slices_df = sizes_df.select(
        "total", "count", explode(sequence(lit(0), lit(num_slices - 1))).alias("slice")
    )
    ranks_before = integer_divide(
        2 * col("total") * col("slice") + (num_slices - 1), 2 * num_slices
    )
    offset = F.sum(ranks_before * col("count"))
    total = F.sum(col("total") * col("count"))
    by_slice = slices_df.groupBy(group_bucket_key(lit(0), col("slice")).alias("cell"))
    return stage_to_parquet(by_slice.agg(offset.alias("before"), total.alias("total")))
