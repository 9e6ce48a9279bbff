"""Profile candidate split keys, either exactly from database counts or approximately from sketches of a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from keyfan.arguments import (
    require_positive_int,
    require_fraction,
    require_non_blank_strings,
)
from keyfan.cluster import run_in_parallel
from keyfan.functions.keys import column, columns, has_null, tuple_hash
from keyfan.functions.numbers import batches_needed
from keyfan.operators.discovery import N_ROWS_COL, key_counts
from keyfan.plans.scan import Scan
from keyfan.sources.base import Source

# 2^16 registers give a standard error of 0.4%.
_SKETCH_LOG_SIZE = 16


def profile_keys(source: Source, candidates: Sequence[Scan]) -> DataFrame:
    """Return one row of key distribution statistics per candidate scan. Only keys and counts are fetched.

    The output columns are ``candidate`` (the comma-separated keys), ``n_keys``, ``n_null_rows`` (rows with a null in
    any key), ``max_key_rows``, ``median_key_rows`` and ``n_fetches``.
    """
    if not candidates:
        raise ValueError("candidates must name at least one scan")
    return reduce(
        DataFrame.union,
        run_in_parallel(
            source.spark, lambda scan: _profile_scan(source, scan), candidates
        ),
    )


def _profile_scan(source: Source, scan: Scan) -> DataFrame:
    # The exact median keeps one counter per distinct per-key row count, and N rows allow at most sqrt(2N) of those.
    median = expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {N_ROWS_COL})").cast(
        "bigint"
    )
    stats_df = key_counts(source, scan).agg(
        count("*").alias("n_keys"),
        F.sum(when(has_null(scan.key_names), col(N_ROWS_COL))).alias("n_null_rows"),
        F.max(N_ROWS_COL).alias("max_key_rows"),
        median.alias("median_key_rows"),
    )
    return stats_df.fillna(0).select(
        lit(",".join(scan.keys)).alias("candidate"),
        "*",
        batches_needed(col("n_keys"), scan.batch_size).alias("n_fetches"),
    )


def estimate_key_counts(
    df: DataFrame, candidates: Sequence[Sequence[str]], batch_size: int = 1
) -> DataFrame:
    """Estimate the cardinality of each candidate column list, in one pass that shuffles only HyperLogLog sketches.

    The output columns are ``candidate``, ``n_rows``, ``est_keys`` and ``est_fetches``.
    """
    require_positive_int("batch_size", batch_size)
    if not candidates:
        raise ValueError("candidates must name at least one list of columns")
    estimates = [
        struct(
            lit(",".join(require_non_blank_strings("candidate", keys))).alias(
                "candidate"
            ),
            count("*").alias(N_ROWS_COL),
            hll_sketch_estimate(
                hll_sketch_agg(tuple_hash(keys), _SKETCH_LOG_SIZE)
            ).alias("est_keys"),
        )
        for keys in candidates
    ]
    estimates_df = df.agg(array(*estimates).alias("estimates")).select(
        inline("estimates")
    )
    return estimates_df.withColumn(
        "est_fetches", batches_needed(col("est_keys"), batch_size)
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the key tuples that account for at least ``min_share`` of the rows, with their ``n_rows`` and ``share``.

    The input is read once. Only partial counts per key are shuffled, and the total reuses that shuffle.
    """
    require_fraction("min_share", min_share)
    counts_df = df.groupBy(*columns(require_non_blank_strings("keys", keys))).agg(
        count("*").alias(N_ROWS_COL)
    )
    share = try_divide(N_ROWS_COL, counts_df.agg(F.sum(N_ROWS_COL)).scalar())
    return counts_df.withColumn("share", share).filter(column("share") >= min_share)
