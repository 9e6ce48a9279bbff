"""Planning jobs for large reads: key discovery, skew profiling and batch assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    least,
    lit,
    sort_array,
)

import keyfan
from keyfan import Scan
from keyfan.jobs.tables import CHANNEL_INDEX, NO_INDEX, open_source, read_parquet_table

CHANNELS_IN_USE_SQL = (
    "SELECT DISTINCT group_a, group_b FROM readings WHERE year(stored_at) >= 2024"
)


def channels_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (site code, channel) pairs with a reading stored in 2024 or later."""
    recent_filter = "stored_at >= TIMESTAMP '2024-01-01 00:00:00'"
    scan = Scan("readings", ["group_a", "group_b"], where=recent_filter, many_keys=True)
    return keyfan.distinct_keys(open_source(spark, data_dir, readings=NO_INDEX), scan)


def meter_channel_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 100
) -> DataFrame:
    """Return the planned fetch batch and its size for each (meter, channel) pair."""
    scan = Scan(
        "readings", ["meter_id", "group_b"], batch_size=batch_size, many_keys=True
    )
    batches = keyfan.plan_batches(open_source(spark, data_dir, readings=NO_INDEX), scan)
    remaining_key_count = batches.n_rows - col("batch_id") * batch_size
    return batches.rows.withColumns(
        {
            "batch_size": least(remaining_key_count, lit(batch_size)).cast("int"),
            "n_batches": lit(batches.n_batches).cast("bigint"),
        }
    )


READING_ID_BATCHES_SQL = """
SELECT batch_id, count(*)::INT AS n_rows, min(id) AS first_id, max(id) AS last_id, list(id ORDER BY id) AS ids
FROM (SELECT id, (row_number() OVER (ORDER BY id) - 1) // 64 AS batch_id FROM readings)
GROUP BY batch_id
"""


def reading_id_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 64
) -> DataFrame:
    """Split all reading IDs, in ascending order, into deterministic fixed-size batches."""
    batched_df = keyfan.batch_rows(
        read_parquet_table(spark, data_dir, "readings").select("id"), batch_size, ["id"]
    )
    return batched_df.groupBy("batch_id").agg(
        count("*").cast("int").alias("n_rows"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        sort_array(collect_list("id")).alias("ids"),
    )


SPLIT_KEY_PROFILE_SQL = """
WITH counts AS (
    SELECT 'group_a' AS candidate, count(*) AS n, group_a IS NULL AS has_null FROM readings GROUP BY group_a
    UNION ALL SELECT 'group_b', count(*), group_b IS NULL FROM readings GROUP BY group_b
    UNION ALL SELECT 'group_a,group_b', count(*), group_a IS NULL OR group_b IS NULL
              FROM readings GROUP BY group_a, group_b
    UNION ALL SELECT 'meter_id', count(*), meter_id IS NULL FROM readings GROUP BY meter_id
)
SELECT candidate, count(n) AS n_keys, coalesce(sum(n) FILTER (has_null), 0)::BIGINT AS n_null_rows,
       coalesce(max(n), 0) AS max_key_rows, coalesce(list(n ORDER BY n)[(count(n) + 1) // 2], 0) AS median_key_rows,
       (count(n) + 99) // 100 AS n_fetches
FROM (VALUES ('group_a'), ('group_b'), ('group_a,group_b'), ('meter_id')) candidates (candidate)
LEFT JOIN counts USING (candidate)
GROUP BY candidate
"""


def split_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile four candidate split keys for the readings by cardinality, null rows, skew and fetch count."""
    candidates = [
        Scan("readings", ["group_a"], batch_size=100),
        Scan("readings", ["group_b"], batch_size=100),
        Scan("readings", ["group_a", "group_b"], batch_size=100),
        Scan("readings", ["meter_id"], batch_size=100, many_keys=True),
    ]
    return keyfan.profile_keys(
        open_source(spark, data_dir, readings=NO_INDEX), candidates
    )


def estimated_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cardinality and fetch count for five candidate split keys, using Parquet to avoid database load."""
    candidates = [
        ["group_a"],
        ["group_a", "group_b"],
        ["meter_id"],
        ["taken_at"],
        ["id"],
    ]
    return keyfan.estimate_key_counts(
        read_parquet_table(spark, data_dir, "readings"), candidates, batch_size=100
    )


HOT_CHANNELS_SQL = """
SELECT group_a, group_b, count(*) AS est_rows, count(*) / (SELECT count(*) FROM readings) AS est_share
FROM readings
GROUP BY group_a, group_b
HAVING est_share >= 0.01
"""


def hot_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (site code, channel) pairs with at least 1% of the readings, which would skew a parallel read."""
    hot_keys_df = keyfan.find_hot_keys(
        read_parquet_table(spark, data_dir, "readings"),
        ["group_a", "group_b"],
        min_share=0.01,
    )
    return hot_keys_df.withColumnsRenamed({"n_rows": "est_rows", "share": "est_share"})


def site_range_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fetch statistics after splitting sites with more than 2% of the readings into ID ranges."""
    source = open_source(spark, data_dir, readings=CHANNEL_INDEX)
    scan = Scan("readings", ["group_a"], select="group_a, id", cut_by="id")
    readings_df = keyfan.split_hot_keys(source, scan, max_share=0.02)
    return readings_df.groupBy(
        "group_a", col("range_no").cast("int").alias("range_no")
    ).agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        count("*").alias("n_rows"),
    )


def balanced_meter_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign meters to 32 batches with roughly equal reading counts."""
    scan = Scan("readings", ["meter_id"], many_keys=True)
    counts_df = keyfan.key_counts(open_source(spark, data_dir, readings=NO_INDEX), scan)
    assignments_df = keyfan.balance_keys(counts_df, n_batches=32)
    batch_totals_df = assignments_df.groupBy("batch_id").agg(
        F.sum("n_rows").alias("batch_rows")
    )
    joined_df = assignments_df.join(broadcast(batch_totals_df), "batch_id")
    return joined_df.select("meter_id", "n_rows", "batch_id", "batch_rows")
