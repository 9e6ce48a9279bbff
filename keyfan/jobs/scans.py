"""Parallel full-table scans using different kinds of split key."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Sequence
from datetime import MAXYEAR, MINYEAR, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, lower, spark_partition_id

import keyfan
from keyfan import ColumnMapper, DbApiSource, Scan, Source
from keyfan.cluster import run_in_parallel
from keyfan.jobs.tables import (
    CHANNEL_INDEX,
    METER_INDEX,
    SERIAL_INDEX,
    SITE_INDEX,
    NO_INDEX,
    database,
    open_source,
)
from keyfan.plans.statement import Statement

METERS_BY_SITE_BATCH_SCAN = Scan("meters", ["site_code"], batch_size=4)
TYPED_KEY_COLUMNS = ("s", "n", "d", "f", "dt", "ts", "flag", "big", "dbl", "bin")

ALL_READINGS_SQL = "SELECT * FROM readings"


def readings_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all readings with one fetch per site code, a string key unsuitable for numeric range partitioning."""
    source = open_source(spark, data_dir, readings=CHANNEL_INDEX)
    return keyfan.keyed_scan(source, Scan("readings", ["group_a"]))


MEASUREMENTS_SQL = """
SELECT id, group_a, coalesce(group_b, 0) AS group_b, coalesce(value, 0::FLOAT) AS value FROM readings
"""


def measurement_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract readings using a custom connection factory and a mapper that fills null channels and values with zero."""
    source = DbApiSource(spark, database(spark, data_dir, readings=CHANNEL_INDEX))
    scan = Scan("readings", ["group_a"], select="id, group_a, group_b, value")
    schema = "id bigint, group_a string, group_b int, value float"
    return keyfan.extract(
        source,
        scan,
        mapper=ColumnMapper(_measurement_columns),
        schema=schema,
        spread_by=["id"],
    )


def _measurement_columns(
    number: Column, site: Column, channel: Column, value: Column
) -> list[Column]:
    return [
        number,
        site,
        coalesce(channel, lit(0)),
        coalesce(value, lit(0).cast("float")),
    ]


READING_COUNTS_SQL = """
SELECT (SELECT count(*) FROM (SELECT DISTINCT group_a FROM readings)) AS n_keys,
       count(*) AS n_rows, count(*) AS expected_rows, true AS complete
FROM readings
"""


def check_reading_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the row count of a scan by site code matches the count in the database."""
    source = open_source(spark, data_dir, readings=CHANNEL_INDEX)
    return keyfan.count_check(
        source, Scan("readings", ["group_a"], select="id", cut_by="id")
    )


READING_VALUES_SQL = "SELECT id, group_a, group_b, value FROM readings"


def readings_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan reading values with one fetch per distinct (site code, channel) pair."""
    source = open_source(spark, data_dir, readings=CHANNEL_INDEX)
    return keyfan.keyed_scan(
        source,
        Scan("readings", ["group_a", "group_b"], select="id, group_a, group_b, value"),
    )


ASSIGNED_READINGS_SQL = (
    f"{READING_VALUES_SQL} WHERE group_a IS NOT NULL AND group_b IS NOT NULL"
)


def assigned_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan readings with a non-null site and channel, batching five pairs per fetch."""
    scan = Scan(
        "readings",
        ["group_a", "group_b"],
        select="id, group_a, group_b, value",
        batch_size=5,
        null_keys="drop",
    )
    return keyfan.keyed_scan(open_source(spark, data_dir, readings=CHANNEL_INDEX), scan)


ALL_METERS_SQL = "SELECT * FROM meters"


def meters_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all meters, batching four sites per fetch to avoid a separate query for each small site."""
    return keyfan.keyed_scan(
        open_source(spark, data_dir, meters=SITE_INDEX), METERS_BY_SITE_BATCH_SCAN
    )


def meters_by_serial_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all meters in evenly sized ranges of serial number, a nearly unique string key."""
    return keyfan.range_scan(
        open_source(spark, data_dir, meters=SERIAL_INDEX), Scan("meters", ["serial"])
    )


METER_READINGS_SQL = "SELECT id, meter_id, group_b, value, taken_at FROM readings"


def readings_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan readings by a high-cardinality key, batching 1,000 meters per fetch."""
    scan = Scan(
        "readings",
        ["meter_id"],
        select="id, meter_id, group_b, value, taken_at",
        batch_size=1000,
        many_keys=True,
        cut_by="id",
    )
    return keyfan.keyed_scan(open_source(spark, data_dir, readings=METER_INDEX), scan)


READINGS_WITH_MONTH_SQL = """
SELECT id, group_a, value, taken_at, CAST(strftime(taken_at, '%Y%m') AS INTEGER) AS month_key FROM readings
"""


def readings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan readings by a month key derived from ``taken_at``, such as 202402."""
    month_sql = "CAST(EXTRACT(YEAR FROM taken_at) * 100 + EXTRACT(MONTH FROM taken_at) AS INTEGER)"
    select = f"id, group_a, value, taken_at, {month_sql} AS month_key"
    scan = Scan(
        "readings",
        [month_sql],
        select=select,
        row_wise=True,
        implied=_month_range_predicate,
    )
    return keyfan.keyed_scan(open_source(spark, data_dir, readings=NO_INDEX), scan)


def _month_range_predicate(batch: Sequence[tuple]) -> Statement:
    """Build a ``taken_at`` range predicate for a month, since the database cannot prune on the key expression."""
    ((month_key,),) = batch
    if month_key is None:
        return Statement("taken_at IS NULL")
    year, month = divmod(month_key, 100)
    if not MINYEAR <= year <= MAXYEAR:
        return Statement("taken_at IS NOT NULL")
    month_end = datetime.max.replace(year, month, monthrange(year, month)[1])
    return Statement("taken_at BETWEEN ? AND ?", (datetime(year, month, 1), month_end))


EDGE_KEYS_WITH_BUCKET_SQL = (
    "SELECT id, s, n, flag, CAST(id % 16 AS INTEGER) AS bucket FROM edge_keys"
)


def edge_keys_by_bucket(
    spark: SparkSession, data_dir: str, divisor: int = 16
) -> DataFrame:
    """Scan ``edge_keys``, salting the heavily skewed ``flag`` key with ``id % divisor`` to balance the fetches."""
    bucket_sql = f"CAST(id % {divisor:d} AS INTEGER)"
    scan = Scan(
        "edge_keys",
        ["flag", bucket_sql],
        select=f"id, s, n, flag, {bucket_sql} AS bucket",
        row_wise=True,
    )
    return keyfan.keyed_scan(open_source(spark, data_dir, edge_keys=NO_INDEX), scan)


EDGE_KEYS_PER_TYPE_SQL = f"""
SELECT unnest({list(TYPED_KEY_COLUMNS)}) AS key_column, * EXCLUDE (bin), lower(hex(bin)) AS bin_hex FROM edge_keys
"""


def edge_keys_by_each_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan ``edge_keys`` once per key type to show that keys of every primitive type reach the database unchanged."""
    return read_by_each_key(
        open_source(spark, data_dir, edge_keys=NO_INDEX), TYPED_KEY_COLUMNS
    )


def read_by_each_key(source: Source, key_columns: Sequence[str]) -> DataFrame:
    """Scan ``edge_keys`` by each of ``key_columns`` and union the results, tagged with the key column's name."""

    def scan_by_key(key_column: str) -> DataFrame:
        df = keyfan.keyed_scan(
            source, Scan("edge_keys", [key_column], batch_size=8, cut_by="id")
        )
        return df.select(lit(key_column).alias("key_column"), "*")

    combined_df = reduce(
        DataFrame.union, run_in_parallel(source.spark, scan_by_key, key_columns)
    )
    return combined_df.withColumn("bin_hex", lower(F.hex("bin"))).drop("bin")


ALL_INSPECTIONS_SQL = "SELECT * FROM inspections"


def inspections_within_connection_limit(
    spark: SparkSession, data_dir: str, max_connections: int = 8
) -> DataFrame:
    """Scan all inspections using at most ``max_connections`` database connections, regardless of cluster size."""
    source = DbApiSource(
        spark,
        database(spark, data_dir, inspections=SITE_INDEX),
        max_connections=max_connections,
    )
    return keyfan.keyed_scan(
        source, Scan("inspections", ["site_code"], cut_by="inspection_id")
    )


def readings_in_even_partitions(
    spark: SparkSession, data_dir: str, n_partitions: int | None = 32
) -> DataFrame:
    """Repartition readings evenly and add each row's partition ID. ``n_partitions=None`` skips repartitioning."""
    source = open_source(spark, data_dir, readings=CHANNEL_INDEX)
    readings_df = keyfan.keyed_scan(
        source, Scan("readings", ["group_a"], select="id, group_a, value", cut_by="id")
    )
    partitioned_df = (
        readings_df
        if n_partitions is None
        else keyfan.redistribute(readings_df, n_partitions)
    )
    return partitioned_df.withColumn("slice", spark_partition_id())


def readings_of_sampled_meters(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Fetch all readings for a deterministic sample of meters (10% by default). Other meters' rows are not read."""
    scan = Scan(
        "readings",
        ["meter_id"],
        select="id, meter_id, group_a, value, taken_at",
        batch_size=500,
        null_keys="drop",
        many_keys=True,
        cut_by="id",
    )
    return keyfan.sample_keys(
        open_source(spark, data_dir, readings=METER_INDEX), scan, fraction
    )
