"""Streaming jobs that process all available data, stop, and return the stored result.

Rerunning a job with the same ``output`` processes only new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

import keyfan
from keyfan import Scan
from keyfan.jobs.lookups import TIME_WINDOW_PREDICATE, WINDOW_COLUMNS, batched_lookup
from keyfan.jobs.sync import source_audit_columns, open_meter_extract
from keyfan.jobs.tables import (
    CHANNEL_INDEX,
    METER_INDEX,
    METERS_BY_ID_SCAN,
    open_source,
    open_target,
    read_stream,
)

REQUEST_SCHEMA = (
    "request_id bigint, meter_id bigint, from_at timestamp_ntz, to_at timestamp_ntz"
)
NOTICE_SCHEMA = "notice_id bigint, meter_id bigint, site_code string"
READING_SCHEMA = "group_a string, group_b int, stored_at timestamp_ntz"

ANSWERED_REQUESTS_SQL = """
SELECT q.request_id, r.id, r.meter_id, r.value, r.taken_at
FROM (SELECT DISTINCT * FROM lookup_requests) q
JOIN readings r ON r.meter_id = q.meter_id AND r.taken_at >= q.from_at AND r.taken_at < q.to_at
"""


def answer_reading_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Look up the readings in each incoming request's time window, deduplicating redelivered requests."""
    lookup = batched_lookup(
        f"SELECT id, meter_id, value, taken_at FROM readings WHERE {TIME_WINDOW_PREDICATE}",
        WINDOW_COLUMNS,
    )
    source = open_source(spark, data_dir, readings=METER_INDEX)
    requests_df = read_stream(spark, data_dir, "lookup_requests", REQUEST_SCHEMA)
    target = open_target(spark, output)
    keyfan.answer_requests(
        source, lookup, requests_df, ["request_id"], target
    ).awaitTermination()
    return target.read()


CDC_METERS_SQL = """
SELECT *, 'source' AS origin FROM meters SEMI JOIN change_notices USING (meter_id)
UNION ALL
SELECT *, 'copy' FROM meters_copy ANTI JOIN change_notices USING (meter_id)
"""


def follow_meter_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the meter extract by refetching each meter referenced in a change notice."""
    source = open_source(spark, data_dir, meters=METER_INDEX)
    notices_df = read_stream(spark, data_dir, "change_notices", NOTICE_SCHEMA)
    target = open_meter_extract(spark, data_dir, output)
    keyfan.follow_changes(
        source, METERS_BY_ID_SCAN, notices_df, target, audit=source_audit_columns()
    ).awaitTermination()
    return target.read()


def batch_change_notices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each site's change notices into batches of 20, then flush any remainder as a partial batch."""
    notices_df = read_stream(spark, data_dir, "change_notices", NOTICE_SCHEMA)
    target = open_target(spark, output)
    keyfan.collect_batches(
        notices_df, ["site_code"], "notice_id", 20, target
    ).awaitTermination()
    keyfan.flush_batches(target)
    return target.read().select(
        "site_code",
        "batch_no",
        size("items").alias("n_notices"),
        col("items").alias("notice_ids"),
    )


CHANNEL_CATALOG_SQL = """
SELECT group_a, group_b, count(*) AS n_rows, min(stored_at) AS first_stored_at, max(stored_at) AS last_stored_at
FROM readings
GROUP BY group_a, group_b
"""


def catalog_channels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a catalog of (site code, channel) pairs and their row counts from the readings stream."""
    readings_df = read_stream(spark, data_dir, "readings", READING_SCHEMA)
    catalog = open_target(spark, output)
    keyfan.maintain_key_catalog(
        readings_df, ["group_a", "group_b"], "stored_at", catalog
    ).awaitTermination()
    return catalog.read()


def readings_of_cataloged_channels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fetch reading values for the keys in the catalog, avoiding a key discovery query on the database."""
    scan = Scan(
        "readings",
        ["group_a", "group_b"],
        select="id, group_a, group_b, value",
        batch_size=10,
        cut_by="id",
    )
    source = open_source(spark, data_dir, readings=CHANNEL_INDEX)
    return keyfan.fetch_keys(source, scan, catalog_channels(spark, data_dir, output))


def mirror_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each reading stored since the last run exactly once and return the mirrored table."""
    source = open_source(spark, data_dir, readings=CHANNEL_INDEX)
    target = open_target(spark, output)
    scan = Scan("readings", ["group_a"], batch_size=4, cut_by="id")
    keyfan.mirror_table(source, scan, "stored_at", target).awaitTermination()
    return target.read().drop("run_no")
