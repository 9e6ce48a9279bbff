"""Jobs that export tables to files so downstream processing doesn't need to query the database."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

import keyfan
from keyfan import Scan
from keyfan.jobs.tables import (
    CHANNEL_INDEX,
    SITE_INDEX,
    NO_INDEX,
    open_source,
    open_target,
    resolve_output_dir,
)

NIGHTLY_EXPORT_SCANS = {
    "readings": Scan("readings", ["group_a"], batch_size=4, cut_by="id"),
    "meters": Scan("meters", ["site_code"], batch_size=4, cut_by="meter_id"),
    "inspections": Scan(
        "inspections", ["site_code"], batch_size=4, cut_by="inspection_id"
    ),
    "edge_keys": Scan("edge_keys", ["dt"], batch_size=4, cut_by="id"),
    "sites": Scan("sites", ["district"], batch_size=4),
}


def snapshot_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the snapshot at ``output`` with the current readings, partitioned by site code, and read it back."""
    target = open_target(spark, output)
    source = open_source(spark, data_dir, readings=CHANNEL_INDEX)
    keyfan.export_snapshot(source, Scan("readings", ["group_a"], cut_by="id"), target)
    return target.read()


def export_readings_in_two_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export half of the readings batches, resume the rest from persisted state, and return a per-site summary."""
    source = open_source(spark, data_dir, readings=CHANNEL_INDEX)
    scan = NIGHTLY_EXPORT_SCANS["readings"]

    initial_target = open_target(spark, output)
    first_run_batches = max(
        1, keyfan.plan_export(source, scan, initial_target).n_batches // 2
    )
    keyfan.resume_export(source, scan, initial_target, max_batches=first_run_batches)

    resumed_target = open_target(spark, initial_target.path)
    keyfan.resume_export(source, scan, resumed_target)

    by_site = resumed_target.read().groupBy("group_a")
    return by_site.agg(
        count("*").alias("n_rows"),
        count_distinct("id").alias("n_ids"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.max("run_no").alias("run_no"),
    )


COLUMN_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, column_index::INT AS column_no, n_rows, n_rows - n_filled AS n_nulls
    FROM (
        UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM {table})
        ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_filled
    )
    JOIN (FROM duckdb_columns() WHERE table_name = '{table}') USING (column_name)"""
    for table in NIGHTLY_EXPORT_SCANS
)


def export_all_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the five tables under ``output``, splitting each by its own key, and report row and null counts."""
    source = open_source(
        spark,
        data_dir,
        readings=CHANNEL_INDEX,
        meters=SITE_INDEX,
        inspections=SITE_INDEX,
        edge_keys=NO_INDEX,
        sites=NO_INDEX,
    )
    return keyfan.describe_tables(
        keyfan.export_tables(
            source, NIGHTLY_EXPORT_SCANS, resolve_output_dir(spark, output)
        )
    )


READINGS_WITH_RUN_SQL = """
SELECT id, group_a, value, taken_at, stored_at,
       CASE WHEN stored_at > TIMESTAMP '2024-07-01' THEN 3 WHEN stored_at > TIMESTAMP '2024-01-01' THEN 2 ELSE 1 END
           AS run_no
FROM readings
"""


def backfill_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill readings in three incremental runs by insertion time: up to 2024, H1 2024, and everything after."""
    source = open_source(spark, data_dir, readings=CHANNEL_INDEX)
    scan = Scan(
        "readings",
        ["group_a"],
        select="id, group_a, value, taken_at, stored_at",
        batch_size=4,
        cut_by="id",
    )
    output_dir = resolve_output_dir(spark, output)
    for watermark in (datetime(2024, 1, 1), datetime(2024, 7, 1), None):
        keyfan.append_new_rows(
            source, scan, open_target(spark, output_dir), "stored_at", until=watermark
        )
    return open_target(spark, output_dir).read()
