"""Database, file and stream inputs and output locations for the metering jobs."""

from __future__ import annotations

import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from keyfan import (
    DbApiSource,
    Scan,
    Source,
    StoredTable,
    embedded_database,
    source_from,
)
from keyfan.cluster import new_staging_path
from keyfan.sources.config import parse_connection_settings
from keyfan.sources.cursors import ConnectionFactory

CONFIG_PATH_KEY = "spark.keyfan.config"

# Indexes for the embedded database. A job picks one per table and queries by the full index or its leading column.
CHANNEL_INDEX = ("group_a", "group_b")
METER_INDEX = ("meter_id",)
SERIAL_INDEX = ("serial",)
SITE_INDEX = ("site_code",)
NO_INDEX = ()

# Scans shared by several jobs. A site that is too large for one task is fetched in id ranges.
INSPECTIONS_BY_SITE_SCAN = Scan(
    "inspections", ["site_code"], batch_size=4, cut_by="inspection_id"
)
METERS_BY_SITE_SCAN = Scan("meters", ["site_code"], batch_size=4, cut_by="meter_id")
METERS_BY_ID_SCAN = Scan("meters", ["meter_id"], batch_size=1000, many_keys=True)

_MAX_FILES_PER_MICRO_BATCH = 1000


def open_source(spark: SparkSession, data_dir: str, **indexes: Sequence[str]) -> Source:
    """Open the configured database, falling back to an embedded one with the given tables and indexes."""
    if source_config := _load_source_config(spark):
        return source_from(spark, source_config)
    return DbApiSource(spark, database(spark, data_dir, **indexes))


def database(
    spark: SparkSession, data_dir: str, **indexes: Sequence[str]
) -> ConnectionFactory:
    """Return a connection factory for the database used by :func:`open_source`."""
    if source_config := _load_source_config(spark):
        return parse_connection_settings(source_config)
    return embedded_database(
        spark, {table: f"{data_dir}/{table}.parquet" for table in indexes}, indexes
    )


def read_parquet_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_stream(
    spark: SparkSession, data_dir: str, table: str, schema: str
) -> DataFrame:
    # File streams accept a directory or a glob, but not a single file. The braces form a glob that matches either.
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", _MAX_FILES_PER_MICRO_BATCH
    )
    return reader.parquet(f"{data_dir}/{table}.{{parquet}}")


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new path in the cluster's shared staging directory."""
    return output or new_staging_path(spark, "output")


def open_target(spark: SparkSession, output: str | None) -> StoredTable:
    return StoredTable(spark, resolve_output_dir(spark, output))


def _load_source_config(spark: SparkSession) -> dict | None:
    path = spark.conf.get(CONFIG_PATH_KEY, None)
    return json.loads(Path(path).read_text())["source"] if path else None
