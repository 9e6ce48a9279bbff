"""Jobs that incrementally sync an existing meter extract with the database."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, expr, lit

import keyfan
from keyfan import StoredTable
from keyfan.jobs.tables import (
    METER_INDEX,
    SITE_INDEX,
    METERS_BY_ID_SCAN,
    METERS_BY_SITE_SCAN,
    open_source,
    open_target,
    read_parquet_table,
)


def open_meter_extract(
    spark: SparkSession, data_dir: str, output: str | None, by_site: bool = False
) -> StoredTable:
    """Open the extract at ``output``. If it is missing, seed it from ``meters_copy`` with ``origin`` set to ``copy``."""
    target = open_target(spark, output)
    if not target.exists:
        seed_df = read_parquet_table(spark, data_dir, "meters_copy").withColumn(
            "origin", lit("copy")
        )
        if by_site:
            # Range partitioning keeps the file count per site low and splits sites too large for one task.
            partitioned_df = seed_df.repartitionByRange(
                spark.sparkContext.defaultParallelism, "site_code", "meter_id"
            )
            target.replace(partitioned_df, folder_keys=["site_code"])
        else:
            target.replace(seed_df)
    return target


def source_audit_columns() -> dict[str, Column]:
    """Return the audit column that marks rows as fetched from the source rather than copied."""
    return {"origin": lit("source")}


UPSERTED_METERS_SQL = """
WITH recent AS (SELECT * FROM meters WHERE coalesce(updated_at >= (SELECT max(updated_at) FROM meters_copy), true))
SELECT *, 'source' AS origin FROM recent
UNION ALL
SELECT *, 'copy' FROM meters_copy ANTI JOIN recent USING (meter_id)
"""


def upsert_recent_meters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert meters changed since the extract's ``updated_at`` high-water mark and return the extract."""
    target = open_meter_extract(spark, data_dir, output)
    source = open_source(spark, data_dir, meters=SITE_INDEX)
    keyfan.upsert_changed_rows(
        source,
        METERS_BY_SITE_SCAN,
        target,
        ["meter_id"],
        "updated_at",
        audit=source_audit_columns(),
    )
    return target.read()


REFRESHED_SITES_SQL = """
SELECT m.*, 'source' AS origin
FROM meters m SEMI JOIN change_notices n ON n.site_code IS NOT DISTINCT FROM m.site_code
UNION ALL
SELECT c.*, 'copy' FROM meters_copy c ANTI JOIN change_notices n ON n.site_code IS NOT DISTINCT FROM c.site_code
"""


def refresh_changed_sites(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite meters only for sites referenced in a change notice and return the extract."""
    target = open_meter_extract(spark, data_dir, output, by_site=True)
    source = open_source(spark, data_dir, meters=SITE_INDEX)
    notices_df = read_parquet_table(spark, data_dir, "change_notices")
    keyfan.refresh_keys(
        source, METERS_BY_SITE_SCAN, target, notices_df, audit=source_audit_columns()
    )
    return target.read()


SYNCHRONISED_METERS_SQL = """
WITH unchanged AS (
    FROM meters INTERSECT (FROM meters_copy QUALIFY count(*) OVER (PARTITION BY meter_id) = 1)
)
SELECT *, CASE WHEN meter_id IN (SELECT meter_id FROM unchanged) THEN 'copy' ELSE 'source' END AS origin FROM meters
"""


def synchronise_meters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync the extract with the database, fetching only the meters whose checksum changed.

    Unlike the other refresh jobs, this detects changes that have neither a new timestamp nor a change notice. A new
    extract's rows and initial checksums are seeded from the ``meters_copy`` files, so the row digest uses SQL that is
    valid in both Spark and the database.
    """
    seed_df = read_parquet_table(spark, data_dir, "meters_copy")
    target = open_target(spark, output)
    column_hashes_sql = ", ".join(
        f"COALESCE(MD5(CAST({name} AS STRING)), '-')" for name in seed_df.columns
    )
    digest_sql = f"LEFT(MD5(CONCAT({column_hashes_sql})), 15)"
    if not target.exists:
        spark_checksum = F.sum(conv(expr(digest_sql), 16, 10).cast("decimal(28,0)"))
        keyfan.seed_checksums(
            seed_df.withColumn("origin", lit("copy")),
            METERS_BY_ID_SCAN,
            target,
            spark_checksum,
        )
    source = open_source(spark, data_dir, meters=METER_INDEX)
    checksum_sql = f"SUM(CAST('0x' || {digest_sql} AS BIGINT))"
    keyfan.refresh_by_checksum(
        source,
        METERS_BY_ID_SCAN,
        target,
        checksum_sql,
        bucket_width=256,
        audit=source_audit_columns(),
    )
    return target.read()


SURVIVING_METERS_SQL = "SELECT * FROM meters_copy SEMI JOIN meters USING (meter_id)"


def purge_deleted_meters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete meters from the extract that no longer exist in the database and return the remaining rows."""
    target = open_target(spark, output)
    if not target.exists:
        target.replace(read_parquet_table(spark, data_dir, "meters_copy"))
    keyfan.purge_deleted_rows(
        open_source(spark, data_dir, meters=METER_INDEX), METERS_BY_ID_SCAN, target
    )
    return target.read()
