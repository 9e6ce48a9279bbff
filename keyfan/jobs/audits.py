"""Read-only audit jobs that validate an extract against the database, or one table against another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import keyfan
from keyfan import Scan
from keyfan.jobs.tables import (
    METER_INDEX,
    SITE_INDEX,
    METERS_BY_ID_SCAN,
    METERS_BY_SITE_SCAN,
    NO_INDEX,
    open_source,
    read_parquet_table,
)

SITE_RECONCILIATION_SQL = """
SELECT site_code, count(*) FILTER (side = 'source') AS n_source, count(*) FILTER (side = 'copy') AS n_copy,
       count(*) FILTER (side = 'missing') AS n_missing, count(*) FILTER (side = 'surplus') AS n_surplus,
       n_missing + n_surplus = 0 AS in_sync
FROM (
    SELECT site_code, 'source' AS side FROM meters
    UNION ALL SELECT site_code, 'copy' FROM meters_copy
    UNION ALL SELECT site_code, 'missing' FROM (FROM meters EXCEPT ALL FROM meters_copy)
    UNION ALL SELECT site_code, 'surplus' FROM (FROM meters_copy EXCEPT ALL FROM meters)
)
GROUP BY site_code
"""


def reconcile_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each site's extracted meters are in sync with the database or need to be reloaded."""
    source_df = keyfan.keyed_scan(
        open_source(spark, data_dir, meters=SITE_INDEX), METERS_BY_SITE_SCAN
    )
    return keyfan.reconcile(
        source_df, read_parquet_table(spark, data_dir, "meters_copy"), ["site_code"]
    )


METER_CHANGES_SQL = """
WITH compared AS (
    SELECT coalesce(m.meter_id, c.meter_id) AS meter_id, count(m.meter_id) > 0 AS in_source,
           count(c.meter_id) AS n_copies, concat_ws(',',
               CASE WHEN bool_or(m.serial IS DISTINCT FROM c.serial) THEN 'serial' END,
               CASE WHEN bool_or(m.site_code IS DISTINCT FROM c.site_code) THEN 'site_code' END,
               CASE WHEN bool_or(m.parent_id IS DISTINCT FROM c.parent_id) THEN 'parent_id' END,
               CASE WHEN bool_or(m.model IS DISTINCT FROM c.model) THEN 'model' END,
               CASE WHEN bool_or(m.tariff IS DISTINCT FROM c.tariff) THEN 'tariff' END,
               CASE WHEN bool_or(m.installed_on IS DISTINCT FROM c.installed_on) THEN 'installed_on' END,
               CASE WHEN bool_or(m.updated_at IS DISTINCT FROM c.updated_at) THEN 'updated_at' END) AS changed
    FROM meters m FULL JOIN meters_copy c ON c.meter_id = m.meter_id
    GROUP BY 1
)
SELECT meter_id,
       CASE WHEN n_copies = 0 THEN 'insert' WHEN NOT in_source THEN 'delete' WHEN changed <> '' THEN 'update'
            WHEN n_copies > 1 THEN 'repeat' END AS kind,
       n_copies, CASE WHEN kind = 'update' THEN changed END AS changed_columns
FROM compared
WHERE kind IS NOT NULL
"""


def meter_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes since the extract was taken, plus meters duplicated in the extract."""
    source_df = keyfan.keyed_scan(
        open_source(spark, data_dir, meters=SITE_INDEX), METERS_BY_SITE_SCAN
    )
    return keyfan.diff_rows(
        source_df, read_parquet_table(spark, data_dir, "meters_copy"), ["meter_id"]
    )


STALE_SITES_SQL = """
WITH totals AS (
    SELECT in_source, site_code, count(*) AS n, sum(meter_id::HUGEINT) AS ids, sum(tariff) AS tariffs,
           max(updated_at) AS newest
    FROM (SELECT true AS in_source, * FROM meters UNION ALL SELECT false, * FROM meters_copy)
    GROUP BY ALL
), compared AS (
    SELECT coalesce(m.site_code, c.site_code) AS site_code, m.n AS n_source, c.n AS n_copy, concat_ws(',',
               CASE WHEN m.n <> c.n THEN 'n_rows' END,
               CASE WHEN m.ids <> c.ids THEN 'id_sum' END,
               CASE WHEN m.tariffs IS DISTINCT FROM c.tariffs THEN 'tariff_sum' END,
               CASE WHEN m.newest IS DISTINCT FROM c.newest THEN 'last_update' END) AS changed
    FROM (FROM totals WHERE in_source) m
    FULL JOIN (FROM totals WHERE NOT in_source) c ON c.site_code IS NOT DISTINCT FROM m.site_code
)
SELECT site_code,
       CASE WHEN n_copy IS NULL THEN 'insert' WHEN n_source IS NULL THEN 'delete' WHEN changed <> '' THEN 'update' END
           AS kind,
       CASE WHEN kind = 'update' THEN changed END AS changed_totals
FROM compared
WHERE kind IS NOT NULL
"""


def stale_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites whose control totals differ between the extract and the database, without fetching meter rows."""
    control_totals = {
        "id_sum": "SUM(CAST(meter_id AS DECIMAL(20, 0)))",
        "tariff_sum": "SUM(tariff)",
        "last_update": "MAX(updated_at)",
    }
    source = open_source(spark, data_dir, meters=NO_INDEX)
    return keyfan.diff_totals(
        source,
        METERS_BY_SITE_SCAN,
        read_parquet_table(spark, data_dir, "meters_copy"),
        control_totals,
    )


ORPHANED_READINGS_SQL = """
SELECT meter_id, count(*) AS n_rows FROM readings ANTI JOIN meters USING (meter_id) WHERE meter_id NOTNULL GROUP BY ALL
"""


def orphaned_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings for each meter id missing from ``meters``. An inner join would drop these rows."""
    source = open_source(spark, data_dir, readings=NO_INDEX, meters=METER_INDEX)
    readings_scan = Scan("readings", ["meter_id"], null_keys="drop", many_keys=True)
    counts_df = keyfan.checkpoint(keyfan.key_counts(source, readings_scan))
    return counts_df.join(
        keyfan.missing_keys(source, METERS_BY_ID_SCAN, counts_df), "meter_id"
    )
