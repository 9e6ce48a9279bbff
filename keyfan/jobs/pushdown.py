"""Jobs that push joins, aggregations, CTEs, projections and filters down to the database."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

import keyfan
from keyfan import Scan
from keyfan.jobs.tables import CHANNEL_INDEX, METER_INDEX, NO_INDEX, open_source

READINGS_WITH_SITES_SCAN = Scan(
    "placed",
    ["district", "group_b"],
    prefix="WITH placed AS (SELECT * FROM readings JOIN sites ON group_a = site_code)",
    select="id, site_code, district, group_b AS channel, value",
    where="active OR value < 0",
    batch_size=5,
    cut_by="id",
    row_wise=True,
)

LABELLED_READINGS_SQL = """
SELECT id, site_code, district, group_b AS channel, value,
       site_code || ':' || coalesce(CAST(group_b AS VARCHAR), 'none') AS label
FROM readings JOIN sites ON group_a = site_code
WHERE active OR value < 0
"""


def labelled_readings(
    spark: SparkSession, data_dir: str, **scan_settings: object
) -> DataFrame:
    """Return readings that are negative or from an active site, with their district and a ``site:channel`` label.

    This extract combines all options. ``scan_settings`` can override any field of its :class:`Scan` at launch.
    Range splitting may be unsafe for a different relation or select list, so overriding either disables it unless
    the settings explicitly enable it.
    """
    if scan_settings.keys() & {"table", "prefix", "select"}:
        scan_settings = {"cut_by": None, "row_wise": False, **scan_settings}
    scan = replace(READINGS_WITH_SITES_SCAN, **scan_settings)
    label = concat(
        "site_code", lit(":"), coalesce(col("channel").cast("string"), lit("none"))
    )
    return keyfan.extract(
        open_source(spark, data_dir, readings=CHANNEL_INDEX, sites=NO_INDEX),
        scan,
        mapper={"label": label},
        schema="id bigint, site_code string, district string, channel int, value float, label string",
    )


METER_INVENTORY_SQL = """
SELECT site_code, model, count(*) AS n_meters, max(tariff) AS top_tariff,
       min(installed_on) AS first_installed, max(updated_at) AS last_updated
FROM meters
GROUP BY site_code, model
"""


def meter_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate meters by site and model in a single query, using the column types reported by the database."""
    return keyfan.query_scan(
        open_source(spark, data_dir, meters=NO_INDEX), METER_INVENTORY_SQL
    )


READINGS_WITH_METERS_SQL = """
SELECT r.id, r.meter_id, r.value, m.serial, m.model, m.tariff
FROM readings r JOIN meters m ON r.meter_id = m.meter_id
"""


def readings_with_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join readings to their meters in the database, with one fetch per meter model."""
    source = open_source(spark, data_dir, readings=NO_INDEX, meters=NO_INDEX)
    return keyfan.keyed_scan(
        source, Scan(f"({READINGS_WITH_METERS_SQL}) joined", ["model"])
    )


DAILY_SITE_TOTALS_SQL = """
SELECT group_a, CAST(taken_at AS DATE) AS taken_on, count(*) AS n_rows,
       count(DISTINCT meter_id) AS n_meters, max(value) AS max_value
FROM readings
GROUP BY group_a, CAST(taken_at AS DATE)
"""


def daily_site_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by site and day in the database to avoid transferring raw rows."""
    scan = Scan(
        f"({DAILY_SITE_TOTALS_SQL}) totals",
        ["group_a"],
        batch_size=4,
        cut_by="taken_on",
    )
    return keyfan.keyed_scan(open_source(spark, data_dir, readings=CHANNEL_INDEX), scan)


LATEST_READING_PER_METER_SQL = """
SELECT id, meter_id, group_a, value, taken_at
FROM readings
WHERE meter_id IS NOT NULL
QUALIFY taken_at = max(taken_at) OVER (PARTITION BY meter_id)
"""


def newest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest readings for each meter, including ties, using CTEs over the full table."""
    prefix = """
        WITH latest AS (
            SELECT meter_id, MAX(taken_at) AS taken_at FROM readings WHERE meter_id IS NOT NULL GROUP BY meter_id
        ), newest AS (
            SELECT r.id, r.meter_id, r.group_a, r.value, r.taken_at
            FROM readings r JOIN latest l ON r.meter_id = l.meter_id AND r.taken_at = l.taken_at
        )"""
    scan = Scan("newest", ["group_a"], prefix=prefix, batch_size=4, cut_by="id")
    return keyfan.keyed_scan(open_source(spark, data_dir, readings=CHANNEL_INDEX), scan)


METER_HIERARCHY_SQL = """
WITH RECURSIVE climb AS (
    SELECT meter_id, site_code, [meter_id] AS path, parent_id FROM meters
    UNION ALL
    SELECT c.meter_id, c.site_code, list_append(c.path, m.meter_id), m.parent_id
    FROM climb c JOIN meters m ON m.meter_id = c.parent_id
    WHERE NOT list_contains(c.path, m.meter_id)
)
SELECT c.meter_id, path[-1] AS root_id, CAST(len(path) - 1 AS INTEGER) AS depth, c.site_code
FROM climb c ANTI JOIN meters m ON m.meter_id = c.parent_id
"""


def meter_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root and depth of every meter reachable from a root, with one fetch per level.

    The recursion starts from the roots, so it never enters a cycle and needs no depth limit.
    """
    prefix = """
        WITH RECURSIVE hierarchy AS (
            SELECT m.meter_id, m.meter_id AS root_id, 0 AS depth, m.site_code
            FROM meters m
            WHERE NOT EXISTS (SELECT 1 FROM meters parent WHERE parent.meter_id = m.parent_id)
            UNION ALL
            SELECT m.meter_id, h.root_id, h.depth + 1, m.site_code
            FROM meters m JOIN hierarchy h ON m.parent_id = h.meter_id
        )"""
    source = open_source(spark, data_dir, meters=NO_INDEX)
    return keyfan.keyed_scan(source, Scan("hierarchy", ["depth"], prefix=prefix))


NOTE_LENGTHS_SQL = """
SELECT id AS reading_id, group_b::BIGINT + 1 AS group_b, taken_at::DATE AS taken_on, length(note)::INT AS note_length
FROM readings
"""


def note_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's note length, date and 1-based channel without fetching the note text.

    The select list omits one key column and shadows the other with an alias. Neither affects how the scan is split.
    """
    select = """
        id AS reading_id, CAST(group_b AS BIGINT) + 1 AS group_b, CAST(taken_at AS DATE) AS taken_on,
        CAST(CHAR_LENGTH(note) AS INTEGER) AS note_length"""
    scan = Scan(
        "readings",
        ["group_a", "group_b"],
        select=select,
        batch_size=25,
        cut_by="id",
        row_wise=True,
    )
    return keyfan.keyed_scan(open_source(spark, data_dir, readings=CHANNEL_INDEX), scan)


UNUSUAL_READINGS_SQL = (
    "SELECT id, group_a, group_b, value FROM readings WHERE group_b > 5 OR value < 0"
)


def unusual_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with a channel above 5 or a negative value. Sites with no matching rows are not fetched."""
    scan = Scan(
        "readings",
        ["group_a"],
        select="id, group_a, group_b, value",
        where="group_b > 5 OR value < 0",
        batch_size=2,
        cut_by="id",
    )
    return keyfan.keyed_scan(open_source(spark, data_dir, readings=CHANNEL_INDEX), scan)


SITE_TOTALS_SQL = """
SELECT group_a, count(*) AS n_rows, count(value) AS n_values, min(value) AS min_value, max(value) AS max_value,
       fsum(value::DOUBLE) AS sum_value
FROM readings
GROUP BY group_a
"""


def site_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max and sum of each site's values in the database, with one parallel fetch per site."""
    select = """
        MIN(group_a) AS group_a, COUNT(*) AS n_rows, COUNT(value) AS n_values, MIN(value) AS min_value,
        MAX(value) AS max_value, SUM(CAST(value AS DOUBLE PRECISION)) AS sum_value"""
    source = open_source(spark, data_dir, readings=CHANNEL_INDEX)
    return keyfan.keyed_scan(source, Scan("readings", ["group_a"], select=select))


CONTROL_TOTALS_SQL = """
SELECT batch_id, min(meter_id) AS first_meter, max(meter_id) AS last_meter, count(meter_id) AS n_meters,
       sum(n)::BIGINT AS n_rows
FROM (
    SELECT meter_id, count(*) AS n, (row_number() OVER (ORDER BY meter_id NULLS FIRST) - 1) // 100 AS batch_id
    FROM readings
    GROUP BY meter_id
)
GROUP BY batch_id
"""


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deterministic row counts per batch of 100 meters, in ascending ID order, for reconciling an extract."""
    select = """
        MIN(meter_id) AS first_meter, MAX(meter_id) AS last_meter, COUNT(DISTINCT meter_id) AS n_meters,
        COUNT(*) AS n_rows"""
    scan = Scan("readings", ["meter_id"], select=select, batch_size=100, many_keys=True)
    source = open_source(spark, data_dir, readings=METER_INDEX)
    totals_df = source.fetch(
        scan, keyfan.plan_batches(source, scan, ordered=True), tag="batch_id"
    )
    return totals_df.select(
        "batch_id", "first_meter", "last_meter", "n_meters", "n_rows"
    )


RANKED_READINGS_SQL = """
SELECT id, group_a, value, rank() OVER (PARTITION BY group_a ORDER BY value DESC) AS value_rank,
       count(*) OVER (PARTITION BY group_a) AS key_rows
FROM readings
WHERE value IS NOT NULL
"""


def ranked_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank values within each site. Each fetch covers one site, so the window needs no ``PARTITION BY``."""
    select = "id, group_a, value, RANK() OVER (ORDER BY value DESC) AS value_rank, COUNT(*) OVER () AS key_rows"
    scan = Scan("readings", ["group_a"], select=select, where="value IS NOT NULL")
    return keyfan.keyed_scan(open_source(spark, data_dir, readings=CHANNEL_INDEX), scan)


DISTINCT_READINGS_SQL = (
    "SELECT DISTINCT id, group_a, group_b, value, meter_id, taken_at FROM readings"
)


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings without a shuffle. Duplicates share a key and an ID, so they fall in the same fetch."""
    select = "DISTINCT id, group_a, group_b, value, meter_id, taken_at"
    scan = Scan(
        "readings", ["group_a"], select=select, batch_size=4, cut_by="id", row_wise=True
    )
    return keyfan.keyed_scan(open_source(spark, data_dir, readings=CHANNEL_INDEX), scan)
