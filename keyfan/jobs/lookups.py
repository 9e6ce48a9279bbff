"""Jobs that run database lookups for a file of requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

import keyfan
from keyfan import Lookup, Scan, SetLookup
from keyfan.jobs.tables import (
    CHANNEL_INDEX,
    METER_INDEX,
    SITE_INDEX,
    NO_INDEX,
    open_source,
    read_parquet_table,
)

batched_lookup = partial(Lookup, batch_size=10_000, lateral=True, arrays=True)

TIME_WINDOW_PREDICATE = "meter_id = ? AND taken_at >= ? AND taken_at < ?"
WINDOW_COLUMNS = ("meter_id", "from_at", "to_at")

REQUESTED_READINGS_SQL = """
SELECT r.id, r.meter_id, r.group_b, r.value, r.taken_at FROM lookup_requests q JOIN readings r USING (meter_id)
"""


def readings_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings for each request's meter. Repeated requests for a meter produce duplicate rows."""
    lookup = batched_lookup(
        "SELECT id, meter_id, group_b, value, taken_at FROM readings WHERE meter_id = ?",
        ["meter_id"],
        schema="id bigint, meter_id bigint, group_b int, value float, taken_at timestamp_ntz",
    )
    return keyfan.look_up(
        open_source(spark, data_dir, readings=METER_INDEX),
        lookup,
        _read_requests(spark, data_dir),
    )


REQUESTED_CHANNELS_SQL = """
SELECT id, meter_id, group_b, value, taken_at FROM readings SEMI JOIN lookup_requests USING (meter_id, group_b)
"""


def readings_of_requested_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings for each distinct (meter, channel) pair in the requests, like a semi join."""
    lookup = batched_lookup(
        "SELECT id, meter_id, group_b, value, taken_at FROM readings WHERE meter_id = ? AND group_b = ?",
        ["meter_id", "group_b"],
    )
    keys_df = _read_requests(spark, data_dir).select(*lookup.bind).dropna().distinct()
    return keyfan.look_up(
        open_source(spark, data_dir, readings=METER_INDEX), lookup, keys_df
    )


READINGS_IN_WINDOWS_SQL = """
SELECT q.request_id, r.id, r.group_b, r.value, r.taken_at
FROM lookup_requests q
JOIN readings r ON r.meter_id = q.meter_id AND r.taken_at >= q.from_at AND r.taken_at < q.to_at
"""


def readings_in_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings for each request's meter within the half-open time window ``[from_at, to_at)``."""
    lookup = batched_lookup(
        f"""
        SELECT asked.request_id, found.*
        FROM (SELECT id, group_b, value, taken_at FROM readings WHERE {TIME_WINDOW_PREDICATE}) found, (SELECT ? AS request_id) asked
        """,
        [*WINDOW_COLUMNS, "request_id"],
    )
    return keyfan.look_up(
        open_source(spark, data_dir, readings=METER_INDEX),
        lookup,
        _read_requests(spark, data_dir),
    )


WINDOW_TOTALS_SQL = """
SELECT q.request_id, count(r.id) AS n_rows, favg(r.value::DOUBLE) AS mean_value, max(r.taken_at) AS last_taken_at
FROM (SELECT *, row_number() OVER () AS delivery FROM lookup_requests) q
LEFT JOIN readings r ON r.meter_id = q.meter_id AND r.taken_at >= q.from_at AND r.taken_at < q.to_at
GROUP BY q.delivery, q.request_id
"""


def window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count, mean value and latest timestamp for each request's window, including empty windows."""
    lookup = batched_lookup(
        f"""
        SELECT COUNT(*) AS n_rows, AVG(CAST(value AS DOUBLE PRECISION)) AS mean_value, MAX(taken_at) AS last_taken_at
        FROM readings
        WHERE {TIME_WINDOW_PREDICATE}""",
        WINDOW_COLUMNS,
    )
    source = open_source(spark, data_dir, readings=METER_INDEX)
    return keyfan.look_up(
        source, lookup, _read_requests(spark, data_dir), keep=["request_id"]
    )


LATEST_READINGS_SQL = """
SELECT q.request_id, r.id, r.value, r.taken_at
FROM (SELECT *, row_number() OVER () AS delivery FROM lookup_requests) q
JOIN readings r ON r.group_a = q.group_a AND r.group_b = q.group_b AND r.taken_at <= q.to_at
QUALIFY row_number() OVER (PARTITION BY q.delivery ORDER BY r.taken_at DESC, r.id DESC, r.value DESC NULLS LAST) = 1
"""


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each request's site and channel at or before the end of its window.

    Ties are broken by highest id, then highest value. An as-of join over the whole batch of requests avoids joining
    each request to its channel's entire history. The database sorts only the time range that the batch needs: from
    the reading that matches a channel's earliest request up to its latest request.
    """
    lookup = SetLookup(
        """
        SELECT request.request_no, r.id, r.value, r.taken_at
        FROM request ASOF JOIN (
            WITH asked AS (
                SELECT group_a, group_b, MIN(to_at) AS first_at, MAX(to_at) AS last_at FROM request GROUP BY ALL
            ), stretch AS (
                SELECT group_a, group_b, last_at,
                       COALESCE(MAX(taken_at) FILTER (taken_at <= first_at), first_at) AS start_at
                FROM readings JOIN asked USING (group_a, group_b)
                GROUP BY group_a, group_b, first_at, last_at
            )
            SELECT DISTINCT ON (group_a, group_b, taken_at) group_a, group_b, taken_at, id, value
            FROM readings JOIN stretch USING (group_a, group_b)
            WHERE taken_at BETWEEN start_at AND last_at
            ORDER BY group_a, group_b, taken_at, id DESC, value DESC NULLS LAST
        ) r ON r.group_a = request.group_a AND r.group_b = request.group_b AND r.taken_at <= request.to_at""",
        ["group_a", "group_b", "to_at"],
        batch_size=10_000,
        arrays=True,
    )
    source = open_source(spark, data_dir, readings=CHANNEL_INDEX)
    return keyfan.look_up(
        source, lookup, _read_requests(spark, data_dir), keep=["request_id"]
    )


ENRICHED_REQUESTS_SQL = """
SELECT q.request_id, q.meter_id, m.meter_id IS NOT NULL AS found, m.serial, m.site_code, m.model, m.tariff
FROM lookup_requests q LEFT JOIN meters m ON m.meter_id = q.meter_id
"""


def enriched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every request with its meter's attributes and a ``found`` flag indicating whether the meter exists."""
    meter_cols = ["serial", "site_code", "model", "tariff"]
    sql = f"SELECT {', '.join(meter_cols)} FROM meters WHERE meter_id = ?"
    lookup = batched_lookup(sql, ["meter_id"])
    source = open_source(spark, data_dir, meters=METER_INDEX)
    enriched_df = keyfan.look_up(
        source,
        lookup,
        _read_requests(spark, data_dir),
        keep=["request_id", "meter_id"],
        how="left",
    )
    return enriched_df.select("request_id", "meter_id", "found", *meter_cols)


ACTIVE_SITE_READINGS_SQL = """
SELECT s.site_code, s.district, m.meter_id, r.id, r.value, r.taken_at
FROM sites s JOIN meters m ON m.site_code = s.site_code JOIN readings r ON r.meter_id = m.meter_id
WHERE s.active
"""


def readings_of_active_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch active sites, their meters and their readings, using each result as the keys for the next lookup."""
    source = open_source(
        spark, data_dir, sites=NO_INDEX, meters=SITE_INDEX, readings=METER_INDEX
    )
    meters_lookup = batched_lookup(
        "SELECT meter_id FROM meters WHERE site_code = ?", ["site_code"]
    )
    readings_lookup = batched_lookup(
        "SELECT id, value, taken_at FROM readings WHERE meter_id = ?", ["meter_id"]
    )
    sites_df = keyfan.checkpoint(
        keyfan.query_scan(source, "SELECT site_code, district FROM sites WHERE active")
    )
    meters_df = keyfan.checkpoint(
        keyfan.look_up(source, meters_lookup, sites_df, keep=sites_df.columns)
    )
    return keyfan.look_up(source, readings_lookup, meters_df, keep=meters_df.columns)


METER_ANCESTORS_SQL = """
WITH RECURSIVE climb AS (
    SELECT [meter_id] AS path, parent_id, site_code FROM meters SEMI JOIN lookup_requests USING (meter_id)
    UNION ALL
    SELECT list_append(c.path, m.meter_id), m.parent_id, m.site_code
    FROM climb c JOIN meters m ON m.meter_id = c.parent_id
    WHERE NOT list_contains(c.path, m.meter_id)
)
SELECT path[1] AS meter_id, path[-1] AS ancestor_id, CAST(len(path) - 1 AS INTEGER) AS hops, site_code AS ancestor_site
FROM climb
WHERE len(path) > 1
"""


def meter_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ancestors (upstream meters) of each requested meter, with their distance in hops."""
    scan = Scan(
        "meters", ["meter_id"], select="meter_id, parent_id, site_code", batch_size=1000
    )
    source = open_source(spark, data_dir, meters=METER_INDEX)
    return keyfan.look_up_ancestors(
        source, scan, "parent_id", _read_requests(spark, data_dir)
    ).select(
        col("start_key").alias("meter_id"),
        col("meter_id").alias("ancestor_id"),
        "hops",
        col("site_code").alias("ancestor_site"),
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "lookup_requests")
