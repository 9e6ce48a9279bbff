"""Reports computed in Spark from keyed scan results."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, trunc

import keyfan
from keyfan import Scan
from keyfan.functions.numbers import to_cents, exact_sum
from keyfan.jobs.tables import (
    CHANNEL_INDEX,
    SITE_INDEX,
    METERS_BY_SITE_SCAN,
    NO_INDEX,
    open_source,
    read_parquet_table,
)

_SECONDS_PER_DAY = 86_400

REVENUE_BY_PRIORITY_SQL = """
SELECT o_orderpriority, count(*) AS n_orders,
       TRY_CAST(sum(TRY_CAST(round(o_totalprice * 100) AS BIGINT)) AS BIGINT) AS revenue_cents
FROM orders
GROUP BY o_orderpriority
"""


def revenue_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue per priority. Summing integer cents makes the result independent of row order."""
    scan = Scan("orders", ["o_orderpriority"], select="o_orderpriority, o_totalprice")
    orders_df = keyfan.keyed_scan(open_source(spark, data_dir, orders=NO_INDEX), scan)
    return orders_df.groupBy("o_orderpriority").agg(
        count("*").alias("n_orders"),
        exact_sum(to_cents(col("o_totalprice"))).alias("revenue_cents"),
    )


MONTHLY_SITE_CHARGES_SQL = """
SELECT site_code, date_trunc('month', taken_at)::DATE AS month_start, count(*) AS n_readings,
       count(DISTINCT meter_id) AS n_meters, fsum(value::DOUBLE * tariff::DOUBLE) AS charge
FROM readings JOIN meters USING (meter_id)
GROUP BY ALL
"""


def monthly_site_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly charges per site by joining Parquet readings to tariffs from the database.

    Readings are pre-aggregated by meter and month before the join. This reduces the shuffle, avoids skew from
    high-volume meters, and replaces the distinct meter count with a plain count.
    """
    scan = replace(METERS_BY_SITE_SCAN, select="meter_id, site_code, tariff")
    meters_df = keyfan.keyed_scan(open_source(spark, data_dir, meters=SITE_INDEX), scan)
    monthly_usage_df = (
        read_parquet_table(spark, data_dir, "readings")
        .groupBy(
            "meter_id",
            trunc(col("taken_at").cast("date"), "month").alias("month_start"),
        )
        .agg(
            count("*").alias("n_readings"),
            F.sum(col("value").cast("double")).alias("usage"),
        )
    )
    return (
        monthly_usage_df.join(meters_df, "meter_id")
        .groupBy("site_code", "month_start")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            count("*").alias("n_meters"),
            F.sum(col("usage") * col("tariff").cast("double")).alias("charge"),
        )
    )


CHANNEL_TRENDS_SQL = """
WITH points AS (
    SELECT group_a, group_b, value::DOUBLE AS y,
           min(epoch_us(taken_at)) OVER (PARTITION BY group_a, group_b) AS first_us,
           (first_us - epoch_us(TIMESTAMP '2023-01-01')) / 86400e6 AS first_day,
           (epoch_us(taken_at) - first_us) / 86400e6 AS x
    FROM readings
    WHERE value IS NOT NULL AND taken_at IS NOT NULL
), fitted AS (
    SELECT *, regr_slope(y, x) OVER pair AS slope, regr_intercept(y, x) OVER pair AS intercept
    FROM points
    WINDOW pair AS (PARTITION BY group_a, group_b)
)
SELECT group_a, group_b, count(*) AS n_rows,
       CASE WHEN count(DISTINCT x) >= 3 THEN any_value(slope) END AS slope,
       CASE WHEN count(DISTINCT x) >= 3 THEN any_value(fitted.intercept - fitted.slope * first_day) END AS intercept,
       CASE WHEN count(DISTINCT x) >= 3 THEN sqrt(avg((y - fitted.intercept - fitted.slope * x) ** 2)) END AS rmse
FROM fitted
GROUP BY group_a, group_b
"""


def channel_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend for each site and channel, with the slope per day and the intercept at 2023-01-01."""
    scan = Scan(
        "readings",
        ["group_a", "group_b"],
        select="group_a, group_b, value, taken_at",
        where="value IS NOT NULL AND taken_at IS NOT NULL",
        batch_size=10,
        cut_by="id",
    )
    readings_df = keyfan.keyed_scan(
        open_source(spark, data_dir, readings=CHANNEL_INDEX), scan
    )
    elapsed_seconds = (
        col("taken_at") - expr("TIMESTAMP_NTZ '2023-01-01 00:00:00'")
    ).cast("decimal(20,6)")
    return keyfan.fit_trends(
        readings_df,
        scan.key_names,
        x=elapsed_seconds,
        y=col("value"),
        x_unit=_SECONDS_PER_DAY,
    )
