"""Fit a linear regression per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    covar_pop,
    first,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    var_pop,
    when,
)

from keyfan.cluster import stage_to_parquet
from keyfan.functions.keys import columns, null_safe_join


def fit_trends(
    df: DataFrame, keys: Sequence[str], x: Column, y: Column, *, x_unit: float = 1
) -> DataFrame:
    """Fit a least-squares regression of ``y`` on ``x / x_unit`` for each key, ignoring rows where either is null.

    Returns the keys, ``n_rows``, ``slope``, ``intercept`` and ``rmse``; the last three are null for keys with fewer
    than three distinct ``x`` values. Use an exact numeric type for ``x`` if its values are clustered far from zero.

    The first pass computes an initial fit. The second fits its residuals, with ``x`` measured from the key's minimum,
    which avoids catastrophic cancellation. Both passes use partial aggregation, so tasks emit only a few sums per key.
    """
    points_df = df.select(*columns(keys), x.alias("_x"), y.cast("double").alias("_y"))
    points_df = stage_to_parquet(
        points_df.filter(col("_x").isNotNull() & col("_y").isNotNull())
    )
    initial_slope = coalesce(regr_slope("_y", "_x"), lit(0.0))
    initial_fit_df = points_df.groupBy(*columns(keys)).agg(
        F.min("_x").alias("_least"),
        F.max("_x").alias("_greatest"),
        initial_slope.alias("_slope"),
        (
            avg("_y") - initial_slope * (avg(col("_x").cast("double")) - F.min("_x"))
        ).alias("_level"),
    )

    x_offset = (col("_x") - col("_least")).cast("double")
    residual = col("_y") - col("_level") - col("_slope") * x_offset
    slope_correction = regr_slope(residual, x_offset)
    slope = first("_slope") + slope_correction
    fit_exprs = {
        "slope": slope * x_unit,
        "intercept": first("_level")
        + regr_intercept(residual, x_offset)
        - slope * first("_least"),
        "rmse": sqrt(
            greatest(
                var_pop(residual) - slope_correction * covar_pop(residual, x_offset),
                lit(0.0),
            )
        ),
    }
    # Require three distinct x values: a line fits two points exactly, which gives no error estimate.
    has_enough_points = bool_or(
        (col("_x") > col("_least")) & (col("_x") < col("_greatest"))
    )
    grouped = null_safe_join(points_df, stage_to_parquet(initial_fit_df), keys).groupBy(
        *columns(keys)
    )
    return grouped.agg(
        count("*").alias("n_rows"),
        *(when(has_enough_points, fit_exprs[name]).alias(name) for name in fit_exprs),
    )
