"""Compare a table with an earlier copy of it.

The comparisons aggregate over a union instead of joining, so rows are partially aggregated before the shuffle and
neither hot keys nor duplicate rows can overload a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    every,
    expr,
    greatest,
    lit,
    when,
)

from keyfan.arguments import require_non_blank_strings
from keyfan.functions.keys import column, columns
from keyfan.operators.discovery import (
    N_ROWS_COL,
    KeyAggregate,
    key_counts,
    apply_null_key_policy,
)
from keyfan.plans.scan import Scan
from keyfan.sources.base import Source


def reconcile(
    source_df: DataFrame, copy_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Report, for each key, whether the copy contains the same multiset of rows as the source.

    The output columns are the keys, ``n_source``, ``n_copy``, ``n_missing`` (source rows with no match in the copy),
    ``n_surplus`` (copy rows with no match in the source) and ``in_sync``.
    """
    require_non_blank_strings("keys", keys)
    row_counts_df = (
        _union_source_and_copy(source_df, copy_df)
        .groupBy(*columns(source_df.columns))
        .agg(*_side_counts())
    )
    count_diff = col("_n_source") - col("_n_copy")
    return row_counts_df.groupBy(*columns(keys)).agg(
        F.sum("_n_source").alias("n_source"),
        F.sum("_n_copy").alias("n_copy"),
        F.sum(greatest(count_diff, lit(0))).alias("n_missing"),
        F.sum(greatest(-count_diff, lit(0))).alias("n_surplus"),
        every(count_diff == 0).alias("in_sync"),
    )


def diff_rows(
    source_df: DataFrame, copy_df: DataFrame, primary_key: Sequence[str]
) -> DataFrame:
    """Return one row per mismatched primary key, describing the change needed to sync the copy.

    The key must be unique in the source but may be duplicated in the copy. ``kind`` is ``insert``, ``delete``,
    ``update``, or ``repeat`` if the copy's row is correct but duplicated. ``n_copies`` is the key's row count in the
    copy. For an update, ``changed_columns`` lists the columns in which any of those rows differs from the source.
    """
    key_names = {
        name.lower() for name in require_non_blank_strings("primary_key", primary_key)
    }
    value_cols = [name for name in source_df.columns if name.lower() not in key_names]
    changed_cols = concat_ws(
        ",",
        *(when(_has_multiple_values(column(name)), lit(name)) for name in value_cols),
    )
    grouped = _union_source_and_copy(source_df, copy_df).groupBy(*columns(primary_key))
    change_type = (
        when(col("_n_copy") == 0, "insert")
        .when(col("_n_source") == 0, "delete")
        .when(col("_changed") != "", "update")
        .when(col("_n_copy") > 1, "repeat")
    )
    return (
        grouped.agg(*_side_counts(), changed_cols.alias("_changed"))
        .filter(change_type.isNotNull())
        .select(
            *columns(primary_key),
            change_type.alias("kind"),
            col("_n_copy").alias("n_copies"),
            when(change_type == "update", col("_changed")).alias("changed_columns"),
        )
    )


def diff_totals(
    source: Source, scan: Scan, copy_df: DataFrame, totals: Mapping[str, str]
) -> DataFrame:
    """Return the keys whose row count or control totals differ between the database and a copy, without fetching rows.

    The output columns are the keys, plus ``kind`` and ``changed_totals`` as in :func:`diff_rows`. Changes that don't
    affect any total are not detected; :func:`reconcile` detects those too, at the cost of a full read.

    :param totals: SQL aggregate expressions by name, which must evaluate identically in the database and in Spark.
        Floating-point sums don't qualify, since they depend on row order.
    """
    aggregates = [expr(sql).alias(name) for name, sql in totals.items()]
    grouped = apply_null_key_policy(copy_df, scan).groupBy(*columns(scan.key_names))
    copy_totals_df = grouped.agg(count("*").alias(N_ROWS_COL), *aggregates)
    source_aggregates = [
        KeyAggregate(name, sql, copy_totals_df.schema[name].dataType)
        for name, sql in totals.items()
    ]
    diff_df = diff_rows(
        key_counts(source, scan, *source_aggregates), copy_totals_df, scan.key_names
    )
    return diff_df.drop("n_copies").withColumnRenamed(
        "changed_columns", "changed_totals"
    )


def _union_source_and_copy(source_df: DataFrame, copy_df: DataFrame) -> DataFrame:
    """Union both sides with an ``_in_source`` flag, dropping columns that exist only in the copy."""
    aligned_copy_df = copy_df.select(*columns(source_df.columns), lit(False))
    return source_df.withColumn("_in_source", lit(True)).union(aligned_copy_df)


def _side_counts() -> list[Column]:
    return [
        count_if("_in_source").alias("_n_source"),
        count_if(~col("_in_source")).alias("_n_copy"),
    ]


def _has_multiple_values(value: Column) -> Column:
    is_partially_null = count(value).between(1, count("*") - 1)
    return is_partially_null | (F.min(value) != F.max(value))
