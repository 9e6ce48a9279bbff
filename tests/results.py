"""Helpers for comparing results regardless of row order and for inspecting query plans."""

import io
import math
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql.functions import spark_partition_id

from keyfan.arrow import to_spark_schema


def bag(rows):
    """Return the rows of a DataFrame or iterable as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def get_partition_sizes(df):
    """Return the row counts of the non-empty partitions in ascending order."""
    return sorted(bag(df.select(spark_partition_id())).values())


def get_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def run_sql(data_dir, sql):
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir, sql):
    return _to_tuples(run_sql(data_dir, sql))


def assert_matches_sql(df, data_dir, sql, approx_cols=()):
    """Assert that column names, types and values match the SQL result, with a float tolerance for ``approx_cols``."""
    expected = run_sql(data_dir, sql)
    assert df.schema.simpleString() == to_spark_schema(expected.schema).simpleString()
    exact_cols = [name for name in df.columns if name not in approx_cols]
    column_order = [*exact_cols, *(name for name in df.columns if name in approx_cols)]
    actual_rows, expected_rows = (
        sorted(_to_tuples(table.select(column_order)), key=repr)
        for table in (df.toArrow(), expected)
    )
    assert [row[: len(exact_cols)] for row in actual_rows] == [
        row[: len(exact_cols)] for row in expected_rows
    ]
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for value, expected_value in zip(
            actual_row[len(exact_cols) :], expected_row[len(exact_cols) :]
        ):
            assert value == expected_value or math.isclose(
                value, expected_value, rel_tol=1e-7, abs_tol=1e-7
            ), (actual_row, expected_row)


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))
