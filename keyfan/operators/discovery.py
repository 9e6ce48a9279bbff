"""Discover the keys of a scan. Key equality follows the database's semantics, consistent with the later fetches."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, IntegralType, LongType, StructField, StructType

from keyfan.arguments import require_no_column_conflicts
from keyfan.functions.keys import KEY_TYPES, has_null
from keyfan.operators.ranges import plan_equal_widths, plan_ranges
from keyfan.plans.batches import Batches
from keyfan.plans.scan import Scan
from keyfan.plans.statement import Statement, matching, range_conditions
from keyfan.sources.base import Source

N_ROWS_COL = "n_rows"


class KeyAggregate(NamedTuple):
    """A per-key aggregate computed by the database, with the name and type of its output column."""

    name: str
    sql: str
    data_type: DataType


_ROW_COUNT = KeyAggregate(N_ROWS_COL, "COUNT(*)", LongType())


def key_schema(source: Source, scan: Scan) -> StructType:
    """Return the schema of the scan's keys. Arrays, maps and other nested types are rejected."""
    types = _resolve_types(source, scan, scan.keys)
    return StructType(
        [StructField(name, data_type) for name, data_type in zip(scan.key_names, types)]
    )


def distinct_keys(source: Source, scan: Scan) -> DataFrame:
    """Return the distinct key tuples of the rows that match the scan's filter."""
    return _query_keys(source, scan)


def key_counts(source: Source, scan: Scan, *aggregates: KeyAggregate) -> DataFrame:
    """Return the distinct key tuples with their row counts (``n_rows``) and any additional aggregates."""
    return _query_keys(source, scan, _ROW_COUNT, *aggregates)


def count_batched_keys(source: Source, scan: Scan, batches: Batches) -> DataFrame:
    """Count rows per key like :func:`key_counts`, but only for the keys in ``batches``."""

    def build_count_query(key_tuples: list[tuple]) -> Statement:
        return scan.key_query(matching(scan.keys, key_tuples), totals=[_ROW_COUNT.sql])

    return source.query_batches(
        batches,
        build_count_query,
        key_schema(source, scan).add(N_ROWS_COL, _ROW_COUNT.data_type),
    )


def resolve_type(source: Source, scan: Scan, expression: str) -> DataType:
    """Resolve the type of an expression over the scan's relation, from ``scan.key_types`` or else the database."""
    return _resolve_types(source, scan, [expression])[0]


def mark_schema(source: Source, scan: Scan, watermark_expr: str) -> StructType:
    return StructType().add("mark", resolve_type(source, scan, watermark_expr))


def apply_null_key_policy(df: DataFrame, scan: Scan) -> DataFrame:
    return df.filter(~has_null(scan.key_names)) if scan.null_keys == "drop" else df


def require_key_type(expression: str, data_type: DataType) -> DataType:
    if not isinstance(data_type, KEY_TYPES):
        raise TypeError(
            f"can't split on {expression}, which is of type {data_type.simpleString()}"
        )
    return data_type


def _query_keys(source: Source, scan: Scan, *aggregates: KeyAggregate) -> DataFrame:
    require_no_column_conflicts(
        scan.key_names, *(aggregate.name for aggregate in aggregates)
    )
    schema = key_schema(source, scan)
    for aggregate in aggregates:
        schema.add(aggregate.name, aggregate.data_type)
    agg_exprs = [aggregate.sql for aggregate in aggregates]

    def build_range_query(rows: list[tuple]) -> Statement:
        return scan.key_query(
            *range_conditions(scan.keys[0], *rows[0]), totals=agg_exprs
        )

    if not scan.many_keys:
        return apply_null_key_policy(
            source.query(scan.key_query(totals=agg_exprs), schema), scan
        )
    first_key_type = schema[0].dataType
    range_planner = (
        plan_equal_widths if isinstance(first_key_type, IntegralType) else plan_ranges
    )
    ranges = range_planner(
        source, scan.values_query(scan.keys[0]), first_key_type, source.parallelism
    )
    return apply_null_key_policy(
        source.query_batches(ranges, build_range_query, schema), scan
    )


def _resolve_types(
    source: Source, scan: Scan, expressions: Sequence[str]
) -> list[DataType]:
    if all(expression in scan.key_types for expression in expressions):
        types = [
            DataType.fromDDL(scan.key_types[expression]) for expression in expressions
        ]
    else:
        schema_query = scan.query(
            ", ".join(
                f"{expression} AS key_{index}"
                for index, expression in enumerate(expressions)
            )
        )
        types = [field.dataType for field in source.infer_schema(schema_query)]
    if len(types) != len(expressions):
        raise ValueError(
            f"each key must be a single expression, got {list(expressions)}"
        )
    return [
        require_key_type(expression, data_type)
        for expression, data_type in zip(expressions, types)
    ]
