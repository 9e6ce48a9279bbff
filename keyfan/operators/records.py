"""Map fetched rows to records with a caller-defined schema."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, nullif, when

from keyfan.arguments import (
    SchemaLike,
    as_schema,
    require_positive_int,
    require_no_column_conflicts,
)
from keyfan.arrow import arrow_schema, iter_python_rows
from keyfan.cluster import ship_package, stage_to_parquet
from keyfan.functions.conversion import convert_fields
from keyfan.functions.keys import column, columns
from keyfan.functions.parsing import parse_string, trim_to_null

BAD_COLUMNS_COL = "bad_columns"


@dataclass(frozen=True)
class ColumnMapper:
    """Maps input columns to output columns by position. The expressions are evaluated in the JVM."""

    function: Callable[..., Sequence[Column]]


@dataclass(frozen=True)
class BatchMapper:
    """Maps an Arrow record batch to output arrays, which are matched to the schema by position."""

    function: Callable[[pa.RecordBatch], Sequence[pa.Array]]


Mapper = (
    Mapping[str, Column] | ColumnMapper | BatchMapper | Callable[[tuple], tuple | dict]
)


def map_rows(df: DataFrame, mapper: Mapper, schema: SchemaLike) -> DataFrame:
    """Map each row to one record of ``schema``.

    ``mapper`` is one of the following, from fastest to slowest:

    * a dict of Column expressions that add or replace columns, or a :class:`ColumnMapper`;
    * a :class:`BatchMapper`, which is called once per batch of thousands of rows;
    * a function that takes a named tuple, accessible by position or name, and returns a tuple or a dict. Nested
      structs are also tuples or dicts, and arrays are lists. Rows are serialized to and from Python in Arrow batches.
    """
    require_mapper(mapper, schema)
    target_schema = as_schema(schema)
    if isinstance(mapper, Mapping):
        return conform(df.withColumns(dict(mapper)), target_schema)
    input_names = df.columns
    positional_df = df.toDF(*(f"_{i}" for i in range(len(input_names))))
    if isinstance(mapper, ColumnMapper):
        mapped_df = positional_df.select(
            *mapper.function(*columns(positional_df.columns))
        )
        return conform(mapped_df.toDF(*target_schema.names), target_schema)
    target_arrow_schema = arrow_schema(df.sparkSession, target_schema)

    def apply_batch_mapper(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = pa.record_batch(
                list(mapper.function(batch.rename_columns(input_names))),
                names=target_schema.names,
            )
            if records.num_rows != batch.num_rows:
                raise ValueError("the mapper must return a record for every row")
            yield records.cast(target_arrow_schema)

    def apply_row_mapper(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_type = namedtuple("Row", input_names, rename=True)
        for batch in batches:
            records = pa.array(
                [mapper(row_type(*row)) for row in iter_python_rows(batch.columns)],
                pa.struct(target_arrow_schema),
            )
            if records.null_count:
                raise ValueError(
                    "the mapper must return a record for every row, but returned None"
                )
            yield pa.RecordBatch.from_struct_array(records)

    ship_package(df.sparkSession)
    return positional_df.mapInArrow(
        apply_batch_mapper if isinstance(mapper, BatchMapper) else apply_row_mapper,
        target_schema,
    )


def require_mapper(mapper: Mapper, schema: SchemaLike | None) -> None:
    if not callable(mapper) and not isinstance(
        mapper, Mapping | ColumnMapper | BatchMapper
    ):
        raise ValueError(
            f"mapper must be a function, a dict of columns or a mapper object, got {type(mapper)}"
        )
    if schema is None:
        raise ValueError("a mapper needs the schema of its records")


def conform(df: DataFrame, schema: SchemaLike) -> DataFrame:
    """Cast ``df`` to ``schema``, matching column names case-insensitively.

    Extra columns are dropped and missing ones are filled with null. Incompatible types and missing ``NOT NULL``
    columns raise immediately. A value that can't be cast fails the job instead of becoming null.
    """
    converted_cols = convert_fields(column, df.schema, as_schema(schema))
    try:
        return df.select(*converted_cols)
    except AnalysisException as error:
        raise TypeError(
            f"can't conform {df.schema.simpleString()}: {error.getMessage()}"
        ) from error


def redistribute(
    df: DataFrame, slices: int | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Repartition rows evenly so that a hot key doesn't bottleneck downstream work on one executor.

    :param slices: the number of partitions. By default, adaptive query execution chooses it from the data size.
    :param by: nearly unique columns, such as an id. Hash partitioning on them avoids the per-task sort Spark needs
        for deterministic round-robin partitioning, but is only approximately even and co-locates duplicates.
    """
    if slices is None:
        return df.hint("rebalance", *columns(by))
    return df.repartition(require_positive_int("slices", slices), *columns(by))


class TypedRows(NamedTuple):
    valid: DataFrame
    quarantined: DataFrame


def parse_or_quarantine(df: DataFrame, types: SchemaLike) -> TypedRows:
    """Parse the string columns listed in ``types`` and quarantine rows where any of them fails to parse.

    Values are trimmed, and blank strings are valid nulls. Quarantined rows keep their raw strings, and
    ``bad_columns`` lists the columns that failed. The input is read once, so each row appears in exactly one output
    even if the underlying table changes.
    """
    require_no_column_conflicts(df.columns, BAD_COLUMNS_COL)
    parsed_cols = parsed_columns(types)
    bad_column_exprs = [
        when(trim_to_null(column(name)).isNotNull() & value.isNull(), lit(name))
        for name, value in parsed_cols.items()
    ]
    flagged_df = stage_to_parquet(
        df.withColumn(
            BAD_COLUMNS_COL, nullif(concat_ws(",", *bad_column_exprs), lit(""))
        )
    )
    is_valid = col(BAD_COLUMNS_COL).isNull()
    return TypedRows(
        flagged_df.filter(is_valid)
        .withColumns(parsed_cols)
        .select(*columns(df.columns)),
        flagged_df.filter(~is_valid),
    )


def parsed_columns(types: SchemaLike) -> dict[str, Column]:
    """Return a parsing expression for each column in ``types``. Blank or invalid strings parse to null."""
    return {
        field.name: parse_string(trim_to_null(column(field.name)), field.dataType)
        for field in as_schema(types)
    }
