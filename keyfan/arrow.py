"""Conversions between Spark rows, Arrow columns and Python values."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

# For these types, converting via NumPy gives the same Python values several times faster.
_NUMPY_TYPES = {
    pa.int32(),
    pa.int64(),
    pa.float32(),
    pa.float64(),
    pa.string(),
    pa.timestamp("us"),
}


def arrow_schema(spark: SparkSession, schema: StructType) -> pa.Schema:
    """Convert ``schema`` to the Arrow schema that this session expects from a Python worker."""
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes").lower() == "true"
    )
    return to_arrow_schema(schema, prefers_large_types=use_large_types)


def to_spark_schema(schema: pa.Schema) -> StructType:
    """Convert an Arrow schema to a nullable Spark schema. Timezone-naive timestamps map to ``TimestampNTZType``."""
    return from_arrow_schema(schema, prefer_timestamp_ntz=True).toNullable()


def iter_python_rows(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    return zip(*map(_to_python_values, columns))


def table_to_rows(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to row tuples. Unlike in a ``Row``, timezone-aware timestamps keep their time zone."""
    return [
        row for batch in table.to_batches() for row in iter_python_rows(batch.columns)
    ]


def collect_scalar(df: DataFrame) -> object:
    """Collect the value of a single-row, single-column DataFrame."""
    ((value,),) = table_to_rows(df.toArrow())
    return value


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, which sends the rows directly to the JVM without a Python worker."""
    records = pa.array(rows, pa.struct(arrow_schema(spark, schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(records), schema)


def _to_python_values(column: pa.Array) -> list:
    if column.type not in _NUMPY_TYPES:
        return column.to_pylist()
    values = np.full(len(column), None, dtype=object)
    values[column.is_valid().to_numpy(zero_copy_only=False)] = (
        column.drop_null().to_numpy(zero_copy_only=False)
    )
    return values.tolist()
