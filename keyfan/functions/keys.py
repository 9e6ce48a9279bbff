"""Null-safe expressions over composite keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, lit, regexp_extract, xxhash64
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Types whose values round-trip losslessly between a database and Spark.
KEY_TYPES = (
    StringType,
    NumericType,
    BooleanType,
    DateType,
    TimestampNTZType,
    TimestampType,
    BinaryType,
)

_DIR_LABEL_PATTERN = "[A-Za-z0-9_-]{1,40}"


def quote_identifier(name: str) -> str:
    """Quote a column name so Spark treats it literally. Database column names may contain dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    return F.col(quote_identifier(name))


def columns(names: Sequence[str]) -> list[Column]:
    return [column(name) for name in names]


def tuple_hash(key_cols: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the key columns. Spark's hashes skip nulls, so each column's null flag is hashed too."""
    hash_inputs = [expr for col in columns(key_cols) for expr in (col.isNull(), col)]
    return xxhash64(lit(seed).cast("bigint"), *hash_inputs)


def has_null(key_cols: Sequence[str]) -> Column:
    any_null, *null_checks = (col.isNull() for col in columns(key_cols))
    for is_null in null_checks:
        any_null = any_null | is_null
    return any_null


def partition_dir_name(key_cols: Sequence[str]) -> Column:
    """Build a partition directory name from the key columns that is safe on any file system.

    The name is a human-readable label followed by a hash. The hash prevents collisions between keys that share a
    label, such as null and the empty string, and between keys that a case-insensitive file system would merge.
    """
    key_str = concat_ws("_", *(col.cast("string") for col in columns(key_cols)))
    label = regexp_extract(key_str, _DIR_LABEL_PATTERN, 0)
    return concat(label, lit("~"), F.hex(tuple_hash(key_cols)))


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    extra_condition: Column | None = None,
) -> DataFrame:
    """Like ``left.join(right, keys, how)``, but with null-safe key equality and an optional ``extra_condition``."""
    right_aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    conditions = [
        column(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    if extra_condition is not None:
        conditions.append(extra_condition)
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
