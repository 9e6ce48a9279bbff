"""Strict string parsing. Invalid input yields null, regardless of ANSI mode.

Spark's casts are lenient: they parse ``2024`` as a date, ``1e2`` as a decimal and ``y`` as true. In a loosely typed
table such values are usually data errors, so the format is validated before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, trim, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The regex that a string must match to be parsed as each type.
_TYPE_PATTERNS: dict[type[DataType], str] = {
    IntegralType: "[+-]?[0-9]+",
    DecimalType: "[+-]?[0-9]+([.][0-9]+)?",
    BooleanType: "(?i:true|false|1|0)",
    DateType: _DATE,
    TimestampNTZType: _DATE + "[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?",
    StringType: "(?s:.*)",
}


def trim_to_null(col: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(col), lit(""))


def parse_string(col: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``. Decimals are rounded to the target scale, half away from zero."""
    for type_class, pattern in _TYPE_PATTERNS.items():
        if isinstance(data_type, type_class):
            return when(col.rlike(rf"\A{pattern}\z"), col.try_cast(data_type))
    raise TypeError(f"text can't be parsed as {data_type.simpleString()}")
