"""Strict type conversions that raise on a failed cast instead of returning null, regardless of ANSI mode."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    raise_error,
    struct,
    transform,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType


def convert_column(
    col: Column, from_type: DataType, to_type: DataType, path: str
) -> Column:
    """Cast ``col`` from ``from_type`` to ``to_type``, recursively matching struct fields by name.

    ``path`` identifies the field in the error raised when a cast fails.
    """
    if from_type == to_type:
        return col
    if isinstance(from_type, StructType) and isinstance(to_type, StructType):
        return when(
            col.isNotNull(),
            struct(*convert_fields(col.getField, from_type, to_type, f"{path}.")),
        )
    if isinstance(from_type, ArrayType) and isinstance(to_type, ArrayType):
        return transform(
            col,
            lambda x: convert_column(
                x, from_type.elementType, to_type.elementType, path
            ),
        )
    if isinstance(from_type, MapType) and isinstance(to_type, MapType):
        map_col = transform_keys(
            col,
            lambda k, _: convert_column(k, from_type.keyType, to_type.keyType, path),
        )
        return transform_values(
            map_col,
            lambda _, v: convert_column(
                v, from_type.valueType, to_type.valueType, path
            ),
        )
    cast_error = raise_error(f"a value of {path} doesn't fit {to_type.simpleString()}")
    return coalesce(col.try_cast(to_type), when(col.isNotNull(), cast_error))


def convert_fields(
    get_field: Callable[[str], Column],
    source_schema: StructType,
    target_schema: StructType,
    path: str = "",
) -> list[Column]:
    """Return one column per target field, cast from the source field of the same name, or null if it is missing."""
    converted_cols = []
    for target_field in target_schema.fields:
        field_path = path + target_field.name
        if source_field := _find_field(source_schema, target_field.name):
            col = convert_column(
                get_field(source_field.name),
                source_field.dataType,
                target_field.dataType,
                field_path,
            )
            if source_field.nullable and not target_field.nullable:
                col = coalesce(
                    col,
                    raise_error(
                        f"{field_path} is declared never null, but holds a null"
                    ),
                )
        elif target_field.nullable:
            col = lit(None).cast(target_field.dataType)
        else:
            raise ValueError(f"{field_path} is declared never null, but is missing")
        converted_cols.append(col.alias(target_field.name))
    return converted_cols


def _find_field(schema: StructType, name: str) -> StructField | None:
    # Match case-insensitively because many databases report names in upper case.
    matches = [field for field in schema.fields if field.name.lower() == name.lower()]
    if len(matches) > 1:
        raise ValueError(
            f"{name} could mean any of {[field.name for field in matches]}"
        )
    return matches[0] if matches else None
