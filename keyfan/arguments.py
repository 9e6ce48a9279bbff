"""Argument validation shared by the public functions, so invalid input fails before any query is sent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import StructType

SchemaLike = StructType | str


def require_non_blank_string(name: str, value: object) -> str:
    """Validate that ``value`` is a non-blank string and return it."""
    if not isinstance(value, str) or not value.strip():
        raise ValueError(f"{name} must be non-empty text, got {value!r}")
    return value


def require_non_blank_strings(name: str, values: object) -> tuple[str, ...]:
    """Validate a non-empty sequence of non-blank strings and return it as a tuple. A bare string is rejected."""
    if isinstance(values, str) or not isinstance(values, Sequence) or not values:
        raise ValueError(f"{name} must be a non-empty list, got {values!r}")
    return tuple(require_non_blank_string(f"each of {name}", value) for value in values)


def require_positive_int(name: str, value: object) -> int:
    """Validate that ``value`` is a positive integer and return it."""
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a whole number of at least 1, got {value!r}")
    return value


def require_fraction(name: str, value: float) -> float:
    """Validate that ``value`` is in the range (0, 1] and return it."""
    if not 0 < value <= 1:
        raise ValueError(f"{name} must be above 0 and at most 1, got {value!r}")
    return value


def require_no_column_conflicts(columns: Sequence[str], *new_names: str) -> None:
    """Raise ``ValueError`` if any of ``new_names`` conflicts with an existing column (case-insensitive)."""
    existing_names = {name.lower() for name in columns}
    if conflicts := [name for name in new_names if name.lower() in existing_names]:
        raise ValueError(
            f"columns {conflicts} would occur twice in the result; rename them first"
        )


def as_schema(schema: SchemaLike) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing DDL strings such as ``"id bigint, name string"``."""
    parsed = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not isinstance(parsed, StructType) or not parsed.fields:
        raise ValueError(f"a schema must name at least one column, got {schema!r}")
    return parsed
