"""High watermarks: values of a non-decreasing column that bound successive incremental reads."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from keyfan.plans.scan import Scan
from keyfan.plans.statement import as_operand

Watermark = datetime | date | Decimal | int

# Parsers for serialized watermarks, keyed by type name.
_WATERMARK_PARSERS = {
    "datetime": datetime.fromisoformat,
    "date": date.fromisoformat,
    "Decimal": Decimal,
    "int": int,
}


def scan_between_watermarks(
    scan: Scan,
    mark_by: str,
    since: Watermark | None,
    until: Watermark | None,
    first_read: bool,
) -> Scan:
    """Filter ``scan`` to ``since < mark_by <= until``. The first read also includes rows where ``mark_by`` is null."""
    watermark_sql = as_operand(mark_by)
    if since is not None and until is not None:
        return scan.narrowed(
            f"{watermark_sql} > ? AND {watermark_sql} <= ?", since, until
        )
    if until is not None:
        return scan.narrowed(
            (
                f"{watermark_sql} <= ? OR {watermark_sql} IS NULL"
                if first_read
                else f"{watermark_sql} <= ?"
            ),
            until,
        )
    return scan.narrowed(f"{watermark_sql} IS NULL" if first_read else "1 = 0")


def watermark_to_json(watermark: Watermark | None) -> dict[str, str] | None:
    if watermark is None:
        return None
    if type(watermark).__name__ not in _WATERMARK_PARSERS:
        raise TypeError(
            f"a mark must be a timestamp, a date or an exact number, got {watermark!r}"
        )
    return {"type": type(watermark).__name__, "value": str(watermark)}


def watermark_from_json(serialized: dict[str, str] | None) -> Watermark | None:
    return (
        _WATERMARK_PARSERS[serialized["type"]](serialized["value"])
        if serialized
        else None
    )
