"""Exact integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when

_BIGINT_BOUND = 2.0**63


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the floating-point conversion that ``/`` applies."""
    return call_function("div", dividend, lit(divisor).cast("bigint"))


def batches_needed(count: Column, batch_size: int) -> Column:
    return integer_divide(count + (batch_size - 1), batch_size)


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, rounding half away from zero. Returns null if non-finite or on overflow."""
    cents = amount.cast("double") * 100
    return when(
        (cents >= -_BIGINT_BOUND) & (cents < _BIGINT_BOUND),
        F.round(cents).cast("bigint"),
    )


def exact_sum(col: Column) -> Column:
    """Sum 64-bit integers, returning null on overflow. Partial sums can't overflow, so row order doesn't matter."""
    return F.sum(col.cast("decimal(28,0)")).try_cast("bigint")
