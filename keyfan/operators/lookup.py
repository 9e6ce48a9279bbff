"""Run database lookups parameterized by the rows of a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from keyfan.plans.lookup import AnyLookup
from keyfan.sources.base import Source
from keyfan.sources.dbapi import require_parameter_binding


def look_up(
    source: Source,
    lookup: AnyLookup,
    input_df: DataFrame,
    *,
    keep: Sequence[str] = (),
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Run ``lookup`` for every row of ``input_df`` and return all result rows.

    Duplicate input rows produce duplicate output. To fetch each match once by key equality, see :func:`fetch_keys`.

    :param keep: input columns to prepend to the result columns.
    :param how: with ``"left"``, an unmatched input produces one row of nulls, and a trailing ``found`` column
        distinguishes it from a match whose values are all null.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', got {how!r}")
    return require_parameter_binding(source, "a lookup").look_up(
        input_df, lookup, list(keep), outer=how == "left"
    )
