"""Split rows or keys into fixed-size batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keyfan.arguments import require_positive_int
from keyfan.functions.keys import columns
from keyfan.numbering import number_as_stored, number_in_order
from keyfan.plans.batches import Batches


def batch_rows(df: DataFrame, size: int, order_by: Sequence[str]) -> DataFrame:
    """Add a ``batch_id`` that groups sorted rows into consecutive batches of ``size``. Only the last may be smaller."""
    require_positive_int("size", size)
    return number_in_order(df, order_by).in_batches(size).rows


def batch_keys(keys_df: DataFrame, size: int) -> Batches:
    """Group K key tuples into ceil(K / size) batches. Adjacent keys share a batch for database index locality."""
    require_positive_int("size", size)
    return number_as_stored(
        keys_df.sortWithinPartitions(*columns(keys_df.columns))
    ).in_batches(size)
