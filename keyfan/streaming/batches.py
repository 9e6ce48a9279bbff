"""Group a stream into fixed-size batches per key.

Per-key streaming state would send all rows of a hot key through one task. Instead, each micro-batch's rows are numbered
per key in parallel, and the only state is each key's open batch, stored with the output in the same commit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    flatten,
    lit,
    max_by,
    sort_array,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from keyfan.arguments import require_positive_int, require_non_blank_strings
from keyfan.cluster import checkpoint
from keyfan.functions.keys import column, columns
from keyfan.functions.numbers import integer_divide
from keyfan.numbering import POSITION_COL, number_within_keys
from keyfan.sinks.stored_table import StoredTable
from keyfan.streaming.runner import Trigger, start

BATCH_NO, ITEMS = "batch_no", "items"

_OPEN_BATCHES_ATTACHMENT = "open_batches"


def collect_batches(
    stream_df: DataFrame,
    keys: Sequence[str],
    item_col: str,
    size: int,
    target: StoredTable,
    *,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Append a row to ``target`` each time a key accumulates ``size`` values of ``item_col``.

    The row contains the keys, a zero-based per-key ``batch_no``, and the sorted ``items``. Remaining items are
    buffered, including across restarts, until their batch fills or :func:`flush_batches` is called.
    """
    settings = {
        "keys": list(require_non_blank_strings("keys", keys)),
        "size": require_positive_int("size", size),
    }
    items_df = stream_df.select(*columns(keys), column(item_col).alias("_item"))
    template_df = items_df.select(
        *columns(keys),
        lit(0).cast("bigint").alias(BATCH_NO),
        array("_item").alias(ITEMS),
    )
    target.create_if_missing(
        template_df.schema, notes={"micro_batch": -1, "batching": settings}
    )
    if target.notes.get("batching") != settings:
        raise ValueError(
            f"{target.path} was not begun with these keys and this batch size"
        )

    def process_micro_batch(micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        if micro_batch_id > target.notes["micro_batch"]:
            full_df, open_df = _fill_batches(
                _read_open_batches(target), micro_batch_df, keys, size
            )
            target.append(
                full_df,
                notes={"micro_batch": micro_batch_id},
                attachments={_OPEN_BATCHES_ATTACHMENT: open_df},
            )

    return start(
        stream_df.sparkSession,
        items_df.writeStream.foreachBatch(process_micro_batch),
        target.path,
        trigger,
    )


def flush_batches(target: StoredTable) -> None:
    """Append each key's partial batch. Call after the stream has stopped; batch numbering continues on restart."""
    open_df = _read_open_batches(target)
    has_items = F.size(ITEMS) > 0
    next_open_df = open_df.withColumns(
        {BATCH_NO: col(BATCH_NO) + has_items.cast("int"), ITEMS: F.slice(ITEMS, 1, 0)}
    )
    target.append(
        open_df.filter(has_items), attachments={_OPEN_BATCHES_ATTACHMENT: next_open_df}
    )


def _read_open_batches(target: StoredTable) -> DataFrame:
    open_df = target.attachment(_OPEN_BATCHES_ATTACHMENT)
    return target.read().limit(0) if open_df is None else open_df


def _fill_batches(
    open_df: DataFrame, new_items_df: DataFrame, keys: Sequence[str], size: int
) -> tuple[DataFrame, DataFrame]:
    """Add new items to the open batches. Return the full batches and each key's open batch, which may be empty."""
    next_positions_df = open_df.withColumn(
        POSITION_COL, col(BATCH_NO) * size + F.size(ITEMS)
    )
    assigned_df = number_within_keys(new_items_df, keys, next_positions_df).select(
        *columns(keys),
        integer_divide(col(POSITION_COL), size).alias(BATCH_NO),
        array("_item").alias(ITEMS),
    )
    merged_items = sort_array(flatten(collect_list(ITEMS))).alias(ITEMS)
    batches_df = checkpoint(
        assigned_df.union(open_df).groupBy(*columns(keys), BATCH_NO).agg(merged_items)
    )

    is_full = F.size(ITEMS) == size
    latest_df = batches_df.groupBy(*columns(keys)).agg(
        F.max(BATCH_NO).alias(BATCH_NO), max_by(ITEMS, BATCH_NO).alias(ITEMS)
    )
    next_open_df = latest_df.withColumns(
        {
            BATCH_NO: col(BATCH_NO) + is_full.cast("int"),
            ITEMS: when(is_full, F.slice(ITEMS, 1, 0)).otherwise(col(ITEMS)),
        }
    )
    return batches_df.filter(is_full), next_open_df
