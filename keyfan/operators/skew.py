"""Plan reads of tables with skewed key distributions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit
from pyspark.sql.types import DataType

from keyfan.arguments import as_schema, require_positive_int
from keyfan.arrow import create_local_dataframe, table_to_rows
from keyfan.cluster import checkpoint
from keyfan.functions.keys import columns
from keyfan.functions.numbers import integer_divide
from keyfan.numbering import POSITION_COL, number_by_weight
from keyfan.operators.discovery import N_ROWS_COL, resolve_type
from keyfan.operators.ranges import (
    Range,
    range_schema,
    quantiles_to_ranges,
    build_quantile_query,
    tile_schema,
)
from keyfan.plans.batches import BATCH_ID_COL, Batches
from keyfan.plans.scan import Scan
from keyfan.plans.statement import Statement
from keyfan.sources.base import Source

RANGE_NO_COL = "range_no"


class _HotBatch(NamedTuple):
    batch_id: int
    n_parts: int


def split_skewed_batches(
    source: Source, scan: Scan, counted_batches: Batches
) -> Batches:
    """Split each batch whose total ``n_rows`` exceeds half the average rows per task into ranges."""
    n_tasks = source.parallelism
    hot_batches = _find_hot_batches(counted_batches, Fraction(1, 2 * n_tasks))
    # Cap each batch's ranges at the task count, since more would add no parallelism.
    return _split_hot_batches(
        source,
        scan,
        counted_batches,
        [batch._replace(n_parts=min(batch.n_parts, n_tasks)) for batch in hot_batches],
    )


def split_batches_by_max_share(
    source: Source, scan: Scan, counted_batches: Batches, max_share: Fraction
) -> Batches:
    """Split batches into enough ranges that none holds more than ``max_share`` of the rows."""
    return _split_hot_batches(
        source, scan, counted_batches, _find_hot_batches(counted_batches, max_share)
    )


def _split_hot_batches(
    source: Source, scan: Scan, batches: Batches, hot_batches: Sequence[_HotBatch]
) -> Batches:
    """Add range bounds and a range number to each key, replicating the keys of hot batches once per range.

    Ranges get new consecutive batch ids so that they go to different tasks. The original batch id is left empty.
    The broadcast table has one row per range, so :func:`_find_hot_batches` bounds it regardless of the source's size.
    """
    key_cols = _key_columns(batches)
    if not hot_batches:
        unbounded_range_cols = [
            lit(None).alias("_lower"),
            lit(None).alias("_upper"),
            lit(1).alias(RANGE_NO_COL),
        ]
        return replace(
            batches,
            rows=batches.rows.select(*key_cols, *unbounded_range_cols, BATCH_ID_COL),
        )

    split_type = resolve_type(source, scan, scan.cut_by)
    ranges_by_batch = _sample_split_ranges(
        source, scan, batches, hot_batches, split_type
    )
    new_ids = count(batches.n_batches)
    splits = [
        (*bounds, range_no, batch.batch_id, next(new_ids))
        for batch in hot_batches
        for range_no, bounds in enumerate(ranges_by_batch[batch], start=1)
    ]
    splits_schema = (
        range_schema(split_type)
        .add(RANGE_NO_COL, "integer")
        .add(BATCH_ID_COL, "long")
        .add("_piece_id", "long")
    )
    split_keys_df = batches.rows.join(
        broadcast(create_local_dataframe(source.spark, splits, splits_schema)),
        BATCH_ID_COL,
        "left",
    ).select(
        *key_cols,
        "_lower",
        "_upper",
        coalesce(RANGE_NO_COL, lit(1)).alias(RANGE_NO_COL),
        coalesce("_piece_id", BATCH_ID_COL).alias(BATCH_ID_COL),
    )
    return Batches(split_keys_df, batches.n_rows, next(new_ids))


def _key_columns(batches: Batches) -> list[Column]:
    return columns(
        [
            name
            for name in batches.rows.columns
            if name not in (N_ROWS_COL, BATCH_ID_COL)
        ]
    )


def _find_hot_batches(batches: Batches, max_share: Fraction) -> list[_HotBatch]:
    """Return the batches that hold more than ``max_share`` of the rows.

    There are fewer than 1 / max_share such batches and fewer than 2 / max_share splits, so both are safe to collect
    and broadcast.
    """
    batch_sizes_df = batches.rows.rollup(BATCH_ID_COL).agg(
        F.sum(N_ROWS_COL).alias(N_ROWS_COL)
    )
    largest_sizes = dict(
        batch_sizes_df.orderBy(desc(N_ROWS_COL), BATCH_ID_COL)
        .limit(math.ceil(1 / max_share) + 1)
        .collect()
    )
    max_rows = math.ceil((largest_sizes.pop(None, 0) or 0) * max_share)
    return sorted(
        _HotBatch(batch_id, -(-size // max_rows))
        for batch_id, size in largest_sizes.items()
        if size > max_rows
    )


def _sample_split_ranges(
    source: Source,
    scan: Scan,
    batches: Batches,
    hot_batches: Sequence[_HotBatch],
    split_type: DataType,
) -> dict[_HotBatch, list[Range]]:
    """Compute the ranges of each hot batch from quantiles sampled in the database, querying batches in parallel."""
    templates = source.forms
    key_condition = source.key_condition(scan, batches)

    def build_batch_quantile_query(rows: list[tuple]) -> Statement:
        values_query = scan.values_query(
            scan.cut_by, key_condition([row[:-1] for row in rows])
        )
        return build_quantile_query(templates, values_query, n_tiles=rows[0][-1])

    hot_batch_rows = [
        (batch.batch_id, batch.n_parts, index)
        for index, batch in enumerate(hot_batches)
    ]
    hot_batches_df = create_local_dataframe(
        source.spark,
        hot_batch_rows,
        as_schema(f"{BATCH_ID_COL} long, _n_parts long, _place long"),
    )
    hot_keys_df = batches.rows.join(broadcast(hot_batches_df), BATCH_ID_COL)
    hot_keys_df = hot_keys_df.select(
        *_key_columns(batches), "_n_parts", col("_place").alias(BATCH_ID_COL)
    )
    sampling_batches = Batches(hot_keys_df, len(hot_batches), len(hot_batches))
    quantiles_df = source.query_batches(
        sampling_batches,
        build_batch_quantile_query,
        tile_schema(split_type),
        tag=BATCH_ID_COL,
    )

    quantiles_by_batch = {batch: [] for batch in hot_batches}
    for *quantile, index in table_to_rows(quantiles_df.toArrow()):
        quantiles_by_batch[hot_batches[index]].append(quantile)
    return {
        batch: quantiles_to_ranges(quantiles)
        for batch, quantiles in quantiles_by_batch.items()
    }


def balance_keys(counts_df: DataFrame, n_batches: int) -> DataFrame:
    """Add a ``batch_id`` in ``[0, n_batches)`` to the output of :func:`key_counts`, balancing rows across batches.

    Keys are sorted by descending row count, and the cumulative count is split into equal intervals. A batch exceeds
    the average size by less than the row count of its last (smallest) key. The assignment is deterministic.
    """
    require_positive_int("n_batches", n_batches)
    key_names = [name for name in counts_df.columns if name != N_ROWS_COL]
    numbered_keys = number_by_weight(
        checkpoint(counts_df), [desc(N_ROWS_COL), *columns(key_names)], col(N_ROWS_COL)
    )
    scaled_offset = col(POSITION_COL).cast("decimal(20,0)") * n_batches
    return numbered_keys.rows.withColumn(
        BATCH_ID_COL,
        integer_divide(scaled_offset, max(numbered_keys.total, 1)).cast("int"),
    ).drop(POSITION_COL)
