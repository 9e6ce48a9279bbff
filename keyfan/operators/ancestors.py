"""Traverse a hierarchy defined by a self-referencing foreign key."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit

from keyfan.arguments import require_no_column_conflicts
from keyfan.cluster import checkpoint, stage_to_parquet
from keyfan.functions.keys import column, columns
from keyfan.operators.batching import batch_keys
from keyfan.operators.scan import fetch_keys
from keyfan.plans.scan import Scan
from keyfan.plans.statement import Statement, matching
from keyfan.sources.base import Source

START, HOPS = "start_key", "hops"

_REQUESTED_COL = "_requested"

# The visited rows are a union with one branch per level, which is materialized after this many levels.
_LEVELS_PER_UNION = 16


def look_up_ancestors(
    source: Source,
    scan: Scan,
    parent: str,
    start_keys_df: DataFrame,
    *,
    recursive: bool = False,
) -> DataFrame:
    """Return all ancestors of each key in ``start_keys_df`` by following a self-referencing key to any depth.

    ``scan`` must have the table's unique key as its only key and select both it and ``parent``. ``start_keys_df`` must
    have a column named after that key. The result has ``start_key``, ``hops`` (1 for the parent) and the ancestor's
    columns. Traversal stops when a parent is null, is missing, or would form a cycle.

    Parents are fetched level by level, so each row is read from the database once, however many paths share it.
    Spark then builds the paths in a number of iterations that is logarithmic in their length.

    :param recursive: traverse the hierarchy in the database with a recursive query instead. This takes one step
        regardless of depth, but a row shared by many paths is transferred many times.
    """
    if len(scan.keys) != 1:
        raise ValueError("the scan must have the table's unique key as its only key")
    (key,) = scan.key_names
    requested = fetch_keys(source, replace(scan, null_keys="drop"), start_keys_df)
    require_no_column_conflicts(requested.columns, START, HOPS)
    reachable_df = (_fetch_recursively if recursive else _fetch_by_level)(
        source, scan, parent, stage_to_parquet(requested)
    )
    edges_df = reachable_df.select(
        column(key).alias(START),
        _REQUESTED_COL,
        column(parent).alias("_node"),
        lit(1).alias(HOPS),
    )
    ancestors_df = _expand_ancestors(edges_df).join(
        reachable_df, col("_node") == column(key)
    )
    return ancestors_df.select(START, HOPS, *columns(requested.columns))


def _fetch_by_level(
    source: Source, scan: Scan, parent: str, requested: DataFrame
) -> DataFrame:
    """Fetch parents breadth-first until all are visited. A trailing column flags the requested rows."""
    (key,) = scan.key_names
    visited_df = requested.withColumn(_REQUESTED_COL, lit(True))
    frontier_df = requested
    for level in count(1):
        parent_batches = batch_keys(
            _find_unvisited_parents(visited_df, frontier_df, key, parent),
            scan.batch_size,
        )
        if parent_batches.n_rows == 0:
            break
        frontier_df = stage_to_parquet(source.fetch(scan, parent_batches))
        visited_df = visited_df.union(
            frontier_df.withColumn(_REQUESTED_COL, lit(False))
        )
        if level % _LEVELS_PER_UNION == 0:
            visited_df = stage_to_parquet(visited_df)
    return stage_to_parquet(visited_df)


def _fetch_recursively(
    source: Source, scan: Scan, parent: str, requested: DataFrame
) -> DataFrame:
    """Fetch the same rows as :func:`_fetch_by_level`, using one recursive query per batch of parents."""
    (key,) = scan.key_names
    visited_df = requested.withColumn(_REQUESTED_COL, lit(True))
    parent_batches = batch_keys(
        _find_unvisited_parents(visited_df, requested, key, parent), scan.batch_size
    )
    ancestors_df = source.query_batches(
        parent_batches,
        partial(_build_ancestors_query, scan, parent),
        source.row_schema(scan),
    )
    unvisited_df = ancestors_df.dropDuplicates([key]).join(
        visited_df.select(column(key)), key, "left_anti"
    )
    return stage_to_parquet(
        visited_df.unionByName(unvisited_df.withColumn(_REQUESTED_COL, lit(False)))
    )


def _find_unvisited_parents(
    visited_df: DataFrame, frontier_df: DataFrame, key: str, parent: str
) -> DataFrame:
    """Return the frontier's distinct parent keys that have not been visited.

    Unlike an anti join, this lets Spark broadcast the frontier and avoid shuffling the visited rows.
    """
    parents_df = frontier_df.select(
        column(parent).alias(key), lit(True).alias("_new")
    ).dropna()
    flagged_df = parents_df.union(
        visited_df.join(parents_df, key, "left_semi").select(column(key), lit(False))
    )
    return (
        flagged_df.groupBy(column(key))
        .agg(every("_new").alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def _build_ancestors_query(scan: Scan, parent: str, batch: list[tuple]) -> Statement:
    """Build a recursive query for a batch's rows and their ancestors. ``UNION`` deduplicates, so cycles terminate."""
    key = scan.single_key
    anchor = scan.query(key, matching(scan.keys, batch))
    recursive_step = replace(
        scan, table=f"{scan.table} JOIN climbed ON {key} = climbed_key"
    ).query(parent)
    cte_sql = f"WITH RECURSIVE climbed (climbed_key) AS ({anchor.sql} UNION {recursive_step.sql}) SELECT climbed_key FROM climbed"
    return scan.query(
        scan.select,
        Statement(f"{key} IN ({cte_sql})", anchor.params + recursive_step.params),
    )


def _expand_ancestors(edges_df: DataFrame) -> DataFrame:
    """Pair each requested row with all of its ancestors, using pointer doubling.

    ``pairs_df`` holds the ancestors within ``stride`` hops of a requested row, and for any other row only the one at
    exactly ``stride`` hops. Keeping the minimum hop count per pair guarantees termination on cycles. Completed
    paths are stored separately, so each iteration processes only the active ones.
    """
    is_requested = col(_REQUESTED_COL)
    hops = col(HOPS)
    not_self_loop = col(START) != col("_node")
    pairs_df = edges_df.filter(not_self_loop)
    stride = 1
    completed_dfs = []
    while not completed_dfs or not pairs_df.filter(is_requested).isEmpty():
        jumps_df = (
            pairs_df.filter(hops == stride)
            .select(START, "_node")
            .toDF("_node", "_above")
        )
        extended_df = pairs_df.join(jumps_df, "_node").select(
            START, _REQUESTED_COL, "_above", hops + stride
        )
        paths_df = pairs_df.union(extended_df).filter(not_self_loop).repartition(START)
        shortest_df = paths_df.groupBy(START, _REQUESTED_COL, "_node").agg(
            F.min(HOPS).alias(HOPS)
        )
        stride *= 2
        is_active = F.max(HOPS).over(Window.partitionBy(START)) == stride
        flagged_df = checkpoint(
            shortest_df.filter(is_requested | (hops == stride)).withColumn(
                "_goes_on", is_active
            )
        )
        completed_dfs.append(flagged_df.filter("NOT _goes_on"))
        pairs_df = flagged_df.filter("_goes_on").drop("_goes_on")
    return reduce(DataFrame.union, completed_dfs).select(START, "_node", HOPS)
