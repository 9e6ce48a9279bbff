"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from keyfan.cluster import stage_to_parquet

_EDGES_PER_TASK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of a graph whose edges are given by the 64-bit columns ``a`` and ``b``.

    Returns ``node`` and ``component`` for every node connected to another node. The label is one of the component's
    nodes. Each iteration merges a node into the node with the smallest hash among itself and its neighbours. This
    shrinks any graph, including long chains and stars, by a constant factor on average.

    Every iteration is staged to Parquet. Edges of high-degree nodes are combined map-side before the shuffle, and the
    joins are left unsalted because adaptive query execution splits their skewed keys.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    edges = stage_to_parquet(_deduplicate_edges(edges))
    leaders_by_iteration: list[DataFrame] = []
    while edge_count := edges.count():
        num_partitions = max(parallelism, edge_count // _EDGES_PER_TASK)
        leaders = stage_to_parquet(
            _elect_leaders(edges, seed=len(leaders_by_iteration)).coalesce(
                num_partitions
            )
        )
        for node_col in ("a", "b"):
            edges = (
                edges.join(leaders.toDF(node_col, "leader"), node_col)
                .withColumn(node_col, col("leader"))
                .drop("leader")
            )
        edges = stage_to_parquet(_deduplicate_edges(edges).coalesce(num_partitions))
        leaders_by_iteration.append(leaders)

    labels = (leaders_by_iteration.pop() if leaders_by_iteration else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leaders_by_iteration):
        joined_df = leaders.join(labels.toDF("leader", "component"), "leader", "left")
        labels = joined_df.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(col("a") != col("b")).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str):
        return xxhash64(lit(seed), node_col)

    min_hash_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("leader")
    )
    return candidates.groupBy("node").agg(
        min_by("leader", hash_node("leader")).alias("leader")
    )
