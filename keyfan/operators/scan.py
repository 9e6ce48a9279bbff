"""Read a relation in parallel, partitioned by key values."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from keyfan.arguments import (
    SchemaLike,
    as_schema,
    require_positive_int,
    require_fraction,
    require_non_blank_string,
    require_no_column_conflicts,
)
from keyfan.cluster import run_in_parallel
from keyfan.functions.keys import columns, null_safe_join, tuple_hash
from keyfan.operators.discovery import resolve_type
from keyfan.operators.planning import (
    batch_given_keys,
    fetch_given_batches,
    plan_batches,
    plan_unsplit_batches,
)
from keyfan.operators.ranges import plan_ranges
from keyfan.operators.records import (
    Mapper,
    conform,
    map_rows,
    redistribute,
    require_mapper,
)
from keyfan.operators.skew import RANGE_NO_COL, split_batches_by_max_share
from keyfan.plans.scan import RangeScan, Scan
from keyfan.plans.statement import Statement, count_placeholders, matching
from keyfan.sources.base import Source

_SAMPLE_RESOLUTION = 1 << 48

_log = logging.getLogger(__name__)


def keyed_scan(source: Source, scan: Scan) -> DataFrame:
    """Read ``scan`` with one query per batch of distinct keys.

    For a row-wise select list, this returns the same multiset of rows as the unsplit query, regardless of the keys
    and batch size. Keys are discovered and materialized eagerly; rows are fetched lazily on each action.
    """
    if not isinstance(source, Source):
        raise ValueError(
            f"source must be a JdbcSource or a DbApiSource, got {type(source)}"
        )
    # Resolve the schema first so that an invalid select list fails before key discovery.
    scan = replace(scan, schema=source.row_schema(scan))
    batches = plan_batches(source, scan)
    _log.info(
        "split %s on %s into %d batches",
        scan.table,
        ", ".join(scan.keys),
        batches.n_batches,
    )
    return source.fetch(scan, batches)


def extract(
    source: Source,
    scan: Scan,
    *,
    mapper: Mapper | None = None,
    schema: SchemaLike | None = None,
    spread: bool = True,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Run a keyed scan, repartition the rows across the cluster and map them to the target schema.

    :param mapper: see :func:`map_rows`. If omitted, the fetched columns are matched to ``schema`` by name.
    :param spread: whether to repartition; see :func:`redistribute`. This runs before the mapper so that a hot key's
        rows are mapped on all executors. Disable it if the next step shuffles anyway.
    :param spread_by: nearly unique columns to hash on, which makes repartitioning cheaper.
    """
    if mapper is not None:
        require_mapper(mapper, schema)
    target_schema = None if schema is None else as_schema(schema)
    df = keyed_scan(source, scan)
    if spread:
        df = redistribute(df, by=spread_by)
    if mapper is not None:
        return map_rows(df, mapper, target_schema)
    return df if target_schema is None else conform(df, target_schema)


def split_hot_keys(source: Source, scan: Scan, max_share: float = 0.02) -> DataFrame:
    """Run a keyed scan that limits each fetch to approximately ``max_share`` of the rows.

    Larger batches are split into ranges of ``scan.cut_by``. A trailing ``range_no`` column numbers each batch's
    ranges from 1.
    """
    require_non_blank_string("the scan's cut_by", scan.cut_by)
    max_fraction = Fraction(str(require_fraction("max_share", max_share)))
    return source.fetch(
        scan,
        split_batches_by_max_share(
            source, scan, plan_unsplit_batches(source, scan), max_fraction
        ),
        RANGE_NO_COL,
    )


def fetch_keys(source: Source, scan: Scan, keys: DataFrame) -> DataFrame:
    """Read each row whose key appears in ``keys`` exactly once, skipping key discovery.

    ``keys`` must have a column for each of ``scan.key_names``. Keys are deduplicated in Spark, so if the database
    collation ignores case or padding, pass only one variant of each value.
    """
    return fetch_given_batches(source, scan, batch_given_keys(source, scan, keys))


def missing_keys(source: Source, scan: Scan, keys: DataFrame) -> DataFrame:
    """Return the distinct key tuples in ``keys`` with no matching row in the scan. Only keys are sent and received.

    The anti join between requested and returned keys runs in Spark, so strings must exactly match the stored values.
    """
    batches = batch_given_keys(source, scan, keys)
    requested_df = batches.rows.select(*columns(scan.key_names))
    found_df = source.query_batches(
        batches,
        lambda key_tuples: scan.key_query(matching(scan.keys, key_tuples)),
        requested_df.schema,
    )
    return null_safe_join(requested_df, found_df, scan.key_names, "left_anti")


def sample_keys(source: Source, scan: Scan, share: float, seed: int = 0) -> DataFrame:
    """Sample a random fraction ``share`` of the keys and read all of their rows.

    Selection depends only on the key value and the seed. Samples are therefore reproducible, a larger ``share``
    yields a superset, and the same keys are selected in every table that stores them with the same types.
    """
    threshold = int(require_fraction("share", share) * _SAMPLE_RESOLUTION)
    hash_bucket = pmod(tuple_hash(scan.key_names, seed), lit(_SAMPLE_RESOLUTION))
    return source.fetch(scan, plan_batches(source, scan, only=hash_bucket < threshold))


def range_scan(source: Source, scan: Scan, n_ranges: int | None = None) -> DataFrame:
    """Read ``scan`` in ranges of its single key with roughly equal row counts, by default one range per task.

    This suits high-cardinality keys, such as serial numbers, because no key list is transferred. Unlike Spark's
    ``partitionColumn``, it supports strings, needs no bounds and isn't skewed by gaps in the key values.
    """
    key = scan.single_key
    n_ranges = (
        source.parallelism
        if n_ranges is None
        else require_positive_int("n_ranges", n_ranges)
    )
    scan = RangeScan(
        **{**vars(scan.without_null_keys()), "schema": source.row_schema(scan)}
    )
    return source.fetch(
        scan,
        plan_ranges(
            source, scan.values_query(key), resolve_type(source, scan, key), n_ranges
        ),
    )


def query_scan(
    source: Source,
    sql: str,
    params: Sequence = (),
    *,
    prefix: str | None = None,
    schema: SchemaLike | None = None,
) -> DataFrame:
    """Run a single unpartitioned query. Intended for results that are small relative to their source tables."""
    if count_placeholders(require_non_blank_string("sql", sql)) != len(params):
        raise ValueError(f"sql needs one ? for each of the {len(params)} params")
    statement = Statement(sql, tuple(params), prefix)
    return source.query(statement, source.schema_of(statement, schema))


def sharded_scan(
    shards: Mapping[str, Source], scan: Scan, shard_col: str = "shard"
) -> DataFrame:
    """Read a table sharded across several databases, adding each row's shard name in ``shard_col``.

    Key discovery runs per shard. The fetches for all shards then run as tasks of a single stage.
    """
    if not shards:
        raise ValueError("shards must name at least one source")
    schemas = {name: source.row_schema(scan) for name, source in shards.items()}
    if len({schema.simpleString() for schema in schemas.values()}) > 1:
        schema_summary = "; ".join(
            f"{name}: {schema.simpleString()}" for name, schema in schemas.items()
        )
        raise ValueError(f"the shards' schemas differ: {schema_summary}")
    require_no_column_conflicts(next(iter(schemas.values())).names, shard_col)

    def read_shard(name: str) -> DataFrame:
        return keyed_scan(shards[name], replace(scan, schema=schemas[name])).select(
            lit(name).alias(shard_col), "*"
        )

    return reduce(
        DataFrame.union,
        run_in_parallel(next(iter(shards.values())).spark, read_shard, shards),
    )


def count_check(source: Source, scan: Scan) -> DataFrame:
    """Run a row-wise scan and reconcile the fetched row count with the database's count.

    Returns one row with ``n_keys``, ``n_rows``, ``expected_rows`` and ``complete``, which is false if the counts differ.
    That happens when the table changes during the read, or when a key doesn't round-trip through Spark.
    """
    batches = plan_batches(source, scan)
    actual_df = source.fetch(scan, batches).agg(count("*").alias("n_rows"))
    count_query = scan.without_null_keys().query("COUNT(*) AS expected_rows")
    expected_df = source.query(count_query, as_schema("expected_rows bigint"))
    return (
        actual_df.unionByName(expected_df, allowMissingColumns=True)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("expected_rows").alias("expected_rows"),
        )
        .select(
            lit(batches.n_rows).cast("bigint").alias("n_keys"),
            "n_rows",
            "expected_rows",
            (col("n_rows") == col("expected_rows")).alias("complete"),
        )
    )
