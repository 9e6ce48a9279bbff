"""Plan a scan's fetch batches, from keys discovered in the database or supplied by the caller."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from keyfan.cluster import checkpoint
from keyfan.functions.keys import columns
from keyfan.operators.batching import batch_keys
from keyfan.operators.discovery import (
    N_ROWS_COL,
    count_batched_keys,
    distinct_keys,
    key_counts,
    key_schema,
    require_key_type,
    apply_null_key_policy,
)
from keyfan.operators.skew import split_skewed_batches
from keyfan.plans.batches import Batches
from keyfan.plans.scan import Scan
from keyfan.sources.base import Source
from keyfan.sources.dbapi import require_parameter_binding
from keyfan.sources.jdbc import JdbcSource


def plan_batches(
    source: Source, scan: Scan, *, ordered: bool = False, only: Column | None = None
) -> Batches:
    """Eagerly discover the keys and group them into batches of ``scan.batch_size``, one per later fetch.

    :param ordered: sort the keys in Spark's ascending order, nulls first, so that batch assignment is
        deterministic. JDBC sources always use the database's sort order.
    :param only: a filter on the keys, evaluated in Spark. Keys that don't match are excluded.
    """
    if ordered and scan.cut_by:
        raise ValueError(
            "ordered batches hold whole keys, so the scan can't have a cut_by"
        )
    batches = plan_unsplit_batches(source, scan, ordered=ordered, only=only)
    return split_skewed_batches(source, scan, batches) if scan.cut_by else batches


def plan_unsplit_batches(
    source: Source, scan: Scan, *, ordered: bool = False, only: Column | None = None
) -> Batches:
    """Plan batches like :func:`plan_batches`, without splitting skewed ones. Includes ``n_rows`` if ``cut_by`` is set."""
    if only is not None:
        require_parameter_binding(source, "choosing keys in Spark")
    if isinstance(source, JdbcSource):
        return source.plan_spans(
            scan, key_schema(source, scan), N_ROWS_COL if scan.cut_by else None
        )
    keys_df = key_counts(source, scan) if scan.cut_by else distinct_keys(source, scan)
    if only is not None:
        keys_df = keys_df.filter(only)
    if ordered:
        # A sort samples its input first, so checkpoint to avoid querying the database twice.
        keys_df = checkpoint(keys_df).orderBy(*columns(scan.key_names))
    return batch_keys(keys_df, scan.batch_size)


def batch_given_keys(source: Source, scan: Scan, df: DataFrame) -> Batches:
    """Batch the distinct key tuples of a DataFrame instead of discovering keys in the database."""
    require_parameter_binding(source, "reading given keys")
    keys_df = df.select(*columns(scan.key_names))
    for field in keys_df.schema:
        require_key_type(field.name, field.dataType)
    return batch_keys(apply_null_key_policy(keys_df, scan).distinct(), scan.batch_size)


def fetch_given_batches(source: Source, scan: Scan, batches: Batches) -> DataFrame:
    """Fetch batches of keys with unknown row counts. If the scan splits hot keys, query the counts first."""
    if scan.cut_by:
        batches = split_skewed_batches(
            source,
            scan,
            batch_keys(count_batched_keys(source, scan, batches), scan.batch_size),
        )
    return source.fetch(scan, batches)
