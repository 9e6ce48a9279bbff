"""Incrementally sync a stored extract with its source table, avoiding a full reload."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StringType

from keyfan.arguments import (
    require_positive_int,
    require_non_blank_string,
    require_non_blank_strings,
    require_no_column_conflicts,
)
from keyfan.arrow import collect_scalar
from keyfan.cluster import checkpoint, stage_to_parquet
from keyfan.functions.keys import column, columns, null_safe_join
from keyfan.operators.compare import diff_rows
from keyfan.operators.discovery import N_ROWS_COL, KeyAggregate, key_counts, mark_schema
from keyfan.operators.export import RUN_NO_COL
from keyfan.operators.planning import batch_given_keys, fetch_given_batches
from keyfan.operators.scan import keyed_scan, missing_keys
from keyfan.plans.batches import BATCH_ID_COL
from keyfan.plans.marks import (
    Watermark,
    scan_between_watermarks,
    watermark_from_json,
    watermark_to_json,
)
from keyfan.plans.scan import Scan
from keyfan.plans.statement import Statement, column_name, matching, as_operand
from keyfan.sinks.stored_table import StoredTable
from keyfan.sources.base import Source
from keyfan.sources.dbapi import require_parameter_binding

_CHECKSUM, _CHECKSUMS = "checksum", "checksums"


def append_new_rows(
    source: Source,
    scan: Scan,
    target: StoredTable,
    mark_by: str,
    until: Watermark | None = None,
) -> bool:
    """Append the rows inserted since the last run and return whether anything was committed.

    Each run loads rows whose ``mark_by`` is after the stored watermark and at or before ``until``; the first run also
    loads rows where it is null. Rows get a ``run_no`` column. The watermark is committed atomically with the rows, so
    failed or repeated runs don't create duplicates.

    :param mark_by: a column that never decreases as rows are inserted, such as an insert timestamp or sequence number.
    :param until: a watermark up to which the table is complete. If transactions can commit out of order, it should lag
        by the longest transaction's duration. Defaults to the column's maximum. Late rows may still arrive with that
        value or a null, so the next run then re-reads both and appends any missing rows. This requires the column to
        be stored in the target.
    """
    require_non_blank_string("mark_by", mark_by)
    metadata = {"mark_is_open": until is None}
    if until is None:
        if (column_name(mark_by) or "").lower() not in map(
            str.lower, source.row_schema(scan).names
        ):
            raise ValueError(
                f"without until, mark_by must be a selected column, got {mark_by!r}"
            )
        until = collect_scalar(
            source.query(
                scan.query(f"MAX({mark_by}) AS mark"),
                mark_schema(source, scan, mark_by),
            )
        )
    n_runs = target.notes.get("n_runs", 0)
    since = stored_mark(target)
    pending_dfs = []
    if (
        target.notes.get("mark_is_open")
        and not (late_df := _fetch_late_rows(source, scan, target, mark_by)).isEmpty()
    ):
        pending_dfs.append(late_df)
    should_advance = n_runs == 0 or (
        until is not None and (since is None or until > since)
    )
    metadata = {**metadata, "mark": watermark_to_json(until)} if should_advance else {}
    if should_advance:
        pending_dfs.append(
            keyed_scan(
                source,
                scan_between_watermarks(
                    scan, mark_by, since, until, first_read=n_runs == 0
                ),
            )
        )
    if pending_dfs:
        new_rows_df = reduce(DataFrame.union, pending_dfs)
        require_no_column_conflicts(new_rows_df.columns, RUN_NO_COL)
        target.append(
            new_rows_df.withColumn(RUN_NO_COL, lit(n_runs + 1)),
            notes={**metadata, "n_runs": n_runs + 1},
        )
    return bool(pending_dfs)


def stored_mark(target: StoredTable) -> Watermark | None:
    """Return the watermark up to which :func:`append_new_rows` has loaded ``target``."""
    return watermark_from_json(target.notes.get("mark"))


def upsert_changed_rows(
    source: Source,
    scan: Scan,
    target: StoredTable,
    primary_key: Sequence[str],
    changed_at: str,
    *,
    since: Watermark | None = None,
    audit: Mapping[str, Column] | None = None,
) -> None:
    """Fetch rows whose ``changed_at`` is null or at or after the watermark, and upsert them by primary key.

    Deletes, and updates that don't modify ``changed_at``, are not detected; see :func:`purge_deleted_rows`.

    :param since: the watermark, by default the target's maximum ``changed_at``. If there is none, all rows are fetched.
    :param audit: audit columns of the target, mapped to their values for fetched rows.
    """
    require_non_blank_strings("primary_key", primary_key)
    if (
        changed_at_name := column_name(
            require_non_blank_string("changed_at", changed_at)
        )
    ) is None:
        raise ValueError(f"changed_at must be a column, got {changed_at!r}")
    if since is None and target.exists:
        since = collect_scalar(target.read().agg(F.max(column(changed_at_name))))
    incremental_scan = (
        scan
        if since is None
        else scan.narrowed(f"{changed_at} >= ? OR {changed_at} IS NULL", since)
    )
    target.upsert(
        _with_audit_columns(keyed_scan(source, incremental_scan), audit), primary_key
    )


def refresh_keys(
    source: Source,
    scan: Scan,
    target: StoredTable,
    changed_keys_df: DataFrame,
    *,
    audit: Mapping[str, Column] | None = None,
) -> None:
    """Replace the target's rows for each key in ``changed_keys_df`` with the current source rows.

    Keys with no source rows are removed, so scanning by primary key applies inserts, updates and deletes.
    The operation is idempotent and doesn't rewrite the target's existing files.

    :param audit: audit columns of the target, mapped to their values for fetched rows.
    """
    batches = batch_given_keys(source, scan, changed_keys_df)
    if batches.n_rows:
        fetched_df = _with_audit_columns(
            fetch_given_batches(source, scan, batches), audit
        )
        target.replace_keys(batches.rows.drop(BATCH_ID_COL), fetched_df)


def refresh_by_checksum(
    source: Source,
    scan: Scan,
    target: StoredTable,
    checksum: str,
    *,
    bucket_width: int | None = None,
    audit: Mapping[str, Column] | None = None,
) -> None:
    """Sync the target with the source table, fetching only keys whose checksum changed since the last run.

    This needs no change timestamps or change feed, and it detects deletes. The database scans the full table but
    returns only counts and checksums. Checksums are committed with the rows. The first run is a full load unless the
    target was initialized with :func:`seed_checksums`.

    :param checksum: an aggregate that changes when a key's rows change, such as a sum of row hashes.
    :param bucket_width: compare buckets of this many key values first, then query per-key checksums only for the
        buckets that differ. Requires an integer key and a checksum that is a sum of integers.
    :param audit: audit columns of the target, mapped to their values for fetched rows.
    """
    require_parameter_binding(source, "reading changed keys")
    checksum_agg = KeyAggregate(
        _CHECKSUM, require_non_blank_string("checksum", checksum), StringType()
    )
    previous_df = target.attachment(_CHECKSUMS)
    # Compute checksums before fetching rows so that any change in between is refetched on the next run.
    if previous_df is None or bucket_width is None:
        current_df = stage_to_parquet(key_counts(source, scan, checksum_agg))
    else:
        require_positive_int("bucket_width", bucket_width)
        current_df = stage_to_parquet(
            _checksums_by_bucket(source, scan, checksum_agg, previous_df, bucket_width)
        )
    changed_keys_df = (
        current_df
        if previous_df is None
        else diff_rows(current_df, previous_df, scan.key_names)
    )
    batches = batch_given_keys(source, scan, changed_keys_df)
    fetched_df = _with_audit_columns(fetch_given_batches(source, scan, batches), audit)
    if previous_df is None:
        target.replace(fetched_df, attachments={_CHECKSUMS: current_df})
    elif batches.n_rows:
        target.replace_keys(
            batches.rows.drop(BATCH_ID_COL),
            fetched_df,
            attachments={_CHECKSUMS: current_df},
        )


def seed_checksums(
    df: DataFrame, scan: Scan, target: StoredTable, checksum: Column
) -> None:
    """Initialize a target for :func:`refresh_by_checksum` from an existing extract, without querying the database.

    ``checksum`` is the Spark equivalent of that function's SQL aggregate. Keys for which the two differ are refetched.
    """
    agg_exprs = [count("*").alias(N_ROWS_COL), checksum.cast("string").alias(_CHECKSUM)]
    target.replace(
        df,
        attachments={_CHECKSUMS: df.groupBy(*columns(scan.key_names)).agg(*agg_exprs)},
    )


def purge_deleted_rows(source: Source, scan: Scan, target: StoredTable) -> None:
    """Delete target rows whose key no longer exists in the database. Only keys are transferred.

    The scan's keys must be the primary key. Nothing is written until every key has been checked, or if no keys were
    deleted. Afterwards, no file in the current version contains a purged row.
    """
    deleted_keys_df = checkpoint(missing_keys(source, scan, target.read()))
    if not deleted_keys_df.isEmpty():
        target.purge_keys(deleted_keys_df)


def _fetch_late_rows(
    source: Source, scan: Scan, target: StoredTable, mark_by: str
) -> DataFrame:
    """Fetch rows missing from the target whose ``mark_by`` is null or equals the stored watermark, counting duplicates."""
    watermark = stored_mark(target)
    target_df = target.read().drop(RUN_NO_COL)
    watermark_col = column(column_name(mark_by))
    if watermark is None:
        boundary_scan = scan.narrowed(f"{mark_by} IS NULL")
        is_at_boundary = watermark_col.isNull()
    else:
        boundary_scan = scan.narrowed(f"{mark_by} = ? OR {mark_by} IS NULL", watermark)
        # Cast from a string because Spark would interpret a naive datetime as an instant in the local time zone.
        is_at_boundary = watermark_col.isNull() | (
            watermark_col
            == lit(str(watermark)).cast(
                target_df.select(watermark_col).schema[0].dataType
            )
        )
    return stage_to_parquet(
        keyed_scan(source, boundary_scan).exceptAll(target_df.filter(is_at_boundary))
    )


def _checksums_by_bucket(
    source: Source,
    scan: Scan,
    checksum_agg: KeyAggregate,
    previous_df: DataFrame,
    bucket_width: int,
) -> DataFrame:
    """Return every key's current checksum, querying changed buckets and reusing previous values for the rest."""
    key_sql = as_operand(scan.single_key)
    key_col = column(scan.key_names[0])
    bucket_scan = scan.split_on(
        [f"{key_sql} - {key_sql} % {bucket_width}"], scan.batch_size
    )
    (bucket_col,) = bucket_scan.key_names
    bucketed_df = previous_df.withColumn(bucket_col, key_col - key_col % bucket_width)
    agg_exprs = [
        F.sum(N_ROWS_COL).alias(N_ROWS_COL),
        F.sum(col(_CHECKSUM).cast("decimal(38,0)")).cast("string").alias(_CHECKSUM),
    ]
    diff_df = diff_rows(
        key_counts(source, bucket_scan, checksum_agg),
        bucketed_df.groupBy(bucket_col).agg(*agg_exprs),
        [bucket_col],
    )
    stale_batches = batch_given_keys(source, bucket_scan, diff_df)

    def build_checksum_query(buckets: list[tuple]) -> Statement:
        return scan.key_query(
            matching(bucket_scan.keys, buckets), totals=["COUNT(*)", checksum_agg.sql]
        )

    unchanged_df = null_safe_join(
        bucketed_df, stale_batches.rows, [bucket_col], "left_anti"
    ).drop(bucket_col)
    return unchanged_df.union(
        source.query_batches(stale_batches, build_checksum_query, previous_df.schema)
    )


def _with_audit_columns(df: DataFrame, audit: Mapping[str, Column] | None) -> DataFrame:
    return df.withColumns(dict(audit or {}))
