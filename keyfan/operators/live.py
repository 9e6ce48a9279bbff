"""Read a table that other sessions are writing to."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from keyfan.cluster import checkpoint, stage_to_parquet
from keyfan.functions.keys import columns
from keyfan.operators.compare import diff_rows
from keyfan.operators.scan import fetch_keys, keyed_scan, range_scan
from keyfan.plans.scan import Scan
from keyfan.sources.base import Source
from keyfan.sources.dbapi import require_parameter_binding


def scan_live_table(source: Source, scan: Scan, verification_scan: Scan) -> DataFrame:
    """Run a keyed scan without missing or duplicating rows whose keys are updated concurrently.

    A scan's fetches don't share a transaction, so a row whose key changes can be read under both keys or neither.
    After the first pass, ``verification_scan`` therefore rescans the table in ranges of its immutable primary key.
    Only the rows that differ between the two passes are refetched, by primary key.

    Each row that exists throughout the scan is returned exactly once, and no primary key is duplicated. A row is at
    least as recent as the verification scan, provided its changes are visible in that scan's columns.

    :param scan: the first pass. Its select list must be row-wise and include the verification scan's columns.
    :param verification_scan: a scan of the same relation, keyed by the primary key. It selects that key and any
        change detection columns, such as a version, a last-updated timestamp or a row hash.
    """
    require_parameter_binding(source, "repairing a scan")
    primary_key = verification_scan.key_names
    first_pass_df = stage_to_parquet(keyed_scan(source, scan))
    second_pass_df = range_scan(
        source, verification_scan.split_on(verification_scan.keys[:1])
    )
    mismatched_keys_df = checkpoint(
        diff_rows(second_pass_df, first_pass_df, primary_key).select(
            *columns(primary_key)
        )
    )
    refetch_scan = replace(
        scan.split_on(verification_scan.keys, verification_scan.batch_size),
        key_types=verification_scan.key_types,
    )
    verified_df = first_pass_df.join(
        mismatched_keys_df, primary_key, "left_anti"
    ).select(*columns(first_pass_df.columns))
    return verified_df.union(
        stage_to_parquet(fetch_keys(source, refetch_scan, mismatched_keys_df))
    )
