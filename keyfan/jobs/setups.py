"""Jobs for databases with shards, case-insensitive collations, concurrent writes or driver limitations.

Files cannot reproduce these conditions, so these jobs take sources instead of a data directory.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

import keyfan
from keyfan import Scan, Source, StoredTable
from keyfan.jobs.tables import METERS_BY_ID_SCAN, METERS_BY_SITE_SCAN


def readings_from_shards(shards: Mapping[str, Source]) -> DataFrame:
    """Scan each shard's readings by channel and tag the rows with the shard name."""
    scan = Scan(
        "readings", ["group_b"], select="id, group_a, group_b, value", cut_by="id"
    )
    return keyfan.sharded_scan(shards, scan)


def text_key_counts(source: Source) -> DataFrame:
    """Return each ``edge_keys`` row with the count of rows sharing its string key under the database's collation."""
    scan = Scan(
        "edge_keys",
        ["s"],
        select="id, s, COUNT(*) OVER () AS key_rows",
        schema="id bigint, s string, key_rows bigint",
        key_types={"s": "string"},
    )
    return keyfan.keyed_scan(source, scan)


def read_meters_during_writes(source: Source) -> DataFrame:
    """Return each meter exactly once despite concurrent inserts, deletes and moves between sites.

    Not every change has a timestamp or notice, so passes are compared using a row digest computed in the database.
    """
    digest_sql = "MD5(CAST(meters AS VARCHAR)) AS row_digest"
    scan = Scan(
        "meters",
        ["site_code"],
        select=f"meters.*, {digest_sql}",
        cut_by="meter_id",
        row_wise=True,
    )
    verification_scan = replace(
        METERS_BY_ID_SCAN, select=f"meter_id, {digest_sql}", row_wise=True
    )
    return keyfan.scan_live_table(source, scan, verification_scan).drop("row_digest")


def update_meter_history(
    source: Source, history: StoredTable, now: datetime
) -> DataFrame:
    """Record the current meter snapshot in the history table and return the updated history."""
    keyfan.record_history(source, METERS_BY_SITE_SCAN, history, ["meter_id"], now)
    return history.read()


def edge_keys_by_untyped_pair(source: Source) -> DataFrame:
    """Scan by a (string, bigint) key without declaring key types or requiring type metadata from the connection."""
    schema = "id bigint, s string, n int, dbl double"
    scan = Scan(
        "edge_keys", ["s", "big"], select="id, s, n, dbl", batch_size=25, schema=schema
    )
    return keyfan.keyed_scan(source, scan)


def edge_keys_by_text_and_bytes(source: Source) -> DataFrame:
    """Scan by arbitrary string and binary keys, which have no portable SQL literal."""
    df = keyfan.keyed_scan(
        source, Scan("edge_keys", ["s", "bin"], select="id, s, bin", batch_size=25)
    )
    return df.select("id", "s", lower(F.hex("bin")).alias("bin_hex"))
