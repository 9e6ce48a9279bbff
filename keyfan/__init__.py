"""Read relational databases into Spark in parallel, split by the values of any keys."""

from keyfan.cluster import checkpoint
from keyfan.operators.ancestors import look_up_ancestors
from keyfan.operators.batching import batch_keys, batch_rows
from keyfan.operators.compare import diff_rows, diff_totals, reconcile
from keyfan.operators.discovery import distinct_keys, key_counts
from keyfan.operators.export import (
    describe_tables,
    export_snapshot,
    export_tables,
    plan_export,
    resume_export,
)
from keyfan.operators.history import record_history
from keyfan.operators.live import scan_live_table
from keyfan.operators.lookup import look_up
from keyfan.operators.planning import plan_batches
from keyfan.operators.profile import estimate_key_counts, find_hot_keys, profile_keys
from keyfan.operators.records import (
    BatchMapper,
    ColumnMapper,
    conform,
    map_rows,
    parse_or_quarantine,
    redistribute,
)
from keyfan.operators.scan import (
    count_check,
    extract,
    fetch_keys,
    keyed_scan,
    missing_keys,
    query_scan,
    range_scan,
    sample_keys,
    sharded_scan,
    split_hot_keys,
)
from keyfan.operators.skew import balance_keys
from keyfan.operators.sync import (
    append_new_rows,
    purge_deleted_rows,
    refresh_by_checksum,
    refresh_keys,
    seed_checksums,
    stored_mark,
    upsert_changed_rows,
)
from keyfan.operators.trend import fit_trends
from keyfan.plans.forms import QueryForms
from keyfan.plans.lookup import Lookup, SetLookup
from keyfan.plans.scan import Scan
from keyfan.sinks.stored_table import StoredTable
from keyfan.sources.base import Source
from keyfan.sources.config import source_from
from keyfan.sources.cursors import ConnectionSettings
from keyfan.sources.dbapi import DbApiSource
from keyfan.sources.dialects import Dialect
from keyfan.sources.embedded import embedded_database
from keyfan.sources.jdbc import JdbcSource
from keyfan.streaming.batches import collect_batches, flush_batches
from keyfan.streaming.catalog import maintain_key_catalog
from keyfan.streaming.lookups import answer_requests, follow_changes
from keyfan.streaming.polling import mirror_table, stream_scan

__all__ = [
    "BatchMapper",
    "ColumnMapper",
    "ConnectionSettings",
    "DbApiSource",
    "Dialect",
    "JdbcSource",
    "Lookup",
    "QueryForms",
    "Scan",
    "SetLookup",
    "Source",
    "StoredTable",
    "answer_requests",
    "append_new_rows",
    "balance_keys",
    "batch_keys",
    "batch_rows",
    "checkpoint",
    "collect_batches",
    "conform",
    "count_check",
    "describe_tables",
    "diff_rows",
    "diff_totals",
    "distinct_keys",
    "embedded_database",
    "estimate_key_counts",
    "export_snapshot",
    "export_tables",
    "extract",
    "fetch_keys",
    "find_hot_keys",
    "fit_trends",
    "flush_batches",
    "follow_changes",
    "key_counts",
    "keyed_scan",
    "look_up",
    "look_up_ancestors",
    "maintain_key_catalog",
    "map_rows",
    "mirror_table",
    "missing_keys",
    "parse_or_quarantine",
    "plan_batches",
    "plan_export",
    "profile_keys",
    "purge_deleted_rows",
    "query_scan",
    "range_scan",
    "reconcile",
    "record_history",
    "redistribute",
    "refresh_by_checksum",
    "refresh_keys",
    "resume_export",
    "sample_keys",
    "scan_live_table",
    "seed_checksums",
    "sharded_scan",
    "source_from",
    "split_hot_keys",
    "stored_mark",
    "stream_scan",
    "upsert_changed_rows",
]
