"""Export full tables to files."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct
from pyspark.sql.types import IntegerType, StructField, StructType

from keyfan.arguments import require_positive_int, require_no_column_conflicts
from keyfan.cluster import run_in_parallel
from keyfan.functions.keys import column
from keyfan.operators.discovery import key_schema
from keyfan.operators.planning import plan_batches
from keyfan.operators.scan import keyed_scan
from keyfan.plans.batches import BATCH_ID_COL, Batches
from keyfan.plans.scan import Scan
from keyfan.sinks.stored_table import StoredTable
from keyfan.sources.base import Source

RUN_NO_COL = "run_no"

_TABLE_NAME = re.compile(r"[A-Za-z0-9][\w.-]*")
_BATCHES_PER_TASK_AND_COMMIT = 4


def export_snapshot(
    source: Source, scan: Scan, target: StoredTable, *, folder_per_key: bool = True
) -> None:
    """Overwrite ``target`` with the result of a keyed scan. Readers see the previous export until this one completes.

    With ``folder_per_key``, the keys must be selected columns. The rows are already grouped by key, so the partition
    directories are written without a shuffle.
    """
    target.replace(
        keyed_scan(source, scan), folder_keys=scan.key_names if folder_per_key else ()
    )


def export_tables(
    source: Source, scans: Mapping[str, Scan], root: str
) -> dict[str, StoredTable]:
    """Export several tables in parallel, each to a directory under ``root`` with the lowercased table name.

    All scans are validated against the database first, so an invalid entry fails before any data is fetched.
    """
    if not scans:
        raise ValueError("scans must name at least one table")
    if invalid_names := [name for name in scans if not _TABLE_NAME.fullmatch(name)]:
        raise ValueError(f"these names can't name a folder: {invalid_names}")
    scans_by_name = {name.lower(): scan for name, scan in scans.items()}
    if len(scans_by_name) < len(scans):
        raise ValueError(f"table names must differ in more than case: {list(scans)}")
    spark = source.spark
    run_in_parallel(
        spark,
        lambda scan: (source.row_schema(scan), key_schema(source, scan)),
        scans_by_name.values(),
    )
    targets = {name: StoredTable(spark, f"{root}/{name}") for name in scans_by_name}
    run_in_parallel(
        spark,
        lambda name: export_snapshot(
            source, scans_by_name[name], targets[name], folder_per_key=False
        ),
        scans_by_name,
    )
    return targets


def describe_tables(tables: Mapping[str, StoredTable]) -> DataFrame:
    """Return per-column statistics: ``table_name``, ``column_name``, ``column_no``, ``n_rows`` and ``n_nulls``."""

    def describe_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(table_name).alias("table_name"),
                lit(name.lower()).alias("column_name"),
                lit(position).alias("column_no"),
                count("*").alias("n_rows"),
                count_if(column(name).isNull()).alias("n_nulls"),
            )
            for position, name in enumerate(df.columns, start=1)
        ]
        return df.agg(array(*column_stats).alias("lines")).select(inline("lines"))

    return reduce(
        DataFrame.union,
        [describe_table(name, table.read()) for name, table in tables.items()],
    )


@dataclass(frozen=True)
class ExportProgress:
    """Progress of a resumable export. Batches commit in order, so those with IDs below ``n_finished`` are complete."""

    scan_digest: str
    batch_size: int
    n_batches: int
    n_finished: int = 0
    n_runs: int = 0

    @property
    def complete(self) -> bool:
        return self.n_finished == self.n_batches


def plan_export(source: Source, scan: Scan, target: StoredTable) -> ExportProgress:
    """Return the progress of the export at ``target``. For a new export, discover its keys and store its batches."""
    query = scan.query(scan.select)
    scan_signature = (
        query.text,
        query.params,
        list(scan.keys),
        scan.null_keys,
        scan.cut_by,
    )
    digest = hashlib.sha256(repr(scan_signature).encode()).hexdigest()
    if not target.exists:
        schema = source.row_schema(scan)
        require_no_column_conflicts(schema.names, RUN_NO_COL)
        batches = plan_batches(source, scan)
        target.create_if_missing(
            StructType([*schema, StructField(RUN_NO_COL, IntegerType())]),
            notes={
                "export": asdict(
                    ExportProgress(digest, scan.batch_size, batches.n_batches)
                )
            },
            attachments={"batches": batches.rows},
        )
    if target.notes.get("export", {}).get("scan_digest") != digest:
        raise ValueError(
            f"{target.path} holds something other than an export of this scan"
        )
    return ExportProgress(**target.notes["export"])


def resume_export(
    source: Source,
    scan: Scan,
    target: StoredTable,
    *,
    max_batches: int | None = None,
    batches_per_commit: int | None = None,
) -> ExportProgress:
    """Start or resume an export that can be interrupted at any time without losing committed batches.

    Rows and progress are committed atomically, so a batch is either stored and never refetched, or not stored
    at all. Each row gets a ``run_no`` column identifying the run that fetched it.

    :param max_batches: stop after this many batches, for example to stay within a maintenance window.
    :param batches_per_commit: the commit interval, and so the maximum number of batches lost in a crash. The default
        keeps every connection busy.
    """
    commit_interval = (
        source.parallelism * _BATCHES_PER_TASK_AND_COMMIT
        if batches_per_commit is None
        else batches_per_commit
    )
    require_positive_int("batches_per_commit", commit_interval)
    if max_batches is not None:
        require_positive_int("max_batches", max_batches)
    progress = plan_export(source, scan, target)
    end_batch = min(
        progress.n_batches, progress.n_finished + (max_batches or progress.n_batches)
    )
    run_no = progress.n_runs + 1
    for start_batch in range(progress.n_finished, end_batch, commit_interval):
        n_batches = min(commit_interval, end_batch - start_batch)
        keys_df = target.attachment("batches").filter(
            col(BATCH_ID_COL).between(start_batch, start_batch + n_batches - 1)
        )
        fetched_df = source.fetch(
            scan, Batches(keys_df, n_batches * progress.batch_size, n_batches)
        )
        progress = replace(progress, n_finished=start_batch + n_batches, n_runs=run_no)
        target.append(
            fetched_df.withColumn(RUN_NO_COL, lit(run_no)),
            notes={"export": asdict(progress)},
        )
    return progress
