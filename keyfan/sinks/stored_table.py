"""A versioned Parquet table with atomic commits.

Each write goes to a new directory under ``data/`` and becomes visible only once a manifest under ``versions/``
references it. A failed run therefore leaves the previous version intact, and a job's progress is committed atomically
with its data. Files are never overwritten or deleted.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, regexp_extract
from pyspark.sql.types import StructType

from keyfan import files
from keyfan.arguments import (
    require_positive_int,
    require_non_blank_string,
    require_non_blank_strings,
    require_no_column_conflicts,
)
from keyfan.functions.keys import columns, partition_dir_name, null_safe_join

VersionMetadata = Mapping[str, Any]
Attachments = Mapping[str, DataFrame]

_KEY_FOLDER = "key_folder"
_MAX_ROWS_PER_FILE = 5_000_000

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChangeSet:
    """A directory of inserted rows or, if ``removes_by`` lists key columns, of tombstones that delete earlier rows.

    ``merges`` is the compaction level: how many times appended rows have been merged into a larger directory.
    """

    folder: str
    removes_by: Sequence[str] = ()
    merges: int = 0


@dataclass(frozen=True)
class Version:
    number: int = 0
    schema: dict | None = None
    folder_keys: Sequence[str] = ()
    steps: Sequence[ChangeSet] = ()
    attachments: Mapping[str, str] = field(default_factory=dict)
    notes: VersionMetadata = field(default_factory=dict)


class StoredTable:
    """A handle to the table at ``path``. It sees the latest version as of when it was opened, plus its own writes.

    A table supports one writer at a time. Writing through a stale handle raises ``FileExistsError``.
    Object stores have no atomic rename, so simultaneous commits to them may go undetected.

    Writes accept ``notes`` (JSON metadata such as a high-water mark) and ``attachments`` (DataFrames such as an export
    plan). Both are committed with the data and carried over to later versions until the table is replaced.

    :param fold_after: the number of deletes, or of appends at the same level, after which they are compacted. This
        keeps manifests and query plans small under frequent writes. Higher values rewrite rows less often and do not
        affect results.
    """

    def __init__(self, spark: SparkSession, path: str, *, fold_after: int = 16):
        self._fold_after = max(2, require_positive_int("fold_after", fold_after))
        self.spark = spark
        self.path = require_non_blank_string("path", path).rstrip("/")
        self._version = self._newest_version()

    @property
    def exists(self) -> bool:
        return self._version.number > 0

    @property
    def notes(self) -> VersionMetadata:
        return self._version.notes

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"no complete table at {self.path}")
        return StructType.fromJson(self._version.schema)

    def read(self) -> DataFrame:
        return self._resolve(self._version.steps)

    def attachment(self, name: str) -> DataFrame | None:
        folder = self._version.attachments.get(name)
        return (
            None if folder is None else self.spark.read.parquet(self._location(folder))
        )

    def create_if_missing(
        self,
        schema: StructType,
        *,
        notes: VersionMetadata | None = None,
        attachments: Attachments | None = None,
    ) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists:
            self._commit(
                Version(schema=schema.toNullable().jsonValue()), [], notes, attachments
            )

    def replace(
        self,
        rows: DataFrame,
        *,
        folder_keys: Sequence[str] = (),
        notes: VersionMetadata | None = None,
        attachments: Attachments | None = None,
    ) -> None:
        """Overwrite the table with ``rows``. This and later writes are partitioned by ``folder_keys``, if given."""
        base_version = Version(
            self._version.number, rows.schema.toNullable().jsonValue(), folder_keys
        )
        self._commit(
            base_version,
            [ChangeSet(self._write(rows, folder_keys))],
            notes,
            attachments,
        )

    def append(
        self,
        rows: DataFrame,
        *,
        notes: VersionMetadata | None = None,
        attachments: Attachments | None = None,
    ) -> None:
        """Append ``rows``, creating the table if needed."""
        if self.exists:
            changes = self._merge_appends(
                [*self._version.steps, ChangeSet(self._write_rows(rows))]
            )
            self._commit(self._version, changes, notes, attachments)
        else:
            self.replace(rows, notes=notes, attachments=attachments)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        *,
        notes: VersionMetadata | None = None,
    ) -> None:
        """Insert ``rows``, replacing all existing rows that match on ``keys``. Create the table if needed."""
        require_non_blank_strings("keys", keys)
        if self.exists:
            self._check_types(rows.select(*columns(keys)))
            folder = self._write_rows(rows)
            self._change([ChangeSet(folder, keys), ChangeSet(folder)], notes)
        else:
            self.replace(rows, notes=notes)

    def remove_keys(self, keys_df: DataFrame) -> None:
        """Logically delete the rows that match a row of ``keys_df``, using null-safe equality."""
        self._change([self._removal(keys_df)])

    def purge_keys(self, keys_df: DataFrame) -> None:
        """Like :meth:`remove_keys`, but rewrite the affected directories without the matching rows (copy-on-write)."""
        changes = self._version.steps
        stored_keys_df = self._scan(
            [change.folder for change in changes if not change.removes_by],
            keys_df.columns,
        )
        matched_df = null_safe_join(
            stored_keys_df.withColumn("_file", input_file_name()),
            keys_df,
            keys_df.columns,
            "left_semi",
        )
        affected_folders = {
            row[0]
            for row in matched_df.select(regexp_extract("_file", r".*/data/(\w+)/", 1))
            .distinct()
            .collect()
        }
        affected_df = self._resolve(
            [
                change
                for change in changes
                if change.removes_by or change.folder in affected_folders
            ]
        )
        rewritten_change = ChangeSet(
            self._write_rows(
                null_safe_join(affected_df, keys_df, keys_df.columns, "left_anti")
            )
        )
        retained_changes = [
            change
            for change in changes
            if change.removes_by or change.folder not in affected_folders
        ]
        self._commit(self._version, [*retained_changes, rewritten_change])

    def replace_keys(
        self,
        keys_df: DataFrame,
        rows: DataFrame,
        *,
        attachments: Attachments | None = None,
    ) -> None:
        """Like :meth:`remove_keys`, but also append ``rows`` in the same commit."""
        self._change(
            [self._removal(keys_df), ChangeSet(self._write_rows(rows))],
            attachments=attachments,
        )

    def compact(self) -> None:
        """Rewrite the table without its deleted rows, so that reads become plain Parquet scans."""
        self._commit(self._version, [ChangeSet(self._write_rows(self.read()))])

    def data_folders(self) -> list[str]:
        """Return this version's data directories, for use with plain Parquet readers."""
        if any(change.removes_by for change in self._version.steps):
            raise ValueError(
                "these folders still hold removed rows; compact the table first"
            )
        return [self._location(change.folder) for change in self._version.steps]

    def obsolete_folders(self) -> list[str]:
        """Return directories left by old versions and failed writes, safe to delete while no job uses the table."""
        referenced_folders = {change.folder for change in self._version.steps} | set(
            self._version.attachments.values()
        )
        folders = files.list_names(self.spark, f"{self.path}/data")
        return [
            self._location(folder)
            for folder in folders
            if folder not in referenced_folders
        ]

    def _removal(self, keys_df: DataFrame) -> ChangeSet:
        return ChangeSet(self._write(self._check_types(keys_df)), keys_df.columns)

    def _change(
        self,
        new_changes: Sequence[ChangeSet],
        notes: VersionMetadata | None = None,
        attachments: Attachments | None = None,
    ) -> None:
        """Commit changes using merge-on-read, so write cost scales with the size of the change, not of the table."""
        changes = [*self._version.steps, *new_changes]
        delete_indices = [
            index for index, change in enumerate(changes) if change.removes_by
        ]
        if len(delete_indices) > self._fold_after:
            changes = [
                *changes[: delete_indices[0]],
                *self._fold(changes[delete_indices[0] :]),
            ]
        self._commit(self._version, changes, notes, attachments)

    def _merge_appends(self, changes: Sequence[ChangeSet]) -> Sequence[ChangeSet]:
        """Apply tiered compaction, so n appends leave O(log n) change sets and rewrite each row O(log n) times."""
        older = changes[: -self._fold_after]
        recent = changes[-self._fold_after :]
        level = recent[-1].merges
        if len(recent) < self._fold_after or any(
            change.removes_by or change.merges != level for change in recent
        ):
            return changes
        return self._merge_appends(
            [
                *older,
                ChangeSet(self._write_rows(self._resolve(recent)), merges=level + 1),
            ]
        )

    def _fold(self, changes: Sequence[ChangeSet]) -> list[ChangeSet]:
        """Compact ``changes`` into a shorter, equivalent list of change sets."""
        tombstones = self._removed_keys(changes)
        deletes = [
            ChangeSet(self._write(df.drop("_removed_in")), keys)
            for keys, df in tombstones.items()
        ]
        return [*deletes, ChangeSet(self._write_rows(self._resolve(changes)))]

    def _resolve(self, changes: Sequence[ChangeSet]) -> DataFrame:
        """Return the inserted rows that were not deleted by a later change set."""
        last_delete_index = -1
        folders_by_delete_index: dict[int, list[str]] = {last_delete_index: []}
        for index, change in enumerate(changes):
            if change.removes_by:
                last_delete_index = index
            else:
                folders_by_delete_index.setdefault(last_delete_index, []).append(
                    change.folder
                )
        insert_dfs = [
            self._scan(folders).withColumn("_added_after", lit(index))
            for index, folders in folders_by_delete_index.items()
        ]
        df = reduce(DataFrame.union, insert_dfs)
        for keys, tombstones_df in self._removed_keys(changes).items():
            df = null_safe_join(
                df,
                tombstones_df,
                keys,
                "left_anti",
                col("_removed_in") > col("_added_after"),
            )
        return df.select(*columns(self.schema.names))

    def _removed_keys(
        self, changes: Sequence[ChangeSet]
    ) -> dict[tuple[str, ...], DataFrame]:
        """Map each tuple of key columns to its deleted keys and the index of the last change set that deleted each."""
        dfs_by_keys: dict[tuple[str, ...], list[DataFrame]] = {}
        for index, change in enumerate(changes):
            if change.removes_by:
                keys_df = self._scan([change.folder], change.removes_by).withColumn(
                    "_removed_in", lit(index)
                )
                dfs_by_keys.setdefault(tuple(change.removes_by), []).append(keys_df)
        return {
            keys: reduce(DataFrame.union, dfs)
            .groupBy(*columns(keys))
            .agg(F.max("_removed_in").alias("_removed_in"))
            for keys, dfs in dfs_by_keys.items()
        }

    def _scan(
        self, folders: Sequence[str], column_names: Sequence[str] = ()
    ) -> DataFrame:
        # Read with a pruned schema: selecting keys from the full one would shrink Spark's broadcast size estimate.
        fields = {field.name.lower(): field for field in self.schema}
        schema = StructType([fields[name.lower()] for name in column_names or fields])
        return self.spark.read.schema(schema).parquet(
            *map(self._location, folders), recursiveFileLookup=True
        )

    def _check_types(self, df: DataFrame) -> DataFrame:
        table_dtypes = {
            (field.name.lower(), field.dataType.simpleString()) for field in self.schema
        }
        if mismatched := [
            f"{name} {dtype}"
            for name, dtype in df.dtypes
            if (name.lower(), dtype) not in table_dtypes
        ]:
            raise ValueError(
                f"{mismatched} don't match the table's {self.schema.simpleString()}"
            )
        return df

    def _write_rows(self, rows: DataFrame) -> str:
        if len(rows.columns) != len(self.schema):
            raise ValueError(
                f"the columns {rows.columns} don't match the table's {self.schema.names}"
            )
        return self._write(
            self._check_types(rows).select(*columns(self.schema.names)),
            self._version.folder_keys,
        )

    def _write(self, df: DataFrame, folder_keys: Sequence[str] = ()) -> str:
        folder = uuid.uuid4().hex
        # Keep the key columns in the data files too: Spark can't round-trip nulls and empty strings in partition paths.
        writer = df.write
        if folder_keys:
            require_no_column_conflicts(df.columns, _KEY_FOLDER)
            writer = df.withColumn(
                _KEY_FOLDER, partition_dir_name(folder_keys)
            ).write.partitionBy(_KEY_FOLDER)
        writer.option("maxRecordsPerFile", _MAX_ROWS_PER_FILE).parquet(
            self._location(folder)
        )
        return folder

    def _commit(
        self,
        base_version: Version,
        changes: Sequence[ChangeSet],
        notes: VersionMetadata | None = None,
        attachments: Attachments | None = None,
    ) -> None:
        attachment_folders = {
            name: self._write(df) for name, df in (attachments or {}).items()
        }
        version = replace(
            base_version,
            number=base_version.number + 1,
            steps=changes,
            attachments={**base_version.attachments, **attachment_folders},
            notes={**base_version.notes, **(notes or {})},
        )
        manifest_json = json.dumps(asdict(version))
        files.publish(
            self.spark,
            f"{self.path}/versions/{version.number:012d}.json",
            manifest_json.encode(),
        )
        self._version = _parse_version(manifest_json)
        _log.info(
            "committed version %d of %s with notes %s",
            version.number,
            self.path,
            version.notes,
        )

    def _newest_version(self) -> Version:
        names = files.list_names(self.spark, f"{self.path}/versions")
        return (
            _parse_version(
                files.read_text(self.spark, f"{self.path}/versions/{names[-1]}")
            )
            if names
            else Version()
        )

    def _location(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"


def _parse_version(manifest_json: str) -> Version:
    fields = json.loads(manifest_json)
    return Version(
        **{**fields, "steps": [ChangeSet(**change) for change in fields["steps"]]}
    )
