"""A read-only SQL database over Parquet tables, for developing and testing jobs without a server.

Every connection is a private in-memory DuckDB with a view of each table, so any executor that can reach the files
can connect, and there is nothing to start or stop.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyarrow import fs
from pyarrow.dataset import dataset
from pyspark.sql import SparkSession
from pyspark.sql.functions import expr

from keyfan.cluster import new_staging_path, get_shared_dir
from keyfan.functions.keys import tuple_hash
from keyfan.sources.cursors import ConnectionSettings

# Spark provides the parallelism, so each connection uses one thread and spills early. The disabled optimizer rule
# would turn a lateral join into a null-safe join, which can't prune row groups.
_ENGINE_CONFIG = {
    "threads": 1,
    "memory_limit": "1GB",
    "disabled_optimizers": "deliminator",
}
# An array parameter is estimated at one row, which would make an as-of join use a nested loop plan.
_SESSION_SQL = [
    "SET GLOBAL parquet_metadata_cache = true",
    "SET GLOBAL asof_loop_join_threshold = 0",
]

_sorted_copy_cache: dict[tuple, str] = {}


@dataclass(frozen=True)
class EmbeddedDatabase:
    """A connection factory for the tables at the given locations."""

    tables: Mapping[str, str]

    def __call__(self) -> Any:
        # Concurrent connections must not share a spill directory. DuckDB creates and removes it.
        config = {**_ENGINE_CONFIG, "temp_directory": f".spill-{uuid.uuid4().hex}"}
        connection = ConnectionSettings("duckdb", {"config": config}, _SESSION_SQL)()
        for name, location in self.tables.items():
            _open_table(connection, location).create_view(name)
        return connection


def embedded_database(
    spark: SparkSession,
    tables: Mapping[str, str],
    indexes: Mapping[str, Sequence[str]] | None = None,
) -> EmbeddedDatabase:
    """Create a connection factory for a database with the given tables.

    :param tables: maps table names to Parquet files or directories on a mounted file system, HDFS or object storage.
    :param indexes: maps table names to the columns or Spark SQL expressions that queries will filter on. Without
        an index every fetch is a full table scan. With one, Spark writes a sorted copy with small row groups to the
        shared directory, once per application, and a fetch reads only the row groups that can contain its keys.
    """
    locations = dict(tables)
    for name, sort_keys in (indexes or {}).items():
        if sort_keys:
            locations[name] = _get_or_create_sorted_copy(
                spark, tables[name], tuple(sort_keys)
            )
    return EmbeddedDatabase(
        {
            name: str(resolve_local_path(location) or location)
            for name, location in locations.items()
        }
    )


def resolve_local_path(location: str) -> Path | None:
    """Return the local path for a location, or ``None`` if it is on remote storage."""
    if "://" in location and not location.startswith("file:"):
        return None
    return Path(location.removeprefix("file:")).resolve()


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return a location's Arrow file system and path. Unlike Hadoop's, Arrow file systems work in Python workers."""
    if path := resolve_local_path(location):
        return fs.LocalFileSystem(), str(path)
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _open_table(connection: Any, location: str) -> Any:
    filesystem, path = resolve_filesystem(location)
    # Infer Hive partition columns only from directories inside the table, not from its parent directories.
    partitioned = "=" not in path
    if resolve_local_path(location):
        pattern = f"{path}/**/*.parquet" if Path(path).is_dir() else path
        return connection.read_parquet(pattern, hive_partitioning=partitioned)
    return connection.from_arrow(
        dataset(
            path, filesystem=filesystem, partitioning="hive" if partitioned else None
        )
    )


def _get_or_create_sorted_copy(
    spark: SparkSession, location: str, sort_keys: tuple[str, ...]
) -> str:
    files = _list_part_files(location)
    cache_key = (
        get_shared_dir(spark),
        frozenset((file.path, file.size, file.mtime_ns) for file in files),
        sort_keys,
    )
    if cache_key not in _sorted_copy_cache or not _list_part_files(
        _sorted_copy_cache[cache_key]
    ):
        path = resolve_local_path(location)
        _sorted_copy_cache[cache_key] = _write_sorted(
            spark, f"file:{path}" if path else location, sort_keys
        )
    return _sorted_copy_cache[cache_key]


def _write_sorted(spark: SparkSession, location: str, sort_keys: Sequence[str]) -> str:
    df = spark.read.parquet(location)
    sort_cols = [*map(expr, sort_keys)]
    # A fetch checks the statistics of every row group and reads at least one, so balance group count against size.
    rows_per_group = max(4096, 4 * math.isqrt(df.count()))
    df = df.repartitionByRange(
        max(1, df.rdd.getNumPartitions()), *sort_cols, tuple_hash(df.columns)
    )
    # With row groups this small, dictionary encoding only benefits the sort columns.
    write_options = {
        "parquet.block.row.count.limit": rows_per_group,
        "parquet.enable.dictionary": False,
        **{f"parquet.enable.dictionary#{name}": True for name in sort_keys},
    }
    output_path = new_staging_path(spark, "index")
    df.sortWithinPartitions(*sort_cols).write.options(**write_options).parquet(
        output_path
    )
    return output_path


def _list_part_files(location: str) -> list[fs.FileInfo]:
    filesystem, path = resolve_filesystem(location)
    entries = [filesystem.get_file_info(path)]
    if entries[0].type == fs.FileType.Directory:
        entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
    return [entry for entry in entries if entry.is_file]
