"""Cluster utilities: shared storage, fault-tolerant checkpointing and staging, and package distribution."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyfan import files

Item = TypeVar("Item")
Result = TypeVar("Result")

_PACKAGE = Path(__file__).parent
_MAX_CONCURRENT_JOBS = 8
_setup_lock = threading.RLock()
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    A local session that names none gets a temporary folder. A cluster must name one, because no folder that
    this process could choose is sure to be visible to the executors.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="keyfan-"))
        return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, preserving its rows, partitioning and order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory and read it back.

    Prefer this to :func:`checkpoint` for large datasets: the files are compressed, splittable and support pruning.
    """
    spark = df.sparkSession
    staging_path = new_staging_path(spark, "staged")
    df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(staging_path)


def without_size_estimate(df: DataFrame) -> DataFrame:
    """Return the same rows with a size that Catalyst treats as unknown.

    Catalyst assumes the output of ``mapInArrow`` is the same size as its input, so a terabyte fetched for a few
    keys would look small enough to broadcast. A union with an empty relation that has no statistics discards the
    estimate without adding tasks. Adaptive query execution can still broadcast based on runtime statistics.
    """
    return (
        df
        if df.isStreaming
        else df.unionByName(
            _empty_df_without_stats(df.sparkSession), allowMissingColumns=True
        )
    )


@lru_cache(maxsize=4)
def _empty_df_without_stats(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.emptyRDD(), StructType())


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``action`` on each item in a thread pool so that the resulting Spark jobs run concurrently."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers once per application, so they don't need it installed."""
    sc = spark.sparkContext
    with _setup_lock:
        submitted_as_archive = not _PACKAGE.is_dir()
        if submitted_as_archive or sc in _contexts_with_package:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
                )
        zip_path = f"{new_staging_path(spark, _PACKAGE.name)}.zip"
        files.publish(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _contexts_with_package.add(sc)
