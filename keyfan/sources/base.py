"""The interface between the operators and a database."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyfan.arguments import SchemaLike, as_schema, require_positive_int
from keyfan.cluster import stage_to_parquet
from keyfan.plans.batches import Batches
from keyfan.plans.forms import QueryForms
from keyfan.plans.scan import Scan
from keyfan.plans.statement import Statement

StatementRenderer = Callable[[list[tuple]], Statement]
"""A callable that builds the statement for a batch from its row values. Must be picklable."""


class Source(ABC):
    """Base class for reading from a database in a Spark session.

    :param tasks: the number of tasks per read. Defaults to the cluster's default parallelism. Set it explicitly under
        dynamic allocation, where the default only counts executors that are already running.
    :param max_connections: the cluster-wide limit on concurrent connections for reads through this source. When set,
        reads run one at a time and are eagerly materialized to the shared staging directory, so the limit holds no
        matter how often, or in how many query plans, their results are reused.
    :param fetch_size: the number of rows to fetch per database round trip.
    """

    forms: QueryForms

    def __init__(
        self,
        spark: SparkSession,
        *,
        tasks: int | None = None,
        max_connections: int | None = None,
        fetch_size: int = 10_000,
    ):
        self.spark = spark
        self.tasks = None if tasks is None else require_positive_int("tasks", tasks)
        self.fetch_size = require_positive_int("fetch_size", fetch_size)
        self.max_connections = max_connections
        self._task_limit = (
            None if max_connections is None else _task_limit(spark, max_connections)
        )
        self._turn = nullcontext() if max_connections is None else threading.RLock()

    @property
    def parallelism(self) -> int:
        """The expected number of concurrent statements."""
        limits = [limit for limit in (self.tasks, self._task_limit) if limit]
        return min(limits) if limits else self.spark.sparkContext.defaultParallelism

    @abstractmethod
    def infer_schema(self, statement: Statement) -> StructType:
        """Get a query's schema from the database without reading its rows."""

    @abstractmethod
    def query(self, statement: Statement, schema: StructType) -> DataFrame:
        """Run a query in a single task."""

    @abstractmethod
    def query_batches(
        self,
        batches: Batches,
        render: StatementRenderer,
        schema: StructType,
        tag: str | None = None,
    ) -> DataFrame:
        """Run one query per batch, in parallel.

        ``tag`` names an integer column that is constant within a batch. It is appended to the batch's result.
        """

    @abstractmethod
    def key_condition(self, scan: Scan, batches: Batches) -> StatementRenderer:
        """Return a renderer that builds the scan's key predicate from the rows of one batch in ``batches``."""

    def schema_of(
        self, statement: Statement, declared_schema: SchemaLike | None = None
    ) -> StructType:
        return (
            self.infer_schema(statement)
            if declared_schema is None
            else as_schema(declared_schema)
        )

    def row_schema(self, scan: Scan) -> StructType:
        return self.schema_of(scan.query(scan.select), scan.schema)

    def fetch(self, scan: Scan, batches: Batches, tag: str | None = None) -> DataFrame:
        """Fetch the rows for each batch of key tuples."""
        return self.query_batches(batches, scan.fetch_query, self.row_schema(scan), tag)

    def _within_limit(self, df: DataFrame) -> DataFrame:
        if self._task_limit is None:
            return df
        if df.isStreaming:
            raise ValueError(
                "with max_connections, read the source inside foreachBatch"
            )
        with self._turn:
            return stage_to_parquet(df.coalesce(self._task_limit))


def _task_limit(spark: SparkSession, max_connections: int) -> int:
    """Return the task limit, given one connection per attempt and two concurrent attempts under speculation."""
    require_positive_int("max_connections", max_connections)
    concurrent_attempts = (
        2 if spark.conf.get("spark.speculation", "false").lower() == "true" else 1
    )
    if max_connections < concurrent_attempts:
        raise ValueError(
            "a limit of one connection can't be kept while spark.speculation is on"
        )
    return max_connections // concurrent_attempts
