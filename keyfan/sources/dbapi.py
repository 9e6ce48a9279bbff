"""A database source that reads through Python DB-API connections opened on the executors."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from keyfan.arguments import as_schema, require_no_column_conflicts
from keyfan.arrow import arrow_schema, to_spark_schema
from keyfan.cluster import ship_package, without_size_estimate
from keyfan.functions.keys import KEY_TYPES, columns
from keyfan.plans.batches import BATCH_ID_COL, Batches, sort_partitions_by_batch
from keyfan.plans.forms import QueryForms
from keyfan.plans.lookup import AnyLookup
from keyfan.plans.scan import Scan
from keyfan.plans.statement import Statement, matching
from keyfan.sources.base import StatementRenderer, Source
from keyfan.sources.cursors import (
    PARAMSTYLE_PLACEHOLDERS,
    ConnectionFactory,
    Session,
    connect_after_pause,
)
from keyfan.sources.tasks import BatchTask, LookupTask

FOUND_COLUMN = "found"

# Spark-to-SQL type mapping, for the types whose names differ.
_SQL_TYPES = {
    "binary": "BYTEA",
    "double": "DOUBLE PRECISION",
    "float": "REAL",
    "string": "VARCHAR",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
    "timestamp_ntz": "TIMESTAMP",
    "tinyint": "SMALLINT",
}

# Above this threshold a read uses more tasks instead of longer ones, limiting recomputation after an executor failure.
_MAX_BATCHES_PER_TASK = 256


class DbApiSource(Source):
    """Reads through ``mapInArrow`` with bind parameters. Keys stay in DataFrames regardless of cardinality.

    :param connect: a picklable connection factory, or :class:`ConnectionSettings`. Each task calls it at most once
        and calls ``close()`` afterwards, which returns a pooled connection to its pool.
    :param cursor_options: keyword arguments for ``connection.cursor()``. Some modules stream results only on
        request, e.g. psycopg with ``{"name": "fetch"}``. Otherwise a fetch has to fit in a worker's memory.
    :param paramstyle: the module's DB-API parameter style. Defaults to that of the settings, or else ``"qmark"``.
        Statements are always written with ``?``.
    :param retry_wait: the backoff in seconds before a task retried by Spark connects, doubled on each retry.
    :param forms: database-specific SQL templates for the planning queries.

    Cursors that return Arrow, such as those of DuckDB and ADBC, report their types. With other modules a column's type
    is inferred from its first values, unless ``schema`` or ``key_types`` declares it, and lookups require a schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        connect: ConnectionFactory,
        *,
        cursor_options: Mapping[str, Any] | None = None,
        paramstyle: str | None = None,
        forms: QueryForms = QueryForms(),
        tasks: int | None = None,
        retry_wait: float = 2.0,
        max_connections: int | None = None,
        fetch_size: int = 10_000,
    ):
        super().__init__(
            spark, tasks=tasks, max_connections=max_connections, fetch_size=fetch_size
        )
        if not callable(connect):
            raise ValueError(
                f"connect must be a connection factory or ConnectionSettings, got {type(connect)}"
            )
        paramstyle = paramstyle or getattr(connect, "paramstyle", "qmark")
        if paramstyle not in PARAMSTYLE_PLACEHOLDERS:
            raise ValueError(
                f"paramstyle must be one of {list(PARAMSTYLE_PLACEHOLDERS)}, got {paramstyle!r}"
            )
        if retry_wait < 0:
            raise ValueError(f"retry_wait must not be negative, got {retry_wait!r}")
        self.forms = forms
        connect_with_backoff = partial(connect_after_pause, connect, retry_wait)
        self.open_session = partial(
            Session,
            connect_with_backoff,
            paramstyle,
            fetch_size,
            **(cursor_options or {}),
        )

    def infer_schema(self, statement: Statement) -> StructType:
        with self._turn, self.open_session() as session:
            return to_spark_schema(session.describe(statement, self.forms))

    def key_condition(self, scan: Scan, batches: Batches) -> StatementRenderer:
        return partial(matching, scan.keys)

    def query(self, statement: Statement, schema: StructType) -> DataFrame:
        single_batch_df = self.spark.range(1, numPartitions=1).select(
            "id", F.col("id").alias("tag")
        )
        task = BatchTask(
            self.open_session,
            lambda _: statement,
            arrow_schema(self.spark, schema),
            None,
        )
        return self._run(single_batch_df, task, schema)

    def query_batches(
        self,
        batches: Batches,
        render: StatementRenderer,
        schema: StructType,
        tag: str | None = None,
    ) -> DataFrame:
        n_tasks = self.tasks or max(
            self.parallelism, batches.n_batches // _MAX_BATCHES_PER_TASK
        )
        batches_df = sort_partitions_by_batch(
            _repartition_round_robin(batches.rows, min(n_tasks, batches.n_batches)), tag
        )
        task = BatchTask(
            self.open_session, render, arrow_schema(self.spark, schema), tag
        )
        if tag:
            require_no_column_conflicts(schema.names, tag)
            schema = StructType([*schema.fields, StructField(tag, LongType())])
        return self._run(batches_df, task, schema)

    def look_up(
        self, input_df: DataFrame, lookup: AnyLookup, keep: Sequence[str], outer: bool
    ) -> DataFrame:
        """Join the ``keep`` columns of each input row with its lookup results.

        If ``outer``, unmatched input rows are kept too, and a trailing ``found`` column flags the rows that matched.
        """
        input_types = [
            _SQL_TYPES.get(dtype, dtype.upper())
            for _, dtype in input_df.select(*columns(lookup.bind)).dtypes
        ]
        lookup = replace(lookup, bind_types=lookup.bind_types or input_types)
        result_schema = (
            self._answer_schema(lookup)
            if lookup.schema is None
            else as_schema(lookup.schema)
        )
        added_fields = (
            [
                *result_schema.toNullable().fields,
                StructField(FOUND_COLUMN, BooleanType()),
            ]
            if outer
            else result_schema.fields
        )
        require_no_column_conflicts(keep, *(field.name for field in added_fields))
        output_schema = StructType(
            [*input_df.select(*columns(keep)).schema.fields, *added_fields]
        )

        bind_cols = {f"_bound_{i}": col for i, col in enumerate(columns(lookup.bind))}
        requests_df = input_df.select(
            *(col.alias(name) for name, col in bind_cols.items()), *columns(keep)
        )
        requests_df = _repartition_and_sort_requests(
            requests_df, list(bind_cols), self.parallelism, lookup.in_ranges
        )
        arrow_schemas = arrow_schema(self.spark, result_schema), arrow_schema(
            self.spark, output_schema
        )
        return self._run(
            requests_df,
            LookupTask(self.open_session, lookup, *arrow_schemas, outer),
            output_schema,
        )

    def _answer_schema(self, lookup: AnyLookup) -> StructType:
        """Probe the lookup's result schema with an all-null request, which returns no rows to infer types from."""
        with self._turn, self.open_session() as session:
            reported_schema = session.reported_schema(
                lookup.query([(0, (None,) * len(lookup.bind))])
            )
        if reported_schema is None:
            raise TypeError(
                "this DB-API module doesn't report Arrow types; declare the lookup's schema"
            )
        return to_spark_schema(reported_schema)[1:]

    def _run(
        self, input_df: DataFrame, task: Callable, schema: StructType
    ) -> DataFrame:
        ship_package(self.spark)
        return self._within_limit(
            without_size_estimate(input_df).mapInArrow(task, schema)
        )


def require_parameter_binding(source: Source, operation: str) -> DbApiSource:
    """Reject a source that would have to collect a DataFrame's values to the driver."""
    if not isinstance(source, DbApiSource):
        raise ValueError(
            f"{operation} needs a DbApiSource, because Spark's JDBC reader can't bind values on executors"
        )
    return source


def _repartition_round_robin(df: DataFrame, n_tasks: int) -> DataFrame:
    """Assign batches to tasks round-robin. Hash partitioning would leave some tasks idle and overload others."""
    if n_tasks <= 1:
        return df.coalesce(1)
    return df.repartitionById(n_tasks, expr(f"CAST({BATCH_ID_COL} % {n_tasks} AS INT)"))


def _repartition_and_sort_requests(
    df: DataFrame, bind_cols: Sequence[str], n_tasks: int, by_range: bool
) -> DataFrame:
    """Repartition the requests and, unless streaming, sort each partition so that duplicates are adjacent."""
    if df.isStreaming:
        return df.repartition(n_tasks)
    if not by_range:
        return df.repartition(n_tasks).sortWithinPartitions(*bind_cols)
    # Salting lets a hot key span several range partitions. The salt is assigned after a local sort, so a retried
    # task sends the same rows to the same partitions.
    sortable_cols = [
        field.name for field in df.schema if isinstance(field.dataType, KEY_TYPES)
    ]
    salted_df = df.sortWithinPartitions(*columns(sortable_cols)).withColumn(
        "_salt", monotonically_increasing_id()
    )
    return (
        salted_df.repartitionByRange(n_tasks, *bind_cols, "_salt")
        .drop("_salt")
        .sortWithinPartitions(*bind_cols)
    )
