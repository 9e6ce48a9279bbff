"""Run statements on a DB-API 2.0 connection and stream their results as Arrow batches."""

from __future__ import annotations

import importlib
import random
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark import TaskContext

from keyfan.arguments import require_non_blank_string
from keyfan.plans.forms import QueryForms, render_sql_template
from keyfan.plans.statement import Statement, column_name, replace_placeholders

ConnectionFactory = Callable[[], Any]

# Positional placeholder syntax for each DB-API paramstyle; ``{}`` is the 1-based parameter index.
PARAMSTYLE_PLACEHOLDERS = {
    "qmark": "?",
    "format": "%s",
    "pyformat": "%s",
    "numeric": ":{}",
    "named": ":{}",
}

_TYPE_INFERENCE_ROWS = 100


@dataclass(frozen=True)
class ConnectionSettings:
    """A connection factory defined by plain settings, such as those in a config file.

    :param module: the name of a DB-API module, such as ``"psycopg"`` or ``"sqlite3"``.
    :param arguments: keyword arguments for the module's ``connect`` function. Excluded from ``repr``.
    :param session_sql: statements to run on every new connection.
    """

    module: str
    arguments: Mapping[str, Any] = field(default_factory=dict, repr=False)
    session_sql: Sequence[str] = ()

    def __post_init__(self) -> None:
        require_non_blank_string("module", self.module)

    @property
    def paramstyle(self) -> str:
        return importlib.import_module(self.module).paramstyle

    def __call__(self) -> Any:
        with ExitStack() as on_failure:
            connection = importlib.import_module(self.module).connect(**self.arguments)
            on_failure.callback(connection.close)
            with closing(connection.cursor()) as cursor:
                for sql in self.session_sql:
                    cursor.execute(sql)
            on_failure.pop_all()
        return connection


def connect_after_pause(connect: ConnectionFactory, retry_wait: float) -> Any:
    """Open a connection, with exponential backoff starting at ``retry_wait`` seconds on task retries.

    Spark retries failed tasks immediately, so a brief outage would otherwise exhaust all attempts. Jitter prevents
    tasks that failed together from reconnecting at the same time.
    """
    task_context = TaskContext.get()
    if task_context and task_context.attemptNumber():
        time.sleep(
            retry_wait
            * 2 ** (task_context.attemptNumber() - 1)
            * random.uniform(1, 1.5)
        )
    return connect()


class Session:
    """A context manager for a single connection, opened lazily by the first statement."""

    def __init__(
        self,
        connect: ConnectionFactory,
        paramstyle: str,
        fetch_size: int,
        /,
        **cursor_options: Any,
    ):
        self._connect = connect
        self._marker = PARAMSTYLE_PLACEHOLDERS[paramstyle]
        self._fetch_size = fetch_size
        self._cursor_options = cursor_options
        self._connection = None
        self._cursor = None

    def __enter__(self) -> Session:
        return self

    def __exit__(self, *_: object) -> None:
        try:
            self._close_cursor()
        finally:
            if self._connection is not None:
                self._connection.close()

    def reported_schema(self, statement: Statement) -> pa.Schema | None:
        """Return the query's schema, or ``None`` if the database driver doesn't report Arrow types."""
        reader = self._start(statement.wrapped("*", "WHERE 1 = 0"))
        return None if reader is None else reader.schema

    def describe(self, statement: Statement, forms: QueryForms) -> pa.Schema:
        """Return the query's schema as reported by the database driver, or infer it from sample rows."""
        if (schema := self.reported_schema(statement)) is not None:
            return schema

        def fetch_sample(query: Statement) -> list[tuple]:
            self._execute(
                self._new_cursor(),
                render_sql_template(forms.first_rows, query, n=_TYPE_INFERENCE_ROWS),
            )
            return self._cursor.fetchmany(_TYPE_INFERENCE_ROWS)

        names = [column[0] for column in self._cursor.description]
        sample_rows = fetch_sample(statement)
        fields = []
        for index, name in enumerate(names):
            non_null_rows = [row for row in sample_rows if row[index] is not None]
            if not non_null_rows and len(sample_rows) == _TYPE_INFERENCE_ROWS:
                non_null_rows = fetch_sample(
                    statement.wrapped(
                        "*", f"WHERE {_quote_identifier_if_needed(name)} IS NOT NULL"
                    )
                )
            fields.append(
                (name, _infer_arrow_type([row[index] for row in non_null_rows]))
            )
        return pa.schema(fields)

    def read(self, statement: Statement, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """Yield the result as record batches of bounded size, casting columns to ``schema`` by position."""
        if (reader := self._start(statement)) is not None:
            for batch in reader:
                yield _to_record_batch(batch.columns, schema)
        else:
            while rows := self._cursor.fetchmany(self._fetch_size):
                yield _to_record_batch(list(zip(*rows)), schema)

    def _start(self, statement: Statement) -> pa.RecordBatchReader | None:
        """Execute a query and return an Arrow reader, or ``None`` if the rows must be fetched from the cursor.

        DuckDB and ADBC cursors return columnar data, which avoids creating a Python object per value.
        """
        cursor = self._new_cursor()
        if hasattr(cursor, "to_arrow_reader") and hasattr(cursor, "sql"):
            # DuckDB only streams Arrow from a relation; execute() would first materialize the whole result in memory.
            return cursor.sql(statement.text, params=statement.params).to_arrow_reader(
                self._fetch_size
            )
        self._execute(cursor, statement)
        if hasattr(cursor, "to_arrow_reader"):
            return cursor.to_arrow_reader(self._fetch_size)
        return (
            cursor.fetch_record_batch()
            if hasattr(cursor, "fetch_record_batch")
            else None
        )

    def _execute(self, cursor: Any, statement: Statement) -> None:
        if statement.params:
            cursor.execute(self._in_own_style(statement), statement.params)
        else:
            cursor.execute(statement.text)

    def _new_cursor(self) -> Any:
        if self._connection is None:
            self._connection = self._connect()
        # Use a new cursor per statement, because server-side cursors can't be reused.
        self._close_cursor()
        self._cursor = self._connection.cursor(**self._cursor_options)
        return self._cursor

    def _close_cursor(self) -> None:
        cursor, self._cursor = self._cursor, None
        if cursor is not None:
            cursor.close()

    def _in_own_style(self, statement: Statement) -> str:
        if self._marker == "?":
            return statement.text
        sql = (
            statement.text.replace("%", "%%")
            if self._marker == "%s"
            else statement.text
        )
        return replace_placeholders(
            sql,
            (self._marker.format(index + 1) for index in range(len(statement.params))),
        )


def _quote_identifier_if_needed(name: str) -> str:
    return (
        name
        if column_name(name) == name.lower()
        else '"' + name.replace('"', '""') + '"'
    )


def _infer_arrow_type(values: Sequence) -> pa.DataType:
    """Infer the widest matching Arrow type, or string if ``values`` is empty.

    The read fails if a later value doesn't fit the inferred type.
    """
    inferred_type = pa.array(values).type
    if pa.types.is_decimal(inferred_type):
        return pa.decimal128(38, inferred_type.scale)
    return pa.string() if pa.types.is_null(inferred_type) else inferred_type


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    if len(columns) != len(schema):
        raise ValueError(
            f"the query returns {len(columns)} columns, but the schema names {schema.names}"
        )
    return pa.record_batch(
        [
            _to_arrow_array(values, target_type)
            for values, target_type in zip(columns, schema.types)
        ],
        schema=schema,
    )


def _to_arrow_array(values: Sequence | pa.Array, target_type: pa.DataType) -> pa.Array:
    # A safe cast rejects truncation (e.g. 1.5 to 1) and parses dates that the database stores as strings.
    array = values if isinstance(values, pa.Array) else pa.array(values)
    return array if array.type == target_type else array.cast(target_type)
