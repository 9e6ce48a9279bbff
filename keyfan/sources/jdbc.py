"""A database source backed by Spark's built-in JDBC reader."""

from __future__ import annotations

import threading
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import replace
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import BinaryType, DataType, LongType, StructField, StructType

from keyfan.arguments import require_non_blank_string, require_no_column_conflicts
from keyfan.arrow import create_local_dataframe
from keyfan.functions.conversion import convert_column
from keyfan.functions.keys import columns, quote_identifier
from keyfan.plans.batches import BATCH_ID_COL, Batches
from keyfan.plans.forms import render_sql_template
from keyfan.plans.scan import RangeScan, Scan
from keyfan.plans.statement import Statement, all_of, between, range_conditions
from keyfan.sources.base import StatementRenderer, Source
from keyfan.sources.dialects import (
    Dialect,
    UnsupportedLiteralError,
    Subquery,
    get_dialect,
)

# Days from 1 March of Julian year 0 to the Unix epoch, and days per Julian century.
_JULIAN_EPOCH_DAYS = 719_470
_JULIAN_CENTURY_DAYS = 36_525


class JdbcSource(Source):
    """Reads with ``spark.read.jdbc``: rows stay in the JVM, and downstream filters and projections are pushed down.

    Spark needs the SQL of every JDBC fetch at planning time. The database therefore sorts the keys, and each fetch
    queries the range from the first to the last key of its batch. The driver holds one row per fetch, regardless of
    key cardinality. Lookups, explicit keys and key sampling can't be expressed as ranges and are rejected: they need a
    :class:`DbApiSource`, which binds values on the executors.

    :param url: the JDBC URL.
    :param properties: connection properties such as ``user`` and ``password``, and options of Spark's JDBC reader
        such as ``sessionInitStatement`` or ``connectionProvider``.
    :param dialect: the database's literal formats. By default it is inferred from the URL, and missing binary and
        backslash formats are detected by probing. A key that still has no literal is selected by its row number in
        sort order. That is slow, since the fetch queries the keys again, and they must not change during the read.
    :param old_timestamps: undo the calendar rebase that Spark's reader applies to timestamps before October 1582. If
        the data has none, disable it so that downstream filters on timestamp columns are pushed down too.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        *,
        dialect: Dialect | None = None,
        old_timestamps: bool = True,
        tasks: int | None = None,
        max_connections: int | None = None,
        fetch_size: int = 10_000,
    ):
        super().__init__(
            spark, tasks=tasks, max_connections=max_connections, fetch_size=fetch_size
        )
        if not require_non_blank_string("url", url).startswith("jdbc:"):
            raise ValueError("url must start with jdbc:")
        self._url = url
        self._properties = {
            "fetchsize": str(fetch_size),
            "preferTimestampNTZ": "true",
            **(properties or {}),
        }
        self._dialect = dialect or get_dialect(url)
        self._tried_types: set[type] = set()
        self._learning = threading.RLock()
        self._old_timestamps = old_timestamps
        self.forms = self._dialect.forms

    def infer_schema(self, statement: Statement) -> StructType:
        return StructType(
            [
                StructField(field.name, field.dataType)
                for field in self._read(statement).schema
            ]
        )

    def query(self, statement: Statement, schema: StructType) -> DataFrame:
        return self._within_limit(self._deliver(self._read(statement), schema))

    def plan_spans(
        self, scan: Scan, key_schema: StructType, count_col: str | None = None
    ) -> Batches:
        """Batch the keys in the database's sort order, nulls first.

        Each batch is one row: its first and last key tuples, their row numbers, and optionally its row count.
        """
        key_types = []
        for field in key_schema:
            key_types += (
                [field.dataType, LongType()]
                if self._needs_tiebreak(field.dataType)
                else [field.dataType]
            )
        scan = self._totally_ordered(scan, key_types)
        key_cols = [f"key_{i}" for i in range(len(key_types))]
        count_cols = [count_col] if count_col else []
        schema = StructType(
            [
                *map(
                    StructField,
                    [*key_cols, *count_cols, "place"],
                    [*key_types, *[LongType()] * 2],
                )
            ]
        )
        numbered_df = self.query(
            self._numbered_keys(scan, ["COUNT(*)"] * len(count_cols)), schema
        )
        boundary_exprs = [
            f"{agg}_by({name}, place) AS {agg}_{name}"
            for agg in ("min", "max")
            for name in key_cols
        ]
        stat_exprs = [
            "min(place) AS min_place",
            "max(place) AS max_place",
            *(f"sum({name}) AS {name}" for name in count_cols),
        ]
        # The keys come from a single query. Making that explicit with coalesce(1) avoids a shuffle in the groupBy.
        grouped = numbered_df.coalesce(1).groupBy(
            F.expr(f"(place - 1) DIV {scan.batch_size} AS {BATCH_ID_COL}")
        )
        ranges_df = grouped.agg(*map(F.expr, boundary_exprs + stat_exprs))
        rows = _collect_rows(ranges_df)
        n_keys = max((row["max_place"] for row in rows), default=0)
        return Batches(
            create_local_dataframe(
                self.spark, [tuple(row.values()) for row in rows], ranges_df.schema
            ),
            n_keys,
            len(rows),
        )

    def key_condition(self, scan: Scan, batches: Batches) -> StatementRenderer:
        scan = self._totally_ordered(scan, _get_value_types(batches))
        return partial(self._batch_condition, scan, scan)

    def query_batches(
        self,
        batches: Batches,
        render: StatementRenderer,
        schema: StructType,
        tag: str | None = None,
    ) -> DataFrame:
        """Read each batch as a separate JDBC relation and union the results. Suitable for up to a few hundred batches."""
        require_no_column_conflicts(schema.names, *filter(None, [tag]))

        def add_tag(df: DataFrame, value: int | None) -> DataFrame:
            return df.withColumn(tag, lit(value).cast("bigint")) if tag else df

        batch_params = _collect_batch_params(batches, tag)
        batch_dfs = [
            add_tag(self._deliver(self._read(render([row])), schema), value)
            for value, row in batch_params
        ]
        if not batch_dfs:
            return add_tag(create_local_dataframe(self.spark, [], schema), None)
        return self._within_limit(reduce(DataFrame.union, batch_dfs))

    def fetch(self, scan: Scan, batches: Batches, tag: str | None = None) -> DataFrame:
        """Plan all fetches as partitions of a single JDBC relation when the select list allows it."""
        schema = self.row_schema(scan)
        if tag or not scan.is_row_wise:
            condition = self.key_condition(scan, batches)
            return self.query_batches(
                batches,
                lambda batch: scan.query(scan.select, condition(batch)),
                schema,
                tag,
            )
        scan = self._totally_ordered(scan, _get_value_types(batches))
        outer_scan, helper_cols = (
            (scan, []) if scan.select.strip() == "*" else self._as_derived_table(scan)
        )
        conditions = (
            self._batch_condition(scan, outer_scan, [row])
            for _, row in _collect_batch_params(batches, tag)
        )
        predicates = [
            self._dialect.inline(outer_scan.filter_and(condition)).sql
            for condition in conditions
        ]
        df = self._load(outer_scan.table, scan.prefix, predicates)
        return self._within_limit(
            self._deliver(
                df.drop(*df.columns[-len(helper_cols) :]) if helper_cols else df, schema
            )
        )

    def _needs_tiebreak(self, data_type: DataType) -> bool:
        return (
            isinstance(data_type, BinaryType) and self.forms.binary_tiebreak is not None
        )

    def _totally_ordered(self, scan: Scan, range_types: Sequence[DataType]) -> Scan:
        """Return the scan with a tiebreaker after each key that needs one. ``range_types`` includes the tiebreakers."""
        keys: list[str] = []
        for key in scan.keys:
            needs_tiebreak = self._needs_tiebreak(range_types[len(keys)])
            keys += (
                [key, self.forms.binary_tiebreak.format(key=key)]
                if needs_tiebreak
                else [key]
            )
        if isinstance(scan, RangeScan) and len(keys) > 1:
            raise TypeError(
                "this database can't read in ranges of a binary key; use keyed_scan"
            )
        return replace(scan, keys=keys)

    def _batch_condition(
        self, scan: Scan, outer_scan: Scan, batch: list[tuple]
    ) -> Statement:
        """Build the predicate for a batch, referring to the keys of ``scan`` by their names in ``outer_scan``."""
        if isinstance(scan, RangeScan):
            return outer_scan.batch_condition(batch)
        (key_range,), n_key_cols = batch, len(scan.keys)
        first_row_number, last_row_number, *split_bounds = key_range[2 * n_key_cols :]
        first_key = self._writable(scan, key_range[:n_key_cols], first_row_number)
        conditions = [
            between(
                outer_scan.keys,
                first_key,
                self._writable(
                    scan, key_range[n_key_cols : 2 * n_key_cols], last_row_number
                ),
            )
        ]
        if scan.null_keys == "drop":
            conditions.append(outer_scan.keys_present())
        return all_of(
            [
                *conditions,
                *(
                    range_conditions(outer_scan.cut_by, *split_bounds[:2])
                    if split_bounds
                    else []
                ),
            ]
        )

    def _writable(self, scan: Scan, key_tuple: tuple, row_number: int) -> tuple:
        """Return the key tuple at ``row_number``, substituting a subquery for each value that has no literal."""

        def to_value_or_subquery(key_index: int, value: object) -> object:
            if self._can_write(scan, value):
                return value
            key_query = self._numbered_keys(scan).wrapped(
                f"key_{key_index}", f"WHERE place = {row_number:d}"
            )
            return Subquery(self._dialect.inline(key_query).sql)

        return tuple(
            to_value_or_subquery(key_index, value)
            for key_index, value in enumerate(key_tuple)
        )

    def _can_write(self, scan: Scan, value: object) -> bool:
        with suppress(UnsupportedLiteralError):
            return bool(self._dialect.literal(value))
        with self._learning:
            if type(value) in self._tried_types:
                return False
            self._tried_types.add(type(value))
            self._dialect = self._dialect.learn(value, partial(self._echo, scan))
            return self._can_write(scan, value)

    def _echo(self, scan: Scan, literal: str) -> object:
        """Evaluate a literal in the database, returning ``None`` if it is rejected."""
        single_row_query = scan.query("COUNT(*) AS n", Statement("1 = 0"))
        with suppress(Py4JJavaError, PySparkException), self._turn:
            return self._read(single_row_query.wrapped(f"{literal} AS echoed")).first()[
                0
            ]
        return None

    def _numbered_keys(self, scan: Scan, aggregates: Sequence[str] = ()) -> Statement:
        order_by = ", ".join(
            f"CASE WHEN key_{i} IS NULL THEN 0 ELSE 1 END, key_{i}"
            for i in range(len(scan.keys))
        )
        return render_sql_template(
            self.forms.numbered,
            scan.without_null_keys().key_query(totals=aggregates),
            order=order_by,
        )

    def _as_derived_table(self, scan: Scan) -> tuple[Scan, list[str]]:
        """Wrap the select list in a derived table. Return a scan of all its columns and the trailing helper columns.

        Spark applies its predicates outside the select list, which may omit or shadow a key. The keys are therefore
        projected as helper columns, which are pruned before any data is transferred.
        """
        expressions = [*scan.keys, *filter(None, [scan.cut_by])]
        helper_cols = [f"split_key_{i}" for i in range(len(expressions))]
        select = ", ".join(
            [
                scan.select,
                *(f"{expr} AS {name}" for expr, name in zip(expressions, helper_cols)),
            ]
        )
        table = f"({self._dialect.inline(scan.query(select)).sql}) keyed"
        keys = helper_cols[: len(scan.keys)]
        split_col = helper_cols[-1] if scan.cut_by else None
        return (
            replace(
                scan,
                table=table,
                keys=keys,
                select="*",
                where=None,
                params=(),
                cut_by=split_col,
            ),
            helper_cols,
        )

    def _read(self, statement: Statement) -> DataFrame:
        inlined = self._dialect.inline(statement)
        return self._load(f"({inlined.sql}) fetched", inlined.prefix)

    def _load(
        self, table: str, prefix: str | None, predicates: list[str] | None = None
    ) -> DataFrame:
        reader = self.spark.read.options(**self._properties)
        if prefix:
            reader = reader.option("prepareQuery", f"{prefix}\n")
        with self._turn:
            return reader.jdbc(self._url, table, predicates=predicates)

    def _deliver(self, df: DataFrame, schema: StructType) -> DataFrame:
        """Convert ``df`` to ``schema``, preserving ``timestamp_ntz`` values as stored in the database."""
        if ntz_cols := [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]:
            _require_utc(self.spark)
            if self._old_timestamps:
                df = df.withColumns(
                    {
                        name: _undo_calendar_rebase(quote_identifier(name))
                        for name in ntz_cols
                    }
                )
        return _convert_columns_by_position(df, schema)


def _collect_batch_params(batches: Batches, tag: str | None) -> list[tuple[int, tuple]]:
    """Collect the tag and values of each batch, requiring one row per batch."""
    rows = _collect_rows(batches.rows.limit(batches.n_batches + 1))
    if len({row[BATCH_ID_COL] for row in rows}) < len(rows):
        raise ValueError(
            "a JdbcSource takes only the batches that were planned for it, which have one row each"
        )
    return [
        (
            row[tag or BATCH_ID_COL],
            tuple(value for name, value in row.items() if name != BATCH_ID_COL),
        )
        for row in rows
    ]


def _get_value_types(batches: Batches) -> list[DataType]:
    return [
        field.dataType for field in batches.rows.schema if field.name != BATCH_ID_COL
    ]


def _collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, making ``timestamp`` values timezone-aware to distinguish them from ``timestamp_ntz``."""
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return [
        row.asDict()
        | {name: row[name].astimezone() for name in timestamp_cols if row[name]}
        for row in df.collect()
    ]


def _undo_calendar_rebase(timestamp_expr: str) -> Column:
    """Undo Spark's Gregorian rebase of old dates that JDBC reads as Julian. The calendars drift 3 days per 400 years."""
    century = f"((unix_date(CAST({timestamp_expr} AS DATE)) + {_JULIAN_EPOCH_DAYS}) DIV {_JULIAN_CENTURY_DAYS})"
    shift = f"make_dt_interval(CAST({century} - {century} DIV 4 - 2 AS INT))"
    return F.expr(
        f"IF({timestamp_expr} < TIMESTAMP_NTZ '1582-10-15', {timestamp_expr} - {shift}, {timestamp_expr})"
    )


def _convert_columns_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    if len(df.columns) != len(schema):
        raise ValueError(
            f"the query returns {len(df.columns)} columns, but the schema names {schema.names}"
        )
    if df.schema.simpleString() == schema.simpleString():
        return df
    if [field.dataType for field in df.schema] == [field.dataType for field in schema]:
        return df.toDF(*schema.names)
    return df.select(
        *(
            convert_column(
                col, source_field.dataType, target_field.dataType, target_field.name
            ).alias(target_field.name)
            for col, source_field, target_field in zip(
                columns(df.columns), df.schema, schema
            )
        )
    )


def _require_utc(spark: SparkSession) -> None:
    """Require a UTC JVM time zone. JDBC reads naive timestamps as instants in that zone, so any other shifts them."""
    timezone_class = getattr(spark._jvm, "java.util.TimeZone")
    if not timezone_class.getDefault().hasSameRules(timezone_class.getTimeZone("UTC")):
        raise RuntimeError(
            "timestamps without a zone need -Duser.timezone=UTC in the Java options of all Spark processes; "
            "or set the property preferTimestampNTZ to false to read them as instants"
        )
