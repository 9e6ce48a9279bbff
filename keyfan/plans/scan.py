"""Scan definitions: what to read from a database and how to partition the read."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field, replace
from typing import Literal

from keyfan.arguments import (
    SchemaLike,
    require_positive_int,
    require_non_blank_string,
    require_non_blank_strings,
)
from keyfan.plans.statement import (
    Statement,
    all_of,
    column_name,
    count_placeholders,
    matching,
    as_operand,
    range_conditions,
)


@dataclass(frozen=True)
class Scan:
    """A read of a single relation, partitioned by key values. Options are validated on construction.

    All SQL fragments use the source database's dialect. They are trusted and sent verbatim, so pass untrusted
    values through ``params``.

    :param table: the ``FROM`` clause target: a table, an aliased subquery, or a name defined in ``prefix``.
    :param keys: columns or expressions of the relation to partition by. They never refer to aliases in ``select``.
    :param select: the select list. It is evaluated per fetch, so aggregates, window functions and ``DISTINCT``
        only see the rows of that fetch.
    :param where: a filter applied to key discovery and to every fetch.
    :param params: one bind value for each ``?`` placeholder in ``where``.
    :param prefix: SQL prepended to every statement, usually a ``WITH`` clause.
    :param batch_size: the number of key tuples per fetch.
    :param null_keys: whether to keep or drop rows with a null in any key.
    :param many_keys: discover keys in parallel over ranges of the first key instead of with a single query. Use it
        when there are millions of keys, and put the highest-cardinality key first.
    :param cut_by: a high-cardinality column or expression, such as an id, used to split oversized batches into
        ranges that are fetched in parallel. The select list must be row-wise.
    :param implied: a function returning a redundant predicate that holds for all rows of a batch of key tuples. It is
        added to the fetch so the database can use an index or prune partitions even when the key is an expression.
    :param row_wise: declares that the result is independent of how rows are batched, e.g. when ``select`` maps rows
        one-to-one. This lets a JDBC source plan all fetches as one relation. Not needed for plain columns.
    :param schema: the result's column names and types, matched by position. Inferred from the source by default.
    :param key_types: Spark types by key expression, overriding the inferred types.
    """

    table: str
    keys: Sequence[str]
    _: KW_ONLY
    select: str = "*"
    where: str | None = None
    params: Sequence = ()
    prefix: str | None = None
    batch_size: int = 1
    null_keys: Literal["keep", "drop"] = "keep"
    many_keys: bool = False
    cut_by: str | None = None
    implied: Callable[[Sequence[tuple]], Statement] | None = None
    row_wise: bool = False
    schema: SchemaLike | None = None
    key_types: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        require_non_blank_string("table", self.table)
        require_non_blank_strings("keys", self.keys)
        require_non_blank_string("select", self.select)
        require_positive_int("batch_size", self.batch_size)
        for name in ("where", "prefix", "cut_by"):
            if getattr(self, name) is not None:
                require_non_blank_string(name, getattr(self, name))
        if self.null_keys not in ("keep", "drop"):
            raise ValueError(
                f"null_keys must be 'keep' or 'drop', got {self.null_keys!r}"
            )
        if count_placeholders(self.where or "") != len(self.params):
            raise ValueError(
                f"where needs one ? for each of the {len(self.params)} params"
            )
        static_fragments = [
            self.table,
            self.select,
            self.prefix,
            self.cut_by,
            *self.keys,
        ]
        if any(count_placeholders(fragment or "") for fragment in static_fragments):
            raise ValueError("only where may hold ? markers")
        if self.cut_by and not self.is_row_wise:
            raise ValueError(
                "cut_by divides a key's rows between fetches, so the select list must be row-wise"
            )

    @property
    def key_names(self) -> list[str]:
        """The DataFrame column name of each key, falling back to ``key_<index>`` if it has no unique name."""
        names = [column_name(key) for key in self.keys]
        return [
            name if name and names.count(name) == 1 else f"key_{index}"
            for index, name in enumerate(names)
        ]

    @property
    def single_key(self) -> str:
        """The scan's only key, for reads that don't support composite keys."""
        if len(self.keys) != 1:
            raise ValueError(f"this read takes a single key, got {list(self.keys)}")
        return self.keys[0]

    @property
    def is_row_wise(self) -> bool:
        return (
            self.row_wise
            or self.select.strip() == "*"
            or all(map(column_name, self.select.split(",")))
        )

    def narrowed(self, condition: str, *params: object) -> Scan:
        """Return a copy of this scan with an additional filter."""
        combined = self.filter_and(Statement(condition, params))
        return replace(self, where=combined.sql, params=combined.params)

    def without_null_keys(self) -> Scan:
        """Return this scan with the ``null_keys`` option applied as an explicit filter."""
        return (
            self if self.null_keys == "keep" else self.narrowed(self.keys_present().sql)
        )

    def keys_present(self) -> Statement:
        return Statement(
            " AND ".join(f"{as_operand(key)} IS NOT NULL" for key in self.keys)
        )

    def split_on(self, keys: Sequence[str], batch_size: int = 1) -> Scan:
        """Return a scan of the same rows, partitioned by different keys."""
        defaults = {
            "null_keys": "keep",
            "many_keys": False,
            "cut_by": None,
            "implied": None,
        }
        return replace(self, keys=keys, batch_size=batch_size, **defaults)

    def filter_and(self, *conditions: Statement) -> Statement | None:
        """Combine the scan's filter and ``conditions`` with ``AND``, or return ``None`` if there are neither."""
        scan_filters = [Statement(self.where, tuple(self.params))] if self.where else []
        return (
            all_of([*conditions, *scan_filters]) if conditions or scan_filters else None
        )

    def query(self, select: str, *conditions: Statement) -> Statement:
        """Build a query over the filtered relation."""
        sql = f"SELECT {select} FROM {self.table}"
        if condition := self.filter_and(*conditions):
            return Statement(
                f"{sql} WHERE {condition.sql}", condition.params, self.prefix
            )
        return Statement(sql, prefix=self.prefix)

    def fetch_query(self, batch: Sequence[tuple]) -> Statement:
        """Build the query that fetches the rows of one batch."""
        return self.query(self.select, self.batch_condition(batch))

    def batch_condition(self, batch: Sequence[tuple]) -> Statement:
        """Build the predicate that selects the rows for a batch of key tuples.

        In a range-split batch, every key tuple is followed by the same lower and upper ``cut_by`` bounds.
        """
        num_keys = len(self.keys)
        key_tuples = [row[:num_keys] for row in batch]
        conditions = [matching(self.keys, key_tuples)]
        if self.implied:
            conditions.append(self.implied(key_tuples))
        if bounds := batch[0][num_keys : num_keys + 2]:
            conditions += range_conditions(self.cut_by, *bounds)
        return all_of(conditions)

    def values_query(self, expression: str, *conditions: Statement) -> Statement:
        """Build a query for the non-null values of ``expression``, aliased as ``cut``."""
        return self.query(
            f"{expression} AS cut",
            *conditions,
            Statement(f"{as_operand(expression)} IS NOT NULL"),
        )

    def key_query(
        self, *conditions: Statement, totals: Sequence[str] = ()
    ) -> Statement:
        """Build a query for the distinct key tuples, each followed by the aggregates in ``totals``."""
        aliased_keys = ", ".join(
            f"{key} AS key_{index}" for index, key in enumerate(self.keys)
        )
        if not totals:
            return self.query(f"DISTINCT {aliased_keys}", *conditions)
        aggregates = ", ".join(
            f"{total} AS total_{index}" for index, total in enumerate(totals)
        )
        base_query = self.query(f"{aliased_keys}, {aggregates}", *conditions)
        return replace(
            base_query, sql=f"{base_query.sql} GROUP BY {', '.join(self.keys)}"
        )


class RangeScan(Scan):
    """A range-partitioned scan: each batch holds lower and upper bounds on the first key instead of key tuples."""

    def batch_condition(self, batch: Sequence[tuple]) -> Statement:
        (bounds,) = batch
        return all_of(range_conditions(self.keys[0], *bounds))
