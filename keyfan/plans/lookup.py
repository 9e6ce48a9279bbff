"""Parameterised lookup queries to run for each input row."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass

from keyfan.arguments import (
    SchemaLike,
    require_positive_int,
    require_non_blank_string,
    require_non_blank_strings,
)
from keyfan.plans.statement import (
    Statement,
    column_name,
    count_placeholders,
    replace_placeholders,
)

Request = tuple[int, tuple]
"""A request number, used to match result rows to the request, and the request's parameter values."""


@dataclass(frozen=True)
class Lookup:
    """A query with ``?`` placeholders and the input columns bound to them. Validated on construction.

    :param sql: the query for a single request, in the database's SQL dialect.
    :param bind: the input column for each placeholder, in order. A column may appear more than once.
    :param prefix: SQL to prepend to every statement, usually a ``WITH`` clause.
    :param batch_size: the number of requests per statement. Each is still evaluated independently.
    :param lateral: send each batch as a table with a ``LATERAL`` join to the query, which the database plans once and
        can execute as a join. The default, a ``UNION ALL`` with one copy of the query per request, works everywhere.
    :param arrays: bind the request table as one array per column instead of a ``VALUES`` list, which keeps the
        statement short at any batch size. Requires ``UNNEST`` and a DB-API driver that can bind lists.
    :param bind_types: the SQL types of the request table's columns, so that all-null columns are still typed. By
        default they are derived from the input schema.
    :param in_ranges: range-partition the requests so that each task queries a narrow part of the table. A frequent
        request spans a proportional number of tasks. This samples the input first, so stage inputs that are expensive
        to compute. If false, requests are distributed evenly, which is better when a few return very large results.
    :param schema: names and types of the result columns, by position. By default they are inferred from the source.
    """

    sql: str
    bind: Sequence[str]
    _: KW_ONLY
    prefix: str | None = None
    batch_size: int = 1
    lateral: bool = False
    arrays: bool = False
    bind_types: Sequence[str] = ()
    in_ranges: bool = True
    schema: SchemaLike | None = None

    def __post_init__(self) -> None:
        require_positive_int("batch_size", self.batch_size)
        if count_placeholders(require_non_blank_string("sql", self.sql)) != len(
            require_non_blank_strings("bind", self.bind)
        ):
            raise ValueError(
                f"sql needs one ? for each of the {len(self.bind)} bound columns"
            )
        if self.prefix is not None and count_placeholders(
            require_non_blank_string("prefix", self.prefix)
        ):
            raise ValueError("only sql may hold ? markers")
        if self.arrays and not self.lateral:
            raise ValueError("only a lateral lookup can bind arrays")

    def query(self, requests: Sequence[Request]) -> Statement:
        """Build one query for a batch of requests. Each result row starts with its request number."""
        return (
            self._lateral_query(requests)
            if self.lateral
            else self._union_query(requests)
        )

    def _union_query(self, requests: Sequence[Request]) -> Statement:
        branches = (
            f"SELECT {request_no} AS request_no, answer.* FROM ({self.sql}) answer"
            for request_no, _ in requests
        )
        return Statement(
            " UNION ALL ".join(branches), _flatten_params(requests), self.prefix
        )

    def _lateral_query(self, requests: Sequence[Request]) -> Statement:
        request_table = _request_table(requests, self.bind_types, self.arrays)
        bind_names = [f"bound_{i}" for i in range(len(self.bind))]
        subquery = replace_placeholders(
            self.sql, (f"request.{name}" for name in bind_names)
        )
        return Statement(
            f"SELECT request.request_no, answer.* FROM ({request_table.sql}) request (request_no, {', '.join(bind_names)}), "
            f"LATERAL ({subquery}) answer",
            request_table.params,
            self.prefix,
        )


@dataclass(frozen=True)
class SetLookup:
    """A set-based lookup that joins against a whole batch of requests. Suits databases that scan rather than seek.

    :param sql: a query that can reference the ``request`` table, which has ``request_no`` and the columns in ``bind``.
        It must select ``request_no`` first, followed by the result columns.
    :param bind: the input columns to send.
    :param batch_size: the number of requests per statement.
    :param arrays: see :class:`Lookup`.
    :param bind_types: see :class:`Lookup`.
    :param in_ranges: see :class:`Lookup`.
    :param schema: names and types of the result columns, by position. By default they are inferred from the source.
    """

    sql: str
    bind: Sequence[str]
    _: KW_ONLY
    batch_size: int = 1000
    arrays: bool = False
    bind_types: Sequence[str] = ()
    in_ranges: bool = True
    schema: SchemaLike | None = None

    def __post_init__(self) -> None:
        require_positive_int("batch_size", self.batch_size)
        if count_placeholders(require_non_blank_string("sql", self.sql)):
            raise ValueError(
                "sql must read the table request instead of holding ? markers"
            )
        if not all(
            column_name(name) == name
            for name in require_non_blank_strings("bind", self.bind)
        ):
            raise ValueError(
                f"the bound columns need plain names, got {list(self.bind)}"
            )

    def query(self, requests: Sequence[Request]) -> Statement:
        """Build one query for a batch of requests. Each result row starts with its request number."""
        request_table = _request_table(requests, self.bind_types, self.arrays)
        return Statement(
            self.sql,
            request_table.params,
            f"WITH request (request_no, {', '.join(self.bind)}) AS ({request_table.sql})",
        )


AnyLookup = Lookup | SetLookup


def _request_table(
    requests: Sequence[Request], bind_types: Sequence[str], as_arrays: bool
) -> Statement:
    if as_arrays:
        arrays = tuple(
            map(list, zip(*((request_no, *values) for request_no, values in requests)))
        )
        return Statement(
            "SELECT "
            + ", ".join(
                f"UNNEST(CAST(? AS {sql_type}[]))"
                for sql_type in ["BIGINT", *bind_types]
            ),
            arrays,
        )
    placeholders = ", ".join(f"CAST(? AS {sql_type})" for sql_type in bind_types)
    return Statement(
        "VALUES "
        + ", ".join(f"({request_no}, {placeholders})" for request_no, _ in requests),
        _flatten_params(requests),
    )


def _flatten_params(requests: Sequence[Request]) -> tuple:
    return tuple(value for _, values in requests for value in values)
