"""Dialect-specific SQL templates used to plan reads."""

from __future__ import annotations

from dataclasses import dataclass, replace

from keyfan.plans.statement import Statement


@dataclass(frozen=True)
class QueryForms:
    """SQL templates that wrap a ``{query}``. The defaults work for PostgreSQL, DuckDB and SQLite.

    :param first_rows: limits the query to any ``{n}`` rows.
    :param sample: selects ``{n}`` random values of the ``cut`` column, or all if there are fewer. The database only
        needs to buffer those values. Block sampling, where supported, also avoids the full scan.
    :param tiles: selects ``cut`` and, as ``tile``, its bucket number among ``{n}`` equal-sized quantile buckets.
    :param numbered: selects all columns, followed by ``place``, the 1-based row number in the given ``{order}``.
    :param binary_tiebreak: a secondary sort expression for a binary ``{key}`` whose native ordering isn't transitive.
    """

    first_rows: str = "SELECT * FROM ({query}) listed LIMIT {n:d}"
    sample: str = "SELECT cut FROM ({query}) listed ORDER BY RANDOM() LIMIT {n:d}"
    tiles: str = (
        "SELECT cut, NTILE({n:d}) OVER (ORDER BY cut) AS tile FROM ({query}) drawn"
    )
    numbered: str = (
        "SELECT listed.*, ROW_NUMBER() OVER (ORDER BY {order}) AS place FROM ({query}) listed"
    )
    binary_tiebreak: str | None = None


def render_sql_template(template: str, query: Statement, **fields: object) -> Statement:
    return replace(
        query,
        sql=template.format(query=query.sql, **fields),
        params=query.params * template.count("{query}"),
    )
