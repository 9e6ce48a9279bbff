"""Parameterized SQL statements that keep ``?`` placeholders separate from their bind values."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

# A question mark is a placeholder unless it is inside a string literal, a quoted identifier or a comment.
_PLACEHOLDER_PATTERN = re.compile(
    r"""'[^']*'|"[^"]*"|`[^`]*`|--[^\n]*|/\*.*?\*/|(\?)""", re.DOTALL
)
_IDENTIFIER_REGEX = r'(?:[^\W\d]\w*|"[^",]+"|`[^`,]+`)'
_COLUMN_PATTERN = re.compile(rf"\s*(?:{_IDENTIFIER_REGEX}\.)*({_IDENTIFIER_REGEX})\s*")

# The largest IN list supported by all common databases.
_MAX_IN_LIST_SIZE = 1000


@dataclass(frozen=True)
class Statement:
    """A SQL query or predicate, with one bind value in ``params`` per placeholder.

    Put ``WITH`` clauses in ``prefix`` so they stay at the top level when the query is wrapped as a subquery.
    """

    sql: str
    params: tuple = ()
    prefix: str | None = None

    @property
    def text(self) -> str:
        return f"{self.prefix}\n{self.sql}" if self.prefix else self.sql

    def wrapped(self, select: str, suffix: str = "") -> Statement:
        """Wrap this query as a subquery, appending the clauses in ``suffix`` to the outer query."""
        return replace(
            self, sql=f"SELECT {select} FROM ({self.sql}) derived {suffix}".rstrip()
        )


def split_at_placeholders(sql: str) -> list[str]:
    """Split ``sql`` at its placeholders, returning n + 1 fragments for n placeholders."""
    fragments, start = [], 0
    for match in _PLACEHOLDER_PATTERN.finditer(sql):
        if match.group(1):
            fragments.append(sql[start : match.start()])
            start = match.end()
    return [*fragments, sql[start:]]


def count_placeholders(sql: str) -> int:
    return len(split_at_placeholders(sql)) - 1


def replace_placeholders(sql: str, replacements: Iterable[str]) -> str:
    """Replace each placeholder in order. The replacements are not themselves scanned for placeholders."""
    first, *rest = split_at_placeholders(sql)
    return first + "".join(
        text + fragment for text, fragment in zip(replacements, rest, strict=True)
    )


def column_name(expression: str) -> str | None:
    """Return the unquoted, unqualified column name, or ``None`` if ``expression`` is not a column reference."""
    match = _COLUMN_PATTERN.fullmatch(expression)
    return match.group(1).strip('"`') if match else None


def as_operand(expression: str) -> str:
    """Parenthesize ``expression`` unless it is a column reference, so it is safe to use with any operator."""
    return expression if column_name(expression) else f"({expression})"


def all_of(conditions: Sequence[Statement]) -> Statement:
    return _combine_conditions("AND", conditions or [Statement("1 = 1")])


def any_of(conditions: Sequence[Statement]) -> Statement:
    return _combine_conditions("OR", conditions)


def matching(keys: Sequence[str], tuples: Sequence[tuple]) -> Statement:
    """Build a null-safe predicate that matches ``keys`` against any of ``tuples``.

    Tuples that differ only in the highest-cardinality key share an ``IN`` list, because databases optimize long
    ``OR`` chains poorly.
    """
    in_index = max(
        range(len(keys)), key=lambda index: len({values[index] for values in tuples})
    )
    group_keys = [*keys[:in_index], *keys[in_index + 1 :]]
    groups: dict[tuple, list] = {}
    for values in tuples:
        groups.setdefault((*values[:in_index], *values[in_index + 1 :]), []).append(
            values[in_index]
        )
    return any_of(
        [
            all_of(
                [
                    *(
                        _in_list_condition(key, [value])
                        for key, value in zip(group_keys, group_values)
                    ),
                    _in_list_condition(keys[in_index], in_values),
                ]
            )
            for group_values, in_values in groups.items()
        ]
    )


def between(keys: Sequence[str], lower: tuple, upper: tuple) -> Statement:
    """Build a predicate for ``lower <= keys <= upper``, using lexicographic order with nulls first."""
    if lower == upper:
        return matching(keys, [lower])
    key = as_operand(keys[0])
    low = lower[0]
    high = upper[0]
    if low == high:
        return all_of(
            [
                _in_list_condition(keys[0], [low]),
                between(keys[1:], lower[1:], upper[1:]),
            ]
        )
    if low is None:
        conditions = [Statement(f"{key} <= ? OR {key} IS NULL", (high,))]
    else:
        conditions = [Statement(f"{key} >= ? AND {key} <= ?", (low, high))]
    if len(keys) > 1:
        conditions += [
            _inclusive_bound_condition(keys, ">", lower),
            _inclusive_bound_condition(keys, "<", upper),
        ]
    return all_of(conditions)


def range_conditions(expression: str, lower: object, upper: object) -> list[Statement]:
    """Build the predicates for ``lower <= expression < upper``.

    ``None`` means unbounded. A range with no lower bound also includes nulls.
    """
    operand, conditions = as_operand(expression), []
    if lower is not None:
        conditions.append(Statement(f"{operand} >= ?", (lower,)))
    if upper is not None:
        conditions.append(
            Statement(
                (
                    f"{operand} < ? OR {operand} IS NULL"
                    if lower is None
                    else f"{operand} < ?"
                ),
                (upper,),
            )
        )
    return conditions


def _inclusive_bound_condition(
    keys: Sequence[str], operator: str, bound: tuple
) -> Statement:
    key = as_operand(keys[0])
    equality = _in_list_condition(keys[0], bound[:1])
    conditions = [
        (
            all_of(
                [equality, _inclusive_bound_condition(keys[1:], operator, bound[1:])]
            )
            if len(keys) > 1
            else equality
        )
    ]
    if bound[0] is not None:
        conditions.append(
            Statement(
                f"{key} > ?" if operator == ">" else f"{key} < ? OR {key} IS NULL",
                bound[:1],
            )
        )
    elif operator == ">":
        conditions.append(Statement(f"{key} IS NOT NULL"))
    return any_of(conditions)


def _in_list_condition(key: str, values: Sequence) -> Statement:
    non_null_values = tuple(value for value in values if value is not None)
    conditions = []
    for start in range(0, len(non_null_values), _MAX_IN_LIST_SIZE):
        chunk = non_null_values[start : start + _MAX_IN_LIST_SIZE]
        comparison = "= ?" if len(chunk) == 1 else f"IN ({', '.join('?' * len(chunk))})"
        conditions.append(Statement(f"{as_operand(key)} {comparison}", chunk))
    if len(non_null_values) < len(values):
        conditions.append(Statement(f"{as_operand(key)} IS NULL"))
    return any_of(conditions)


def _combine_conditions(operator: str, conditions: Sequence[Statement]) -> Statement:
    # Build a balanced tree to stay within database limits on expression depth.
    if len(conditions) == 1:
        return conditions[0]
    middle = len(conditions) // 2
    left = _combine_conditions(operator, conditions[:middle])
    right = _combine_conditions(operator, conditions[middle:])
    return Statement(
        f"({left.sql}) {operator} ({right.sql})", left.params + right.params
    )
