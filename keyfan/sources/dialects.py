"""Dialect-specific rendering of values as SQL literals.

Spark's JDBC reader takes statements as text and can't bind parameters. Key values are arbitrary data, so they are
rendered as literals that round-trip exactly and are escaped against SQL injection. A value with no safe literal
representation is rejected.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, datetime, timezone
from decimal import Decimal

from keyfan.plans.forms import QueryForms
from keyfan.plans.statement import Statement, count_placeholders, replace_placeholders

# JDBC's hybrid calendar skips the ten days before 15 October 1582 and shifts those dates forward by ten days.
_MIN_SAFE_GREGORIAN_DATE = date(1582, 10, 25)

# Literals whose syntax varies by database: the Python types, a probe value, and the candidate formats.
_LITERAL_FORMAT_CANDIDATES = {
    "backslash_text": (str, r"a\\n", ["'{plain}'", "'{doubled}'"]),
    "binary": (
        bytes | bytearray,
        b"\x00\xff",
        ["X'{}'", "BX'{}'", "0x{}", "DECODE('{}', 'hex')", "HEXTORAW('{}')"],
    ),
}


class UnsupportedLiteralError(ValueError):
    """Raised when a dialect can't render a value as a safe, exact literal."""


@dataclass(frozen=True)
class Subquery:
    """A scalar subquery used in place of a value that has no literal representation."""

    sql: str


@dataclass(frozen=True)
class Dialect:
    """The literal formats of one database. The defaults are standard SQL.

    ``backslash_text`` is for strings containing a backslash, which some databases treat as an escape, depending on
    their settings. It may use ``{plain}``, ``{doubled}`` or ``{hex}``. ``instant`` is for timezone-aware timestamps
    and receives the time in UTC. A format of ``None`` rejects such values.
    """

    text: str = "'{}'"
    backslash_text: str | None = None
    binary: str | None = None
    date: str = "DATE '{}'"
    timestamp: str = "TIMESTAMP '{}'"
    instant: str | None = None
    double: str = "{}"
    booleans: tuple[str, str] = ("FALSE", "TRUE")
    forms: QueryForms = QueryForms()

    def inline(self, statement: Statement) -> Statement:
        """Return the statement with each placeholder replaced by a literal."""
        literals = [self.literal(value) for value in statement.params]
        prefix = statement.prefix or ""
        n_prefix_params = count_placeholders(prefix)
        sql = replace_placeholders(statement.sql, literals[n_prefix_params:])
        return Statement(
            sql, prefix=replace_placeholders(prefix, literals[:n_prefix_params])
        )

    def learn(self, value: object, evaluate: Callable[[str], object]) -> Dialect:
        """Return this dialect with the first known string or binary format for ``value`` that round-trips, if any.

        ``evaluate`` evaluates a literal in the database. Only a safe probe value is sent, never ``value`` itself.
        """
        for name, (value_types, probe, formats) in _LITERAL_FORMAT_CANDIDATES.items():
            if isinstance(value, value_types):
                candidates = (replace(self, **{name: fmt}) for fmt in formats)
                return next(
                    (
                        dialect
                        for dialect in candidates
                        if evaluate(dialect.literal(probe)) == probe
                    ),
                    self,
                )
        return self

    def literal(self, value: object) -> str:
        match value:
            case None:
                return "NULL"
            case Subquery(sql):
                return f"({sql})"
            case bool():
                return self.booleans[value]
            case int() | Decimal() if Decimal(value).is_finite():
                return _parenthesize_negative(format(Decimal(value), "f"))
            case float() if math.isfinite(value):
                return _parenthesize_negative(self.double.format(f"{value:.16E}"))
            case str() if "\\" not in value:
                return self.text.format(value.replace("'", "''"))
            case str() if self.backslash_text:
                plain = value.replace("'", "''")
                doubled = plain.replace("\\", "\\\\")
                return self.backslash_text.format(
                    plain=plain, doubled=doubled, hex=value.encode().hex()
                )
            case bytes() | bytearray() if self.binary:
                return self.binary.format(value.hex())
            case datetime(tzinfo=None) if value.date() >= _MIN_SAFE_GREGORIAN_DATE:
                return self.timestamp.format(
                    value.isoformat(sep=" ", timespec="microseconds")
                )
            case datetime() if value.tzinfo and self.instant:
                utc_value = value.astimezone(timezone.utc).replace(tzinfo=None)
                return self.instant.format(
                    utc_value.isoformat(sep=" ", timespec="microseconds")
                )
            case date() if (
                not isinstance(value, datetime) and value >= _MIN_SAFE_GREGORIAN_DATE
            ):
                return self.date.format(value.isoformat())
        raise UnsupportedLiteralError(
            f"{value!r} has no safe literal in this dialect; give a Dialect or use a DbApiSource"
        )


def _parenthesize_negative(number: str) -> str:
    # After a minus sign in the statement, a second one would start a SQL comment.
    return f"({number})" if number.startswith("-") else number


def _build_sampling_forms(
    random_expr: str, limit_clause: str = "FETCH FIRST {n:d} ROWS ONLY"
) -> QueryForms:
    return QueryForms(
        sample=f"SELECT cut FROM ({{query}}) listed ORDER BY {random_expr} {limit_clause}"
    )


# Derby has no NTILE, and its ROW_NUMBER takes no ORDER BY. Its binary ordering is also inconsistent:
# X'61' < X'6100' < X'6120' = X'61'.
_DERBY_FORMS = replace(
    _build_sampling_forms("RANDOM()"),
    tiles="""
        SELECT cut, (place - 1) * {n:d} / (SELECT COUNT(*) FROM ({query}) counted) AS tile
        FROM (
            SELECT cut, ROW_NUMBER() OVER () AS place FROM (SELECT cut FROM ({query}) drawn ORDER BY cut) sorted
        ) placed""",
    numbered="""
        SELECT sorted.*, ROW_NUMBER() OVER () AS place FROM (SELECT * FROM ({query}) listed ORDER BY {order}) sorted""",
    binary_tiebreak="LENGTH({key})",
)

# Dialects keyed by JDBC URL subprotocol.
_TIMESTAMP_TZ_TEMPLATE = "TIMESTAMP WITH TIME ZONE '{}+00:00'"
_MYSQL = Dialect(
    backslash_text="_utf8mb4 X'{hex}'",
    binary="X'{}'",
    forms=_build_sampling_forms("RAND()", "LIMIT {n:d}"),
)
DIALECTS = {
    "db2": Dialect(
        backslash_text="'{plain}'",
        binary="BX'{}'",
        forms=_build_sampling_forms("RAND()"),
    ),
    "derby": Dialect(
        backslash_text="'{plain}'",
        binary="X'{}'",
        date="DATE('{}')",
        timestamp="TIMESTAMP('{}')",
        forms=_DERBY_FORMS,
    ),
    "h2": Dialect(
        backslash_text="'{plain}'", binary="X'{}'", instant=_TIMESTAMP_TZ_TEMPLATE
    ),
    "mariadb": _MYSQL,
    "mysql": _MYSQL,
    "oracle": Dialect(
        backslash_text="'{plain}'",
        binary="HEXTORAW('{}')",
        instant="TIMESTAMP '{} +00:00'",
        double="{}D",
        booleans=("0", "1"),
        forms=_build_sampling_forms("DBMS_RANDOM.VALUE"),
    ),
    "postgresql": Dialect(
        backslash_text="E'{doubled}'",
        binary="DECODE('{}', 'hex')",
        instant=_TIMESTAMP_TZ_TEMPLATE,
        double="CAST('{}' AS DOUBLE PRECISION)",
    ),
    "sqlite": Dialect(
        backslash_text="'{plain}'", binary="X'{}'", date="'{}'", timestamp="'{}'"
    ),
    "sqlserver": Dialect(
        text="N'{}'",
        backslash_text="N'{plain}'",
        binary="0x{}",
        date="CAST('{}' AS DATE)",
        timestamp="CAST('{}' AS DATETIME2)",
        instant="CAST('{} +00:00' AS DATETIMEOFFSET)",
        booleans=("0", "1"),
        forms=_build_sampling_forms(
            "NEWID()", "OFFSET 0 ROWS FETCH FIRST {n:d} ROWS ONLY"
        ),
    ),
}


def get_dialect(url: str) -> Dialect:
    return DIALECTS.get(url.split(":")[1].lower(), Dialect())
