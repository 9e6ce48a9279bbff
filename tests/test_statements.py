"""Tests for SQL statement generation and validation that run without Spark."""

import sqlite3
from contextlib import closing
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from keyfan import Dialect, Lookup, Scan, SetLookup
from keyfan.plans.statement import (
    Statement,
    between,
    column_name,
    count_placeholders,
    replace_placeholders,
    matching,
)
from keyfan.sources.dialects import get_dialect
from tests.results import bag

TIMESTAMP_TZ_TYPE = "TIMESTAMP WITH TIME ZONE"

key_values = st.sampled_from([None, "", "a", "A", "?", "'"])
key_tuples = st.tuples(key_values, st.sampled_from([None, 0, 1, 2]), key_values)


def select(rows, statement):
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute("CREATE TABLE t (a, b, c)")
        connection.executemany("INSERT INTO t VALUES (?, ?, ?)", rows)
        return connection.execute(statement.text, statement.params).fetchall()


@given(
    st.lists(key_tuples, max_size=40),
    st.lists(key_tuples, min_size=1, max_size=20, unique=True),
)
def test_fetch_matches_composite_keys_with_null_safe_equality(rows, keys):
    fetched = select(rows, Scan("t", ["a", "b", "c"]).fetch_query(keys))
    assert bag(fetched) == bag(row for row in rows if row in keys)


@given(st.lists(key_tuples, max_size=40), key_tuples, key_tuples)
def test_composite_key_range_is_inclusive_with_nulls_first(rows, key1, key2):
    def sort_key(row):
        return [(value is not None, value) for value in row]

    low, high = sorted([key1, key2], key=sort_key)
    fetched = select(
        [*rows, key1, key2],
        Scan("t", ["a"]).query("*", between(["a", "b", "c"], low, high)),
    )
    assert bag(fetched) == bag(
        row
        for row in [*rows, key1, key2]
        if sort_key(low) <= sort_key(row) <= sort_key(high)
    )


def test_large_composite_key_batch_stays_within_expression_depth_limit():
    rows = [(i, i, i) for i in range(1500)]
    assert bag(select(rows, Scan("t", ["a", "b", "c"]).fetch_query(rows))) == bag(rows)


def test_in_lists_are_limited_to_1000_values():
    condition = matching(["a"], [(i,) for i in range(2500)])
    assert [in_list.count("?") for in_list in condition.sql.split("IN")[1:]] == [
        1000,
        1000,
        500,
    ]


def test_key_expression_takes_precedence_over_comparison():
    rows = [(0, 0, 0), (1, 0, 0), (0, 1, 0)]
    assert select(rows, Scan("t", ["a OR b"]).fetch_query([(0,)])) == [(0, 0, 0)]


def test_combined_filters_preserve_grouping_and_parameter_order():
    scan = Scan("t", ["a"], where="b = ? OR b = ?", params=(1, 2)).narrowed(
        "c = ? OR c IS NULL", "x"
    )
    rows = [
        ("k", 1, "x"),
        ("k", 2, None),
        ("k", 3, "x"),
        ("other", 2, "x"),
        ("k", 1, "y"),
    ]
    assert select(rows, scan.fetch_query([("k",)])) == rows[:2]


def test_question_marks_in_quotes_and_comments_are_not_placeholders():
    sql = "SELECT 'it''s ?', \"what?\", ? /* why? */ FROM t -- really?\nWHERE a = ?"
    assert count_placeholders(sql) == 2
    assert replace_placeholders(sql, ["'?'", "2"]) == sql.replace(
        ", ? /*", ", '?' /*"
    ).replace("a = ?", "a = 2")


@pytest.mark.parametrize(
    "expression, name",
    [
        ("a", "a"),
        (' t."Site Code" ', "Site Code"),
        ("s.t.`a`", "a"),
        ("a + 1", None),
        ("f(a)", None),
        ("1", None),
    ],
)
def test_column_names(expression, name):
    assert column_name(expression) == name


def test_keys_without_unique_name_are_named_by_position():
    assert Scan("t", ["a", "b % 2", "x.c", "y.c"]).key_names == [
        "a",
        "key_1",
        "key_2",
        "key_3",
    ]


@pytest.mark.parametrize(
    "select_list, row_wise",
    [
        ("*", True),
        ("a, t.b", True),
        ("DISTINCT a", False),
        ("a, COUNT(*) OVER ()", False),
    ],
)
def test_only_plain_column_projections_are_inferred_as_row_wise(select_list, row_wise):
    assert Scan("t", ["a"], select=select_list).is_row_wise == row_wise


@pytest.mark.parametrize(
    "mistake",
    [
        {"table": None},
        {"table": " "},
        {"keys": []},
        {"keys": "a"},
        {"keys": ["a", ""]},
        {"select": None},
        {"batch_size": 0},
        {"batch_size": 1.5},
        {"null_keys": "skip"},
        {"where": "a = ?"},
        {"params": [1]},
        {"select": "? AS x"},
        {"prefix": ""},
        {"select": "COUNT(*)", "cut_by": "b"},
    ],
    ids=str,
)
def test_scan_rejects_invalid_settings(mistake):
    with pytest.raises(ValueError):
        Scan(**{"table": "t", "keys": ["a"], **mistake})


@pytest.mark.parametrize(
    "build",
    [
        lambda: Lookup("", ["a"]),
        lambda: Lookup("SELECT 1", []),
        lambda: Lookup("SELECT ?, ?", ["a"]),
        lambda: Lookup("SELECT ?", ["a"], batch_size=0),
        lambda: Lookup("SELECT ?", ["a"], prefix="WITH x AS (SELECT ?)"),
        lambda: Lookup("SELECT ?", ["a"], arrays=True),
        lambda: SetLookup("SELECT ?", ["a"]),
        lambda: SetLookup("SELECT * FROM request", ["a b"]),
    ],
)
def test_lookup_rejects_invalid_settings(build):
    with pytest.raises(ValueError):
        build()


@given(
    st.text(st.characters(codec="utf-8", exclude_characters="\0"))
    | st.binary()
    | st.integers(-(2**62), 2**62)
)
def test_literals_round_trip(value):
    assert select(
        [], get_dialect("jdbc:sqlite:").inline(Statement("SELECT ?", (value,)))
    ) == [(value,)]


@given(st.floats(allow_nan=False, allow_infinity=False))
def test_float_literal_preserves_precision(value):
    assert float(Dialect().literal(value).strip("()")) == value


@pytest.mark.parametrize(
    "product, value, literal",
    [
        ("postgresql", "a\\'", "E'a\\\\'''"),
        ("postgresql", b"\x00\xff", "DECODE('00ff', 'hex')"),
        (
            "h2",
            datetime.fromisoformat("2024-01-01 01:00+02:00"),
            f"{TIMESTAMP_TZ_TYPE} '2023-12-31 23:00:00.000000+00:00'",
        ),
        ("mysql", "a\\'", "_utf8mb4 X'615c27'"),
        ("sqlserver", "区", "N'区'"),
        ("sqlserver", True, "1"),
        ("oracle", date(2024, 2, 29), "DATE '2024-02-29'"),
        ("db2", datetime(2024, 1, 1), "TIMESTAMP '2024-01-01 00:00:00.000000'"),
        ("unknown", Decimal("-1E-8"), "(-0.00000001)"),
        ("derby", b"\x00", "X'00'"),
    ],
)
def test_literals_by_dialect(product, value, literal):
    assert get_dialect(f"jdbc:{product}://host/name").literal(value) == literal


@pytest.mark.parametrize(
    "value",
    [
        "a\\b",
        float("nan"),
        Decimal("NaN"),
        [1],
        datetime(2024, 1, 1, tzinfo=timezone.utc),
    ],
)
def test_value_without_safe_literal_is_rejected(value):
    with pytest.raises(ValueError, match="no safe literal"):
        Dialect().literal(value)


def test_dialect_detects_literal_format_that_round_trips():
    def unescape(literal):
        return literal.strip("'").replace("\\\\", "\\")

    assert Dialect().learn("\\", unescape).literal("\\'") == "'\\\\'''"
    assert Dialect().learn(b"", lambda _: None) == Dialect()


def test_prefix_parameters_are_inlined_first():
    inlined = Dialect().inline(
        Statement("SELECT a, ? FROM p", (1, 2), "WITH p (a) AS (VALUES (?))")
    )
    assert select([], inlined) == [(1, 2)]
