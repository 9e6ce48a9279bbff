"""Check key profiling, sketches, trend fitting and reconciliation against directly computed results."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

import keyfan
from keyfan import Scan
from tests.results import bag, get_query_plan


def test_profiles_keys_from_row_counts(any_database):
    key_counts = {("a", 1): 10, ("b", 1): 1, ("b", None): 2, (None, None): 5}
    source = any_database.with_items(
        [(0, *key, 0.0) for key in Counter(key_counts).elements()]
    ).source()
    candidates = [
        Scan("items", ["label"]),
        Scan("items", ["label", "channel"], batch_size=3),
    ]
    candidates.append(Scan("items", ["id"], where="id < 0"))
    profile = keyfan.profile_keys(
        source, [any_database.declare(scan) for scan in candidates]
    )
    assert bag(profile) == bag(
        [
            ("label", 3, 5, 10, 5, 3),
            ("label,channel", 4, 7, 10, 2, 2),
            ("id", 0, 0, 0, 0, 0),
        ]
    )


def test_cardinality_estimates_are_accurate_and_distinguish_null_positions(spark):
    df = spark.range(200_000).selectExpr(
        "id", "IF(id < 9, 1, NULL) AS a", "IF(id > 99, 1, NULL) AS b"
    )
    estimates = {
        row.candidate: row
        for row in keyfan.estimate_key_counts(df, [["id"], ["a", "b"]], 2).collect()
    }
    assert estimates["a,b"][1:] == (200_000, 3, 2)
    assert estimates["id"].est_keys == pytest.approx(200_000, rel=0.02)


@pytest.mark.parametrize("arrangement", ["first", "last", "mixed"])
def test_finds_hot_keys_among_rare_keys_regardless_of_row_order(spark, arrangement):
    rows = (
        [(None, 1)] * 200
        + [(1, None)] * 6000
        + [(1, 1)] * 199
        + [(i, 0) for i in range(13_601)]
    )
    rows = {
        "first": rows,
        "last": rows[::-1],
        "mixed": random.Random(1).sample(rows, len(rows)),
    }[arrangement]
    hot_keys = keyfan.find_hot_keys(
        spark.createDataFrame(rows, "a int, b int"), ["a", "b"], min_share=0.01
    )
    assert bag(hot_keys) == bag([(None, 1, 200, 0.01), (1, None, 6000, 0.3)])


def test_trends_match_numpy_least_squares_fit(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(700, 730, 500)
    y = 40 - 0.5 * x + rng.normal(0, 2, 500)
    rows = [(None, *point) for point in zip(x.tolist(), y.tolist())]
    rows += [("two places", float(i % 2), float(i)) for i in range(9)]
    rows += [("flat", float(i), 7.0) for i in range(3)] + [
        ("flat", None, 1.0),
        ("blank", 1.0, None),
    ]
    points = spark.createDataFrame(rows, "k string, x double, y double")
    trends = keyfan.fit_trends(points, ["k"], col("x"), col("y"))
    assert get_query_plan(trends).count("Exchange hashpartitioning") == 1
    slope, intercept = np.polyfit(x, y, 1)
    assert {row.k: row[1:] for row in trends.collect()} == {
        None: pytest.approx(
            (500, slope, intercept, np.sqrt(np.mean((y - intercept - slope * x) ** 2)))
        ),
        "two places": (9, None, None, None),
        "flat": (3, 0.0, 7.0, 0.0),
    }


def test_trend_fit_requires_three_distinct_x_values_regardless_of_spacing(spark):
    points = spark.range(40_000).selectExpr(
        "id DIV 8 AS k", "id DIV 8 + 1e-9 * (id % (id DIV 8 % 4 + 1)) AS x"
    )
    trends = keyfan.fit_trends(points, ["k"], col("x"), lit(1.0))
    fit_status_df = trends.select(col("k") % 4 + 1, col("slope").isNotNull())
    assert bag(fit_status_df) == {
        (1, False): 1250,
        (2, False): 1250,
        (3, True): 1250,
        (4, True): 1250,
    }
    assert "ObjectHashAggregate" not in get_query_plan(trends)


@pytest.fixture
def source_and_copy(spark):
    source_rows = [
        (1, "a", 1),
        (2, "a", None),
        (3, "b", 3),
        (4, None, 4),
        (5, "c", 5),
        (7, "d", None),
    ]
    target_rows = [(1, "a", 1), (1, "a", 1), (2, "a", None), (2, "a", 2), (3, "B", 9)]
    target_rows += [(4, None, 4), (6, "c", 6), (7, "d", None)]
    return [
        spark.createDataFrame(rows, "id int, site string, size int")
        for rows in (source_rows, target_rows)
    ]


def test_reconcile_matches_rows_one_to_one(source_and_copy):
    assert {
        row.site: row[1:]
        for row in keyfan.reconcile(*source_and_copy, ["site"]).collect()
    } == {
        "a": (2, 4, 0, 2, False),
        "b": (1, 0, 1, 0, False),
        "B": (0, 1, 0, 1, False),
        "c": (1, 1, 1, 1, False),
        "d": (1, 1, 0, 0, True),
        None: (1, 1, 0, 0, True),
    }


def test_diff_rows_classifies_each_change_type(source_and_copy):
    assert sorted(keyfan.diff_rows(*source_and_copy, ["id"]).collect()) == [
        (1, "repeat", 2, None),
        (2, "update", 2, "size"),
        (3, "update", 1, "site,size"),
        (5, "insert", 0, None),
        (6, "delete", 1, None),
    ]


def test_finds_hot_keys_in_single_pass(spark):
    hot_keys = keyfan.find_hot_keys(
        spark.range(100).selectExpr("least(id, 60) AS k"), ["k"], 0.1
    )
    assert bag(hot_keys) == bag([(60, 40, 0.4)])
    assert "ReusedExchange" in get_query_plan(hot_keys)


def test_diff_totals_compares_aggregates_without_fetching_rows(
    any_database, source_and_copy
):
    source_df, target_df = source_and_copy
    schema = "id int, site string, size int"
    source = any_database.load("parts", schema, source_df.collect()).source()
    scan = any_database.declare(Scan("parts", ["site"]), schema)
    assert bag(
        keyfan.diff_totals(
            source, scan, target_df, {"last_id": "MAX(id)", "load": "SUM(size)"}
        )
    ) == bag(
        [
            ("a", "update", "n_rows,load"),
            ("b", "insert", None),
            ("B", "delete", None),
            ("c", "update", "last_id,load"),
        ]
    )
    if any_database.log:
        assert any_database.log.fetches() == []
