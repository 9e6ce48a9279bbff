"""Tests for database-computed ranges: high-cardinality key discovery, range scans and hot key splitting."""

from collections import Counter

import pytest

import keyfan
from keyfan import Scan
from tests.databases import ITEMS, TYPED_KEYS
from tests.results import bag, get_partition_sizes


@pytest.mark.parametrize(
    "keys, ordered", [(["id", "channel"], True), (["channel", "id"], False)]
)
def test_range_partitioned_discovery_finds_each_key_once(any_database, keys, ordered):
    source = any_database.with_items().source()
    scan = any_database.declare(Scan("items", keys, batch_size=8, many_keys=True))
    assert len(get_partition_sizes(keyfan.distinct_keys(source, scan))) >= 3
    batches = keyfan.plan_batches(source, scan, ordered=ordered)
    keys_per_fetch_df = (
        source.fetch(scan, batches, tag="batch_id")
        .distinct()
        .groupBy("batch_id")
        .count()
    )
    assert bag(keys_per_fetch_df) == bag(enumerate([8] * 8 + [6]))
    assert bag(source.fetch(scan, batches)) == bag(ITEMS)


def test_integer_keys_are_discovered_in_parallel_without_sorting(duck):
    counts_df = keyfan.key_counts(
        duck.with_items().source(), Scan("items", ["id"], many_keys=True)
    )
    assert bag(counts_df) == bag(Counter(row[0] for row in ITEMS).items())
    assert [" AS key_" in sql for sql, _ in duck.log.statements()] == [False] + [
        True
    ] * 4
    assert not any(
        "ORDER BY" in sql or "DISTINCT" in sql for sql, _ in duck.log.statements()
    )


def test_sampled_boundaries_split_large_skewed_key_evenly(duck):
    scan = Scan(
        "(SELECT range * range AS id, 'hot' AS label FROM range(400000)) squares",
        ["label"],
        cut_by="id",
    )
    sizes = dict(
        keyfan.split_hot_keys(duck.source(), scan, 0.25)
        .groupBy("range_no")
        .count()
        .collect()
    )
    assert sizes == pytest.approx(dict.fromkeys([1, 2, 3, 4], 100_000), rel=0.1)
    assert sum(sizes.values()) == 400_000


def test_ranges_respect_database_collation(sqlite):
    rows = list(enumerate(["a", "A", "B", "b", "c", "C", "D", "d", "_", None] * 3))
    source = sqlite.load("words", "id int, word string COLLATE NOCASE", rows).source()
    scan = sqlite.declare(
        Scan("words", ["word"], many_keys=True), "id int, word string"
    )
    assert keyfan.distinct_keys(source, scan).count() == 6
    assert (
        bag(keyfan.keyed_scan(source, scan))
        == bag(keyfan.range_scan(source, scan, 7))
        == bag(rows)
    )


@pytest.mark.parametrize(
    "rows", [ITEMS, [(1, None, 0, 0.0)] * 2, []], ids=["awkward", "all null", "empty"]
)
def test_range_scan_returns_all_source_rows(any_database, rows):
    source = any_database.with_items(rows).source()
    scan = any_database.declare(Scan("items", ["label"]))
    assert bag(keyfan.range_scan(source, scan, 100)) == bag(rows)


def test_range_scan_applies_projection_and_filter_and_drops_null_keys(any_database):
    scan = Scan(
        "items",
        ["-amount"],
        select="id",
        where="label <> ?",
        params=["?"],
        null_keys="drop",
    )
    scan = any_database.declare(scan, "id bigint", **{"-amount": "double"})
    expected = [
        row[:1] for row in ITEMS if row[1] not in ("?", None) and row[3] is not None
    ]
    assert bag(keyfan.range_scan(any_database.with_items().source(), scan)) == bag(
        expected
    )


def test_ranges_are_balanced_for_skewed_values(any_database):
    source = any_database.with_items(
        [(2**power, "a", 0, 0.0) for power in reversed(range(60))]
    ).source()
    assert (
        get_partition_sizes(
            keyfan.range_scan(source, any_database.declare(Scan("items", ["id"])))
        )
        == [15] * 4
    )


@pytest.mark.parametrize("key_type", TYPED_KEYS)
def test_range_boundaries_round_trip_for_all_key_types(duck, key_type):
    rows = list(enumerate([*TYPED_KEYS[key_type], None] * 2))
    source = duck.load("typed", f"id int, k {key_type}", rows).source()
    assert bag(keyfan.range_scan(source, Scan("typed", ["k"]), len(rows))) == bag(rows)
    assert {value for _, params in duck.log.fetches() for value in params} == set(
        sorted(TYPED_KEYS[key_type])[1:]
    )


def test_range_scan_rejects_composite_key(duck):
    with pytest.raises(ValueError, match="single key"):
        keyfan.range_scan(duck.with_items().source(), Scan("items", ["label", "id"]))


def test_hot_key_is_fetched_in_balanced_ranges(any_database):
    rows = [
        *[(i**3, "hot", 0, 0.0) for i in range(-200, 300)],
        *[(i, None, 0, 0.0) for i in range(201)],
        *[(7, "one id", 0, 0.0)] * 199,
        *[(i, "exactly a tenth", 0, 0.0) for i in range(100)],
    ]
    scan = any_database.declare(Scan("items", ["label"], cut_by="id"))
    fetched_rows = keyfan.split_hot_keys(
        any_database.with_items(rows).source(), scan, max_share=0.1
    ).collect()
    assert bag(row[:4] for row in fetched_rows) == bag(rows)
    assert bag((row[1], row.range_no) for row in fetched_rows) == {
        **{("hot", range_no): 100 for range_no in range(1, 6)},
        **{(None, range_no): 67 for range_no in range(1, 4)},
        ("one id", 1): 199,
        ("exactly a tenth", 1): 100,
    }
    ranges_in_id_order = [
        row.range_no for row in sorted(row for row in fetched_rows if row[1] == "hot")
    ]
    assert ranges_in_id_order == sorted(ranges_in_id_order)
    if any_database.log:
        assert sum("NTILE" not in sql for sql, _ in any_database.log.fetches()) == 10


def test_rows_with_null_split_column_are_fetched_once(duck):
    rows = [
        (i, "hot" if i < 80 else "blank", 0, i if i < 60 else None) for i in range(120)
    ]
    fetched_df = keyfan.split_hot_keys(
        duck.with_items(rows).source(), Scan("items", ["label"], cut_by="-amount"), 0.25
    )
    assert bag(fetched_df.drop("range_no")) == bag(rows)


@pytest.mark.parametrize("given_keys", [True, False])
def test_scan_with_cut_by_splits_hot_key_across_tasks(spark, duck, given_keys):
    rows = [(i, None if i % 5 else f"key {i % 100}", 0, 0.0) for i in range(50_000)]
    source = duck.with_items(rows).source()
    scan = Scan("items", ["label"], batch_size=3, cut_by="id")
    if given_keys:
        keys_df = spark.createDataFrame(
            [*{row[1:2] for row in rows}, ("absent",)], "label string"
        )
        fetched_df = keyfan.fetch_keys(source, scan, keys_df)
    else:
        fetched_df = keyfan.keyed_scan(source, scan)
    assert bag(fetched_df) == bag(rows)
    assert max(get_partition_sizes(fetched_df)) < 15_000
    assert bag(keyfan.count_check(source, scan)) == bag([(21, 50_000, 50_000, True)])


def test_oversized_batch_is_split_even_when_no_single_key_is_hot(any_database):
    rows = [(i, f"{i % 10 if i < 400 else i:03d}", 0, 0.0) for i in range(500)]
    source = any_database.with_items(rows).source()
    scan = any_database.declare(Scan("items", ["label"], batch_size=10, cut_by="id"))
    batches = keyfan.plan_batches(source, scan)
    fetched_df = source.fetch(scan, batches)
    assert bag(fetched_df) == bag(rows)
    assert max(get_partition_sizes(fetched_df)) <= 130
    assert batches.n_rows == 110


def test_keys_are_not_split_without_skew(any_database):
    source = any_database.with_items().source()
    scan = any_database.declare(
        Scan("items", ["label", "id"], batch_size=4, cut_by="id")
    )
    batches = keyfan.plan_batches(source, scan)
    assert (batches.n_rows, batches.n_batches) == (70, 18)
    assert bag(source.fetch(scan, batches)) == bag(ITEMS)


def test_split_column_can_be_omitted_from_projection(any_database):
    source = any_database.with_items().source()
    scan = any_database.declare(
        Scan("items", ["channel"], select="id", cut_by="amount"), "id bigint"
    )
    batches = keyfan.plan_batches(source, scan)
    assert not batches.rows.filter("range_no > 1").isEmpty()
    assert bag(source.fetch(scan, batches)) == bag(row[:1] for row in ITEMS)


def test_export_with_hot_key_splitting_is_resumable(duck, open_table):
    source = duck.with_items().source()
    scan = Scan("items", ["channel"], cut_by="id")
    max_batches = keyfan.plan_export(source, scan, open_table()).n_batches - 1
    assert not keyfan.resume_export(
        source, scan, open_table(), max_batches=max_batches
    ).complete
    assert keyfan.resume_export(source, scan, open_table()).complete
    assert bag(open_table().read().drop("run_no")) == bag(ITEMS)
