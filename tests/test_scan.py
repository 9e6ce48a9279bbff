"""Tests that keyed scans return the same rows as the unpartitioned query for every source type."""

import math
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

import keyfan
from keyfan import Scan
from tests.databases import EDGE_CASE_LABELS, ITEMS, TYPED_KEYS, DuckDb
from tests.results import bag, get_query_plan


@pytest.mark.parametrize(
    "keys, batch_size, where, n_keys, n_fetches, ids",
    [
        (["label"], 1, None, 4, 4, range(1, 21)),
        (["label"], 3, None, 4, 2, range(1, 21)),
        (["label", "channel"], 1, None, 12, 12, range(1, 21)),
        (["label", "channel"], 5, None, 12, 3, range(1, 21)),
        (["label"], 2, "id <= 2 OR id = 20", 3, 2, [1, 2, 20]),
        (["label"], 1, "id > 20", 0, 0, []),
    ],
)
def test_scan_returns_expected_counts_and_rows(
    any_database, keys, batch_size, where, n_keys, n_fetches, ids
):
    rows = [(i + 1, "abcd"[i % 4], i % 3, (i + 1) / 4) for i in range(20)]
    source = any_database.with_items(rows).source()
    scan = any_database.declare(Scan("items", keys, batch_size=batch_size, where=where))
    batches = keyfan.plan_batches(source, scan)
    assert (batches.n_rows, batches.n_batches) == (n_keys, n_fetches)
    assert bag(source.fetch(scan, batches)) == bag(row for row in rows if row[0] in ids)


@pytest.mark.parametrize(
    "keys, batch_size", [(["label"], 1), (["label"], 1000), (["channel", "label"], 7)]
)
def test_edge_case_and_null_keys_do_not_drop_or_duplicate_rows(
    any_database, keys, batch_size
):
    scan = any_database.declare(Scan("items", keys, batch_size=batch_size))
    assert bag(keyfan.keyed_scan(any_database.with_items().source(), scan)) == bag(
        ITEMS
    )


@settings(
    max_examples=8,
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    rows=st.lists(st.sampled_from(ITEMS), max_size=25),
    keys=st.lists(
        st.sampled_from(["id", "label", "channel", "amount"]), min_size=1, unique=True
    ),
    batch_size=st.integers(1, 30),
)
def test_any_partitioning_matches_unpartitioned_query(
    any_database, rows, keys, batch_size
):
    scan = any_database.declare(Scan("items", keys, batch_size=batch_size))
    assert bag(keyfan.keyed_scan(any_database.with_items(rows).source(), scan)) == bag(
        rows
    )


def test_empty_table_returns_full_schema(any_database):
    df = keyfan.keyed_scan(
        any_database.with_items([]).source(),
        any_database.declare(Scan("items", ["label"])),
    )
    assert (
        df.schema.simpleString().lower()
        == "struct<id:bigint,label:string,channel:int,amount:double>"
    )
    assert df.isEmpty()


def test_null_keys_can_be_dropped(any_database):
    source = any_database.with_items().source()
    scan = any_database.declare(
        Scan("items", ["label", "channel"], batch_size=5, null_keys="drop")
    )
    assert bag(keyfan.keyed_scan(source, scan)) == bag(
        row for row in ITEMS if None not in row[1:3]
    )
    assert keyfan.count_check(source, scan).first().complete


def test_key_can_be_an_expression(any_database):
    scan = any_database.declare(
        Scan("items", ["channel * channel"]), **{"channel * channel": "int"}
    )
    assert bag(keyfan.keyed_scan(any_database.with_items().source(), scan)) == bag(
        ITEMS
    )


@pytest.mark.parametrize("row_wise", [True, False])
def test_keys_resolve_to_source_columns_not_select_aliases(any_database, row_wise):
    scan = Scan(
        "items",
        ["label", "channel"],
        select="id, channel + 1 AS channel",
        batch_size=20,
        row_wise=row_wise,
    )
    df = keyfan.keyed_scan(
        any_database.with_items().source(),
        any_database.declare(scan, "id bigint, channel int"),
    )
    assert bag(df) == bag(
        (row[0], None if row[2] is None else row[2] + 1) for row in ITEMS
    )


def test_select_list_is_evaluated_per_batch(any_database):
    source = any_database.with_items().source()
    scan = any_database.declare(
        Scan("items", ["channel"], select="COUNT(*) AS n", batch_size=3), "n bigint"
    )
    counts_df = source.fetch(
        scan, keyfan.plan_batches(source, scan, ordered=True), tag="batch_id"
    )
    last_batch_count = sum(row[2] == 1 for row in ITEMS)
    assert bag(counts_df) == bag(
        [(len(ITEMS) - last_batch_count, 0), (last_batch_count, 1)]
    )


def test_scan_supports_subquery_with_parameterized_filter(any_database):
    table = "(SELECT * FROM items WHERE id < 40) early"
    scan = any_database.declare(
        Scan(table, ["channel"], where="label = ? OR amount > ?", params=["O'B", 9.0])
    )
    expected = [
        row for row in ITEMS if row[0] < 40 and (row[1] == "O'B" or (row[3] or 0) > 9)
    ]
    assert bag(keyfan.keyed_scan(any_database.with_items().source(), scan)) == bag(
        expected
    )


def test_ctes_are_evaluated_over_full_table(duck):
    prefix = "WITH top AS (SELECT * FROM items QUALIFY id = MAX(id) OVER (PARTITION BY channel)) -- newest"
    df = keyfan.keyed_scan(
        duck.with_items().source(), Scan("top", ["label"], prefix=prefix, select="id")
    )
    assert bag(df) == bag([(66,), (67,), (68,), (69,)])
    assert all(sql.startswith(prefix) for sql, _ in duck.log.statements())


@pytest.mark.parametrize("database", ["duck", "derby"])
@pytest.mark.parametrize("key_type", TYPED_KEYS)
def test_typed_keys_round_trip_losslessly(request, database, key_type):
    rows = list(enumerate([*TYPED_KEYS[key_type], None] * 2))
    source = (
        request.getfixturevalue(database)
        .load("typed", f"id int, k {key_type}", rows)
        .source()
    )
    assert bag(keyfan.keyed_scan(source, Scan("typed", ["k"], batch_size=2))) == bag(
        rows
    )


def test_binary_keys_are_bound(duck):
    rows = list(enumerate([b"", b"\x00", b"\x00\x00", b"a", b"a ", b"\xff\xfe", None]))
    source = duck.load("typed", "id int, k binary", rows).source()
    assert bag(keyfan.keyed_scan(source, Scan("typed", ["k"], batch_size=2))) == bag(
        rows
    )


@pytest.mark.parametrize("key", ["[id]", "{'a': id}", "MAP {1: id}"])
def test_nested_keys_are_rejected(duck, key):
    with pytest.raises(TypeError, match="can't split on"):
        keyfan.keyed_scan(duck.with_items().source(), Scan("items", [key]))
    assert duck.log.statements() == []


def test_missing_source_is_rejected():
    with pytest.raises(ValueError, match="source"):
        keyfan.keyed_scan(None, Scan("items", ["label"]))


def test_each_key_is_fetched_once_using_bind_parameters(duck):
    keyfan.keyed_scan(
        duck.with_items().source(), Scan("items", ["label"], batch_size=4)
    ).collect()
    fetches = duck.log.fetches()
    assert len(fetches) == math.ceil(len(EDGE_CASE_LABELS) / 4)
    assert len(duck.log.statements()) == len(fetches) + 1
    assert Counter(value for _, params in fetches for value in params) == Counter(
        set(EDGE_CASE_LABELS) - {None}
    )
    assert not any("'" in sql for sql, _ in fetches)


def test_filtered_out_keys_are_not_fetched(duck):
    keyfan.keyed_scan(
        duck.with_items().source(), Scan("items", ["label"], where="id = 0 OR id = 2")
    ).collect()
    assert sorted(params for _, params in duck.log.fetches()) == [("A",), ("a",)]


def test_key_equality_follows_database_collation(sqlite):
    rows = list(enumerate(["a", "A", "a ", "é", "É", "", None, "a"]))
    source = sqlite.load("words", "id int, word string COLLATE NOCASE", rows).source()
    scan = Scan("words", ["word"], select="id, word, COUNT(*) OVER ()")
    counts_df = keyfan.keyed_scan(
        source, sqlite.declare(scan, "id int, word string, n bigint")
    )
    assert bag(counts_df) == bag(
        (*row, 3 if row[1] in ("a", "A") else 1) for row in rows
    )
    assert len(sqlite.log.fetches()) == 6


def test_key_counts(any_database):
    counts_df = keyfan.key_counts(
        any_database.with_items().source(),
        any_database.declare(Scan("items", ["channel"])),
    )
    assert bag(counts_df) == bag(Counter(row[2] for row in ITEMS).items())


def test_supplied_keys_are_fetched_once_without_discovery(spark, binding_database):
    keys_df = spark.createDataFrame([(1,), (1,), (None,), (99,)], "channel int")
    scan = binding_database.declare(Scan("items", ["channel"]))
    df = keyfan.fetch_keys(binding_database.with_items().source(), scan, keys_df)
    assert bag(df) == bag(row for row in ITEMS if row[2] in (1, None))


def test_missing_keys_returns_keys_with_no_rows_after_filtering(
    spark, binding_database
):
    keys_df = spark.createDataFrame([(1,), (0,), (0,), (None,), (99,)], "channel int")
    scan = binding_database.declare(Scan("items", ["channel"], where="id IN (1, 3)"))
    assert bag(
        keyfan.missing_keys(binding_database.with_items().source(), scan, keys_df)
    ) == bag([(0,), (99,)])


def test_query_scan_runs_unpartitioned_query(any_database):
    source = any_database.with_items().source()
    df = keyfan.query_scan(
        source,
        "SELECT MAX(id) AS top FROM items WHERE label = ?",
        ["?"],
        schema="top bigint",
    )
    assert bag(df) == bag([(56,)])


def test_count_check_detects_missing_rows(sqlite):
    # The key is declared as an int, so '007' is bound as 7 and matches no rows.
    source = sqlite.load("codes", "code string", [("007",), ("8",)]).source()
    scan = Scan("codes", ["code"], schema="code string", key_types={"code": "int"})
    assert bag(keyfan.count_check(source, scan)) == bag([(2, 1, 2, False)])


def test_sample_includes_all_rows_per_key_and_depends_only_on_seed(duck):
    rows = [(i, i % 1000 * 10) for i in range(3000)]

    def sample_rows(batch_size, seed):
        scan = Scan("events", ["owner"], batch_size=batch_size)
        return bag(
            keyfan.sample_keys(
                duck.load("events", "id int, owner int", rows).source(), scan, 0.1, seed
            )
        )

    first_sample = sample_rows(30, seed=1)
    sampled_keys = {owner for _, owner in first_sample}
    assert abs(len(sampled_keys) - 100) <= 45
    assert first_sample == bag(row for row in rows if row[1] in sampled_keys)
    assert {
        value for _, params in duck.log.fetches() for value in params
    } == sampled_keys
    rows.reverse()
    assert sample_rows(7, seed=1) == first_sample != sample_rows(7, seed=2)


def test_sharded_scan_discovers_keys_per_shard(spark, tmp_path):
    rows_by_shard = {"east": ITEMS[:3], "west": ITEMS[3:], "new": []}
    databases = {
        name: DuckDb(spark, tmp_path).with_items(rows)
        for name, rows in rows_by_shard.items()
    }
    shards = {name: database.source() for name, database in databases.items()}
    df = keyfan.sharded_scan(shards, Scan("items", ["channel"]))
    assert bag(df) == bag(
        (name, *row) for name, rows in rows_by_shard.items() for row in rows
    )
    assert [len(database.log.fetches()) for database in databases.values()] == [3, 4, 0]


def test_shards_with_different_schemas_are_rejected(spark, tmp_path, duck):
    int_id_db = DuckDb(spark, tmp_path).load(
        "items", "id int, label string, channel int, amount double", ITEMS
    )
    with pytest.raises(ValueError, match="schemas differ"):
        keyfan.sharded_scan(
            {"a": duck.with_items().source(), "b": int_id_db.source()},
            Scan("items", ["channel"]),
        )
    assert duck.log.statements() == []


@pytest.mark.parametrize("spread", [True, False])
def test_extract_maps_rows_and_optionally_repartitions(duck, spread):
    df = keyfan.extract(
        duck.with_items().source(),
        Scan("items", ["label"]),
        mapper={"twice": col("id") * 2},
        schema="twice int, label string",
        spread=spread,
    )
    assert ("RoundRobinPartitioning" in get_query_plan(df)) == spread
    assert bag(df) == bag((row[0] * 2, row[1]) for row in ITEMS)


@pytest.mark.parametrize(
    "options",
    [{"mapper": tuple}, {"mapper": "id", "schema": "id int"}, {"schema": "int"}],
)
def test_extract_validates_arguments_before_connecting(duck, options):
    with pytest.raises(ValueError):
        keyfan.extract(duck.with_items().source(), Scan("items", ["label"]), **options)
    assert duck.log.events() == []


def test_extract_with_connection_factory_and_mapper_needs_no_key_types(sqlite):
    rows = [(i + 1, "abcd"[i % 4], i % 3, (i + 1) / 4) for i in range(20)]
    schema = "id int, label string, channel int, amount float"
    df = keyfan.extract(
        sqlite.with_items(rows).source(),
        Scan("items", ["label"]),
        mapper=tuple,
        schema=schema,
    )
    assert bag(df) == bag(rows)
