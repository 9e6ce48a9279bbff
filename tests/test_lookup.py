"""Tests that compare lookups with a nested-loop reference implementation."""

import random

import pytest

import keyfan
from keyfan import Lookup, Scan, SetLookup
from tests.databases import ITEMS
from tests.results import bag, get_query_plan, get_partition_sizes

REQUEST_SCHEMA = "request int, wanted int, below bigint"
REQUESTS = [
    (1, 1, 30),
    (1, 1, 30),
    (2, 1, 30),
    (3, 0, 9),
    (4, None, 30),
    (5, 1, None),
    (6, 7, 30),
    (7, -1, 2),
]
CHANNEL_LOOKUP_SQL = "SELECT id, label FROM items WHERE channel = ? AND id < ?"
CHANNEL_JOIN_SQL = "SELECT request_no, id, label FROM request JOIN items ON channel = wanted AND id < below"
RESULT_SCHEMA = "id bigint, label string"


def get_expected_results(request):
    _, channel, id_upper_bound = request
    return [
        row[:2]
        for row in ITEMS
        if None not in request and row[2] == channel and row[0] < id_upper_bound
    ]


@pytest.fixture
def requests(spark):
    return spark.createDataFrame(REQUESTS, REQUEST_SCHEMA)


@pytest.mark.parametrize("batch_size", [1, 3])
def test_lookup_returns_all_matches_for_each_input_row(
    binding_database, requests, batch_size
):
    lookup = binding_database.declare(
        Lookup(CHANNEL_LOOKUP_SQL, ["wanted", "below"], batch_size=batch_size),
        RESULT_SCHEMA,
    )
    result_df = keyfan.look_up(binding_database.with_items().source(), lookup, requests)
    assert bag(result_df) == bag(
        row for request in REQUESTS for row in get_expected_results(request)
    )


def test_left_lookup_keeps_unmatched_input_rows(binding_database, requests):
    lookup = binding_database.declare(
        Lookup(CHANNEL_LOOKUP_SQL, ["wanted", "below"], batch_size=4), RESULT_SCHEMA
    )
    source = binding_database.with_items().source()
    result_df = keyfan.look_up(
        source, lookup, requests, keep=["request", "wanted"], how="left"
    )
    matched = [
        (*request[:2], *row, True)
        for request in REQUESTS
        for row in get_expected_results(request)
    ]
    unmatched = [
        (*request[:2], None, None, False)
        for request in REQUESTS
        if not get_expected_results(request)
    ]
    assert bag(result_df) == bag(matched + unmatched)


@pytest.mark.parametrize(
    "lookup",
    [
        Lookup(CHANNEL_LOOKUP_SQL, ["wanted", "below"], batch_size=1, lateral=True),
        Lookup(CHANNEL_LOOKUP_SQL, ["wanted", "below"], batch_size=100, lateral=True),
        Lookup(
            CHANNEL_LOOKUP_SQL.replace("items", "named"),
            ["wanted", "below"],
            prefix="WITH named AS (FROM items)",
        ),
        Lookup(
            CHANNEL_LOOKUP_SQL,
            ["wanted", "below"],
            batch_size=1,
            lateral=True,
            arrays=True,
        ),
        Lookup(
            CHANNEL_LOOKUP_SQL,
            ["wanted", "below"],
            batch_size=100,
            lateral=True,
            arrays=True,
        ),
        SetLookup(CHANNEL_JOIN_SQL, ["wanted", "below"], batch_size=4),
        SetLookup(CHANNEL_JOIN_SQL, ["wanted", "below"], batch_size=1, arrays=True),
        SetLookup(CHANNEL_JOIN_SQL, ["wanted", "below"], batch_size=4, arrays=True),
    ],
)
def test_batching_strategies_return_same_results(duck, requests, lookup):
    result_df = keyfan.look_up(
        duck.with_items().source(tasks=1), lookup, requests, keep=["request"]
    )
    assert bag(result_df) == bag(
        (request[0], *row)
        for request in REQUESTS
        for row in get_expected_results(request)
    )


@pytest.mark.parametrize("lateral", [True, False])
def test_aggregates_and_limits_apply_per_request_within_batch(duck, requests, lateral):
    sql = f"SELECT COUNT(*) AS n FROM ({CHANNEL_LOOKUP_SQL} ORDER BY id LIMIT 4)"
    lookup = Lookup(sql, ["wanted", "below"], batch_size=100, lateral=lateral)
    counts_df = keyfan.look_up(
        duck.with_items().source(tasks=1), lookup, requests, keep=["request"]
    )
    assert bag(counts_df) == bag(
        (request[0], min(4, len(get_expected_results(request)))) for request in REQUESTS
    )


def test_empty_input_returns_empty_result_with_full_schema(binding_database, requests):
    lookup = binding_database.declare(
        Lookup(CHANNEL_LOOKUP_SQL, ["wanted", "below"]), RESULT_SCHEMA
    )
    result_df = keyfan.look_up(
        binding_database.with_items().source(),
        lookup,
        requests.limit(0),
        keep=["request"],
    )
    assert (
        result_df.schema.simpleString().lower()
        == "struct<request:int,id:bigint,label:string>"
    )
    assert result_df.isEmpty()


def test_hot_key_is_queried_once_per_task_without_shuffling_results(spark, duck):
    input_df = spark.range(6000).selectExpr(
        "id AS request", "1 AS wanted", "70 AS below"
    )
    source = duck.with_items().source(tasks=3)
    result_df = keyfan.look_up(
        source,
        Lookup(CHANNEL_LOOKUP_SQL, ["wanted", "below"]),
        input_df,
        keep=["request"],
    )
    assert get_query_plan(result_df).count("Exchange") == 1
    assert bag(result_df) == bag(
        (i, *row) for row in get_expected_results((0, 1, 70)) for i in range(6000)
    )
    assert len(duck.log.statements()) == 3


def test_high_fanout_requests_are_balanced_without_range_partitioning(spark, duck):
    input_df = spark.range(4000, numPartitions=1).selectExpr(
        "IF(id < 400, 70, 0) AS below"
    )
    lookup = Lookup("SELECT id FROM items WHERE id < ?", ["below"], in_ranges=False)
    result_df = keyfan.look_up(duck.with_items().source(), lookup, input_df)
    assert get_partition_sizes(result_df) == [100 * len(ITEMS)] * 4


def test_range_partitioning_colocates_duplicates_and_spreads_hot_key(spark, duck):
    input_df = spark.range(9000).selectExpr(
        "id AS request", "IF(id % 3 = 0, 50, id % 40 + 21) AS wanted"
    )
    lookup = Lookup("SELECT label FROM items WHERE id = ?", ["wanted"])
    sizes = get_partition_sizes(
        keyfan.look_up(
            duck.with_items().source(tasks=9), lookup, input_df, keep=["request"]
        )
    )
    assert sum(sizes) == 9000 and max(sizes) < 1500
    assert len(duck.log.statements()) < 40 + 9


def test_each_task_queries_contiguous_key_range(spark, duck):
    lookup = Lookup(
        "SELECT label FROM items WHERE id = ?",
        ["wanted"],
        batch_size=1000,
        lateral=True,
        arrays=True,
    )
    keyfan.look_up(
        duck.with_items().source(),
        lookup,
        spark.range(400).selectExpr("id * 7 % 400 AS wanted"),
    ).collect()
    key_batches = [keys for _, (_, keys) in duck.log.statements()]
    assert len(key_batches) == 4
    assert all(max(keys) - min(keys) == len(keys) - 1 for keys in key_batches)


@pytest.mark.parametrize("arrays", [True, False])
def test_null_parameters_do_not_change_generated_sql(duck, requests, arrays):
    lookup = Lookup(
        CHANNEL_LOOKUP_SQL, ["wanted", "below"], lateral=True, arrays=arrays
    )
    keyfan.look_up(duck.with_items().source(), lookup, requests).collect()
    assert len({sql for sql, _ in duck.log.statements()}) == 1


def test_lookup_requires_schema_when_driver_lacks_arrow_support(sqlite, requests):
    with pytest.raises(TypeError, match="declare the lookup's schema"):
        keyfan.look_up(
            sqlite.with_items().source(),
            Lookup(CHANNEL_LOOKUP_SQL, ["wanted", "below"]),
            requests,
        )


def test_passthrough_columns_support_complex_types(spark, duck):
    input_df = spark.sql("SELECT 2 AS wanted, map('a', array(1)) AS extra")
    lookup = Lookup("SELECT label FROM items WHERE id = ?", ["wanted"])
    assert keyfan.look_up(
        duck.with_items().source(), lookup, input_df, keep=["extra"]
    ).collect() == [({"a": [1]}, "A")]


def test_rejects_name_collision_between_passthrough_and_result_columns(spark, duck):
    lookup = Lookup("SELECT id FROM items WHERE id = ?", ["id"])
    with pytest.raises(ValueError, match="twice"):
        keyfan.look_up(duck.with_items().source(), lookup, spark.range(1), keep=["id"])


def get_expected_ancestors(parents, start):
    chain = [start]
    while (parent := parents[chain[-1]]) in parents and parent not in chain:
        chain.append(parent)
    return [(start, hops, node, parents[node]) for hops, node in enumerate(chain)][1:]


def assert_ancestors(database, parents, start_nodes, **options):
    schema = "node int, parent int"
    source = database.load("nodes", schema, list(parents.items())).source()
    scan = database.declare(Scan("nodes", ["node"], batch_size=5), schema)
    input_df = database.spark.createDataFrame(
        [(start,) for start in start_nodes], "node int"
    )
    expected = [
        row
        for start in set(start_nodes) & set(parents)
        for row in get_expected_ancestors(parents, start)
    ]
    assert bag(
        keyfan.look_up_ancestors(source, scan, "parent", input_df, **options)
    ) == bag(expected)


def test_ancestor_lookup_stops_at_roots_missing_parents_and_cycles(binding_database):
    parents = {1: None, 2: 1, 3: 2, 4: 99, 5: 5, 6: 7, 7: 8, 8: 6, 9: 6, 10: 5, 11: 1}
    assert_ancestors(binding_database, parents, [3, 3, 4, 5, 7, 9, 10, 42, None])


def test_ancestor_lookup_queries_only_reachable_nodes_once_each(duck):
    rng = random.Random(7)
    parents = {node: rng.choice([None, *range(45)]) for node in range(40)}
    start_nodes = list(range(0, 40, 3))
    assert_ancestors(duck, parents, start_nodes)
    queried_nodes = [
        value
        for _, params in duck.log.statements()
        for value in params
        if value in parents
    ]
    assert sorted(queried_nodes) == sorted(
        {
            *start_nodes,
            *(
                row[2]
                for start in start_nodes
                for row in get_expected_ancestors(parents, start)
            ),
        }
    )


def test_ancestor_lookup_has_no_depth_limit(duck):
    assert_ancestors(
        duck, {node: node - 1 for node in range(300)}, list(range(299, 0, -18))
    )


@pytest.mark.parametrize("database", ["duck", "sqlite"])
def test_recursive_lookup_resolves_long_chains_and_cycles_in_few_queries(
    request, database
):
    database = request.getfixturevalue(database)
    rng = random.Random(3)
    random_graph = {node: rng.choice([None, *range(45)]) for node in range(40)}
    long_cycle = {node: 100 + (node + 1) % 500 for node in range(100, 600)}
    long_chain = {node: node - 1 for node in range(1000, 2000)}
    start_nodes = [*range(0, 40, 3), 100, 1500, 1999]
    assert_ancestors(
        database,
        {**random_graph, **long_cycle, **long_chain},
        start_nodes,
        recursive=True,
    )
    assert len(database.log.statements()) < 15
