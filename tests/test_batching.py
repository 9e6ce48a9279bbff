"""Tests for row numbering and batching on inputs with hot keys and many partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

import keyfan
from keyfan.numbering import POSITION_COL, number_in_order, number_within_keys
from tests.results import bag, get_partition_sizes


@pytest.fixture(autouse=True)
def keep_small_partitions_apart(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def shuffled(rows, seed):
    return random.Random(seed).sample(rows, len(rows))


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_batches_follow_sort_order_and_count_duplicates_separately(spark, size):
    values = [None, None, -(2**63), *[5] * 40, *range(6, 60), 2**63 - 1]
    df = spark.createDataFrame(
        [(value,) for value in shuffled(values, size)], "id bigint"
    )
    expected = [(value, position // size) for position, value in enumerate(values)]
    assert bag(keyfan.batch_rows(df, size, ["id"])) == bag(expected)


def test_tie_breaking_is_independent_of_input_order(spark):
    rows = [(i % 3, i) for i in range(60)]
    first_df, second_df = (
        spark.createDataFrame(shuffled(rows, seed), "`k.ey` int, id int")
        for seed in (1, 2)
    )
    assert bag(keyfan.batch_rows(first_df, 7, ["k.ey"])) == bag(
        keyfan.batch_rows(second_df.repartition(3), 7, ["k.ey"])
    )


def test_numbering_distributes_identical_rows_across_partitions(spark):
    numbered = number_in_order(
        spark.range(8000).select((col("id") < 0).alias("same")), ["same"]
    )
    assert max(get_partition_sizes(numbered.rows)) < 2000
    assert bag(numbered.rows.select(POSITION_COL)) == bag(
        (position,) for position in range(8000)
    )


def test_empty_input_produces_no_batches(spark):
    assert keyfan.batch_rows(spark.range(0), 3, ["id"]).isEmpty()
    assert keyfan.batch_keys(spark.range(0), 3).n_batches == 0


def test_rejects_batch_size_below_one(spark):
    with pytest.raises(ValueError):
        keyfan.batch_rows(spark.range(3), 0, ["id"])
    with pytest.raises(ValueError):
        keyfan.batch_keys(spark.range(3), 0)


def test_key_batches_are_full_across_uneven_and_empty_partitions(spark):
    keys_df = spark.range(1000, numPartitions=20).filter(
        "id % 7 = 0 AND id NOT BETWEEN 200 AND 600"
    )
    assert bag(keyfan.batch_keys(keys_df, 10).rows.groupBy("batch_id").count()) == bag(
        enumerate([10] * 8 + [6])
    )


@pytest.mark.parametrize("kept", ["id < 7", "id >= 93"])
def test_batch_ids_start_at_zero_with_single_non_empty_partition(spark, kept):
    batches = keyfan.batch_keys(spark.range(100, numPartitions=5).filter(kept), 3)
    assert (batches.n_rows, batches.n_batches) == (7, 3)
    assert bag(batches.rows.groupBy("batch_id").count()) == bag(enumerate([3, 3, 1]))


def test_ordered_key_batches_follow_sort_order_across_partitions(duck):
    ids = [None, *range(-150, 150)]
    source = duck.load(
        "ids", "id int", shuffled([(value,) for value in ids], 4)
    ).source()
    batches = keyfan.plan_batches(
        source, keyfan.Scan("ids", ["id"], batch_size=7), ordered=True
    )
    assert len(get_partition_sizes(batches.rows)) == 8
    assert bag(batches.rows) == bag(
        (value, position // 7) for position, value in enumerate(ids)
    )


def test_numbers_rows_within_keys_from_given_offsets(spark):
    key_counts = {"hot": 200, None: 9, "": 1}
    df = spark.createDataFrame(
        shuffled([(key,) for key in Counter(key_counts).elements()], 1), "key string"
    )
    offsets_df = spark.createDataFrame(
        [(None, 40), ("absent", 3)], f"key string, {POSITION_COL} bigint"
    )
    expected = [
        (key, i + (40 if key is None else 0))
        for key, count in key_counts.items()
        for i in range(count)
    ]
    assert bag(number_within_keys(df, ["key"], offsets_df)) == bag(expected)


@pytest.mark.parametrize(
    "counts", [[], [5], [1] * 100, [900, 40, 40, *range(1, 60)], [2**61, 2**61, 1]]
)
def test_balance_keys_produces_balanced_deterministic_batches(spark, counts):
    rows = [(key or None, count) for key, count in enumerate(counts)]
    first, second = (
        bag(
            keyfan.balance_keys(
                spark.createDataFrame(shuffled(rows, seed), "key int, n_rows bigint"), 8
            )
        )
        for seed in (1, 2)
    )
    assert first == second
    assert bag(row[:2] for row in first) == bag(rows)
    for batch in {row[2] for row in first}:
        sizes = [count for _, count, batch_id in first if batch_id == batch]
        assert batch in range(8)
        assert (sum(sizes) - min(sizes)) * 8 <= sum(counts)
