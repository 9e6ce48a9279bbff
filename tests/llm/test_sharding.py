from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from keyfan.llm import interleave_into_shards, write_shards
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    add_extra_columns,
)

SOURCE_SIZES = {None: 50, "hot": 700, "mid": 150, "same": 150, "tiny": 3}
ROWS = [
    (doc_id, f"text {doc_id}", source)
    for doc_id, source in enumerate(Counter(SOURCE_SIZES).elements())
]


def collect_in_shard_order(sharded_df):
    return sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))


def assert_shards_balanced_and_contiguous(rows, n_shards):
    counts = [sum(row.shard == shard for row in rows) for shard in range(n_shards)]
    assert max(counts) - min(counts) <= 1
    assert [row.slot for row in rows] == [
        slot for count in counts for slot in range(count)
    ]


def test_orders_rows_by_fractional_rank(spark, configure):
    rows = collect_in_shard_order(
        interleave_into_shards(create_documents_df(spark, ROWS), 7)
    )
    expected_order = sorted(
        (Fraction(2 * rank + 1, n), source or "")
        for source, n in SOURCE_SIZES.items()
        for rank in range(n)
    )
    assert [row.source or "" for row in rows] == [
        source for _, source in expected_order
    ]
    assert sorted(row[:3] for row in rows) == ROWS
    assert_shards_balanced_and_contiguous(rows, 7)
    row_counts = Counter((row.shard, row.source) for row in rows)
    for source, size in SOURCE_SIZES.items():
        # Each source has up to half a row of rounding error at each shard boundary, plus its share of the total error.
        assert all(
            abs(row_counts[shard, source] - size / 7)
            <= 1 + len(SOURCE_SIZES) * size / len(ROWS)
            for shard in range(7)
        )

    configure("spark.sql.shuffle.partitions", "3")
    assert (
        collect_in_shard_order(
            interleave_into_shards(create_documents_df(spark, ROWS[::-1]), 7)
        )
        == rows
    )
    assert (
        collect_in_shard_order(
            interleave_into_shards(create_documents_df(spark, ROWS), 7, seed=1)
        )
        != rows
    )


def test_assigns_unique_slots_to_heavily_duplicated_rows(spark):
    docs = spark.range(70_003).selectExpr(
        "greatest(id - 70000, 0) AS doc_id", "'hot' AS source"
    )
    slot_stats_df = (
        interleave_into_shards(docs, 2)
        .groupBy("shard")
        .agg(F.count("*"), count_distinct("slot"), F.max("slot"))
    )
    assert sorted(slot_stats_df.collect()) == [
        (0, 35_002, 35_002, 35_001),
        (1, 35_001, 35_001, 35_000),
    ]


def test_distributes_duplicate_rows_across_shards(spark):
    rows = interleave_into_shards(
        create_documents_df(spark, ROWS[50:750] * 2), 7
    ).collect()
    assert len({(row.doc_id, row.shard) for row in rows}) > 1300


def test_parquet_round_trip_preserves_edge_case_rows_and_extra_columns(spark, tmp_path):
    sharded_df = interleave_into_shards(
        add_extra_columns(
            create_documents_df(spark, make_edge_case_rows()), "shard", "slot"
        ),
        24,
        shuffle_by=["doc_id"],
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    rows = collect_in_shard_order(spark.read.parquet(str(tmp_path / "shards")))
    assert Counter(row[:3] for row in rows) == Counter(make_edge_case_rows())
    assert_shards_balanced_and_contiguous(rows, 24)
    assert_extra_columns_preserved(rows)


def test_empty_input(spark):
    assert interleave_into_shards(create_documents_df(spark, []), 3).collect() == []
