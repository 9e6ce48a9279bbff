from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from keyfan.llm import Mixture, apportion, mix_documents, select_blocks
from keyfan.llm.apportionment import allocate_capped_shares, sainte_lague
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    add_extra_columns,
    words,
)

SOURCES = ["hot", "hot", "hot", "hot", "small", None]
ROWS = [(doc_id, "word " * (doc_id % 17), SOURCES[doc_id % 6]) for doc_id in range(612)]
MIXTURE = Mixture(
    {"hot": 2, "small": 5, None: 1}, budget=1.0, shards=4, block_tokens=8, min_blocks=10
)


@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(0, 30)), max_size=6),
    st.integers(0, 80),
)
def test_sainte_lague_matches_sequential_allocation(sources, total):
    weights = [weight for weight, _ in sources]
    caps = [cap for _, cap in sources]
    allocations = [0] * len(sources)
    for _ in range(total):
        if eligible := [
            index
            for index, weight in enumerate(weights)
            if weight and allocations[index] < caps[index]
        ]:
            allocations[
                max(
                    eligible,
                    key=lambda index: Fraction(
                        weights[index], 2 * allocations[index] + 1
                    ),
                )
            ] += 1
    assert list(sainte_lague(weights, caps, [total // 3, total]))[-1] == allocations


def test_sainte_lague_scales_to_large_totals():
    allocations = sainte_lague([53, 24, 23], [10**12] * 3, [7, 10**11])
    assert list(allocations) == [[3, 2, 2], [53 * 10**9, 24 * 10**9, 23 * 10**9]]


def test_redistributes_excess_until_no_cap_is_exceeded():
    assert allocate_capped_shares(Fraction(160), [5, 2, 1, 0], [10, 60, 1000, 50]) == [
        10,
        60,
        90,
        0,
    ]


def test_shard_quotas_are_balanced_and_approximate_source_weights():
    quotas = apportion(
        {"a": 10**6, "b": 10**6, None: 10**6},
        Mixture({"a": 5, "b": 2, None: 1}, shards=7),
    )
    blocks_per_shard = [sum(shard) for shard in zip(*quotas.blocks.values())]
    assert max(blocks_per_shard) - min(blocks_per_shard) <= 1
    for source, weight in {"a": 5, "b": 2, None: 1}.items():
        assert all(
            abs(blocks - blocks_per_shard[0] * weight / 8) < 2
            for blocks in quotas.blocks[source]
        )


def test_select_blocks_fills_quotas_exactly_regardless_of_partitioning(
    spark, configure
):
    rows = sorted(select_blocks(create_documents_df(spark, ROWS), MIXTURE).collect())
    sizes = {"hot": 3264, "small": 816, None: 816}
    targets = {"hot": 2176, "small": 1632, None: 1088}
    assert {(row.source, row.source_size, row.target) for row in rows} == {
        (s, sizes[s], targets[s]) for s in sizes
    }
    assert all(
        row.size == row.doc_id % 17 and row.taken <= 2 * row.size for row in rows
    )
    assert all(row.taken >= row.size for row in rows if row.source is None)
    assert sum(row.taken not in (0, row.size, 2 * row.size) for row in rows) <= 4

    token_counts = Counter()
    for row in rows:
        for piece in row.pieces:
            token_counts[row.source, piece.shard] += piece.end - piece.start
    quotas = apportion(sizes, MIXTURE).blocks
    assert token_counts == {
        (source, shard): 8 * blocks
        for source in sizes
        for shard, blocks in enumerate(quotas[source])
    }
    assert sum(row.taken for row in rows) == sum(targets.values())

    configure("spark.sql.shuffle.partitions", "3")
    assert (
        sorted(select_blocks(create_documents_df(spark, ROWS[::-1]), MIXTURE).collect())
        == rows
    )


def test_mix_documents_approximates_token_targets(spark):
    token_counts = Counter()
    for row in mix_documents(create_documents_df(spark, ROWS), MIXTURE).collect():
        assert row == ROWS[row.doc_id]
        token_counts[row.source] += len(words(row.text))
    assert token_counts == pytest.approx(
        {"hot": 2176, "small": 1632, None: 1088}, abs=16
    )


@pytest.mark.parametrize(
    ("budget", "block_tokens", "size"),
    [(0.2, 7, None), (1.7, 1, None), (9, 11, None), (1.3, 5, "doc_id % 5 - 1")],
)
def test_mix_documents_matches_block_selection_rounded_half_up(
    spark, budget, block_tokens, size
):
    docs = create_documents_df(spark, ROWS + [ROWS[3]] * 300)
    size = size and expr(size)
    mixture = replace(MIXTURE, budget=budget, block_tokens=block_tokens, max_epochs=3)
    expected = Counter()
    for row in select_blocks(docs, mixture, size=size).filter("size > 0").collect():
        expected[row[:3]] += int(Fraction(row.taken, row.size) + Fraction(1, 2))
    assert (
        Counter(map(tuple, mix_documents(docs, mixture, size=size).collect()))
        == expected
    )


def test_mix_documents_handles_edge_case_rows_and_preserves_extra_columns(spark):
    docs = add_extra_columns(
        create_documents_df(spark, make_edge_case_rows()), "_edges", "group", "size"
    )
    mixed_df = mix_documents(docs, Mixture({"a": 1, "b": 1, None: 1, "": 1}, budget=5))
    rows = mixed_df.collect()
    assert mixed_df.columns == docs.columns
    assert Counter(row[:3] for row in rows) == Counter(
        2 * [r for r in make_edge_case_rows() if words(r[1]) and r[2] != "ä"]
    )
    assert_extra_columns_preserved(rows)


def test_select_blocks_handles_edge_case_rows_and_preserves_extra_columns(spark):
    mixture = Mixture({"a": 1, "b": 1, None: 1, "": 1}, budget=5)
    rows = select_blocks(
        add_extra_columns(
            create_documents_df(spark, make_edge_case_rows()), "size", "TAKEN"
        ),
        mixture,
    ).collect()
    expected = [
        (doc_id, 0 if source == "ä" else 2 * len(words(text)))
        for doc_id, text, source in make_edge_case_rows()
    ]
    assert Counter((row.doc_id, row.taken) for row in rows) == Counter(expected)
    assert_extra_columns_preserved(rows)


def test_rejects_plan_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="allow 2 sources"):
        select_blocks(create_documents_df(spark, ROWS), Mixture({}, shards=1_000_000))


def test_empty_input(spark):
    assert select_blocks(create_documents_df(spark, []), MIXTURE).collect() == []
    assert mix_documents(create_documents_df(spark, []), MIXTURE).collect() == []
