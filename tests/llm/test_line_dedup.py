import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from keyfan.llm import remove_shared_blocks
from keyfan.llm.alignment import (
    IndexedLines,
    find_matching_blocks,
    longest_increasing_subsequence,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_extra_columns,
)

SEQUENCES = st.lists(st.integers(0, 9), max_size=14)


def text(*lines):
    """Join lines into a document, expanding each integer into a generated ten-word line."""
    return "\n".join(
        generate_text(line, 10) if isinstance(line, int) else line for line in lines
    )


@given(st.permutations(range(7)))
def test_patience_sorting_finds_longest_increasing_subsequence(permutation):
    subsequence = longest_increasing_subsequence(list(enumerate(permutation)))
    increasing_lengths = [
        size
        for size in range(8)
        for subset in combinations(permutation, size)
        if list(subset) == sorted(subset)
    ]
    assert len(subsequence) == max(increasing_lengths)
    assert all(
        a < next_a and b < next_b for (a, b), (next_a, next_b) in pairwise(subsequence)
    )


@given(SEQUENCES, SEQUENCES)
def test_matching_blocks_are_equal_and_cover_all_shared_unique_lines(left, right):
    blocks = find_matching_blocks(IndexedLines(left), IndexedLines(right))
    assert all(left[a : a + length] == right[b : b + length] for a, b, length in blocks)
    covered = {line for a, _, length in blocks for line in left[a : a + length]}
    assert covered >= {
        line for line in left if left.count(line) == right.count(line) == 1
    }


def test_aligns_repeated_lines_between_unique_lines():
    assert find_matching_blocks(IndexedLines("xA}}B}y"), IndexedLines("}pA}}B}q}")) == [
        (1, 2, 5)
    ]


def test_alignment_scales_to_long_text_without_unique_lines():
    assert (
        len(
            find_matching_blocks(
                IndexedLines("xy" * 20_000), IndexedLines("zx" * 20_000)
            )
        )
        == 20_000
    )


def test_removes_shared_blocks_from_later_document(spark):
    texts = {
        1: text(1, 2, 3, 4, "Yes.", 5),
        2: text(10, f"  {text(2)}\r", "", 3, "", 11),
        3: text(1, 2, 3, 4, "Yes.", 5),
        4: text(5, 20, 1, 2),
        5: text(30, "Yes.", 31),
        6: text(40, 40),
        7: text(50, 51, 52, 53, 54, 55, 11, 4, 56),
    }
    rows = {
        row.doc_id: row
        for row in remove_shared_blocks(
            create_documents_df(spark, texts.items())
        ).collect()
    }
    deduplicated = {
        2: text(10, "", 11),
        3: "",
        4: text(20),
        7: text(50, 51, 52, 53, 54, 55, 56),
    }
    assert {doc_id: row.text for doc_id, row in rows.items()} == texts | deduplicated
    assert [rows[doc_id].n_removed_lines for doc_id in texts] == [0, 3, 6, 3, 0, 0, 2]
    assert rows[7].removed_blocks == [(6, 7, 2), (7, 8, 1)]


def test_deduplicates_lines_passages_and_documents_regardless_of_frequency(spark):
    notices = [(n, text(100 + n, 1)) for n in range(40)]
    passages = [(n, text(100 + n, 2, 3, 4, 300 + n)) for n in range(40, 80)]
    duplicates = [(n, text(5)) for n in range(80, 120)]
    result = remove_shared_blocks(
        create_documents_df(spark, notices + passages + duplicates), rare_holders=4
    )
    expected = dict([notices[0], passages[0], duplicates[0]]) | {
        n: text(100 + n) for n in range(1, 40)
    }
    expected |= {n: text(100 + n, 300 + n) for n in range(41, 80)} | dict.fromkeys(
        range(81, 120), ""
    )
    assert dict(result.select("doc_id", "text").collect()) == expected


@pytest.mark.parametrize("holders", [30, 3000])
def test_keeps_shared_ten_word_line_only_in_first_document(spark, holders):
    texts = {n: text(10_000 + n, 1, 20_000 + n) for n in range(holders)}
    result = remove_shared_blocks(create_documents_df(spark, texts.items()))
    deduplicated = {n: text(10_000 + n, 20_000 + n) for n in range(1, holders)}
    assert dict(result.select("doc_id", "text").collect()) == texts | deduplicated


@pytest.mark.parametrize("rare_holders", [1, 32])
def test_block_removal_matches_brute_force(spark, rare_holders):
    rng = random.Random(1)
    line_pool = [
        generate_text(n, length)
        for n, length in enumerate([1, 1, 2, 3, 3, 4, 5, 7, 8, 12] * 2)
    ]
    documents = [rng.choices(line_pool, k=rng.randint(1, 14)) for _ in range(300)]
    expected, seen = {}, set()
    for doc_id, lines in enumerate(documents):
        blocks = {
            span: tuple(lines[slice(*span)])
            for span in combinations(range(len(lines) + 1), 2)
        }
        removed_indices = {
            index
            for span, block in blocks.items()
            if block in seen
            for index in range(*span)
        }
        expected[doc_id] = text(
            *(line for index, line in enumerate(lines) if index not in removed_indices)
        )
        seen |= {block for block in blocks.values() if len(text(*block).split()) >= 8}
    docs = create_documents_df(
        spark, [(doc_id, text(*lines)) for doc_id, lines in enumerate(documents)]
    )
    assert (
        dict(
            remove_shared_blocks(docs, rare_holders=rare_holders)
            .select("doc_id", "text")
            .collect()
        )
        == expected
    )


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    rows = make_edge_case_rows()
    long_text_tail = "\n".join(rows[3][1].split("\n")[-3:])
    docs = add_extra_columns(
        create_documents_df(
            spark, [*rows, (9, long_text_tail), (None, generate_text(8, 40))]
        ),
        "n_removed_lines",
    )
    result = remove_shared_blocks(docs).collect()
    assert Counter(row[:2] for row in result) == Counter(
        [*(row[:2] for row in rows), (9, ""), (None, "")]
    )
    assert sum(row.n_removed_lines for row in result) == 4
    assert_extra_columns_preserved(result)


def test_empty_input(spark):
    assert remove_shared_blocks(create_documents_df(spark, [])).collect() == []
