import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from keyfan.llm import Benchmark, drop_contaminated, flag_contamination
from keyfan.llm.decontamination import BenchmarkIndex, Shingles
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_extra_columns,
    words,
)

ITEMS = [
    generate_text(500 + n, length) for n, length in enumerate([5, 12, 30, 30, 80, 120])
]


def fingerprint(tokens):
    shingles, starts, ends = Shingles.of_texts(pa.array([" ".join(tokens)]), 5)
    return int(shingles.fingerprints(starts, ends)[0])


def reference_similarity(left, right):
    a, b = [
        Counter(zip(*(tokens[offset:] for offset in range(5))))
        for tokens in (left, right)
    ]
    intersection, union = (
        sum(len("".join(shingle)) * n for shingle, n in counts.items())
        for counts in (a & b, a | b)
    )
    return intersection / union


def reference_matches(text):
    """Yield each item's best match by comparing it with every window, using similarity alone."""
    tokens = words(text)
    for item_id, item in enumerate(map(words, ITEMS)):
        windows = [
            (start, tokens[start : start + len(item)])
            for start in range(len(tokens) - 4)
        ]
        scored_windows = [
            (reference_similarity(window, item), -start, window)
            for start, window in windows
        ]
        for similarity, start, window in sorted(scored_windows, reverse=True):
            if similarity >= 0.8:
                distance = (fingerprint(window) ^ fingerprint(item)).bit_count()
                yield item_id, -start, -start + len(window), distance, pytest.approx(
                    similarity
                )
                break


def benchmark(spark, texts=ITEMS, **options):
    return Benchmark(
        spark.createDataFrame(list(enumerate(texts)), "item_id bigint, text string"),
        **options,
    )


@pytest.mark.parametrize("radius", [5, 17])
def test_search_matches_brute_force(radius):
    rng, texts = random.Random(1), []
    for n in range(60):
        passage = words(rng.choice(ITEMS))[: rng.choice([None, None, -1, -8])]
        for _ in range(n % 3):
            position = rng.randrange(len(passage) + 1)
            passage[position : position + rng.randint(0, 1)] = ["changed"]
        texts.append(
            " ".join(
                [
                    generate_text(n, rng.choice([0, 250])),
                    *passage,
                    generate_text(100 + n, rng.choice([0, 9])),
                ]
            )
        )
    results = BenchmarkIndex(
        list(range(len(ITEMS))), pa.array(ITEMS), Benchmark(None, radius=radius)
    ).search(pa.array(texts))
    assert [[tuple(match.values()) for match in matches] for matches in results] == [
        list(reference_matches(text)) for text in texts
    ]
    assert any(match["similarity"] < 1 for matches in results for match in matches)


def test_finds_truncated_items_near_threshold_beyond_hamming_radius():
    items = [generate_text(10_000 + n, 30) for n in range(3000)]
    texts = [" ".join(words(item)[:25]) for item in items]
    results = BenchmarkIndex(
        list(range(len(items))), pa.array(items), Benchmark(None)
    ).search(pa.array(texts))
    expected_ids = [
        n
        for n, item in enumerate(items)
        if reference_similarity(words(texts[n]), words(item)) >= 0.8
    ]
    assert sum(map(len, results)) == len(expected_ids)
    assert [results[n][0]["item_id"] for n in expected_ids] == expected_ids
    assert any(results[n][0]["distance"] > Benchmark.radius for n in expected_ids)


@pytest.mark.parametrize("distance", [0, 11, 17, 18])
def test_index_finds_all_fingerprints_within_hamming_radius(distance):
    rng = random.Random(distance)
    index = BenchmarkIndex([0], pa.array(ITEMS[2:3]), Benchmark(None, radius=17))
    bit_masks = [
        sum(1 << bit for bit in rng.sample(range(64), distance)) for _ in range(3000)
    ]
    fingerprints = np.array([2**distance - 1, *bit_masks], np.uint64) ^ np.uint64(
        fingerprint(words(ITEMS[2]))
    )
    assert len(index.near_items(fingerprints, np.full(len(fingerprints), 26))) == (
        len(fingerprints) if distance <= 17 else 0
    )


def test_finds_items_across_batches_ignoring_case_and_punctuation(spark):
    reformatted_item = ITEMS[2].upper().replace(" ", "… “")
    texts = [
        f"{generate_text(1, 50)}\n{reformatted_item} {generate_text(2, 9)} {ITEMS[5]}",
        generate_text(3, 200),
        ITEMS[4][:200],
        "two words",
    ]
    items = benchmark(spark, [*ITEMS, None, "two words"], batch_bytes=2500)
    result = {
        row.doc_id: row
        for row in flag_contamination(
            create_documents_df(spark, enumerate(texts)), items
        ).collect()
    }
    assert [result[n].contaminated for n in range(4)] == [True, False, False, True]
    assert result[3].matches == [(1.0, 7, 0, 2, 0)]
    assert result[0].matches == [(1.0, 5, 89, 209, 0), (1.0, 2, 50, 80, 0)]


def test_finds_short_items_and_items_without_spaces(spark):
    # The items and texts are synthetic test data.
    items = benchmark(
        spark,
        ["quokka", "name the four moons", "今天天气很好", "แมว", "", "?!", ITEMS[1]],
    )
    expected_by_text = {
        "A Quokka, then: name the FOUR moons!": [(1, 3, 7), (0, 1, 2)],
        "他说今天天气很好啊": [(2, 2, 8)],
        "ฉันรักแมวมาก": [(3, 6, 9)],
        f"{ITEMS[1]} quokka": [(6, 0, 12), (0, 12, 13)],
        "quokkas name the four": [],
        "moons 今天天气不好?!": [],
        "": [],
    }
    rows = flag_contamination(
        create_documents_df(spark, enumerate(expected_by_text)), items
    ).collect()
    assert {
        row.text: [match[1:4] for match in row.matches] for row in rows
    } == expected_by_text


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    docs = add_extra_columns(
        create_documents_df(spark, make_edge_case_rows()), "matches"
    )
    items = benchmark(
        spark,
        [
            generate_text(2499, 30),
            generate_text(7, 20),
            generate_text(9, 20),
            generate_text(10, 20),
        ],
    )
    flagged_rows = flag_contamination(docs, items).collect()
    assert len(flagged_rows) == len(make_edge_case_rows())
    assert Counter(row.doc_id for row in flagged_rows if row.contaminated) == Counter(
        [4, 7, 7, 8, None]
    )
    clean_rows = drop_contaminated(docs, items).collect()
    assert Counter(row.doc_id for row in clean_rows) == Counter(
        [1, 2, 3, 5, 6, 8, None]
    )
    assert_extra_columns_preserved(flagged_rows + clean_rows)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        flag_contamination(create_documents_df(spark, []), benchmark(spark)).collect()
        == []
    )
    assert drop_contaminated(
        create_documents_df(spark, enumerate(ITEMS)), benchmark(spark, [])
    ).count() == len(ITEMS)
