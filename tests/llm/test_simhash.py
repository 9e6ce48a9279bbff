import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64_intdigest

from keyfan.llm import drop_near_duplicates, near_duplicate_groups
from keyfan.llm.components import connected_components
from keyfan.llm.simhash import covering_masks, build_fingerprint_edges
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_extra_columns,
    words,
)


def reference_fingerprint(text):
    tokens = [word.encode().lower() for word in words(text)]
    hashes = [
        xxh64_intdigest(b" ".join(tokens[i : i + 3]), 42)
        for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, radius=3):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_some_mask_excludes_all_flipped_bits_within_hamming_radius(radius):
    masks = covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for flipped_bits in combinations([1 << bit for bit in range(64)], radius):
        assert any(not mask & sum(flipped_bits) for mask in masks)


def test_splitting_oversized_bucket_preserves_connectivity(spark):
    rng = random.Random(1)
    centres = [rng.getrandbits(64), 0]
    fingerprints = [
        centre ^ sum(1 << bit for bit in rng.sample(range(40, 64), 4))
        for centre in centres * 150
    ]
    fingerprints = [value - 2**63 for value in fingerprints]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    expected = find_connected_components(find_near_duplicate_pairs(fingerprints))
    assert len(set(expected.values())) > 10
    assert (
        find_connected_components(
            build_fingerprint_edges(fingerprints_df, 3, max_bucket=8).collect()
        )
        == expected
    )


def test_connected_components_on_long_path_and_star_graphs(spark):
    edges = [
        *pairwise(range(200)),
        *((1000, leaf) for leaf in range(1001, 1300)),
        (-5, -6),
        (-6, -5),
        (-9, -9),
    ]
    labels = dict(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect()
    )
    assert find_connected_components(labels.items()) == find_connected_components(
        edges[:-1]
    )


def test_near_duplicate_groups_match_brute_force_including_edge_cases(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    base_words = words(generate_text(1, 1500))
    sliding_window_rows = [
        (100 - step, " ".join(base_words[6 * step :][:1200])) for step in range(30)
    ]
    rows = [
        *make_edge_case_rows(),
        *sliding_window_rows,
        (20, "One Two"),
        (21, "one\ttwo"),
        (22, "É"),
        (23, "é"),
    ]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    components = find_connected_components(find_near_duplicate_pairs(fingerprints))
    assert max(map(len, components.values())) > 3

    def get_min_doc_id(fingerprint):
        members = components.get(fingerprint, {fingerprint})
        return min(
            (
                row[0]
                for row, other in zip(rows, fingerprints)
                if other in members and row[0]
            ),
            default=None,
        )

    result = near_duplicate_groups(
        add_extra_columns(create_documents_df(spark, rows), "fingerprint")
    ).collect()
    expected = Counter(
        (row[0], value, get_min_doc_id(value)) for row, value in zip(rows, fingerprints)
    )
    assert (
        Counter(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
        )
        == expected
    )


def test_keeps_exactly_one_row_per_near_duplicate_group(spark):
    duplicates = [(doc_id, generate_text(50, 30)) for doc_id in range(100, 400)]
    deduplicated = drop_near_duplicates(
        add_extra_columns(
            create_documents_df(spark, make_edge_case_rows() + duplicates)
        )
    ).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [1, 4, 5, 6, 7, 8, 8, None, 100]
    )
    assert_extra_columns_preserved(deduplicated)


def test_empty_input(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
