"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

Each bit position is assigned a non-zero vector of ``radius + 1`` bits. Each such vector v defines a mask of the
positions whose vector has an odd dot product with v. For two fingerprints within ``radius``, the differing positions
span at most ``radius`` dimensions, so some v is orthogonal to all of them and the fingerprints are equal under its
mask. There are therefore no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    map_from_arrays,
)
from xxhash import xxh64_intdigest

from keyfan.arguments import require_positive_int
from keyfan.cluster import ship_package, stage_to_parquet
from keyfan.llm.components import connected_components
from keyfan.llm.frames import (
    document_key,
    salted_join,
    salt_column,
    temp_column_names,
    with_join_key,
)
from keyfan.llm.words import as_bytes, apply_text_udf

_HASH_SEED = 42
_MAX_RADIUS = 8
_BUCKET_COLUMNS = ["mask", "masked"]


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns one row per input row: the id, its 64-bit ``fingerprint``, and ``component_id``, the smallest id in its
    group. A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles,
    after ASCII lowercasing.

    A text shorter than one shingle is treated as a single shingle. Null, empty and blank texts have fingerprint 0 and
    are matched like any other. Texts are never truncated. Null ids sort last, duplicate rows get the same result, and
    other columns are ignored. Empty input returns an empty result.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words, id_column, text_column)
    clusters_df = stage_to_parquet(_cluster_fingerprints(fingerprints_df, radius))
    lookup_df = salted_join(
        clusters_df.drop("first"), _select_representatives(clusters_df), "component"
    ).drop("component")
    grouped_df = salted_join(fingerprints_df, lookup_df, "fingerprint")
    return grouped_df.select(
        col("doc.id").alias(id_column),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per :func:`near_duplicate_groups` group. Columns are unchanged.

    Ties on id are broken by a hash of the text. Among rows with the same id and text, an arbitrary one is kept.
    """
    (key_col,) = temp_column_names(docs, "key")
    clusters_df = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words, id_column, text_column), radius
    )
    representatives_df = _select_representatives(clusters_df).select(
        col("first").alias(key_col)
    )
    keyed_df = with_join_key(
        docs, key_col, document_key(id_column, text_column), representatives_df
    )
    return (
        keyed_df.dropDuplicates([key_col])
        .join(representatives_df, key_col, "left_semi")
        .drop(key_col)
    )


def build_fingerprint_edges(
    fingerprints_df: DataFrame, radius: int, max_bucket: int = 1024
) -> DataFrame:
    """Build edges (``a``, ``b``) between distinct fingerprints, with the connectivity of all pairs within ``radius``.

    Each bucket emits a spanning forest instead of all matching pairs. Buckets larger than ``max_bucket`` are split with
    new covering masks over their unmasked bits, which loses no matches. Each split halves the unmasked bits, so this
    terminates after a few levels.
    """
    if not 0 <= radius <= _MAX_RADIUS or max_bucket < 2**radius:
        raise ValueError(
            f"radius must be from 0 to {_MAX_RADIUS}, and max_bucket at least 2 ** radius"
        )
    ship_package(fingerprints_df.sparkSession)
    pending_df = fingerprints_df.select(
        "fingerprint", lit(0).cast("bigint").alias("mask")
    ).distinct()
    masks, bucket_dfs = [0], []
    while masks:
        candidates_df = stage_to_parquet(_candidate_buckets(pending_df, masks, radius))
        bucket_dfs.append(
            candidates_df.filter(col("count") <= max_bucket).drop("count")
        )
        pending_df = candidates_df.filter(col("count") > max_bucket)
        masks = [row.mask for row in pending_df.select("mask").distinct().collect()]
    sorted_df = (
        reduce(DataFrame.union, bucket_dfs)
        .repartition(*_BUCKET_COLUMNS)
        .sortWithinPartitions(*_BUCKET_COLUMNS, "fingerprint")
    )
    return sorted_df.mapInArrow(
        partial(_iter_bucket_edges, radius=radius), "a bigint, b bigint"
    )


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed 64-bit masks extending ``base_mask``. For any ``radius`` other bits, some mask excludes them all."""
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [
        1 << bit if bit < 63 else -(1 << bit)
        for bit in range(64)
        if not base_mask >> bit & 1
    ]
    masks = {
        base_mask
        + sum(
            bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & vector).bit_count() % 2
        )
        for vector in vectors
    }
    return sorted(masks)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    require_positive_int("shingle_words", shingle_words)

    def fingerprint_batch(texts: pa.Array) -> list[int]:
        return [fingerprint(text, shingle_words) for text in as_bytes(texts)]

    fingerprint_expr = apply_text_udf(docs, text_column, fingerprint_batch, "bigint")
    return stage_to_parquet(
        docs.select(
            document_key(id_column, text_column).alias("doc"),
            fingerprint_expr.alias("fingerprint"),
        )
    )


def _cluster_fingerprints(fingerprints_df: DataFrame, radius: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest document key (``first``) and its ``component``."""
    components_df = connected_components(
        build_fingerprint_edges(fingerprints_df, radius)
    ).toDF("fingerprint", "component")
    clusters_df = (
        fingerprints_df.groupBy("fingerprint")
        .agg(F.min("doc").alias("first"))
        .join(components_df, "fingerprint", "left")
    )
    return clusters_df.withColumn("component", coalesce("component", "fingerprint"))


def _select_representatives(clusters_df: DataFrame) -> DataFrame:
    return clusters_df.groupBy("component").agg(F.min("first").alias("first"))


def _candidate_buckets(
    fingerprints_df: DataFrame, masks: list[int], radius: int
) -> DataFrame:
    """Assign each fingerprint to the buckets that refine its mask, keeping buckets with a ``count`` of at least two.

    Counts are joined back on bucket and salt, so a skewed bucket never ends up in a single task.
    """
    refined_masks = {
        mask: lit(covering_masks(radius, mask)).cast("array<bigint>") for mask in masks
    }
    mask_lookup = map_from_arrays(
        lit(list(refined_masks)).cast("array<bigint>"), array(*refined_masks.values())
    )
    entries_df = fingerprints_df.select(
        "fingerprint", explode(mask_lookup[col("mask")]).alias("mask")
    )
    entries_df = entries_df.withColumn(
        "masked", col("fingerprint").bitwiseAND(col("mask"))
    )
    entries_df = entries_df.withColumn(
        "salt", salt_column(entries_df, col("fingerprint"))
    )
    counts_df = entries_df.groupBy(*_BUCKET_COLUMNS).agg(
        count("*").alias("count"), collect_set("salt").alias("salts")
    )
    collisions_df = counts_df.filter(col("count") > 1).select(
        *_BUCKET_COLUMNS, "count", explode("salts").alias("salt")
    )
    return entries_df.join(collisions_df, [*_BUCKET_COLUMNS, "salt"]).drop("salt")


def _iter_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from batches sorted by bucket. The last bucket is buffered, as it may continue in the next batch."""
    buffered_rows = np.empty((0, 3), np.int64)
    for batch in batches:
        rows = np.concatenate(
            [
                buffered_rows,
                np.column_stack(
                    [batch[name] for name in (*_BUCKET_COLUMNS, "fingerprint")]
                ),
            ]
        )
        in_last_bucket = (rows[:, :2] == rows[-1:, :2]).all(axis=1)
        buffered_rows = rows[in_last_bucket]
        yield _spanning_forest_edges(rows[~in_last_bucket], radius)
    yield _spanning_forest_edges(buffered_rows, radius)


def _spanning_forest_edges(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    fingerprints = rows[:, 2].copy()
    bucket_ids = np.append(
        np.cumsum((rows[:, :2] != np.roll(rows[:, :2], 1, axis=0)).any(axis=1)), -1
    )
    roots = np.arange(len(rows))
    indices, offset = roots.copy(), 1
    while len(indices := indices[bucket_ids[indices] == bucket_ids[indices + offset]]):
        matches = indices[
            np.bitwise_count(
                (fingerprints[indices] ^ fingerprints[indices + offset]).view(np.uint64)
            )
            <= radius
        ]
        roots = _union_pairs(roots, matches, matches + offset)
        offset += 1
    has_parent = fingerprints != fingerprints[roots]
    return pa.record_batch(
        {"a": fingerprints[roots][has_parent], "b": fingerprints[has_parent]}
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge pairs with vectorised union-find: attach the larger root to the smaller, then compress paths."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
