"""Detect benchmark contamination in a corpus using SimHash over item-sized sliding windows.

A window of the same length as an item is a candidate if their fingerprints are within Hamming distance ``radius``.
Multi-index hashing (Norouzi, Punjani and Fleet, 2012) finds every candidate: the 64 bits are split into m blocks, at
least one of which differs by at most radius // m bits. Candidates are then verified by the exact weighted Jaccard
similarity of their shingles.

An edited item can fall outside any radius, so items without an exact match in a text are also looked up by shingle,
and every window with enough overlap is verified. The search therefore has no false negatives.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, make_valid_utf8, octet_length, sort_array

from keyfan.arguments import require_positive_int, require_fraction
from keyfan.cluster import stage_to_parquet
from keyfan.functions.keys import column
from keyfan.functions.numbers import integer_divide
from keyfan.llm.frames import temp_column_names, text_or_empty
from keyfan.llm.words import (
    HashSet,
    TokenizedTexts,
    distinct,
    expand_ranges,
    mix,
    ngram_hashes,
    normalise,
    apply_text_udf,
    prefix_sums,
)
from keyfan.numbering import POSITION_COL, number_by_weight

_MATCHES_SCHEMA = "array<struct<similarity: double, item_id: {item_id}, start: int, end: int, distance: int>>"

# Index overhead per item, added to its text size when splitting the benchmark into batches.
_BYTES_PER_ITEM = 500
# Windows that start in the same chunk of this many shingles are fingerprinted together.
_WINDOWS_PER_CHUNK = 256
_ROUNDING_TOLERANCE = 1e-6
# Scripts that are written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)


@dataclass(frozen=True)
class Benchmark:
    """The benchmark ``items`` to search for and the settings used to match them.

    Words are lowercased runs of letters and digits. A shingle's weight is its character count times its frequency, so
    long, rare words count for more. Similarity is weighted Jaccard: intersection weight divided by union weight.
    In scripts without spaces, such as Chinese, Japanese and Thai, every character counts as a word.
    Matches depend only on similarity: ``radius`` and ``index_blocks`` tune the search without affecting the results.

    A benchmark of any size is searched in batches of up to ``batch_bytes`` plus one item, with one pass over the corpus
    per batch. An item with fewer words than a shingle becomes a single shorter shingle, so it matches wherever its
    words appear consecutively, however common they are. Null items and items without words never match.
    """

    items: DataFrame
    id_column: str = "item_id"
    text_column: str = "text"
    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17
    index_blocks: int = 6
    batch_bytes: int = 8 << 20

    def __post_init__(self):
        for name in ("shingle_words", "index_blocks", "batch_bytes"):
            require_positive_int(name, getattr(self, name))
        require_fraction("min_similarity", self.min_similarity)
        if not 0 <= self.radius < 4 * self.index_blocks <= 256:
            raise ValueError(
                "index_blocks must be at most 64, and radius from 0 to under four times as much"
            )


def flag_contamination(
    docs: DataFrame, benchmark: Benchmark, *, text_column: str = "text"
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` columns, replacing any input columns with those names.

    ``matches`` contains the best window for each item found in the text, by descending similarity: ``similarity``,
    ``item_id``, the ``start`` and exclusive ``end`` word offsets, and the Hamming ``distance``. Ties between windows go
    to the earliest one.

    Every window is considered regardless of text length, and windows are truncated at the end of the text. Null and
    empty texts are never flagged. The result depends only on the text, so nulls in other columns are ignored and
    duplicate rows get the same result. Empty input produces empty output. The corpus is never shuffled.
    """
    (matches_col,) = temp_column_names(docs, "found")
    df = _with_matches(docs, matches_col, benchmark, text_column)
    return df.withColumns(
        {
            "contaminated": F.size(matches_col) > 0,
            "matches": sort_array(matches_col, asc=False),
        }
    ).drop(matches_col)


def drop_contaminated(
    docs: DataFrame, benchmark: Benchmark, *, text_column: str = "text"
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag and return the rest unchanged."""
    (matches_col,) = temp_column_names(docs, "found")
    return (
        _with_matches(docs, matches_col, benchmark, text_column)
        .filter(F.size(matches_col) == 0)
        .drop(matches_col)
    )


def _with_matches(
    docs: DataFrame, output_col: str, benchmark: Benchmark, text_column: str
) -> DataFrame:
    """Add a column of matches, searching one batch of items at a time.

    Results are staged between batches so that a worker holds only one index at a time.
    """
    item_text = make_valid_utf8(text_or_empty(benchmark.text_column))
    items = benchmark.items.select(
        column(benchmark.id_column).alias("item_id"), item_text.alias("text")
    ).distinct()
    item_bytes = octet_length("text").cast("bigint") + _BYTES_PER_ITEM
    numbered = number_by_weight(items, [col("item_id"), col("text")], item_bytes)
    return_type = _MATCHES_SCHEMA.format(
        item_id=items.schema["item_id"].dataType.simpleString()
    )

    def search_batch(batch: int) -> Column:
        table = numbered.rows.filter(
            integer_divide(col(POSITION_COL), benchmark.batch_bytes) == batch
        ).toArrow()
        index = BenchmarkIndex(
            table["item_id"].to_pylist(), table["text"].combine_chunks(), benchmark
        )
        broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
        return apply_text_udf(
            docs,
            text_column,
            lambda texts: broadcast_index.value.search(texts),
            return_type,
        )

    df = docs.withColumn(output_col, search_batch(0))
    for batch in range(1, -(-numbered.total // benchmark.batch_bytes)):
        df = stage_to_parquet(df).withColumn(
            output_col, concat(output_col, search_batch(batch))
        )
    return df


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(
        pc.replace_substring_regex(normalise(texts), _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )


@dataclass(frozen=True)
class Shingles:
    """A sequence of shingles, stored as parallel arrays of hashes and weights."""

    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_texts(
        cls, texts: pa.Array, size: int
    ) -> tuple[Shingles, np.ndarray, np.ndarray]:
        """Return the shingles of the concatenated texts, with each text's start and end offsets."""
        return cls.of_words(_words(texts), size)

    @classmethod
    def of_words(
        cls, words: TokenizedTexts, size: int
    ) -> tuple[Shingles, np.ndarray, np.ndarray]:
        char_offsets = prefix_sums(
            np.fromiter(map(len, words.vocabulary), np.int64)[words.ids]
        )
        shingles = cls(
            ngram_hashes(words.hashes[words.ids], size),
            char_offsets[size:] - char_offsets[:-size],
        )
        starts = np.minimum(words.bounds[:-1], len(shingles))
        return shingles, starts, np.maximum(starts, words.bounds[1:] - size + 1)

    def __len__(self) -> int:
        return len(self.hashes)

    def __getitem__(self, span: slice) -> Shingles:
        return Shingles(self.hashes[span], self.weights[span])

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute the weighted SimHash of each window from per-bit prefix sums."""
        signs = (
            2 * np.unpackbits(self.hashes.view(np.uint8)).reshape(-1, 64).view(np.int8)
            - 1
        )
        bit_sums = prefix_sums(signs * self.weights[:, None]).astype(np.int32)
        return (
            np.packbits(bit_sums[ends] > bit_sums[starts], axis=1)
            .view(np.uint64)
            .ravel()
        )

    def fingerprint(self) -> np.uint64:
        return self.fingerprints([0], [len(self)])[0]

    def bag(self) -> Counter:
        weights: Counter = Counter()
        for shingle, weight in zip(self.hashes.tolist(), self.weights.tolist()):
            weights[shingle] += weight
        return weights


class BenchmarkIndex:
    """A batch of benchmark items, indexed by (length, fingerprint block) and by shingle."""

    def __init__(self, ids: list, texts: pa.Array, benchmark: Benchmark):
        self._shingle_words = benchmark.shingle_words
        self._radius = benchmark.radius
        self._min_similarity = benchmark.min_similarity
        words = _words(texts)
        self._shorter: list[BenchmarkIndex] = []
        for size in range(1, self._shingle_words):
            if len(short_items := np.flatnonzero(words.counts == size)):
                settings = replace(benchmark, shingle_words=size)
                self._shorter.append(
                    BenchmarkIndex(
                        [ids[item] for item in short_items],
                        texts.take(short_items),
                        settings,
                    )
                )

        shingles, starts, ends = Shingles.of_words(words, self._shingle_words)
        valid_items = np.flatnonzero(ends > starts)
        self._ids = [ids[item] for item in valid_items]
        self._items = [shingles[starts[item] : ends[item]] for item in valid_items]
        self._lengths = (ends - starts)[valid_items]
        self._window_lengths = np.unique(self._lengths)
        self._weights = np.array([item.weights.sum() for item in self._items], np.int64)
        self._least_shared = self._min_similarity * min(self._weights, default=np.inf)
        self._prints = np.array([item.fingerprint() for item in self._items], np.uint64)

        item_indices, positions = expand_ranges(starts[valid_items], self._lengths)
        self._known = HashSet(shingles.hashes[positions])
        _, shingle_ids = self._known.find(shingles.hashes[positions])
        shingle_order = np.argsort(shingle_ids)
        self._holders = item_indices[shingle_order].astype(np.int32)
        self._held_weights = shingles.weights[positions[shingle_order]]
        self._holders_before = prefix_sums(np.bincount(shingle_ids))

        # Index each item under every block value within the per-block radius, so a lookup needs one probe per block.
        num_blocks = benchmark.index_blocks
        blocks = [
            [1 << bit for bit in range(first_bit, 64, num_blocks)]
            for first_bit in range(num_blocks)
        ]
        self._masks = np.array([sum(bits) for bits in blocks], np.uint64)
        flip_counts = range(self._radius // num_blocks + 1)
        flips = [
            (i, sum(flip))
            for i, bits in enumerate(blocks)
            for n in flip_counts
            for flip in combinations(bits, n)
        ]
        block_indices, flip_masks = np.array(flips, np.uint64).T
        keys = (
            self._block_keys(self._prints, self._lengths)[:, block_indices] ^ flip_masks
        ).ravel()
        key_order = np.argsort(keys, kind="stable")
        self._keys = keys[key_order]
        self._owners = (key_order // len(flips)).astype(np.int32)

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """Return the benchmark matches for each text."""
        words = _words(texts)
        matches_by_index = [
            index._search_words(words) for index in (self, *self._shorter)
        ]
        return [list(chain(*matches)) for matches in zip(*matches_by_index)]

    def _search_words(self, words: TokenizedTexts) -> list[list[dict]]:
        shingles, starts, ends = Shingles.of_words(words, self._shingle_words)
        overlap = np.zeros(len(shingles), np.int64)
        positions, _ = self._known.find(shingles.hashes)
        overlap[positions] = shingles.weights[positions]
        overlap = prefix_sums(overlap)
        matches: list[list[dict]] = [[] for _ in starts]
        for i in np.flatnonzero(
            overlap[ends] - overlap[starts] >= self._least_shared - _ROUNDING_TOLERANCE
        ):
            matches[i] = self._best_windows(
                shingles[starts[i] : ends[i]], overlap[starts[i] : ends[i] + 1]
            )
        return matches

    def near_items(
        self, fingerprints: np.ndarray, lengths: np.ndarray
    ) -> list[tuple[int, int, int]]:
        """Return (window, item, Hamming distance) for every equal-length pair with fingerprints within the radius."""
        keys = self._block_keys(fingerprints, lengths).ravel()
        offsets = np.searchsorted(self._keys, keys)
        probes, entries = expand_ranges(
            offsets, np.searchsorted(self._keys, keys, side="right") - offsets
        )
        windows = probes // len(self._masks)
        items = self._owners[entries]
        distances = np.bitwise_count(fingerprints[windows] ^ self._prints[items])
        is_candidate = (distances <= self._radius) & (
            lengths[windows] == self._lengths[items]
        )
        return sorted(
            set(
                zip(
                    windows[is_candidate].tolist(),
                    items[is_candidate].tolist(),
                    distances[is_candidate].tolist(),
                )
            )
        )

    def _block_keys(self, fingerprints: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (fingerprints[:, None] & self._masks) ^ mix(
            mix(lengths.astype(np.uint64))[:, None] + self._masks
        )

    def _best_windows(self, text: Shingles, overlap: np.ndarray) -> list[dict]:
        best_by_item: dict[int, tuple[float, int]] = {}
        has_candidates = False
        for starts, lengths in self._possible_windows(text, overlap):
            has_candidates = True
            ends = np.minimum(starts + lengths, len(text))
            fingerprints = text[starts[0] : ends.max()].fingerprints(
                starts - starts[0], ends - starts[0]
            )
            for window, item, _ in self.near_items(fingerprints, lengths):
                best_similarity = best_by_item[item][0] if item in best_by_item else 0
                start = int(starts[window])
                end = int(ends[window])
                similarity = (
                    weighted_jaccard(text[start:end], self._items[item])
                    if best_similarity < 1
                    else 0
                )
                if similarity >= self._min_similarity and similarity > best_similarity:
                    best_by_item[item] = similarity, start
        for item in self._possible_items(text) if has_candidates else []:
            best_similarity = best_by_item[item][0] if item in best_by_item else 0
            if best_similarity < 1 and (
                best_window := _find_best_window(
                    text, self._items[item], max(best_similarity, self._min_similarity)
                )
            ):
                best_by_item[item] = best_window
        return [
            self._match(text, item, *best_by_item[item])
            for item in sorted(best_by_item)
        ]

    def _match(self, text: Shingles, item: int, similarity: float, start: int) -> dict:
        window = text[start : start + self._lengths[item]]
        span = {"start": start, "end": start + len(window) + self._shingle_words - 1}
        distance = int(window.fingerprint() ^ self._prints[item]).bit_count()
        return {
            "item_id": self._ids[item],
            **span,
            "distance": distance,
            "similarity": similarity,
        }

    def _possible_items(self, text: Shingles) -> list[int]:
        """Return the candidate items whose weighted overlap with the whole text is large enough for a match."""
        shingle_ids = distinct(self._known.find(text.hashes)[1])
        offsets = self._holders_before[shingle_ids]
        _, entries = expand_ranges(
            offsets, self._holders_before[shingle_ids + 1] - offsets
        )
        overlap = np.bincount(
            self._holders[entries], self._held_weights[entries], len(self._items)
        )
        return np.flatnonzero(
            overlap >= self._min_similarity * self._weights - _ROUNDING_TOLERANCE
        ).tolist()

    def _possible_windows(
        self, text: Shingles, overlap: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the starts and lengths of the windows that could pass verification, one chunk of text at a time.

        ``overlap`` is the cumulative weight of the shingles that occur in any item. Their fraction of a window's weight
        is an upper bound on its similarity, so other windows can be pruned before fingerprinting without losing matches.
        """
        surplus = overlap - self._min_similarity * prefix_sums(text.weights)
        suffix_max = np.maximum.accumulate(surplus[::-1])[::-1]
        min_ends = np.minimum(np.arange(len(text)) + self._window_lengths[0], len(text))
        candidates = np.flatnonzero(
            suffix_max[min_ends] >= surplus[:-1] - _ROUNDING_TOLERANCE
        )
        for starts in np.split(
            candidates[:, None],
            np.flatnonzero(np.diff(candidates // _WINDOWS_PER_CHUNK)) + 1,
        ):
            ends = np.minimum(starts + self._window_lengths, len(text))
            margin = np.minimum(
                surplus[ends] - surplus[starts],
                overlap[ends] - overlap[starts] - self._least_shared,
            )
            start_indices, length_indices = np.nonzero(margin >= -_ROUNDING_TOLERANCE)
            if len(start_indices):
                yield starts[start_indices, 0], self._window_lengths[length_indices]


def _find_best_window(
    text: Shingles, item: Shingles, min_similarity: float
) -> tuple[float, int] | None:
    """Return (similarity, start) of the window most similar to ``item``, or None if none reaches ``min_similarity``.

    The weight of a window's shingles that occur in the item gives an upper bound on its similarity. Windows are
    verified in descending order of that bound until none can improve the result. Ties go to the earliest window.
    """
    starts = np.arange(len(text))
    ends = np.minimum(starts + len(item), len(text))
    weight_sums = prefix_sums(text.weights)
    overlap = prefix_sums(text.weights * np.isin(text.hashes, item.hashes))
    max_overlap = np.minimum(overlap[ends] - overlap[starts], item.weights.sum())
    upper_bounds = max_overlap / (
        weight_sums[ends] - weight_sums[starts] + item.weights.sum() - max_overlap
    )
    candidates = np.flatnonzero(upper_bounds >= min_similarity)
    best = (min_similarity, -len(text))
    for start in candidates[
        np.argsort(-upper_bounds[candidates], kind="stable")
    ].tolist():
        if (upper_bounds[start], -start) < best:
            break
        best = max(best, (weighted_jaccard(text[start : ends[start]], item), -start))
    return (best[0], -best[1]) if -best[1] < len(text) else None


def weighted_jaccard(left: Shingles, right: Shingles) -> float:
    intersection = (left.bag() & right.bag()).total()
    return intersection / (int(left.weights.sum() + right.weights.sum()) - intersection)
