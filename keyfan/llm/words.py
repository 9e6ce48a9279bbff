"""Words and their hashes inside a task, for a chunk of texts at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from keyfan.cluster import ship_package
from keyfan.llm.frames import text_or_empty

_CHUNK_BYTES = 1 << 20
_WORDS_PER_BLOCK = 1 << 13
_SLOTS_PER_HASH = 16

# The odd 64-bit constant nearest to two to the 64th over the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def apply_text_udf(
    docs: DataFrame,
    text_column: str,
    compute: Callable[[pa.Array], Sequence],
    returns: DataType | str,
) -> Column:
    """A column with one value for each whole text, which ``compute`` works out for a chunk of texts at a time.

    A chunk is about a megabyte, or one longer text. Null arrives as empty, and broken UTF-8 as U+FFFD.
    """
    ship_package(docs.sparkSession)
    returns = DataType.fromDDL(returns) if isinstance(returns, str) else returns
    arrow_type = to_arrow_type(returns)

    def in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(compute(chunk), arrow_type) for chunk in iter_text_chunks(texts)]
        )

    return arrow_udf(in_chunks, returns)(make_valid_utf8(text_or_empty(text_column)))


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    chunk_numbers = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _CHUNK_BYTES
    )
    cuts = [0, *(np.flatnonzero(np.diff(chunk_numbers)) + 1), len(texts)]
    return (texts[start:end] for start, end in pairwise(cuts))


def as_bytes(texts: pa.Array) -> np.ndarray:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def normalise(texts: pa.Array) -> pa.Array:
    """Lower case, with a space for everything but letters, digits and accents."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN\pM ]+", " ")


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts. Those of text k are ``vocabulary[ids[bounds[k]:bounds[k + 1]]]``.

    Whatever depends on a word alone is worked out once, for the vocabulary.
    """

    vocabulary: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        pieces = pc.ascii_split_whitespace(texts)
        filled = pc.binary_length(pieces.values).to_numpy() > 0
        encoded = pieces.values.filter(filled).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        return cls(
            vocabulary,
            encoded.indices.to_numpy(),
            prefix_sums(filled)[pieces.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_numbers(self) -> np.ndarray:
        """The text that each entry of ``ids`` belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A hash for each word of the vocabulary."""
        return np.fromiter(
            map(xxh3_64_intdigest, map(str.encode, self.vocabulary)),
            np.uint64,
            len(self.vocabulary),
        )

    def subwords(
        self, shortest: int, longest: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The vocabulary's character n-grams, as each one's word and hash, for some thousand words at a time."""
        for first in range(0, max(len(self.vocabulary), 1), _WORDS_PER_BLOCK):
            owners, hashes = _character_ngram_hashes(
                self.vocabulary[first : first + _WORDS_PER_BLOCK], shortest, longest
            )
            yield owners + first, hashes


class HashSet:
    """A numbered set of 64-bit hashes. A table of their leading bits spares most strangers the binary search."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = distinct(hashes)
        bits = (_SLOTS_PER_HASH * len(self.hashes) + 1).bit_length()
        self._shift = np.uint64(64 - bits)
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[self.hashes >> self._shift] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places in ``hashes`` that hold a member, and those members' numbers."""
        places = np.flatnonzero(self._occupied[(hashes >> self._shift).view(np.int64)])
        numbers = np.minimum(
            np.searchsorted(self.hashes, hashes[places]), len(self) - 1
        )
        equal = self.hashes[numbers] == hashes[places]
        return places[equal], numbers[equal]


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values. For hashes a sort is far quicker and smaller than the table of ``np.unique``."""
    values = np.sort(values)
    return np.delete(values, np.flatnonzero(values[1:] == values[:-1]))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive hashes."""
    combined = mix(hashes)
    for step in range(1, size):
        combined = mix(combined[:-1] + hashes[step:])
    return combined


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """The sum before each row, and after the last."""
    return np.cumulative_sum(values, axis=0, include_initial=True)


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All members of some ranges of integers, as each one's range and value."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) + (starts - prefix_sums(sizes)[:-1])[owners]


def _character_ngram_hashes(
    words: Sequence[str], shortest: int, longest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Rolling hashes over the words laid end to end. A word's two edges count as characters."""
    codes = np.frombuffer(" ".join(["", *words, ""]).encode("utf-32-le"), np.uint32)
    edges = codes == ord(" ")
    owners = np.cumsum(edges, dtype=np.int32) - 1
    hashes = codes * _HASH_MULTIPLIER
    within_word = owners < len(words)
    found = []
    for size in range(2, longest + 1):
        hashes = mix(hashes[:-1] + codes[size - 1 :])
        within_word = within_word[:-1]
        if size >= shortest:
            found.append((owners[: len(hashes)][within_word], hashes[within_word]))
        within_word = within_word & ~edges[size - 1 :]
    return tuple(map(np.concatenate, zip(*found)))
