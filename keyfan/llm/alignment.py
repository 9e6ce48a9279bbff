"""Patience diff over sequences of line hashes."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import pairwise

Match = tuple[int, int]


class IndexedLines:
    """A sequence of lines with a position index that is reused across alignments."""

    def __init__(self, lines: Sequence[Hashable]):
        self.lines = lines
        self._places: dict[Hashable, list[int]] = defaultdict(list)
        for position, line in enumerate(lines):
            self._places[line].append(position)

    def places(self, line: Hashable, span: range, limit: int) -> list[int]:
        """Return the first ``limit`` positions of ``line`` within ``span``."""
        positions = self._places.get(line, [])
        first = bisect_left(positions, span.start)
        return positions[first : min(first + limit, bisect_left(positions, span.stop))]


def find_matching_blocks(
    short: IndexedLines, long: IndexedLines
) -> list[tuple[int, int, int]]:
    """Return the matching blocks of two sequences as (start in ``short``, start in ``long``, length).

    The common prefix and suffix of each gap are matched first. Remaining lines that are unique on both sides become
    anchors, and their longest increasing subsequence splits the gap into smaller gaps, which are aligned in turn.
    Anchors outside that subsequence are moved lines: they count as matches but don't split the gap. Only ``short`` is
    scanned, so the length of ``long`` has little effect on the cost.
    """
    matches: set[Match] = set()
    gaps = [(range(len(short.lines)), range(len(long.lines)))]
    while gaps:
        left, right = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while left and right and short.lines[left[end]] == long.lines[right[end]]:
                matches.add((left[end], right[end]))
                left, right = left[rest], right[rest]
        if left and right and (anchors := _find_anchors(short, long, left, right)):
            matches.update(anchors)
            bounds = [
                (left.start - 1, right.start - 1),
                *longest_increasing_subsequence(anchors),
                (left.stop, right.stop),
            ]
            gaps += [
                (range(a + 1, next_a), range(b + 1, next_b))
                for (a, b), (next_a, next_b) in pairwise(bounds)
            ]
    return [
        (a, b, _run_length(matches, a, b))
        for a, b in sorted(matches)
        if (a - 1, b - 1) not in matches
    ]


def longest_increasing_subsequence(matches: Sequence[Match]) -> list[Match]:
    """Return the longest subsequence of matches with increasing second positions, using patience sorting.

    ``matches`` must be sorted by first position.
    """
    pile_tops: list[Match] = []
    predecessors: dict[Match, Match] = {}
    for match in matches:
        pile = bisect_left(pile_tops, match[1], key=lambda top: top[1])
        if pile:
            predecessors[match] = pile_tops[pile - 1]
        pile_tops[pile : pile + 1] = [match]
    subsequence = pile_tops[-1:]
    while subsequence and subsequence[-1] in predecessors:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]


def _find_anchors(
    short: IndexedLines, long: IndexedLines, left: range, right: range
) -> list[Match]:
    """Match lines that are unique on both sides. If there are none, pair the occurrences of repeated lines in order."""
    unique: list[Match] = []
    repeated: list[Match] = []
    for line in set(short.lines[left.start : left.stop]):
        left_positions = short.places(line, left, len(left))
        right_positions = long.places(line, right, len(left_positions) + 1)
        (
            unique if len(left_positions) == len(right_positions) == 1 else repeated
        ).extend(zip(left_positions, right_positions))
    return sorted(unique or repeated)


def _run_length(matches: set[Match], a: int, b: int) -> int:
    length = 1
    while (a + length, b + length) in matches:
        length += 1
    return length
