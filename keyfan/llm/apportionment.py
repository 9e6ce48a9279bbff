"""Allocate a budget across sources, as capped fractional shares or integer seats by the Sainte-Laguë method."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction


def allocate_capped_shares(
    budget: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``budget`` by weight, redistributing any excess proportionally until no share exceeds its cap."""
    shares = [Fraction(0)] * len(weights)
    nonzero_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight
    }
    remaining_weight = sum(nonzero_weights.values())
    for i in sorted(nonzero_weights, key=lambda i: caps[i] / nonzero_weights[i]):
        shares[i] = min(
            Fraction(caps[i]), budget * nonzero_weights[i] / remaining_weight
        )
        budget -= shares[i]
        remaining_weight -= nonzero_weights[i]
    return shares


def sainte_lague(
    weights: Sequence[float], caps: Sequence[int], seat_totals: Iterable[int]
) -> Iterator[list[int]]:
    """Yield the seats allocated to each source for each of the increasing ``seat_totals``.

    Each seat goes to the source below its cap with the highest quotient, weight / (2 * seats + 1). Ties go to the lowest
    index. A source never loses a seat as the total grows. A common divisor allocates all but the last few seats in one
    step, so the cost depends on the number of sources rather than the number of seats.
    """
    seats, total_weight = [0] * len(weights), sum(weights) or 1
    for seat_total in seat_totals:
        scale = max(0, seat_total - len(weights)) / total_weight
        seats = [
            max(current, min(cap, int(weight * scale + 0.5)))
            for current, cap, weight in zip(seats, caps, weights)
        ]
        heap = [
            (-weight / (2 * seats[i] + 1), i)
            for i, weight in enumerate(weights)
            if weight
        ]
        heapq.heapify(heap)
        remaining_seats = seat_total - sum(seats)
        while remaining_seats and heap:
            _, i = heapq.heappop(heap)
            if seats[i] < caps[i]:
                seats[i] += 1
                remaining_seats -= 1
                heapq.heappush(heap, (-weights[i] / (2 * seats[i] + 1), i))
        yield list(seats)
