"""Apportion a total among sources, as exact capped targets or as integer seats by the Sainte-Laguë method."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise


def allocate_capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[Fraction]
) -> list[Fraction]:
    """Allocate a total by weight, redistributing any excess over a cap to the entries with remaining capacity."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    nonzero_indices = (i for i, weight in enumerate(weights) if weight)
    for i in sorted(nonzero_indices, key=lambda i: caps[i] / weights[i]):
        shares[i] = min(caps[i], total * weights[i] / remaining_weight)
        total -= shares[i]
        remaining_weight -= weights[i]
    return shares


def sainte_lague(
    votes: Sequence[Fraction], caps: Sequence[int], seats: int
) -> list[int]:
    """Allocate each seat to the party below its cap with the highest quotient ``votes / (2 * allocated + 1)``.

    Ties go to the lowest index. All quotients above a conservative divisor are allocated in one pass, so the
    running time depends on the number of parties rather than the number of seats.
    """
    scale = max(0, seats - Fraction(len(votes), 2)) / (sum(votes) or 1)
    allocated = [
        min(cap, math.floor(vote * scale + Fraction(1, 2)))
        for vote, cap in zip(votes, caps, strict=True)
    ]

    def heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party]) / (2 * allocated[party] + 1), party

    heap = sorted(
        heap_entry(party)
        for party, vote in enumerate(votes)
        if vote and allocated[party] < caps[party]
    )
    remaining_seats = seats - sum(allocated)
    while remaining_seats and heap:
        _, party = heapq.heappop(heap)
        allocated[party] += 1
        remaining_seats -= 1
        if allocated[party] < caps[party]:
            heapq.heappush(heap, heap_entry(party))
    return allocated


def shard_quotas(
    votes: Sequence[Fraction], caps: Sequence[int], seats: int, num_shards: int
) -> list[list[int]]:
    """Return each party's seat count per shard, assigning seats to shards in allocation order.

    Adding seats never reduces a party's allocation, so quotas are non-negative and rounding errors do not accumulate.
    """
    cumulative_seats = [
        sainte_lague(votes, caps, seats * shard // num_shards)
        for shard in range(num_shards + 1)
    ]
    return [
        [after - before for before, after in pairwise(party_seats)]
        for party_seats in zip(*cumulative_seats)
    ]
