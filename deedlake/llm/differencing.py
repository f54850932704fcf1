"""Balanced partitioning using the largest differencing method (Karmarkar and Karp, 1982)."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

_Subset = tuple[int, list[int]]


def partition_balanced(sizes: Sequence[int], num_subsets: int) -> list[list[int]]:
    """Partition the indices of positive `sizes` into at most `num_subsets` with near-equal sums.

    Each item starts as its own partial partition. The two partitions with the widest spread between
    their largest and smallest subset sums are merged so the spreads offset each other, until one
    remains. A partition is a heap of its non-empty subsets, so merge cost scales with the smaller
    partition.
    """
    heap = [(-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, partition_id, first_max, first = heapq.heappop(heap)
        _, _, second_max, second = heapq.heappop(heap)
        smaller, larger = (
            (first, second) if len(first) < len(second) else (second, first)
        )
        max_sum = max(first_max, second_max, _merge_into(larger, smaller, num_subsets))
        min_sum = larger[0][0] if len(larger) == num_subsets else 0
        heapq.heappush(heap, (min_sum - max_sum, partition_id, max_sum, larger))
    return [items for _, items in sorted(heap[0][3], reverse=True)] if heap else []


def pack_bins(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items with `partition_balanced`, adding bins until every sum is within `capacity`.

    The bin count starts at its lower bound and grows by the number needed to hold the overflow.
    """
    if max(sizes, default=0) > capacity:
        raise ValueError("An item exceeds the capacity")
    num_bins, overflow, bins = 0, sum(sizes), []
    while overflow:
        num_bins += -(-overflow // capacity)
        bins = partition_balanced(sizes, num_bins)
        overflow = sum(
            max(sum(sizes[item] for item in items) - capacity, 0) for items in bins
        )
    return bins


def _merge_into(larger: list[_Subset], smaller: list[_Subset], num_subsets: int) -> int:
    """Merge `smaller` into `larger`, pairing high sums with low ones. Return the largest new sum."""
    num_empty = min(num_subsets - len(larger), len(smaller))
    targets = [(0, [])] * num_empty + [
        heapq.heappop(larger) for _ in range(len(smaller) - num_empty)
    ]
    max_sum = 0
    for (target_sum, target), (source_sum, source) in zip(
        targets, sorted(smaller, reverse=True)
    ):
        heapq.heappush(larger, (target_sum + source_sum, target + source))
        max_sum = max(max_sum, target_sum + source_sum)
    return max_sum
