"""Multiway number partitioning by the largest differencing method of Karmarkar and Karp (1982)."""

from collections.abc import Sequence
from heapq import heapify, heappop, heappush

# (total size, item indices)
Subset = tuple[int, list[int]]


def partition(sizes: Sequence[int], n_subsets: int) -> list[Subset]:
    """Split items into at most ``n_subsets`` balanced subsets, sorted by descending total.

    Each item starts as its own partial partition. The two partitions with the largest imbalance
    are merged, pairing the largest subsets of one with the smallest of the other, until only one
    remains. Each partition is a heap of only its non-empty subsets, so the cost does not grow with
    ``n_subsets``.
    """
    queue = [(-size, item, [(size, [item])]) for item, size in enumerate(sizes)]
    max_totals = list(sizes)
    heapify(queue)
    while len(queue) > 1:
        (_, part_id, subsets), (_, other_id, other_subsets) = heappop(queue), heappop(
            queue
        )
        if len(subsets) < len(other_subsets):
            subsets, other_subsets = other_subsets, subsets
        # Only pairs of non-empty subsets need merging; a subset paired with an empty one is unchanged.
        n_merges = len(subsets) + len(other_subsets) - n_subsets
        ascending = [heappop(subsets) for _ in range(n_merges)]
        descending = [heappop(other_subsets) for _ in range(n_merges)][::-1]
        merged = [
            _merge_subsets(left, right) for left, right in zip(ascending, descending)
        ]
        for subset in (*other_subsets, *merged):
            heappush(subsets, subset)
        max_totals[part_id] = max(
            max_totals[part_id], max_totals[other_id], *(total for total, _ in merged)
        )
        min_total = subsets[0][0] if len(subsets) == n_subsets else 0
        heappush(queue, (min_total - max_totals[part_id], part_id, subsets))
    return sorted(queue[0][2], reverse=True) if queue else []


def partition_by_capacity(sizes: Sequence[int], capacity: int) -> list[Subset]:
    """Split items into balanced subsets, adding subsets until none exceeds ``capacity``."""
    if max(sizes, default=0) > capacity:
        raise ValueError(f"an item is larger than the capacity of {capacity}")
    n_subsets = max(1, -(-sum(sizes) // capacity))
    retries = 0
    while True:
        subsets = partition(sizes, n_subsets)
        overflow = sum(max(0, total - capacity) for total, _ in subsets)
        if not overflow:
            return subsets
        # Grow the step exponentially if a small overflow persists, e.g. items just over half capacity.
        n_subsets += max(-(-overflow // capacity), 2 ** (retries // 4))
        retries += 1


def _merge_subsets(left: Subset, right: Subset) -> Subset:
    longer, shorter = (left, right) if len(left[1]) >= len(right[1]) else (right, left)
    longer[1].extend(shorter[1])
    return left[0] + right[0], longer[1]
