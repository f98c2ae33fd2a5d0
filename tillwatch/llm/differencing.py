"""Multiway number partitioning by the largest differencing method of Karmarkar and Karp (1982)."""

import heapq
from collections.abc import Sequence


def partition_balanced(sizes: Sequence[int], n_bins: int) -> list[list[int]]:
    """Split the indices of `sizes` into at most `n_bins` bins of nearly equal total size. Sizes must be positive.

    Each item starts in its own partition. The two partitions with the largest spread between bin totals are merged,
    pairing the largest bin of one with the smallest of the other and so on, until one partition remains.
    Each partition is a heap of only its non-empty bins, so the cost of a merge scales with the smaller partition.
    """
    queue = [
        (-size, index, size, [(size, index, [index])])
        for index, size in enumerate(sizes)
    ]
    heapq.heapify(queue)
    while len(queue) > 1:
        to_merge = heapq.heappop(queue), heapq.heappop(queue)
        (_, _, _, source_bins), (_, partition_id, max_total, bins) = sorted(
            to_merge, key=lambda entry: len(entry[3])
        )
        n_empty = n_bins - len(bins)
        target_bins = [
            (0, None, []) if i < n_empty else heapq.heappop(bins)
            for i in range(len(source_bins))
        ]
        for (total, bin_id, items), (target_total, _, target_items) in zip(
            sorted(source_bins, reverse=True), target_bins
        ):
            heapq.heappush(bins, (total + target_total, bin_id, target_items + items))
            max_total = max(max_total, total + target_total)
        spread = max_total - (bins[0][0] if len(bins) == n_bins else 0)
        heapq.heappush(queue, (-spread, partition_id, max_total, bins))
    return [items for _, _, items in queue[0][3]] if queue else []
