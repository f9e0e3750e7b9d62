"""Karmarkar-Karp differencing: splitting numbers into sets with nearly equal sums."""

from __future__ import annotations

import heapq

import numpy as np


def balanced_sets(sizes: np.ndarray, sets: int) -> np.ndarray:
    """The set, from 0, that each of ``sizes`` goes to.

    Every number starts as a partition of its own, with one filled set. The two partitions with the
    largest imbalance are merged again and again, the fullest sets of one with the emptiest of the
    other, until one partition is left.
    """
    if sets == 1 or len(sizes) <= 1:
        return np.zeros(len(sizes), np.int64)
    parents = np.full(2 * len(sizes) + sets * len(sizes), -1, np.int64)
    used = len(sizes)
    heap = []
    for k in np.argsort(-sizes, kind="stable").tolist():
        sums, members = np.zeros(sets, np.int64), np.full(sets, -1, np.int64)
        sums[-1], members[-1] = sizes[k], k
        heap.append((-int(sizes[k]), k, sums, members))
    heapq.heapify(heap)
    turn = len(sizes)
    while len(heap) > 1:
        _, _, one, left = heapq.heappop(heap)
        _, _, two, right = heapq.heappop(heap)
        sums, right = one + two[::-1], right[::-1]
        both = np.flatnonzero((left >= 0) & (right >= 0))
        members = np.maximum(left, right)
        fresh = np.arange(used, used + len(both))
        parents[left[both]] = parents[right[both]] = members[both] = fresh
        used += len(both)
        order = np.argsort(sums, kind="stable")
        sums = sums[order] - sums[order[0]]
        turn += 1
        heapq.heappush(heap, (-int(sums[-1]), turn, sums, members[order]))
    roots = np.full(used, -1, np.int64)
    last = heap[0][3]
    roots[last[last >= 0]] = np.flatnonzero(last >= 0)
    for k in range(used - 1, -1, -1):
        if parents[k] >= 0:
            roots[k] = roots[parents[k]]
    return roots[: len(sizes)]
