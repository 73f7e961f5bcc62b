"""Byte-pair merging with a heap and a linked list, in O(n log n) for n characters."""

from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush
from itertools import islice
from typing import Any

_REMEMBERED_SEGMENTS = 340_000
_MAX_CACHED_SEGMENT_LENGTH = 32


def merge(text: str, ranks: Mapping[str, int]) -> tuple[int, list[int]]:
    """Merge the lowest-ranked adjacent pair, leftmost on ties, until no ranked pair remains.

    Ranks start at 1. Returns the number of merges and the linked list's next pointers: the symbol
    that starts at ``n`` ends at ``next_starts[n]``, where the next one starts.
    """
    length, get_rank = len(text), ranks.get
    next_starts = list(range(1, length + 1))
    prev_starts = list(range(-1, length))
    heap = [
        (rank, n, n + 2)
        for n in range(length - 1)
        if (rank := get_rank(text[n : n + 2]))
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        _, start, end = heappop(heap)
        middle = next_starts[start]
        # Skip stale entries: a pair stays on the heap after one of its symbols is merged elsewhere.
        if middle >= end or next_starts[middle] != end:
            continue
        next_starts[start], next_starts[middle], prev_starts[end] = end, length, start
        num_merges += 1
        if start and (rank := get_rank(text[prev_starts[start] : end])):
            heappush(heap, (rank, prev_starts[start], end))
        if end < length and (rank := get_rank(text[start : next_starts[end]])):
            heappush(heap, (rank, start, next_starts[end]))
    return num_merges, next_starts


class SegmentCache(dict):
    """Cache of per-segment results, computed on demand. Only short segments are cached.

    When full, it evicts the newer half, since frequent segments tend to be seen early.
    """

    def __init__(self, compute: Callable[[str], Any]):
        self.compute = compute

    def __missing__(self, segment: str) -> Any:
        result = self.compute(segment)
        if len(segment) <= _MAX_CACHED_SEGMENT_LENGTH:
            if len(self) >= _REMEMBERED_SEGMENTS:
                oldest_entries = list(islice(self.items(), len(self) // 2))
                self.clear()
                self.update(oldest_entries)
            self[segment] = result
        return result
