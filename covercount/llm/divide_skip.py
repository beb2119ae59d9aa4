"""T-occurrence search with DivideSkip (Li, Lu and Lu, ICDE 2008), over weighted posting lists.

A term of weight ``w`` represents ``w`` shingles that occur in exactly the same documents.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

# The paper's cost of a binary search relative to a heap step; controls the long/short list split.
PROBE_COST = 0.0085

WeightedList = tuple[list[int], int]


class InvertedIndex:
    """Mapping from each term to its posting list of ascending document ids."""

    def __init__(self) -> None:
        self._holders: dict[int, list[int]] = defaultdict(list)

    def add(self, doc_id: int, terms: Iterable[int]) -> None:
        """Index a document. ``doc_id`` must be greater than all previously added ids."""
        for term in terms:
            self._holders[term].append(doc_id)

    def search(
        self,
        query: Iterable[tuple[int, int]],
        min_overlap: int,
        doc_filter: Callable[[int], bool],
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(doc_id, overlap)`` for documents that satisfy ``min_overlap`` and the filter.

        The query consists of ``(term, weight)`` pairs. Its longest posting lists are excluded from
        the merge. Their total weight is below ``min_overlap``, so every match must appear in the
        remaining lists.
        """
        lists = [
            (self._holders[term], weight)
            for term, weight in query
            if term in self._holders
        ]
        if sum(weight for _, weight in lists) < min_overlap:
            return
        short_lists, long_lists, long_weight = _split_lists_by_length(
            lists, min_overlap
        )
        for doc_id, overlap in _merge_skip(short_lists, min_overlap - long_weight):
            if not doc_filter(doc_id):
                continue
            max_overlap = overlap + long_weight
            for postings, weight in reversed(long_lists):
                position = bisect_left(postings, doc_id)
                if position == len(postings) or postings[position] != doc_id:
                    max_overlap -= weight
                    if max_overlap < min_overlap:
                        break
            else:
                yield doc_id, max_overlap


def _split_lists_by_length(
    lists: list[WeightedList], min_overlap: int
) -> tuple[list[WeightedList], list[WeightedList], int]:
    """Return the short lists, the long lists and the total weight of the long lists."""
    lists.sort(key=lambda entry: -len(entry[0]))
    max_long_weight = min(
        min_overlap - 1, min_overlap / (PROBE_COST * math.log2(len(lists[0][0])) + 1)
    )
    short_lists, long_lists, long_weight = [], [], 0
    for entry in lists:
        if long_weight + entry[1] <= max_long_weight:
            long_lists.append(entry)
            long_weight += entry[1]
        else:
            short_lists.append(entry)
    return short_lists, long_lists, long_weight


def _merge_skip(
    lists: list[WeightedList], min_overlap: int
) -> Iterator[tuple[int, int]]:
    """Heap-merge the posting lists, skipping documents that cannot reach ``min_overlap``."""
    heap = [
        (postings[0], index, weight) for index, (postings, weight) in enumerate(lists)
    ]
    heapq.heapify(heap)
    while heap:
        doc_id, popped, overlap = heap[0][0], [], 0
        while heap and (heap[0][0] == doc_id or overlap + heap[0][2] < min_overlap):
            popped.append(heapq.heappop(heap))
            overlap += popped[-1][2]
        if overlap >= min_overlap:
            yield doc_id, overlap
            next_doc_id = doc_id + 1
        elif heap:
            next_doc_id = heap[0][0]
        else:
            return
        for _, index, weight in popped:
            postings = lists[index][0]
            if (position := bisect_left(postings, next_doc_id)) < len(postings):
                heapq.heappush(heap, (postings[position], index, weight))
