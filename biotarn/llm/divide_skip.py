"""T-occurrence search over posting lists: DivideSkip and MergeSkip (Li, Lu and Lu, 2008).

A document that appears in at least T of a query's posting lists must appear in at least T - L of them
once the L longest are excluded. Only the short lists are therefore heap-merged, skipping documents that
cannot reach that count. Each remaining candidate is then looked up in the long lists by binary search.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

# Cost of a binary search step relative to a merge step, which determines how many lists are treated
# as long. It is small because all long lists are probed in one vectorized NumPy call.
_PROBE_COST = 0.004


def merge_skip(
    postings: Sequence[int],
    ranges: Sequence[tuple[int, int]],
    threshold: int,
    candidate_mask: bytearray,
) -> Iterator[tuple[int, int]]:
    """Yield ``(document, count)`` in document order for candidates in at least ``threshold`` posting lists.

    Each ``(start, end)`` in ``ranges`` is a non-empty, ascending slice of ``postings``. ``candidate_mask``
    has one flag per document; the caller may clear flags during iteration.
    """
    heap = [(postings[start], start, end) for start, end in ranges]
    heapify(heap)
    while len(heap) >= threshold:
        document, popped = heap[0][0], []
        while heap and heap[0][0] == document:
            popped.append(heappop(heap))
        if len(popped) >= threshold:
            if candidate_mask[document]:
                yield document, len(popped)
            next_candidate = document + 1
        else:
            popped.extend(heappop(heap) for _ in range(threshold - 1 - len(popped)))
            next_candidate = heap[0][0]
        if (next_candidate := candidate_mask.find(1, next_candidate)) < 0:
            return
        for _, start, end in popped:
            if (start := bisect_left(postings, next_candidate, start, end)) < end:
                heappush(heap, (postings[start], start, end))


class InvertedIndex:
    """Maps each token to the sorted indices of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, stable=True)
        self._n_sets = len(sets)
        self._tokens, self._starts, self._lengths = np.unique(
            tokens[order], return_index=True, return_counts=True
        )
        self._postings = np.repeat(
            np.arange(len(sets)), [len(tokens) for tokens in sets]
        )[order]
        # Flatten all posting lists into one sorted array so that a single call can search many of them.
        self._entries = (
            np.repeat(np.arange(len(self._tokens)) * len(sets), self._lengths)
            + self._postings
        )

    def search(
        self, query: np.ndarray, threshold: int, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield the index and exact overlap of each candidate sharing at least ``threshold`` tokens with ``query``."""
        list_ids = np.searchsorted(self._tokens, query)
        list_ids = list_ids[self._tokens.take(list_ids, mode="clip") == query]
        if len(list_ids) < threshold:
            return
        list_ids = list_ids[np.argsort(-self._lengths[list_ids], stable=True)]
        n_long = min(
            threshold - 1,
            int(threshold / (_PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1)),
        )
        long_offsets = list_ids[:n_long] * self._n_sets
        short = list_ids[n_long:]
        ranges = list(
            zip(
                self._starts[short].tolist(),
                (self._starts[short] + self._lengths[short]).tolist(),
            )
        )
        for document, count in merge_skip(
            memoryview(self._postings), ranges, threshold - n_long, candidate_mask
        ):
            probes = long_offsets + document
            count += np.count_nonzero(
                self._entries.take(np.searchsorted(self._entries, probes), mode="clip")
                == probes
            )
            if count >= threshold:
                yield document, int(count)
