"""T-occurrence search over the inverted index of one document segment.

Implements MergeSkip and DivideSkip from Li, Lu and Lu, "Efficient merging and filtering algorithms for
approximate string searches" (ICDE 2008).
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

from roadpulse.llm.ragged import Ragged, sizes_to_offsets, search_sorted

# The paper's coefficient for the cost of binary searches in long lists relative to merging.
_PROBE_COST = 0.0085


class InvertedLists:
    """Inverted index mapping each term to a sorted posting list of the ids of the sets that contain it."""

    def __init__(self, sets: Ragged):
        self._n_sets = len(sets.sizes)
        self._terms, list_ids, self._lengths = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        self._bounds = sizes_to_offsets(self._lengths)
        # Concatenate the posting lists into one sorted array so a single call can search any number of them.
        self._entries = np.sort(list_ids * self._n_sets + sets.rows())
        self._members = memoryview(self._entries % self._n_sets)

    def search(
        self, terms: np.ndarray, min_overlap: np.ndarray, is_candidate: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, overlap) for each candidate that meets its ``min_overlap`` with the distinct ``terms``.

        Short posting lists are merged with a heap, and sets that occur often enough are looked up in the long lists.
        Results are ordered by set id. The caller may clear ``is_candidate`` entries during iteration to skip sets.
        """
        if not is_candidate.any():
            return
        threshold = int(min_overlap[is_candidate].min())
        indices, is_known = search_sorted(self._terms, terms)
        list_ids = indices[is_known]
        if len(list_ids) < threshold:
            return
        list_ids = list_ids[np.argsort(-self._lengths[list_ids], kind="stable")]
        n_long = min(
            threshold - 1,
            int(threshold / (_PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1)),
        )
        long_list_bases = np.sort(list_ids[:n_long]) * self._n_sets
        for set_id, short_overlap in self._merge_skip(
            list_ids[n_long:], threshold - n_long, is_candidate
        ):
            if short_overlap + n_long >= min_overlap[set_id]:
                overlap = short_overlap + np.count_nonzero(
                    search_sorted(self._entries, long_list_bases + set_id)[1]
                )
                if overlap >= min_overlap[set_id]:
                    yield set_id, int(overlap)

    def _merge_skip(
        self, list_ids: np.ndarray, threshold: int, is_candidate: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, count) for each candidate that occurs in at least ``threshold`` of the posting lists."""
        postings = self._members
        spans = zip(
            self._bounds[list_ids].tolist(), self._bounds[list_ids + 1].tolist()
        )
        heap = [(postings[start], start, end) for start, end in spans]
        heapq.heapify(heap)
        while len(heap) >= threshold:
            min_set_id, popped = heap[0][0], []
            while heap and heap[0][0] == min_set_id:
                popped.append(heapq.heappop(heap))
            if len(popped) >= threshold:
                if is_candidate[min_set_id]:
                    yield min_set_id, len(popped)
                target = min_set_id + 1
            else:
                # No set id below the ``threshold``-th smallest list head can occur often enough.
                popped += [
                    heapq.heappop(heap) for _ in range(threshold - 1 - len(popped))
                ]
                target = heap[0][0]
            if not is_candidate[target:].any():
                return
            target += int(is_candidate[target:].argmax())
            for _, cursor, end in popped:
                if (cursor := bisect_left(postings, target, cursor, end)) < end:
                    heapq.heappush(heap, (postings[cursor], cursor, end))
