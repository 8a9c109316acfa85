"""T-occurrence search over weighted inverted lists using DivideSkip (Li, Lu and Lu, 2008)."""

import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np

from halfstar.llm.arrays import Ragged, lengths_to_offsets, sequence_indices

# The paper's trade-off between merging and probing. Probes are cheap here, so it is small.
PROBE_COST = 0.002


def merge_skip(
    posting_lists: list[list[int]], weights: list[int], threshold: int
) -> Iterator[tuple[int, int]]:
    """Merge sorted lists, yielding `(value, total_weight)` where the total reaches `threshold`."""
    heap = [
        (postings[0], list_idx)
        for list_idx, postings in enumerate(posting_lists)
        if postings
    ]
    heapify(heap)
    while heap:
        min_value = heap[0][0]
        popped = []
        total_weight = 0
        while heap and heap[0][0] == min_value:
            popped.append(heappop(heap)[1])
            total_weight += weights[popped[-1]]
        if total_weight >= threshold:
            yield min_value, total_weight
            target = min_value + 1
        else:
            # These lists cannot reach the threshold together, so skip to the next list's head.
            while heap and total_weight + weights[heap[0][1]] < threshold:
                popped.append(heappop(heap)[1])
                total_weight += weights[popped[-1]]
            if not heap:
                return
            target = heap[0][0]
        for list_idx in popped:
            postings = posting_lists[list_idx]
            if (position := bisect_left(postings, target)) < len(postings):
                heappush(heap, (postings[position], list_idx))


class SimilarityIndex:
    """An inverted index for finding documents with a Jaccard similarity of at least `threshold`.

    Documents are numbered from 0. Document `i` has `sizes[i]` elements and appears in the posting
    lists `list_ids[i]`. The matching entry of `weights` is the number of elements each list
    represents; the remaining elements are unique to the document. The first `n_hosts` documents
    (the hosts) are searched against all documents, and the others only against the hosts.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        list_ids: Ragged,
        weights: np.ndarray,
        threshold: Fraction,
        n_hosts: int,
    ):
        self._sizes = sizes
        self._threshold = threshold
        self.n_hosts = n_hosts
        self._sizes_below = {
            stop: sorted(sizes[:stop].tolist()) for stop in (n_hosts, len(sizes))
        }
        _, first_indices, list_indices = np.unique(
            list_ids.values, return_index=True, return_inverse=True
        )
        self._weights = weights[first_indices]
        self._lists_of = np.split(list_indices, list_ids.offsets[1:-1])

        # Store the postings twice: flattened for vectorized probing, and per list for merging.
        self._entries = np.sort(
            list_indices * len(sizes) + sequence_indices(list_ids.lengths)
        )
        postings = (self._entries % len(sizes)).tolist()
        self._lengths = np.bincount(list_indices)
        self._lists = [
            postings[a:b]
            for a, b in pairwise(lengths_to_offsets(self._lengths).tolist())
        ]

    def remove(self, doc_idx: int) -> None:
        """Exclude a document from later results. It can still be used as a query."""
        self._lengths[self._lists_of[doc_idx]] -= 1
        for list_idx in self._lists_of[doc_idx].tolist():
            postings = self._lists[list_idx]
            del postings[bisect_left(postings, doc_idx)]

    def search(self, doc_idx: int) -> dict[int, int]:
        """Return the similar documents still in the index, each mapped to its overlap."""
        size = int(self._sizes[doc_idx])
        threshold = self._threshold
        stop = len(self._sizes) if doc_idx < self.n_hosts else self.n_hosts
        sizes = self._sizes_below[stop]
        min_size_idx = bisect_left(sizes, math.ceil(threshold * size))
        if min_size_idx == len(sizes):
            return {}
        min_overlap = self._required(size, sizes[min_size_idx])
        short_lists, long_lists = self._divide(self._lists_of[doc_idx], min_overlap)
        full_lists = (self._lists[list_idx] for list_idx in short_lists.tolist())
        posting_lists = [
            postings[: bisect_left(postings, stop)] for postings in full_lists
        ]
        short_threshold = min_overlap - int(self._weights[long_lists].sum())
        merged = list(
            merge_skip(
                posting_lists, self._weights[short_lists].tolist(), short_threshold
            )
        )
        if not merged:
            return {}
        candidates, overlaps = np.array(merged).T
        probes = long_lists[:, None] * len(self._sizes) + candidates
        is_member = (
            self._entries.take(np.searchsorted(self._entries, probes), mode="clip")
            == probes
        )
        overlaps += self._weights[long_lists] @ is_member
        is_similar = overlaps >= self._required(size, self._sizes[candidates])
        return dict(
            zip(
                candidates[is_similar].tolist(),
                overlaps[is_similar].tolist(),
                strict=True,
            )
        )

    def _required(self, size: int, other_size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum overlap for sets of these sizes to meet the threshold."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return -(-(size + other_size) * numerator // (numerator + denominator))

    def _divide(
        self, list_indices: np.ndarray, min_overlap: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split into short and long lists, with the long ones' total weight below `min_overlap`."""
        list_indices = list_indices[self._lengths[list_indices] > 0]
        list_indices = list_indices[np.argsort(-self._lengths[list_indices])]
        max_length = self._lengths[list_indices].max(initial=1)
        max_long_weight = min(
            min_overlap / (PROBE_COST * math.log2(max_length) + 1), min_overlap - 1
        )
        n_long = np.searchsorted(
            np.cumsum(self._weights[list_indices]), max_long_weight, "right"
        )
        return list_indices[n_long:], list_indices[:n_long]
