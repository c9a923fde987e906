"""T-occurrence search over the sets in a single task, using DivideSkip (Li, Lu and Lu, ICDE 2008)."""

from bisect import bisect_right
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

from ludex.llm.arrays import offsets_to_row_indices, run_boundaries

# DivideSkip's mu. Lower values probe more lists instead of merging them; probes are vectorized and cheap.
_PROBE_COST = 0.001


class InvertedIndex:
    """Maps each element to a posting list: the sorted ids of the sets that contain it.

    Posting lists are run-length encoded as the boundaries ``start, end, start, end, ...`` of runs of
    consecutive ids. With near-duplicates, almost every set is in almost every list, so a merge can
    skip whole runs.
    """

    def __init__(self, elements: np.ndarray, offsets: np.ndarray) -> None:
        order = np.argsort(elements, kind="stable")
        elements = elements[order]
        set_ids = offsets_to_row_indices(offsets)[order]
        list_bounds = run_boundaries(elements)
        run_bounds = run_boundaries(elements, set_ids - np.arange(len(set_ids)))
        self._elements = elements[list_bounds[:-1]]
        self._lengths = np.diff(list_bounds)
        self._borders = np.column_stack(
            [set_ids[run_bounds[:-1]], set_ids[run_bounds[1:] - 1] + 1]
        ).ravel()
        self._offsets = 2 * np.searchsorted(run_bounds, list_bounds)
        # Shift each list into its own range of one sorted array, so a single binary search can probe any list.
        self._stride = len(offsets)
        self._axis = self._borders + self._stride * offsets_to_row_indices(
            self._offsets
        )

    def search(
        self, query: np.ndarray, threshold: int, eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlap counts of ``eligible`` sets with at least ``threshold`` elements of ``query``."""
        list_ids = np.searchsorted(self._elements, query).clip(
            max=len(self._elements) - 1
        )
        list_ids = list_ids[self._elements[list_ids] == query]
        is_candidate = np.zeros_like(eligible)
        if len(list_ids) >= threshold:
            lengths = self._lengths[list_ids]
            n_long = min(
                threshold - 1, int(threshold / (_PROBE_COST * log2(lengths.max()) + 1))
            )
            short_list_ids = list_ids[
                np.argsort(lengths, kind="stable")[: len(list_ids) - n_long]
            ]
            spans = zip(
                self._offsets[short_list_ids].tolist(),
                self._offsets[short_list_ids + 1].tolist(),
            )
            for start, end in _merge_skip(
                memoryview(self._borders), spans, threshold - n_long
            ):
                is_candidate[start:end] = True
        candidates = np.flatnonzero(is_candidate & eligible)
        probes = np.searchsorted(
            self._axis, (list_ids * self._stride)[:, None] + candidates, "right"
        )
        overlaps = (probes & 1).sum(axis=0)
        return candidates[overlaps >= threshold], overlaps[overlaps >= threshold]


def _merge_skip(
    boundaries: memoryview, spans: Iterator[tuple[int, int]], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield the id ranges found in at least ``min_count`` posting lists, given as ``spans`` of ``boundaries``."""
    heap = [
        (boundaries[cursor], boundaries[cursor + 1], cursor, stop)
        for cursor, stop in spans
    ]
    heapify(heap)
    next_id = 0
    while len(heap) >= min_count:
        popped_runs = [heappop(heap) for _ in range(min_count)]
        # Ids before the start of the last popped run cannot appear in enough lists.
        start = max(next_id, popped_runs[-1][0])
        end = min(run[1] for run in popped_runs)
        if start < end:
            yield start, end
        next_id = max(start, end)
        for _, _, cursor, stop in popped_runs:
            cursor = bisect_right(boundaries, next_id, cursor, stop) & ~1
            if cursor < stop:
                heappush(
                    heap, (boundaries[cursor], boundaries[cursor + 1], cursor, stop)
                )
