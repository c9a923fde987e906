"""Content-defined keys for sliding byte windows over a batch of texts.

A window's anchor is its short substring with the minimum hash (winnowing; Schleimer, Wilkerson and
Aiken, SIGMOD 2003). Identical windows have the same anchor, and adjacent windows usually share one.
"""

from typing import NamedTuple

import numpy as np

from ludex.llm.arrays import sliding_uint64, concat_ranges, run_boundaries

# Windows are hashed in slabs small enough to fit in the CPU cache.
_SLAB_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 32) - 1)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor. A run's windows start at offsets ``[start, end)`` in its text."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    # Whether the anchor occurs at multiple positions within the run.
    recurs: np.ndarray

    def split(self, max_windows: int) -> "AnchorRuns":
        """Split into runs of at most ``max_windows`` windows, each inheriting ``recurs`` from its original run."""
        n_parts = -((self.start - self.end) // max_windows)
        parts = AnchorRuns(*(np.repeat(column, n_parts) for column in self))
        starts = (
            parts.start + concat_ranges(np.zeros_like(n_parts), n_parts) * max_windows
        )
        return parts._replace(
            start=starts, end=np.minimum(starts + max_windows, parts.end)
        )


def anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> AnchorRuns:
    """Group all windows of ``window`` bytes in a ragged array of texts into runs that share an anchor."""
    has_windows = np.diff(offsets) >= window
    start_limits = offsets[1:] - window + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets[:-1][has_windows]] = is_boundary[start_limits[has_windows]] = (
        is_boundary[::_SLAB_WINDOWS]
    ) = True

    n_windows = len(data) - window + 1
    packed_bytes = sliding_uint64(data)
    slab_runs = [np.empty((3, 0), np.int64)]
    for first in range(0, n_windows, _SLAB_WINDOWS):
        hashes = _substring_hashes(
            packed_bytes[first : first + _SLAB_WINDOWS + window - 1], anchor_length
        )
        positions = _sliding_argmin(hashes, window - anchor_length + 1)
        is_run_start = is_boundary[first : first + len(positions)]
        is_run_start[1:] |= positions[1:] != positions[:-1]
        starts = np.flatnonzero(is_run_start)
        slab_runs.append(
            [
                first + starts,
                first + positions[starts],
                hashes[positions[starts]].view(np.int64),
            ]
        )
    starts, positions, anchors = np.concatenate(slab_runs, axis=1)

    rows = np.searchsorted(offsets, starts, "right") - 1
    is_in_bounds = starts < start_limits[rows]
    boundaries = run_boundaries(rows, is_in_bounds, anchors)
    is_valid_run = is_in_bounds[boundaries[:-1]]
    first = boundaries[:-1][is_valid_run]
    end = boundaries[1:][is_valid_run]
    row_offsets = offsets[rows[first]]
    ends = np.append(starts, n_windows)[end]
    recurs = positions[first] != positions[end - 1]
    return AnchorRuns(
        rows[first],
        starts[first] - row_offsets,
        ends - row_offsets,
        anchors[first],
        recurs,
    )


def _substring_hashes(packed_bytes: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes, starting from ``sliding_uint64`` output and doubling the width."""
    width = min(length, 8)
    hashes = packed_bytes[: len(packed_bytes) - width + 1] << 8 * (8 - width)
    while True:
        hashes ^= hashes >> 32
        hashes *= 0xBF58476D1CE4E5B9
        if width == length:
            return hashes
        step = min(width, length - width)
        hashes = hashes[:-step] * 3 + hashes[step:]
        width += step


def _sliding_argmin(hashes: np.ndarray, count: int) -> np.ndarray:
    """Return the argmin of each window of ``count`` hashes by their upper 32 bits, taking the leftmost on ties."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < count:
        step = min(width, count - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return (minima & _POSITION_MASK).view(np.int64)
