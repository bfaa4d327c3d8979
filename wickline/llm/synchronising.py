"""Find all runs in integer sequences using string synchronising sets at dyadic scales.

A *run* is a maximal substring that repeats its smallest period at least twice. At scale ``t``, a
position's *context* is the ``2t`` symbols starting there. The position is *synchronising* if the
first or last ``t``-window of its context has the minimum hash. Equal contexts are thus selected
consistently wherever they occur (Kempa and Kociumaka, "String Synchronizing Sets", 2019). A run
with a period from about ``3t`` to ``6t`` therefore contains two selected positions that have equal
contexts and are one period apart.

*Highly periodic* windows, those with a period of at most ``t / 2``, are excluded because they would
select every position. Their regions are found separately and are runs themselves. A longer period
can still occur where two such regions meet, as in ``ababa ababa``, so these boundaries also
generate candidate periods.

Windows are compared by exact names (integer IDs). Hashes are only used to select positions, so hash
collisions cannot affect the result.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wickline.llm.batches import run_start_mask

# Shorter runs can fall between the synchronising positions of the finest scale.
SHORTEST_RUN = 9

_UNIQUE = -1
_NEVER = np.iinfo(np.uint64).max
_MIXER = np.uint64(0x9E3779B97F4A7C15)


class _RepeatedWindows(NamedTuple):
    """The windows of a given length that occur more than once in their sequence."""

    # For each position, an ID shared by equal windows, or _UNIQUE.
    names: np.ndarray
    # Positions of repeated windows, sorted by name and then by position.
    repeated: np.ndarray

    def are_equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare the windows at pairs of distinct positions, which may be out of range."""
        names = self.names.take(left, mode="clip")
        return (names != _UNIQUE) & (names == self.names.take(right, mode="clip"))


def find_runs(symbols: np.ndarray, offsets: np.ndarray, min_length: int) -> np.ndarray:
    """Find the runs of at least ``min_length`` symbols in the sequences delimited by ``offsets``.

    Returns four rows: sequence, start, length and period, ordered by sequence, start and period.
    """
    if min_length < SHORTEST_RUN:
        raise ValueError(f"min_length must be at least {SHORTEST_RUN}")
    # Pad each sequence with an unnamed sentinel position on both sides so no window can cross it.
    sequence_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    padded_offsets = offsets + np.arange(len(offsets)) + 1
    keys = sequence_ids * (int(symbols.max(initial=0)) + 1) + symbols
    levels = _build_window_levels(
        keys, np.arange(len(symbols)) + sequence_ids + 1, padded_offsets[-1]
    )

    runs = np.zeros((3, 0), np.int64)
    for candidates in _find_periodic_intervals(levels):
        start, end, period = candidates
        is_run = end - start >= np.maximum(min_length, 2 * period)
        if is_run.any():
            runs = _deduplicate_by_smallest_period(
                np.concatenate([runs, candidates[:, is_run]], axis=1)
            )
    start, end, period = runs[:, np.lexsort((runs[2], runs[0]))]
    sequence = np.searchsorted(padded_offsets, start, "right") - 1
    return np.stack([sequence, start - padded_offsets[sequence], end - start, period])


def _build_window_levels(
    keys: np.ndarray, positions: np.ndarray, size: int
) -> list[_RepeatedWindows]:
    """Name the windows of length 1, 2, 4, ... by prefix doubling, until no window repeats."""
    index_dtype = np.int32 if size < 1 << 29 else np.int64
    levels = []
    while True:
        order = np.argsort(keys, kind="stable")
        is_group_start = run_start_mask(keys[order])
        is_repeated = ~(is_group_start & np.roll(is_group_start, -1))
        repeated = positions[order[is_repeated]].astype(index_dtype)
        names = np.full(size, _UNIQUE, index_dtype)
        names[repeated] = np.cumsum(is_group_start[is_repeated])
        length = 1 << len(levels)
        levels.append(_RepeatedWindows(names, repeated))
        if not len(repeated):
            return levels
        positions = np.flatnonzero(
            (names[:-length] != _UNIQUE) & (names[length:] != _UNIQUE)
        )
        keys = names[positions].astype(np.int64) * size + names[positions + length]


def _find_periodic_intervals(levels: list[_RepeatedWindows]) -> Iterator[np.ndarray]:
    """Yield start, end and period rows of maximal periodic intervals, a superset of the runs."""
    for level, (half_windows, windows) in enumerate(zip(levels, levels[1:]), 1):
        scale = 1 << level
        regions, is_periodic = _find_highly_periodic_regions(half_windows, scale)
        yield regions
        if not len(windows.repeated):
            return
        contexts = levels[level + 1]
        periods = range(3 * scale - 1 if level > 1 else 2, 6 * scale - 1)
        sync_positions = _find_synchronising_positions(
            windows, contexts, is_periodic, scale
        )
        for earlier, later in _equal_context_pairs(contexts, sync_positions, periods):
            yield _extend(levels, earlier, later)
        yield _extend(levels, *_region_boundary_pairs(half_windows, regions, periods))


def _find_highly_periodic_regions(
    half_windows: _RepeatedWindows, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the regions of highly periodic windows and a mask of where such windows start.

    The period of such a window is the distance to the next occurrence of its first half.
    """
    half = scale // 2
    positions = half_windows.repeated[:-1]
    next_positions = half_windows.repeated[1:]
    is_close = (next_positions - positions <= half) & half_windows.are_equal(
        positions, next_positions
    )
    positions, gaps = positions[is_close], (next_positions - positions)[is_close]
    has_period = half_windows.are_equal(positions + half - gaps, positions + half)
    periods = np.zeros_like(half_windows.names)
    periods[positions[has_period]] = gaps[has_period]
    is_periodic = periods > 0
    start, stop = (
        (np.flatnonzero(is_periodic[1:] != is_periodic[:-1]) + 1).reshape(-1, 2).T
    )
    return np.stack([start, stop - 1 + scale, periods[start]]), is_periodic


def _find_synchronising_positions(
    windows: _RepeatedWindows,
    contexts: _RepeatedWindows,
    is_periodic: np.ndarray,
    scale: int,
) -> np.ndarray:
    """Return the synchronising positions whose context repeats, sorted by context and position."""
    # All windows of a repeated context are also repeated, so they are adjacent in this array.
    positions = np.sort(windows.repeated)
    hashes = windows.names[positions].astype(np.uint64) * _MIXER
    hashes = np.where(
        is_periodic[positions], _NEVER, (hashes ^ hashes >> 29) * _MIXER >> 1
    )
    sliding_min, width = hashes, 1
    while width < scale:
        sliding_min = np.minimum(sliding_min[:-width], sliding_min[width:])
        width = 2 * width
    first_window = np.searchsorted(positions, contexts.repeated)
    endpoint_min = np.minimum(hashes[first_window], hashes[first_window + scale])
    return contexts.repeated[
        (endpoint_min <= sliding_min[first_window]) & (endpoint_min != _NEVER)
    ]


def _equal_context_pairs(
    contexts: _RepeatedWindows, sync_positions: np.ndarray, periods: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of positions that have equal contexts and a distance in ``periods``.

    Equal contexts are sparse, so each position appears in at most 12 pairs.
    """
    indices, step = np.arange(len(sync_positions)), 1
    while len(indices := indices[indices + step < len(sync_positions)]):
        earlier = sync_positions[indices]
        later = sync_positions[indices + step]
        is_nearby_match = contexts.are_equal(earlier, later) & (
            later - earlier < periods.stop
        )
        is_candidate = is_nearby_match & (later - earlier >= periods.start)
        yield earlier[is_candidate], later[is_candidate]
        indices, step = indices[is_nearby_match], step + 1


def _region_boundary_pairs(
    half_windows: _RepeatedWindows, regions: np.ndarray, periods: range
) -> tuple[np.ndarray, np.ndarray]:
    """Pair boundaries between same-period regions with earlier matches at ``periods`` distances."""
    start, end, period = regions[:, np.argsort(regions[2], kind="stable")]
    boundaries = end[:-1][(period[:-1] == period[1:]) & (start[1:] <= end[:-1])]
    later = np.repeat(boundaries, len(periods))
    earlier = later - np.tile(np.arange(periods.start, periods.stop), len(boundaries))
    is_match = half_windows.are_equal(earlier, later)
    return earlier[is_match], later[is_match]


def _extend(
    levels: list[_RepeatedWindows], earlier: np.ndarray, later: np.ndarray
) -> np.ndarray:
    """Extend each pair in both directions to the maximal interval whose period is its distance."""
    start = earlier.astype(np.int64)
    end = later.astype(np.int64)
    period = end - start
    for level in reversed(range(len(levels) if len(period) else 0)):
        windows, length = levels[level], 1 << level
        start -= length * windows.are_equal(start - length, start - length + period)
        end += length * windows.are_equal(end - period, end)
    return np.stack([start, end, period])


def _deduplicate_by_smallest_period(intervals: np.ndarray) -> np.ndarray:
    """Deduplicate intervals by start and end, keeping the smallest period.

    An interval found with a multiple of its period is also present with the period itself.
    """
    ordered = intervals[:, np.lexsort(intervals[::-1])]
    return ordered[:, run_start_mask(ordered[0]) | run_start_mask(ordered[1])]
