"""Searching and scanning many stretches of values at once, inside a task."""

import numpy as np
import pyarrow as pa


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists in one array, and the offsets between them."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def find_first_at_least(
    values: np.ndarray, starts: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """For each search, the first place from its start on whose value is at least its level.

    That is ``len(values)`` if there is none. A search passes over ever larger aligned blocks whose
    maximum is too low, and then over ever smaller ones, so its distance hardly matters.
    """
    padding = (1 << len(values).bit_length()) - len(values)
    maxima = [np.append(values, np.full(padding, np.inf))]
    while len(maxima[-1]) > 1:
        maxima.append(np.fmax(maxima[-1][::2], maxima[-1][1::2]))
    places = starts.astype(np.int64)
    heights = range(len(maxima))
    for height in heights:
        is_right_half = places & (2 << height) - 1 == 1 << height
        places += (is_right_half & (maxima[height][places >> height] < levels)) * (
            1 << height
        )
    for height in reversed(heights):
        is_aligned = places & (1 << height) - 1 == 0
        places += (is_aligned & (maxima[height][places >> height] < levels)) * (
            1 << height
        )
    return places


def running_max(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """At each place, the greatest value from the place in ``firsts`` up to it."""
    greatest = values.copy()
    depth = np.arange(len(values)) - firsts
    step = 1
    while len(far := np.flatnonzero(depth >= step)):
        greatest[far] = np.fmax(greatest[far], greatest[far - step])
        step *= 2
    return greatest
