"""Vectorized zigzag swing-point detection over blocks of positive prices.

In a rising leg, the running maximum is the candidate peak, and a relative drop of ``1 / parts``
confirms it. Falling legs are symmetric. The algorithm is sequential, but the bar that replaces a
candidate depends only on that candidate. Each bar is therefore linked to its successor, both as a
rising and as a falling candidate, and the links are traversed by pointer jumping.

A block's effect on its incoming candidate is summarized by a few state transitions (``gates``), so
the blocks of a long series can be processed independently.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd


class PivotCandidates(NamedTuple):
    """Candidate pivots, each given by its leg direction and its index in the price array."""

    rising: np.ndarray
    place: np.ndarray


class Zigzag:
    """Zigzag detection on contiguous, non-empty blocks of ``prices`` delimited by ``offsets``.

    Each candidate is encoded as node ``2 * index + rising``. A block's last candidate links to
    itself.
    """

    def __init__(self, parts: int, prices: np.ndarray, offsets: np.ndarray) -> None:
        self._parts, self._prices = parts, prices
        self._starts = offsets[:-1]
        self._ends = offsets[1:]
        self.block = np.repeat(np.arange(len(self._starts)), np.diff(offsets))
        # Sparse tables of the maximum and minimum of the 1, 2, 4, ... prices starting at each index.
        self._highs, self._lows = [prices], [prices]
        while 2 * (width := 1 << len(self._highs) - 1) <= np.diff(offsets).max(
            initial=0
        ):
            self._highs.append(
                np.maximum(self._highs[-1][:-width], self._highs[-1][width:])
            )
            self._lows.append(
                np.minimum(self._lows[-1][:-width], self._lows[-1][width:])
            )

        nodes = np.arange(2 * len(prices))
        rising, indices = _decode_candidates(nodes)
        successors = self._displacer(
            rising, prices[indices], indices + 1, self._ends[self.block[indices]]
        )
        self._next = np.where(successors < 0, nodes, successors)

    def gates(self) -> tuple[PivotCandidates, PivotCandidates]:
        """Return each block's possible first candidates and the final candidate each leads to."""
        final_nodes = self._next
        for _ in self._highs:
            final_nodes = final_nodes[final_nodes]
        entry_nodes = self._records()
        return _decode_candidates(entry_nodes), _decode_candidates(
            final_nodes[entry_nodes]
        )

    def swings(
        self, rising: np.ndarray, level: np.ndarray
    ) -> tuple[PivotCandidates, np.ndarray]:
        """Return confirmed pivots and their confirming bars, given each block's incoming candidate.

        A pivot carried over from an earlier block has index -1.
        """
        entry_nodes = self._displacer(rising, level, self._starts, self._ends)
        on_path = np.zeros(len(self._next), bool)
        jump = self._next
        on_path[entry_nodes[entry_nodes >= 0]] = True
        for _ in self._highs:
            on_path[jump[on_path]] = True
            jump = jump[jump]

        candidates = _decode_candidates(np.flatnonzero(on_path))
        blocks = self.block[candidates.place]
        is_entry = np.diff(blocks, prepend=-1) > 0
        was_rising = np.where(is_entry, rising[blocks], np.roll(candidates.rising, 1))
        prev_indices = np.where(is_entry, -1, np.roll(candidates.place, 1))
        is_reversal = was_rising != candidates.rising
        return (
            PivotCandidates(was_rising[is_reversal], prev_indices[is_reversal]),
            candidates.place[is_reversal],
        )

    def _displacer(
        self, rising: np.ndarray, level: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Return the node of the first bar in ``[start, end)`` that replaces each candidate, or -1."""
        indices = start.astype(np.int64)
        for power in reversed(range(len(self._highs))):
            high, low = (
                table[power].take(indices, mode="clip")
                for table in (self._highs, self._lows)
            )
            replaces_peak = (high > level) | confirms_peak(self._parts, level, low)
            replaces_trough = (low < level) | confirms_trough(self._parts, level, high)
            can_skip = (indices + (1 << power) <= end) & ~np.where(
                rising, replaces_peak, replaces_trough
            )
            indices += can_skip * (1 << power)
        is_higher = self._prices.take(indices, mode="clip") > level
        return np.where(indices < end, 2 * indices + is_higher, -1)

    def _records(self) -> np.ndarray:
        """Return the nodes of new highs and lows that could first replace an incoming candidate."""
        by_block = pd.Series(self._prices).groupby(self.block)
        high = by_block.cummax().to_numpy()
        low = by_block.cummin().to_numpy()
        is_first = np.diff(self.block, prepend=-1) > 0
        # Once the price range reaches the reversal threshold, any incoming candidate has been
        # replaced. No reversal can occur within a range narrower than the threshold.
        was_wide = np.roll(confirms_peak(self._parts, high, low), 1)
        is_narrow = ~confirms_trough(self._parts, low, high)
        nodes = []
        for rising, extreme in enumerate([low, high]):
            indices = np.flatnonzero(
                is_first | (extreme != np.roll(extreme, 1)) & ~was_wide
            )
            is_superseded = np.roll(is_narrow[indices] & ~is_first[indices], -1)
            nodes.append(2 * indices[~is_superseded] + rising)
        return np.sort(np.concatenate(nodes))


def confirms_peak(parts: int, level, price):
    """Return whether ``price`` confirms a peak at ``level``. Accepts arrays or Spark columns."""
    return parts * price <= (parts - 1) * level


def confirms_trough(parts: int, level, price):
    """Return whether ``price`` confirms a trough at ``level``. Accepts arrays or Spark columns."""
    return parts * price >= (parts + 1) * level


def _decode_candidates(nodes: np.ndarray) -> PivotCandidates:
    return PivotCandidates(nodes & 1 == 1, nodes >> 1)
