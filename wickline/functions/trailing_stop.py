"""Vectorized trailing stop over blocks of bars. The trend reverses when the close crosses the stop.

A downtrend is modelled as an uptrend on negated prices, so each bar has two *nodes*, one per trend
direction, and the stop is always the maximum band since the last reversal. A reversal resets the
state, so a block's initial state determines only where its first reversal occurs.
"""

import numpy as np

from wickline.functions.first_touch import find_first_at_least, running_max


class TrailingStop:
    """Trailing stop for the blocks delimited by ``offsets``.

    A close must cross the stop by more than ``margin`` to trigger a reversal. The state consists of
    the trend direction and a *level*, which is the stop price, negated during a downtrend.
    """

    def __init__(
        self,
        closes: np.ndarray,
        lower_bands: np.ndarray,
        upper_bands: np.ndarray,
        offsets: np.ndarray,
        margin: float,
    ) -> None:
        self._n_bars = len(closes)
        self._n_blocks = len(offsets) - 1
        self._margin = margin
        self._prices = np.concatenate([closes, -closes])
        self._bands = np.concatenate([lower_bands, -upper_bands])
        self._bounds = np.concatenate([offsets[:-1], offsets + len(closes)])
        self._lane = np.repeat(np.arange(2 * self._n_blocks), np.diff(self._bounds))
        self._first, self._end = self._bounds[self._lane], self._bounds[self._lane + 1]
        # A trend starting at a node ends at the first crossing of that band or any later one.
        self._nodes = np.arange(2 * self._n_bars)
        crossings = np.minimum(self._crossing(self._nodes + 1, self._bands), self._end)
        self._next_turn = np.minimum.accumulate(crossings[::-1])[::-1]

    def gates(self) -> dict[str, np.ndarray]:
        """Return ordered transition rules that map each ``block``'s initial state to its final state.

        Apply the first rule whose ``from_up`` matches the initial trend and whose ``price`` either
        crosses the initial level or is NaN. ``is_up`` and ``level`` give the final state. If
        ``turns`` is false, there is no reversal and the initial level is kept if it is higher.
        """
        last_reversals = self._last_turns()
        starts = self._bounds[:-1]
        running_min = -running_max(-self._prices, self._first)
        is_new_low = (self._nodes == self._first) | (
            running_min < np.roll(running_min, 1)
        )
        lows = np.flatnonzero(is_new_low & (self._nodes < self._next_turn[self._first]))
        # Deduplicate consecutive lows that lead to the same final state, keeping the lowest.
        outcome_keys = last_reversals[self._mirror(lows)] * 2 + (lows < self._n_bars)
        lows = lows[outcome_keys != np.append(outcome_keys[1:], -1)]

        nodes = np.concatenate([lows, starts])
        final_nodes = np.concatenate(
            [last_reversals[self._mirror(lows)], last_reversals[starts]]
        )
        suffix_max = running_max(
            self._bands[::-1], (len(last_reversals) - self._end)[::-1]
        )[::-1]
        transitions = {
            "block": self._lane[nodes] % self._n_blocks,
            "from_up": nodes < self._n_bars,
            "price": np.append(self._prices[lows], np.full(len(starts), np.nan)),
            "turns": np.append(
                np.ones(len(lows), bool), last_reversals[starts] != starts
            ),
            "is_up": final_nodes < self._n_bars,
            "level": suffix_max[final_nodes],
        }
        order = np.argsort(transitions["block"], kind="stable")
        return {name: values[order] for name, values in transitions.items()}

    def follow(
        self, is_up: np.ndarray, levels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bar's trend direction and stop price, given each block's initial state."""
        block_starts = self._bounds[: self._n_blocks]
        bars = self._nodes[: self._n_bars]
        nodes = block_starts + ~is_up * self._n_bars
        reversals = np.minimum(self._crossing(nodes, levels), self._next_turn[nodes])
        is_reversal = np.zeros(self._n_bars, bool)
        while len(reversals := reversals[reversals < self._end[nodes]]):
            is_reversal[reversals % self._n_bars] = True
            nodes = self._mirror(reversals)
            reversals = self._next_turn[nodes]

        n_reversals = np.cumsum(is_reversal)
        n_reversals -= (n_reversals - is_reversal)[self._first[bars]]
        in_uptrend = is_up[self._lane[bars]] ^ (n_reversals % 2 == 1)
        bands = self._bands[bars + ~in_uptrend * self._n_bars]
        bands[block_starts] = np.fmax(
            bands[block_starts], np.where(is_reversal[block_starts], -np.inf, levels)
        )
        trend_starts = np.maximum.accumulate(
            np.where(is_reversal, bars, self._first[bars])
        )
        return in_uptrend, running_max(bands, trend_starts) * np.where(
            in_uptrend, 1, -1
        )

    def _crossing(self, starts: np.ndarray, levels: np.ndarray) -> np.ndarray:
        return find_first_at_least(
            -self._prices, starts, np.nextafter(self._margin - levels, np.inf)
        )

    def _mirror(self, nodes: np.ndarray) -> np.ndarray:
        return (nodes + self._n_bars) % (2 * self._n_bars)

    def _last_turns(self) -> np.ndarray:
        """For a trend starting at each node, return the start node of the block's final trend."""
        last_reversals = np.where(
            self._next_turn < self._end, self._mirror(self._next_turn), self._nodes
        )
        while not np.array_equal(
            jumped := last_reversals[last_reversals], last_reversals
        ):
            last_reversals = jumped
        return last_reversals
