"""Packed representation of suffixes in the induced-sorting queues.

A suffix is packed into one 64-bit integer. From the least significant byte up, it holds its LCP
with the previous suffix in sort order, the length of its leading run of equal symbols, and the
number of symbols it buffers. The remaining bits hold its start position. In a queue, it is followed
by the buffered symbols: those that precede it in the text, then its own first symbol. The next
suffix can therefore be induced without reading the text.
"""

from collections.abc import Iterable, Iterator
from itertools import starmap

import numpy as np

from wickline.llm.spill import PagedArray

MAX_LCP = 255

_RUN_BIT, _CARRIED_BIT, _START_BIT = 8, 16, 24
# Minimum number of symbols to buffer per suffix, keyed by whether the text fits in memory.
_CARRIED_SYMBOL_COUNTS = {True: 6, False: 14}


def pack_suffixes(starts: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
    """Pack start positions and run lengths into suffixes with an LCP of 0."""
    return starts << _START_BIT | np.minimum(run_lengths, MAX_LCP) << _RUN_BIT


def get_suffix_starts(suffixes: np.ndarray) -> np.ndarray:
    return suffixes >> _START_BIT


def unpack_suffixes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and LCP values of packed suffixes."""
    return get_suffix_starts(suffixes), suffixes.astype(np.uint8)


def with_lcp(suffixes: np.ndarray, lcp: np.ndarray | int) -> np.ndarray:
    return suffixes & ~MAX_LCP | lcp


def window_width(text: PagedArray, n_symbols: int) -> int:
    """Round ``n_symbols`` up to a window width that fills whole 64-bit words."""
    return n_symbols + -n_symbols % (8 // text.dtype.itemsize)


class Tuples:
    """Suffixes with their buffered symbols. All attributes except ``text`` are views of ``rows``.

    ``symbols`` holds each suffix's first symbol, and ``before`` the preceding symbol in the text.
    """

    def __init__(self, text: PagedArray, rows: np.ndarray) -> None:
        self.text = text
        self.rows = rows
        self.suffixes = rows[:, 0]
        self.lcp, self.run, self._n_carried = rows.view(np.uint8).T[:3]
        self.before, self.symbols = rows.view(text.dtype).T[-2:]

    def __len__(self) -> int:
        return len(self.rows)

    @classmethod
    def equipped(
        cls, text: PagedArray, blocks: Iterable[np.ndarray]
    ) -> Iterator["Tuples"]:
        """Attach buffered symbols to blocks of suffixes in a single scan of the text."""
        width = window_width(text, _CARRIED_SYMBOL_COUNTS[text.fits_memory])

        def attach_symbols(suffixes: np.ndarray, symbols: np.ndarray) -> "Tuples":
            tuples = cls(text, np.column_stack([suffixes, symbols.view(np.int64)]))
            tuples._n_carried[:] = width
            return tuples

        return starmap(
            attach_symbols,
            text.look_up(
                blocks, lambda block: get_suffix_starts(block) + 1 - width, width
            ),
        )

    def have_symbol_before(self) -> np.ndarray:
        return self.suffixes >= 1 << _START_BIT

    def preceding(self, indices: np.ndarray) -> "Tuples":
        """Return the suffixes that start one symbol before those at ``indices``. LCPs are not set.

        The text is only read again when an induction chain exhausts a suffix's symbol buffer.
        """
        result = Tuples(self.text, self.rows.take(indices, 0))
        run_lengths = (
            np.minimum(result.run, MAX_LCP - 1) * (result.before == result.symbols) + 1
        )
        suffixes = result.suffixes - (1 << _START_BIT | 1 << _CARRIED_BIT)
        flat = result.rows.reshape(-1).view(self.text.dtype)
        flat[1:] = flat[:-1].copy()
        result.suffixes[:], result.run[:] = suffixes, run_lengths
        if len(exhausted := np.flatnonzero(result._n_carried == 1)):
            width = window_width(
                self.text, _CARRIED_SYMBOL_COUNTS[self.text.fits_memory]
            )
            symbols = self.text.windows_at(
                get_suffix_starts(suffixes[exhausted]) + 1 - width, width
            )
            result.rows[exhausted, 1:], result._n_carried[exhausted] = (
                symbols.view(np.int64),
                width,
            )
        return result
