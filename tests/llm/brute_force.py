"""Brute-force reference implementations for validating operators on small inputs."""

from collections.abc import Mapping, Sequence

import numpy as np


def brute_force_spelling_groups(
    counts: Mapping[str, int], dominance_ratio: int = 5
) -> list[tuple]:
    """Return sorted ``(word, form, root, n, n_near, form_n)`` rows by trying every single edit."""
    alphabet = {letter for word in counts for letter in word}
    neighbors, forms = {}, {}
    for word, count in counts.items():
        edits = {
            word[:pos] + replacement + word[pos + n_deleted :]
            for pos in range(len(word) + 1)
            for n_deleted in (0, 1)
            for replacement in ("", *alphabet)
        }
        neighbors[word] = edits.intersection(counts) - {word}
        best = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        forms[word] = best if best and counts[best] >= dominance_ratio * count else None

    def find_root(word: str) -> str:
        return find_root(forms[word]) if forms[word] else word

    return sorted(
        (
            word,
            forms[word],
            find_root(word),
            count,
            len(neighbors[word]),
            counts.get(forms[word]),
        )
        for word, count in counts.items()
    )


def brute_force_periodic_runs(
    words: Sequence, min_length: int = 12
) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for each periodic run by checking every possible period."""
    word_ids = {word: i for i, word in enumerate(words)}
    symbols = np.array([word_ids[word] for word in words])
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        matches = symbols[period:] == symbols[:-period]
        starts, ends = (
            np.flatnonzero(np.diff(matches, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        lengths = ends - starts + period
        is_long = lengths >= max(min_length, 2 * period)
        for run in zip(starts[is_long].tolist(), lengths[is_long].tolist()):
            periods.setdefault(run, period)
    return sorted(
        ((*run, period) for run, period in periods.items()), key=lambda run: run[::2]
    )


def collapsed(words: Sequence[str], runs: Sequence[tuple[int, int, int]]) -> str:
    """Join the words, dropping those that fall after the first period of any run."""
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(word for pos, word in enumerate(words) if pos not in dropped)
