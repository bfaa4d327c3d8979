"""Suffix and longest-common-prefix (LCP) arrays by external induced sorting.

Implements Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013),
processing data in blocks so that the inner loops are vectorised with NumPy.

A suffix is *S-type* if it sorts before the next suffix, and *L-type* otherwise. An *LMS* (leftmost
S-type) suffix, or "valley", is an S-type suffix preceded by an L-type one. Given the sorted LMS
suffixes, an ascending pass over a priority queue yields the L-type suffixes in order: each dequeued
suffix enqueues the suffix that starts one symbol earlier, together with that suffix's LCP. A
descending pass does the same for the S-type suffixes. The LMS suffixes are sorted by naming
(ranking) the LMS substrings and recursing on the reduced text, which is at most half as long.

Queued suffixes buffer their preceding symbols (``suffix_tuples``), and every array is paged and
scanned sequentially (``spill``), so neither the text nor its alphabet has to fit in memory.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from wickline.llm.batches import run_start_mask
from wickline.llm.spill import BucketQueue, PagedArray, stable_argsort
from wickline.llm.suffix_tuples import (
    MAX_LCP,
    Tuples,
    pack_suffixes,
    get_suffix_starts,
    unpack_suffixes,
    window_width,
    with_lcp,
)

# A symbol that starts more suffixes than this gets its own bucket.
_FREQUENT_SYMBOL_THRESHOLD = 1 << 13

# A block of suffixes in the order of an induction pass, and a mask marking the seeds among them.
_Visit = tuple[Tuples, np.ndarray]


class _LcpMetric(NamedTuple):
    """A common-prefix metric that grows by ``step`` per matching symbol, capped at ``limit``."""

    step: int
    limit: int


# Replaces the LCP with a flag: 1 if two suffixes match up to their next LMS positions, else 0.
_SAME_SUBSTRING_METRIC = _LcpMetric(step=0, limit=1)


def sort_suffixes(
    text: PagedArray, alphabet_size: int, max_lcp: int
) -> Iterator[np.ndarray]:
    """Return the sorted suffixes of a text of integers below ``alphabet_size``, in blocks.

    Each includes its LCP with the previous suffix, capped at ``max_lcp``; see ``unpack_suffixes``.
    """
    if not 1 <= max_lcp <= MAX_LCP:
        raise ValueError(f"max_lcp must be from 1 to {MAX_LCP}")
    if not len(text):
        return iter(())
    level = _RecursionLevel(text, alphabet_size)
    blocks = level.induce(level.sorted_valleys(max_lcp), _LcpMetric(1, max_lcp))
    return _reverse_suffixes(
        PagedArray(text.spill, np.int64, (tuples.suffixes for tuples, _ in blocks))
    )


class _RecursionLevel:
    """The text at one recursion level, with its LMS suffixes and its alphabet split into ranges."""

    def __init__(self, text: PagedArray, alphabet_size: int) -> None:
        self.text, self.spill = text, text.spill
        self._valleys = PagedArray(self.spill, np.int64, self._find_valleys())
        self._bounds = self._cut_alphabet(alphabet_size)
        self.range_widths = np.diff(self._bounds)
        n_ranges = len(self.range_widths)
        range_ids = np.arange(n_ranges, dtype=np.min_scalar_type(n_ranges))
        is_small = alphabet_size <= 8 * self.spill.block
        self._range_table = (
            np.repeat(range_ids, self.range_widths) if is_small else None
        )

    def range_of(self, symbols: np.ndarray) -> np.ndarray:
        if self._range_table is None:
            return np.searchsorted(self._bounds, symbols, "right") - 1
        return self._range_table.take(symbols)

    def induce(
        self, lms_blocks: Iterable[np.ndarray], metric: _LcpMetric
    ) -> Iterator[_Visit]:
        """Induce all suffixes in descending order, as far as the ascending LMS order defines it."""
        ascending = _InductionPass(self, False, metric).run(lms_blocks)
        l_type = (tuples.suffixes[~is_seed] for tuples, is_seed in ascending)
        return _InductionPass(self, True, metric).run(
            _reverse_suffixes(PagedArray(self.spill, np.int64, l_type))
        )

    def sorted_valleys(self, max_lcp: int) -> Iterator[np.ndarray]:
        """Yield the sorted LMS suffixes, converting the recursion's LCPs from names to symbols."""
        reduced_suffixes = sort_suffixes(*self._name_stretches(), (max_lcp + 1) // 2)
        width = window_width(self.text, max_lcp + 1)
        triples = (
            chunk
            for _, found in self._valleys.look_up(
                _find_first_mismatches(reduced_suffixes), np.asarray, 1
            )
            for chunk in np.array_split(
                found[:, :, 0], width * self.text.dtype.itemsize // 16 + 1
            )
            if len(chunk)
        )
        for lms, windows in self.text.look_up(
            triples, lambda block: get_suffix_starts(block[:, 1:]), width
        ):
            start, tail_start, prev_tail_start = get_suffix_starts(lms).T
            is_mismatch = windows[:, 0] != windows[:, 1]
            is_mismatch[:, max_lcp] = True
            tail_lcp = np.minimum(
                is_mismatch.argmax(1),
                len(self.text) - np.maximum(tail_start, prev_tail_start),
            )
            yield with_lcp(
                lms[:, 0], np.minimum(tail_start - start + tail_lcp, max_lcp)
            )

    def _name_stretches(self) -> tuple[PagedArray, int]:
        """Return the rank of each LMS substring in text order, and the number of distinct ranks."""
        by_page = BucketQueue(self.spill)
        n_groups = last_group = n_names = 0
        unsorted_lms = (with_lcp(lms, 1) for lms in self._valleys.pages())
        for tuples, is_l_type in self.induce(unsorted_lms, _SAME_SUBSTRING_METRIC):
            is_lms = (
                ~is_l_type
                & (tuples.before > tuples.symbols)
                & tuples.have_symbol_before()
            )
            groups = n_groups + np.cumsum(tuples.lcp == 0)
            n_groups = groups[-1]
            if len(lms_indices := np.flatnonzero(is_lms)):
                groups = groups[lms_indices]
                starts = get_suffix_starts(tuples.suffixes[lms_indices])
                descending_ranks = n_names + np.cumsum(
                    np.diff(groups, prepend=last_group) > 0
                )
                by_page.push(
                    starts // self.spill.block,
                    np.column_stack([starts, descending_ranks]),
                )
                last_group, n_names = groups[-1], int(descending_ranks[-1])

        def iter_names() -> Iterator[np.ndarray]:
            for page in range(self.text.n_pages):
                ranks = np.zeros(min(self.spill.block, len(self.text)), np.int64)
                for rows in by_page.drain(page):
                    ranks[rows[:, 0] - page * self.spill.block] = rows[:, 1]
                yield n_names - ranks[np.flatnonzero(ranks > 0)]

        return (
            PagedArray(
                self.spill, np.int32 if n_names < 2**31 else np.int64, iter_names()
            ),
            n_names,
        )

    def _find_valleys(self) -> Iterator[np.ndarray]:
        """Yield the LMS suffixes: each starts a run of equal symbols between two greater ones."""
        starts = np.zeros(0, np.int64)
        symbols = np.zeros(0, self.text.dtype)
        for page_index, page in enumerate(self.text.pages()):
            starts = np.append(
                starts[-2:], page_index * self.spill.block + np.arange(len(page))
            )
            symbols = np.append(symbols[-2:], page)
            run_starts = np.flatnonzero(run_start_mask(symbols))
            starts = starts[run_starts]
            symbols = symbols[run_starts]
            minima = (
                np.flatnonzero(np.minimum(symbols[:-2], symbols[2:]) > symbols[1:-1])
                + 1
            )
            yield pack_suffixes(starts[minima], starts[minima + 1] - starts[minima])

    def _cut_alphabet(self, alphabet_size: int) -> np.ndarray:
        """Return bounds of ranges that hold one symbol or few enough suffixes to sort in memory."""
        block_size = self.spill.block
        count_queue = BucketQueue(self.spill)
        for page in self.text.pages():
            upcast_page = page.astype(np.promote_types(page.dtype, np.int32))
            symbols, counts = np.unique(upcast_page, return_counts=True)
            count_queue.push_sorted(
                symbols // block_size, np.column_stack([symbols, counts])
            )
        bounds, total = [[0, alphabet_size]], 0
        for first_symbol in range(0, alphabet_size, block_size):
            counts = np.zeros(min(block_size, alphabet_size - first_symbol), np.int64)
            for rows in count_queue.drain(first_symbol // block_size):
                np.add.at(counts, rows[:, 0] - first_symbol, rows[:, 1])
            offsets = total + np.cumsum(counts) - counts
            total += counts.sum()
            frequent = (
                np.flatnonzero(
                    counts > min(block_size // 2, _FREQUENT_SYMBOL_THRESHOLD)
                )
                + first_symbol
            )
            size_bounds = (
                np.flatnonzero(run_start_mask(offsets // (block_size // 2)))
                + first_symbol
            )
            bounds += [frequent, frequent + 1, size_bounds]
        return np.unique(np.concatenate(bounds))


class _InductionPass:
    """One pass over the alphabet that induces L-type (ascending) or S-type (descending) suffixes.

    A suffix's priority is its bucket, or "turn": the index of its first symbol's range in pass
    order. For each symbol, the induced suffixes come first, followed by the seeds in input order.
    A queued LCP is relative to the previous suffix pushed to the same bucket, and is computed as if
    both began with the same symbol.
    """

    def __init__(
        self, level: _RecursionLevel, descending: bool, metric: _LcpMetric
    ) -> None:
        self._level = level
        self._downward = descending
        self._measure = metric
        self._widths = level.range_widths[::-1] if descending else level.range_widths
        self._induced = BucketQueue(level.spill)
        self._seeds = BucketQueue(level.spill)
        self._last_symbol = self._last_run = 0
        # Per bucket, the minimum LCP seen since its last push, or -1 before the first push.
        self._least_since_push = np.full(len(self._widths), -1, np.int16)

    def run(self, seeds: Iterable[np.ndarray]) -> Iterator[_Visit]:
        """Yield the seeds and all suffixes induced from them, in pass order."""
        self._start(seeds)
        for bucket, width in enumerate(self._widths):
            yield from (
                self._one_symbol(bucket) if width == 1 else self._many_symbols(bucket)
            )

    def _start(self, seeds: Iterable[np.ndarray]) -> None:
        text = self._level.text
        for tuples in Tuples.equipped(text, seeds):
            self._seeds.push(self._turns(tuples.symbols), tuples.rows)
        if not self._downward:
            # The empty suffix sorts first and induces the last suffix of the text.
            [last] = Tuples.equipped(
                text, [pack_suffixes(np.array([len(text) - 1]), np.array([1]))]
            )
            self._induced.push(self._turns(last.symbols), last.rows)
            self._least_since_push[self._turns(last.symbols)] = 0

    def _one_symbol(self, bucket: int) -> Iterator[_Visit]:
        for queue in (self._induced, self._seeds):
            for block_index, rows in enumerate(queue.drain(bucket)):
                tuples = Tuples(self._level.text, rows)
                is_seed = np.full(len(rows), queue is self._seeds)
                if queue is self._seeds and block_index == 0:
                    self._measure_seams(tuples, np.array([0]))
                self._visit(tuples, self._induces(tuples, is_seed))
                yield tuples, is_seed

    def _many_symbols(self, bucket: int) -> Iterator[_Visit]:
        """Process a bucket of rare symbols in one batch, including suffixes induced within it."""
        blocks = list(self._induced.drain(bucket))
        n_queued = sum(map(len, blocks))
        blocks += self._seeds.drain(bucket)
        if not (n_roots := sum(map(len, blocks))):
            return
        tuples = Tuples(self._level.text, np.concatenate(blocks))
        blocks.clear()
        tuples, parents = self._follow_chains(tuples, n_queued, bucket)
        is_seed, induces = self._put_in_order(tuples, parents, n_queued, n_roots)
        self._visit(tuples, induces)
        yield tuples, is_seed

    def _put_in_order(
        self, tuples: Tuples, parents: np.ndarray, n_queued: int, n_roots: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort a bucket and set its LCPs. Return masks of seeds and of cross-bucket inducers."""
        # Order within a symbol: queued suffixes, then those induced in this bucket, then seeds.
        count = len(tuples)
        keys = np.arange(count)
        keys[n_queued:] += 1
        keys[n_roots:] = n_queued
        keys += tuples.symbols.astype(np.int64) * (
            -(count + 1) if self._downward else count + 1
        )
        rank = _rank_by_prefix_doubling(keys, parents)
        order = np.empty(count, np.int64)
        order[rank] = np.arange(count)

        queued_lcp = tuples.lcp[:n_queued].copy()
        tuples.rows[:] = tuples.rows.take(order, 0)
        queued = np.flatnonzero(order < n_queued)
        inner = np.flatnonzero(order >= n_roots)
        is_seed = (order >= n_queued) & (order < n_roots)
        inner_sources = rank[parents[order[inner]]]
        range_starts = _positions_after_previous_key(
            order[queued], tuples.symbols[queued]
        )
        tuples.lcp[queued] = _range_minima(queued_lcp, range_starts, order[queued])
        is_boundary = is_seed & (
            run_start_mask(is_seed) | run_start_mask(tuples.symbols)
        )
        self._measure_seams(tuples, np.flatnonzero(is_boundary))
        self._settle_inner_lcp(tuples, inner, inner_sources)
        induces = self._induces(tuples, is_seed)
        induces[inner_sources] = False
        return is_seed, induces

    def _follow_chains(
        self, roots: Tuples, n_queued: int, bucket: int
    ) -> tuple[Tuples, np.ndarray]:
        """Return the roots followed by all suffixes they transitively induce in the same bucket.

        Also return the index of the parent that induced each suffix. A root is its own parent.
        """
        rows = [roots.rows]
        parents = [np.arange(len(roots))]
        offset = 0
        frontier, is_seed = roots, parents[0] >= n_queued
        while len(frontier):
            sources = np.flatnonzero(self._induces(frontier, is_seed))
            sources = sources[self._turns(frontier.before[sources]) == bucket]
            parents.append(offset + sources)
            offset += len(frontier)
            frontier = frontier.preceding(sources)
            is_seed = np.False_
            rows.append(frontier.rows)
        return Tuples(roots.text, np.concatenate(rows)), np.concatenate(parents)

    def _settle_inner_lcp(
        self, tuples: Tuples, inner: np.ndarray, sources: np.ndarray
    ) -> None:
        """Compute the LCPs of suffixes induced within the bucket by fixed-point iteration.

        These LCPs depend on earlier ones in the same set, so they are lowered until they converge.
        A value is final once all its inputs are final, or it is at most the sum of the steps taken.
        """
        (step, limit), lcp, final_bound = self._measure, tuples.lcp.copy(), 0
        range_starts = _positions_after_previous_key(sources, tuples.symbols[inner])
        lcp[inner] = np.where(run_start_mask(tuples.symbols)[inner], 0, limit)
        while len(inner):
            current = lcp[inner]
            updated = np.minimum(
                _range_minima(lcp, range_starts, sources).astype(np.int16) + step,
                current,
            )
            if np.array_equal(current, updated):
                break
            lcp[inner], final_bound = updated, final_bound + step
            is_pending = inner.searchsorted(range_starts) < inner.searchsorted(
                sources, "right"
            )
            is_pending &= updated > final_bound
            inner = inner[is_pending]
            range_starts = range_starts[is_pending]
            sources = sources[is_pending]
        tuples.lcp[:] = lcp

    def _measure_seams(self, tuples: Tuples, boundaries: np.ndarray) -> None:
        """Set the LCP of each symbol's first seed.

        It follows a suffix of the other type, so the two share at most a run of equal symbols.
        """
        prev_symbols = np.where(
            boundaries > 0, tuples.symbols[boundaries - 1], self._last_symbol
        )
        prev_runs = np.where(boundaries > 0, tuples.run[boundaries - 1], self._last_run)
        shared = np.minimum(prev_runs, tuples.run[boundaries]) * (
            prev_symbols == tuples.symbols[boundaries]
        )
        tuples.lcp[boundaries] = np.minimum(
            shared * self._measure.step, self._measure.limit
        )

    def _visit(self, tuples: Tuples, induces: np.ndarray) -> None:
        """Enqueue a block's induced suffixes, using the minimum LCP since each bucket's last push."""
        sources = np.flatnonzero(induces)
        buckets = self._turns(tuples.before[sources])
        order = stable_argsort(buckets)
        sources = sources.take(order)
        buckets = buckets.take(order)
        bucket_starts = np.flatnonzero(run_start_mask(buckets))

        lcp = np.append(tuples.lcp, np.uint8(MAX_LCP))
        running_min = self._least_since_push
        min_lcp = _range_minima(
            lcp, _positions_after_previous_key(sources, buckets), sources
        ).astype(np.int16)
        min_lcp[bucket_starts] = np.minimum(
            min_lcp[bucket_starts], running_min[buckets[bucket_starts]]
        )
        tail_min = np.minimum.accumulate(lcp[::-1])[::-1]
        np.minimum(running_min, tail_min[0], out=running_min)
        running_min[buckets[bucket_starts - 1]] = tail_min[
            sources[bucket_starts - 1] + 1
        ]

        induced = tuples.preceding(sources)
        induced.lcp[:] = np.minimum(
            np.maximum(min_lcp + self._measure.step, 0), self._measure.limit
        )
        self._induced.push_sorted(buckets, induced.rows)
        self._last_symbol, self._last_run = tuples.symbols[-1], tuples.run[-1]

    def _induces(self, tuples: Tuples, is_seed: np.ndarray) -> np.ndarray:
        """Return a mask of the suffixes whose predecessor in the text has the type being induced.

        A predecessor with the same first symbol has the same type as the suffix itself.
        """
        prev_symbols = tuples.before.copy()
        symbols = tuples.symbols.copy()
        comes_later = (
            prev_symbols < symbols if self._downward else prev_symbols > symbols
        )
        return (
            comes_later | (prev_symbols == symbols) & ~is_seed
        ) & tuples.have_symbol_before()

    def _turns(self, symbols: np.ndarray) -> np.ndarray:
        range_ids = self._level.range_of(symbols)
        return len(self._widths) - 1 - range_ids if self._downward else range_ids


def _find_first_mismatches(sorted_blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield each suffix's start and the first mismatch positions in it and the previous suffix."""
    prev_start = 0
    for suffixes in sorted_blocks:
        starts, lcp = unpack_suffixes(suffixes)
        yield np.column_stack(
            [starts, starts + lcp, np.append(prev_start, starts[:-1]) + lcp]
        )
        prev_start = starts[-1]


def _rank_by_prefix_doubling(keys: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Rank items by key, breaking ties by the parent's key, then the grandparent's, and so on."""
    rank = np.zeros(len(keys), np.int64)
    parents = parents.copy()
    tied = np.arange(len(keys))
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_group_start = run_start_mask(keys[order])
        indices = np.arange(len(tied))
        old_group_start = np.maximum.accumulate(indices * run_start_mask(rank[tied]))
        rank[tied] += np.maximum.accumulate(indices * is_group_start) - old_group_start
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = rank[tied] * len(rank) + rank[parents[tied]]
        parents[tied] = parents[parents[tied]]
    return rank


def _positions_after_previous_key(
    positions: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """For positions grouped by key, return the key's previous position plus 1, or 0 if none."""
    range_starts = np.zeros_like(positions)
    range_starts[1:] = positions[:-1] + 1
    range_starts[run_start_mask(keys)] = 0
    return range_starts


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range ``[start, end]``, using a sparse table."""
    levels = np.frexp(ends - starts + 1)[1].astype(np.int64) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + ends + 1 - (1 << levels)),
    )


def _reverse_suffixes(suffix_array: PagedArray) -> Iterator[np.ndarray]:
    """Yield blocks of suffixes in reverse order, shifting each LCP to match the new order."""
    prev_lcp = np.uint8(0)
    for suffixes in suffix_array.unwind():
        lcp = suffixes.astype(np.uint8)
        yield with_lcp(suffixes, np.append(prev_lcp, lcp[:-1]))
        prev_lcp = lcp[-1]
