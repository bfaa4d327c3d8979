"""Find word pairs at edit distance one using frequency vector tries.

The alphabet is partitioned into a few groups, and a word's frequency vector counts its letters in
each group. An edit increments at most one count and decrements at most one. Each trie level
branches on one count, so a search may deviate from the query's path twice: once by +1 and once by
-1. See Boytsov, "Indexing Methods for Approximate Dictionary Searching" (2011).
"""

from collections.abc import Iterator

import numpy as np

from wickline.llm.batches import (
    expand_ranges,
    sizes_to_offsets,
    run_start_mask,
    slice_by_size,
)

LETTER_GROUPS = 8

# Count deltas that a search may apply, in order. A pair that needs the reverse order, or only the
# decrement, is found when the other word is the query.
_BUDGET = (+1, -1)
_LETTERS_PER_BATCH = 1 << 20


class FrequencyTries:
    """An index of non-empty words, with one trie per distinct value of ``trie_ids``."""

    def __init__(
        self, words: list[str], trie_ids: np.ndarray, n_groups: int = LETTER_GROUPS
    ):
        self._lengths = np.array([len(word) for word in words], np.int64)
        self._offsets = sizes_to_offsets(self._lengths)
        self._letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self._vectors = self._frequency_vectors(n_groups)

        # Each branch is keyed by parent node id * fan-out + count. Node ids within a level follow
        # the sort order of their branch keys.
        self._fan_out = self._vectors.max() + 2
        self._roots = nodes = np.unique(trie_ids, return_inverse=True)[1]
        self._branches = []
        for counts in self._vectors:
            branches, nodes = np.unique(
                nodes * self._fan_out + counts, return_inverse=True
            )
            self._branches.append(branches)
        self._leaves = nodes
        self._by_leaf = np.argsort(nodes, kind="stable")
        self._leaf_bounds = np.append(
            np.flatnonzero(run_start_mask(nodes[self._by_leaf])), len(words)
        )

    def near_pairs(
        self, query_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each query with the words in its trie that are one insertion or substitution away.

        Words are identified by index. A pair of two query words is yielded only once.
        """
        for matched_ids, leaves in self.reachable_leaves(query_ids):
            starts = self._leaf_bounds[leaves]
            sizes = self._leaf_bounds[leaves + 1] - starts
            for batch in slice_by_size(
                sizes * self._lengths[matched_ids], _LETTERS_PER_BATCH
            ):
                queries = np.repeat(matched_ids[batch], sizes[batch])
                candidates = self._by_leaf[expand_ranges(starts[batch], sizes[batch])]
                is_new = (queries < candidates) | (
                    self._leaves[queries] != self._leaves[candidates]
                )
                queries = queries[is_new]
                candidates = candidates[is_new]
                is_match = self._are_one_edit_apart(queries, candidates)
                yield queries[is_match], candidates[is_match]

    def reachable_leaves(
        self, query_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query ids and the leaves they reach within the edit budget.

        The search is depth-first and vectorised across queries that apply the same deltas.
        """
        stack = [(0, query_ids, self._roots[query_ids], _BUDGET)]
        while stack:
            level, queries, nodes, budget = stack.pop()
            if level == len(self._branches):
                yield queries, nodes
                continue
            branches = self._branches[level]
            exact_keys = nodes * self._fan_out + self._vectors[level, queries]
            for delta, remaining in [
                (0, budget),
                *((delta, budget[1:]) for delta in budget[:1]),
            ]:
                children = np.searchsorted(branches, exact_keys + delta)
                exists = branches.take(children, mode="clip") == exact_keys + delta
                if exists.any():
                    stack.append(
                        (level + 1, queries[exists], children[exists], remaining)
                    )

    def _frequency_vectors(self, n_groups: int) -> np.ndarray:
        """Return letter counts with one row per group and one column per word.

        Letters are assigned round-robin by frequency to keep the groups balanced.
        """
        _, letters, counts = np.unique(
            self._letters, return_inverse=True, return_counts=True
        )
        groups = (np.argsort(np.argsort(-counts)) % n_groups)[letters]
        n_words = len(self._lengths)
        cells = groups * n_words + np.repeat(np.arange(n_words), self._lengths)
        return np.bincount(cells, minlength=n_groups * n_words).reshape(
            n_groups, n_words
        )

    def _are_one_edit_apart(
        self, queries: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Check whether the common prefix and suffix cover all but one letter of each candidate.

        A candidate must not be shorter than its query.
        """
        sizes = self._lengths[queries]
        length_diff = self._lengths[candidates] - sizes
        positions = expand_ranges(np.zeros_like(sizes), sizes)
        pair_starts = sizes_to_offsets(sizes)[:-1]

        def gather_letters(starts: np.ndarray) -> np.ndarray:
            return self._letters[np.repeat(starts, sizes) + positions]

        query_letters = gather_letters(self._offsets[queries])
        prefix_mismatch = query_letters != gather_letters(self._offsets[candidates])
        suffix_mismatch = query_letters != gather_letters(
            self._offsets[candidates] + length_diff
        )
        first_diff = np.minimum.reduceat(
            np.where(prefix_mismatch, positions, len(positions)), pair_starts
        )
        last_diff = np.maximum.reduceat(
            np.where(suffix_mismatch, positions, -1), pair_starts
        )
        return np.where(
            length_diff == 0, last_diff == first_diff, last_diff < first_diff
        )
