"""Compile BPE merges into a deterministic finite automaton (DFA) over tokens.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024). It starts from one state that accepts any sequence of base symbols. Each merge
``left + right`` adds a transition on the merged token wherever the two could be adjacent, and a
copy of the state after ``left`` without the transition on ``right``. The result accepts exactly the
token sequences that BPE produces, so each word has one accepted tokenization.

To find that tokenization, an Aho-Corasick matcher lists the tokens that end at each position in the
word. Exactly one of them has a transition from the state reached by the text before it.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from wickline.llm.batches import sizes_to_offsets

Merge = tuple[int, int, int]

# Encoding is vectorised across words, one symbol per step, which is inefficient for the few words
# longer than this.
_LONG_WORD_THRESHOLD = 200


class TransitionTable(NamedTuple):
    """The DFA transition table. A transition's target state depends only on its token.

    Cell ``row[previous token] + column[token]`` has no transition if it lies between an
    even-indexed entry of ``gaps`` and the next entry. The start state has a transition on every
    token.
    """

    row: np.ndarray
    column: np.ndarray
    gaps: np.ndarray


class AhoCorasickMatcher(NamedTuple):
    """An Aho-Corasick automaton over the tokens' symbol sequences.

    ``edges[i]`` is ``node * alphabet + symbol`` and leads to node ``i + 1``. ``fallback`` holds the
    failure links. ``longest`` maps a node to the longest token that ends there, and ``shorter``
    maps a token to its longest proper suffix that is also a token.
    """

    edges: np.ndarray
    fallback: np.ndarray
    longest: np.ndarray
    shorter: np.ndarray
    length: np.ndarray


class BpeAutomaton(NamedTuple):
    """A BPE encoder for words given as symbols from 0 to ``alphabet - 1``."""

    alphabet: int
    arcs: TransitionTable
    matcher: AhoCorasickMatcher

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty words between ``offsets``; return tokens and per-word offsets."""
        starts, ends = offsets[:-1], offsets[1:]
        last_token = np.zeros(len(symbols), np.int64)
        is_long = ends - starts > _LONG_WORD_THRESHOLD
        self._walk_together(symbols, starts[~is_long], ends[~is_long], last_token)
        is_token_end = np.zeros(len(symbols), bool)
        for start, end in zip(starts[is_long], ends[is_long]):
            self._walk_alone(
                symbols[start:end], last_token[start:end], is_token_end[start:end]
            )

        pos, starts = ends[~is_long] - 1, starts[~is_long]
        while len(pos):
            is_token_end[pos] = True
            pos = pos - self.matcher.length[last_token[pos]]
            pos, starts = pos[pos >= starts], starts[pos >= starts]
        return last_token[is_token_end], sizes_to_offsets(is_token_end)[offsets]

    def _walk_together(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        last_token: np.ndarray,
    ) -> None:
        """Fill ``last_token`` with the final token of every prefix, vectorised across words."""
        (row, column, gaps), (_, _, longest, shorter, length) = self.arcs, self.matcher
        pos = starts
        nodes = np.zeros(len(starts), np.int64)
        depth = 1
        while len(pos):
            nodes = self._advance(nodes, symbols[pos])
            tokens = longest[nodes]
            pending = np.flatnonzero(length[tokens] < depth)
            while len(pending):
                candidates = tokens[pending]
                cells = (
                    row[last_token[pos[pending] - length[candidates]]]
                    + column[candidates]
                )
                pending = pending[np.searchsorted(gaps, cells, "right") & 1 == 1]
                tokens[pending] = shorter[tokens[pending]]
            last_token[pos] = tokens
            active = pos + 1 < ends
            pos = pos[active] + 1
            ends = ends[active]
            nodes = nodes[active]
            depth = depth + 1

    def _advance(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        edges = self.matcher.edges
        fallback = self.matcher.fallback
        pending = np.arange(len(nodes))
        while len(pending):
            edge_keys = nodes[pending] * self.alphabet + symbols[pending]
            next_nodes = np.searchsorted(edges, edge_keys, "right")
            missing = edges[next_nodes - 1] != edge_keys
            nodes[pending] = np.where(missing, fallback[nodes[pending]], next_nodes)
            pending = pending[missing]
        return nodes

    def _walk_alone(
        self, word: np.ndarray, last_token: np.ndarray, is_token_end: np.ndarray
    ) -> None:
        """Run the forward pass for a single word, then backtrack to mark its token ends."""
        row, column, gaps = map(memoryview, self.arcs)
        edges, fallback, longest, shorter, length = map(memoryview, self.matcher)
        tokens, node = memoryview(last_token), 0
        for pos, symbol in enumerate(memoryview(word)):
            while True:
                edge_key = node * self.alphabet + symbol
                next_node = bisect_right(edges, edge_key)
                if edges[next_node - 1] == edge_key:
                    break
                node = fallback[node]
            node, token = next_node, longest[next_node]
            while length[token] <= pos:
                if (
                    bisect_right(gaps, row[tokens[pos - length[token]]] + column[token])
                    % 2
                    == 0
                ):
                    break
                token = shorter[token]
            tokens[pos] = token
        while pos >= 0:
            is_token_end[pos] = True
            pos -= length[tokens[pos]]


def compile_merges(base_tokens: Sequence[int], merges: Sequence[Merge]) -> BpeAutomaton:
    """Build the DFA from each symbol's token id and ``(left, right, merged)`` in priority order."""
    _check_merge_order(base_tokens, merges)
    vocab_size = max([*base_tokens, *(merged for _, _, merged in merges)]) + 1
    column, subtree_size = _assign_token_columns(base_tokens, merges, vocab_size)

    # A state is represented by the sorted bounds of the column ranges where it has no transition.
    state_after: dict[int, tuple[int, ...]] = dict.fromkeys(base_tokens, ())
    token_symbols = {token: (symbol,) for symbol, token in enumerate(base_tokens)}
    for left, right, merged in merges:
        if left in token_symbols and right in token_symbols:
            left_state = state_after[left]
            if bisect_right(left_state, column[right]) % 2 == 0:
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
                state_after[merged] = state_after[right]
                state_after[left] = _remove_transitions(
                    left_state, column[right], column[right] + subtree_size[right]
                )
        subtree_size[left] -= subtree_size[merged]

    row_offsets = {
        state: i * vocab_size for i, state in enumerate(set(state_after.values()))
    }
    row = np.zeros(vocab_size, np.int64)
    row[list(state_after)] = [row_offsets[state] for state in state_after.values()]
    gaps = np.concatenate(
        [np.array(state, np.int64) + offset for state, offset in row_offsets.items()]
    )
    transitions = TransitionTable(row, np.array(column, np.int64), gaps)
    return BpeAutomaton(
        len(base_tokens),
        transitions,
        _build_matcher(token_symbols, len(base_tokens), vocab_size),
    )


def _check_merge_order(base_tokens: Sequence[int], merges: Sequence[Merge]) -> None:
    known = set(base_tokens)
    for left, right, merged in merges:
        if left not in known or right not in known or merged in known:
            raise ValueError("every merge must make a new token out of earlier ones")
        known.add(merged)


def _assign_token_columns(
    base_tokens: Sequence[int], merges: Sequence[Merge], vocab_size: int
) -> tuple[list[int], list[int]]:
    """Return each token's transition table column and subtree size, including the token itself.

    A merged token is a child of its left token and inherits its transitions. Subtrees occupy
    contiguous columns with the latest merge first, so the transition that a merge removes and all
    those that would later inherit from it form a single range.
    """
    subtree_size = [1] * vocab_size
    for left, _, merged in reversed(merges):
        subtree_size[left] += subtree_size[merged]
    column = [0] * vocab_size
    end = [0] * vocab_size
    next_column = 0
    for token in base_tokens:
        column[token], end[token] = next_column, next_column + subtree_size[token]
        next_column = end[token]
    for left, _, merged in merges:
        column[merged], end[merged] = end[left] - subtree_size[merged], end[left]
        end[left] = column[merged]
    return column, subtree_size


def _remove_transitions(
    state: tuple[int, ...], start: int, end: int
) -> tuple[int, ...]:
    """Return a copy of ``state`` with no transitions in the column range ``[start, end)``."""
    before = bisect_left(state, start)
    after = bisect_right(state, end)
    return (
        state[:before]
        + (start,) * (1 - before % 2)
        + (end,) * (1 - after % 2)
        + state[after:]
    )


def _build_matcher(
    token_symbols: dict[int, tuple[int, ...]], alphabet_size: int, vocab_size: int
) -> AhoCorasickMatcher:
    prefixes = {
        seq[:end] for seq in token_symbols.values() for end in range(len(seq) + 1)
    }
    sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
    node_ids = {prefix: node for node, prefix in enumerate(sorted_prefixes)}
    token_ids = {seq: token for token, seq in token_symbols.items()}

    edges, fallback, longest = [], [0], [0]
    shorter = np.zeros(vocab_size, np.int64)
    length = np.zeros(vocab_size, np.int64)
    for prefix in sorted_prefixes[1:]:
        suffixes = (prefix[start:] for start in range(1, len(prefix) + 1))
        edges.append(node_ids[prefix[:-1]] * alphabet_size + prefix[-1])
        fallback.append(
            next(node_ids[suffix] for suffix in suffixes if suffix in node_ids)
        )
        suffix_token = longest[fallback[-1]]
        longest.append(token_ids.get(prefix, suffix_token))
        if prefix in token_ids:
            shorter[longest[-1]], length[longest[-1]] = suffix_token, len(prefix)
    return AhoCorasickMatcher(
        np.array(edges), np.array(fallback), np.array(longest), shorter, length
    )
