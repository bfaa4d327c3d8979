"""The repetitive texts in this module are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import collapsed, brute_force_periodic_runs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from wickline.llm import synchronising
from wickline.llm.batches import sizes_to_offsets
from wickline.llm.periodic_runs import with_periodic_runs

# Generate nested repeats by recursively concatenating, repeating and slicing sequences.
NESTED_REPEATS_STRATEGY = st.recursive(
    st.lists(st.integers(0, 2), max_size=5),
    lambda inner: st.builds(
        lambda parts, n_repeats, offset: (sum(parts, []) * n_repeats)[
            offset : offset + 250
        ],
        st.lists(inner, min_size=1, max_size=3),
        st.integers(1, 9),
        st.integers(0, 3),
    ),
)


def find_runs_per_sequence(*sequences, min_length=12):
    symbols = np.array(
        [symbol for sequence in sequences for symbol in sequence], np.int32
    )
    runs = synchronising.find_runs(
        symbols, sizes_to_offsets(list(map(len, sequences))), min_length
    )
    return [
        list(map(tuple, runs[1:, runs[0] == n].T.tolist()))
        for n in range(len(sequences))
    ]


@settings(max_examples=300, deadline=None)
@given(
    sequences=st.lists(NESTED_REPEATS_STRATEGY, max_size=3),
    min_length=st.sampled_from([9, 12, 30]),
)
def test_nested_repetitions_match_brute_force(sequences, min_length):
    expected = [
        brute_force_periodic_runs(sequence, min_length) for sequence in sequences
    ]
    assert find_runs_per_sequence(*sequences, min_length=min_length) == expected


def test_finds_minimal_runs_of_every_period_and_ignores_shorter_repeats():
    for period in range(1, 200):
        length = max(12, 2 * period)
        run = [2 + i % period for i in range(length)]
        assert find_runs_per_sequence([0, *run, 1], run, run[1:]) == [
            [(1, length, period)],
            [(0, length, period)],
            [],
        ]


@pytest.mark.parametrize("root", [[0, 1], [0, 1, 2], [0, 0, 1], [0, 1, 0, 0, 1]])
def test_finds_runs_across_boundary_of_two_periodic_regions(root):
    for prefix_length in range(1, len(root)):
        sequence = root * 50 + root[:prefix_length] + root * 45
        assert find_runs_per_sequence(sequence) == [brute_force_periodic_runs(sequence)]
        assert len(brute_force_periodic_runs(sequence)) > 40


def test_fibonacci_word_and_random_bits_match_brute_force():
    prev_word, word = [0], [0, 1]
    while len(word) < 900:
        prev_word, word = word, word + prev_word
    bits = random.Random(1).choices([0, 0, 0, 1], k=900)
    assert find_runs_per_sequence(word, bits) == [
        brute_force_periodic_runs(word),
        brute_force_periodic_runs(bits),
    ]


def test_long_runs_generate_few_candidate_pairs(monkeypatch):
    original_extend = synchronising._extend
    candidate_counts = []

    def extend_spy(levels, earlier, later):
        candidate_counts.append(len(earlier))
        return original_extend(levels, earlier, later)

    monkeypatch.setattr(synchronising, "_extend", extend_spy)
    sequences = list(range(1000)) * 100, [7] * 100_000
    assert find_runs_per_sequence(*sequences) == [
        [(0, 100_000, 1000)],
        [(0, 100_000, 1)],
    ]
    assert 0 < sum(candidate_counts) < 2500


def test_collapses_each_run_to_one_period(spark):
    example_text = "so  it\tgoes: " + "on and\n" * 6 + "on it goes"
    texts = [
        example_text,
        example_text,
        "Ha " + "ha " * 11,
        (generate_text(1, 40) + " é" * 13 + " ") * 3,
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        make_texts_df(spark, [(None, text) for text in texts]), "runs", "start"
    )
    rows = with_periodic_runs(docs).collect()
    assert [row.text for row in rows] == texts
    assert (rows[0].runs, rows[0].collapsed) == (
        [(3, 13, 2)],
        "so it goes: on and it goes",
    )
    for row in rows:
        words = [word.decode() for word in (row.text or "").encode().split()]
        assert (row.runs, row.collapsed) == (
            brute_force_periodic_runs(words),
            collapsed(words, row.runs),
        )
        assert row.n_dropped == len(words) - len(row.collapsed.encode().split())
    assert_columns_preserved(rows, "start")


def test_searches_very_long_text_without_truncation(spark):
    head, repeat_unit = (
        " ".join(f"{prefix}{n}" for n in range(100_000)) for prefix in "hl"
    )
    [row] = with_periodic_runs(
        make_texts_df(spark, [(1, f"{head} {repeat_unit} {repeat_unit} end")])
    ).collect()
    assert (row.runs, row.collapsed) == (
        [(100_000, 200_000, 100_000)],
        f"{head} {repeat_unit} end",
    )


def test_handles_empty_input_and_rejects_small_min_words(spark):
    assert with_periodic_runs(make_texts_df(spark, [])).collect() == []
    assert with_periodic_runs(make_texts_df(spark, [(1, None)])).first()[2:] == (
        [],
        0,
        "",
    )
    with pytest.raises(ValueError):
        with_periodic_runs(make_texts_df(spark, []), min_words=8)
