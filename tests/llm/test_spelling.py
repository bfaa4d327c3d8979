"""The misspellings in this module are synthetic."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import brute_force_spelling_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from wickline.llm import spelling
from wickline.llm.frequency_trie import FrequencyTries
from wickline.llm.spelling import group_variants, extract_words, find_spelling_variants


def make_vocabulary_df(spark, rows):
    return spark.createDataFrame(list(rows), "word string, n long").coalesce(2)


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[i] + (source_char != target_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@settings(max_examples=150, deadline=None)
@given(
    words=st.lists(
        st.text("abcé😀", min_size=1, max_size=4), min_size=1, max_size=40, unique=True
    ),
    n_groups=st.integers(1, 8),
)
def test_trie_finds_each_pair_at_edit_distance_one_exactly_once(words, n_groups):
    tries = FrequencyTries(words, np.zeros(len(words)), n_groups)
    found_pairs = [
        sorted(pair)
        for batch in tries.near_pairs(np.arange(len(words)))
        for pair in zip(*batch)
    ]
    all_pairs = itertools.combinations(range(len(words)), 2)
    assert sorted(found_pairs) == [
        [a, b] for a, b in all_pairs if distance(words[a], words[b]) == 1
    ]


def test_edit_budget_prunes_most_leaves():
    words = sorted(set(generate_text(1, 4000).split()))
    tries = FrequencyTries(words, np.zeros(len(words)))
    leaves = np.concatenate(
        [leaf_ids for _, leaf_ids in tries.reachable_leaves(np.arange(len(words)))]
    )
    assert len(leaves) < 0.02 * len(words) * len(set(leaves))


def test_resolves_canonical_forms_with_ties_and_chains(spark):
    counts = {
        "colour": 625,
        "color": 125,
        "colr": 25,
        "clr": 5,
        "cl": 1,
        "colours": 126,
    }
    counts |= {"bat": 2, "bét": 10, "bit": 10, "alone": 7}
    assert collect_sorted_rows(
        group_variants(make_vocabulary_df(spark, counts.items()))
    ) == [
        ("alone", None, "alone", 7, 0, None),
        ("bat", "bit", "bit", 2, 2, 10),
        ("bit", None, "bit", 10, 2, None),
        ("bét", None, "bét", 10, 2, None),
        ("cl", "clr", "colour", 1, 1, 5),
        ("clr", "colr", "colour", 5, 2, 25),
        ("color", "colour", "colour", 125, 2, 625),
        ("colour", None, "colour", 625, 2, None),
        ("colours", None, "colours", 126, 1, None),
        ("colr", "color", "colour", 25, 2, 125),
    ]


def test_partitions_anagrams_and_common_prefixes_without_losing_pairs(spark):
    rng = random.Random(3)
    words = {"".join(letters) for letters in itertools.permutations("abcdef")}
    words |= {
        "commonprefix" + "".join(rng.choices("abc", k=4 + n % 2)) for n in range(400)
    }
    words |= {word[:3] + word[4:] for word in sorted(words)[::7]}
    counts = {word: rng.choice([1, 5, 25, 125]) for word in sorted(words)}
    vocabulary_df = make_vocabulary_df(spark, counts.items())
    assert collect_sorted_rows(
        group_variants(vocabulary_df, trie_words=20)
    ) == brute_force_spelling_groups(counts)
    trie_sizes = (
        spelling._partition_into_tries(vocabulary_df, 20).groupBy("trie").count()
    )
    assert trie_sizes.groupBy().max("count").first()[0] <= 20


def test_handles_edge_case_vocabulary(spark):
    long_word = "ab" * 50_000
    rows = [(None, 9), ("", 9), ("a", None), ("b", 0), ("x", 1), ("y", 2), ("y", 3)]
    vocabulary_df = with_conflicting_columns(
        make_vocabulary_df(spark, [*rows, (long_word, 1), (long_word + "a", 2**62)]),
        "form",
        "trie",
    )
    assert collect_sorted_rows(group_variants(vocabulary_df)) == [
        (long_word, long_word + "a", long_word + "a", 1, 1, 2**62),
        (long_word + "a", None, long_word + "a", 2**62, 1, None),
        ("x", "y", "y", 1, 1, 5),
        ("y", None, "y", 5, 1, None),
    ]
    with pytest.raises(ValueError):
        group_variants(vocabulary_df, dominance=1)


def test_corpus_with_edge_case_rows_matches_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        *["ÉCOLIER Écolier, écolier-écoliers 7écolier"] * 5,
    ]
    tokens = re.findall("[A-Za-zÀ-ÿ]{6,}", " ".join(filter(None, texts)))
    counts = Counter(token.encode().lower().decode() for token in tokens)
    expected = brute_force_spelling_groups(
        {word: n for word, n in counts.items() if n >= 5}
    )
    docs = with_conflicting_columns(
        make_texts_df(spark, [(None, text) for text in texts]), "word", "n", "_run"
    )
    assert collect_sorted_rows(find_spelling_variants(docs)) == expected
    assert ("Écolier", None, "Écolier", 10, 1, None) in expected
    assert_columns_preserved(extract_words(docs).take(5), "n", "_run")


def test_empty_input_returns_no_rows(spark):
    assert find_spelling_variants(make_texts_df(spark, [])).collect() == []
