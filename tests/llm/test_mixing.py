import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)
from wickline.llm import queries
from wickline.llm.mixing import MixLevel, allocate_leaf_budgets, sample_mixture

LEVELS = [MixLevel("lang", {"en": 3, "xx": 0}), MixLevel("source")]


@pytest.mark.parametrize(
    "total, expected",
    [
        (80, {"a": 30, "b": 30, "c": 20}),
        # The shortfall of a is reallocated to its sibling b; c is unaffected.
        (200, {"a": 40, "b": 110, "c": 50}),
        # The other language exceeds its 25% share only once both a and b are exhausted.
        (600, {"a": 40, "b": 200, "c": 360}),
        (5000, {"a": 40, "b": 200, "c": 1000}),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, total, expected):
    leaves = [
        (["en", "a"], 20),
        (["en", "b"], 100),
        ([None, "c"], 500),
        (["xx", "d"], 500),
    ]
    leaves = spark.createDataFrame(leaves, "path array<string>, supply long").coalesce(
        1
    )
    budgets = allocate_leaf_budgets(leaves, LEVELS, total, max_epochs=2).collect()
    assert {row.path[1]: row.budget for row in budgets} == expected


def test_each_leaf_samples_prefix_of_seeded_epoch_order(spark):
    rows = [
        (n, "w " * (n % 7 + 1), "de" if n % 20 == 0 else "en", "a") for n in range(400)
    ]
    docs = make_documents_df(spark, rows)

    def sample_by_lang(docs, budget, seed=1):
        samples = defaultdict(list)
        mixture = sample_mixture(docs, LEVELS, budget=budget, max_epochs=4, seed=seed)
        for row in mixture.orderBy("epoch", "draw").collect():
            samples[row.lang].append((row.doc_id, row.n_tokens))
        return samples

    full_sample = sample_by_lang(docs, 10**9)
    limited_sample = sample_by_lang(docs.repartition(5), 1000)
    for lang, budget in {"en": 750, "de": 250}.items():
        token_counts = [n for _, n in limited_sample[lang]]
        assert limited_sample[lang] == full_sample[lang][: len(token_counts)]
        assert sum(token_counts[:-1]) < budget <= sum(token_counts)
    first_epoch = full_sample["de"][:20]
    second_epoch = full_sample["de"][20:40]
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    assert sample_by_lang(docs, 1000, seed=2) != limited_sample


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "en", "a"),
        (2, " ", "en", "a"),
        (3, "w " * 100_000, "en", "a"),
        (None, "two words", None, None),
        *[(5, "same row", "de", "b")] * 2,
        (6, "shut out", "xx", "b"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "path", "n", "_row", "epoch", "n_tokens"
    )
    result = sample_mixture(docs, LEVELS, budget=5).collect()
    assert Counter((row.doc_id, row.n_tokens, row.epoch) for row in result) == {
        (3, 100_000, 0): 1,
        (None, 2, 0): 1,
        (5, 2, 0): 2,
    }
    assert_columns_preserved(result, "path", "n", "_row")


def test_empty_input_returns_no_rows(spark):
    assert (
        sample_mixture(
            make_documents_df(spark, []), LEVELS, tokens_col="n_chars"
        ).collect()
        == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixLevel("lang", {"en": -1})


def test_query_approximates_language_weights(spark, sample_dir):
    tokens_by_lang = dict(
        queries.source_mixture(spark, sample_dir)
        .groupBy("lang")
        .sum("n_tokens")
        .collect()
    )
    assert tokens_by_lang["en"] / sum(tokens_by_lang.values()) == pytest.approx(
        0.5, abs=0.04
    )


def test_budgets_match_greedy_per_token_allocation(spark):
    rng = random.Random(1)
    weights = {"en": 3, "de": 1, "fr": 1}
    supply = {
        (lang, source): rng.randint(5, 400) for lang in weights for source in "abcd"
    }
    leaves = spark.createDataFrame(
        list(supply.items()), "path array<string>, supply long"
    )
    allocated = Counter()
    for total in range(1, 1801):
        eligible_leaves = (leaf for leaf in supply if allocated[leaf] < supply[leaf])
        leaf = min(
            eligible_leaves,
            key=lambda path: (
                allocated[path[0]] / weights[path[0]],
                path[0],
                allocated[path],
            ),
        )
        allocated.update([leaf, leaf[0]])
        if total % 600 == 0:
            budgets = allocate_leaf_budgets(leaves.coalesce(1), LEVELS, total).collect()
            assert all(
                abs(row.budget - allocated[tuple(row.path)]) <= 2 for row in budgets
            )
