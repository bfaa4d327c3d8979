from collections import Counter
from itertools import combinations

from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    replace_random_words,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from wickline.llm import near_duplicates, queries
from wickline.llm.minhash import LshForest
from wickline.llm.near_duplicates import drop_near_duplicates, with_duplicate_groups


def brute_force_duplicate_groups(texts):
    """Return ``(doc_id, n_shingles, component_id, kept)`` per text, using its index as the ID."""
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    groups = list(range(len(texts)))
    for (id_a, a), (id_b, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= 75 * len(a | b):
            low, high = sorted((groups[id_a], groups[id_b]))
            groups = [low if group == high else group for group in groups]
    return [
        (n, len(shingle_sets[n]), group, n == group) for n, group in enumerate(groups)
    ]


def collect_duplicate_groups(spark, texts, **options):
    grouped = with_duplicate_groups(make_texts_df(spark, enumerate(texts)), **options)
    return sorted(
        grouped.select("doc_id", "n_shingles", "component_id", "kept").collect()
    )


def make_duplicate_clusters():
    """Return texts that form three kinds of near-duplicate cluster.

    These are a star of edited copies of one original, texts with a shared passage that are
    linked only through the shortest of them, and a chain of overlapping sliding windows.
    """
    original = generate_text(1, 200)
    passage = generate_text(2, 100)
    chain_words = generate_text(3, 400).split()
    star = [replace_random_words(original, seed, 4 + seed % 4) for seed in range(120)]
    texts_with_passage = [
        f"{passage} {generate_text(seed, 3 if seed == 77 else 25 + seed % 30, 'de')}"
        for seed in range(120)
    ]
    chain = [" ".join(chain_words[start : start + 104]) for start in range(0, 280, 14)]
    return [*star, original, *texts_with_passage, *chain]


def test_edge_case_texts_and_threshold_boundary_match_brute_force(spark):
    words = generate_text(4, 104).split()
    long_text = generate_text(5, 40_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["One two\tthree", "one  TWO three", "one two three four", "É", "é"],
        *[" ".join(words), " ".join(words[:79]), " ".join(words[26:])],
        *[
            long_text,
            replace_random_words(long_text, 1, 500),
            long_text[: len(long_text) // 2],
        ],
    ]
    assert collect_duplicate_groups(spark, texts) == brute_force_duplicate_groups(texts)


def test_oversized_buckets_preserve_connected_components(spark):
    assert collect_duplicate_groups(
        spark, make_duplicate_clusters(), forest=LshForest(leaf_size=4)
    ) == brute_force_duplicate_groups(make_duplicate_clusters())


def test_prefix_filter_alone_finds_all_components_in_oversized_buckets(
    spark, monkeypatch
):
    empty_pairs = spark.range(0).selectExpr("id AS node", "id AS other")
    monkeypatch.setattr(
        near_duplicates,
        "_to_centres",
        lambda oversized_buckets, shingle_sets: empty_pairs,
    )
    assert collect_duplicate_groups(
        spark, make_duplicate_clusters(), forest=LshForest(leaf_size=1)
    ) == brute_force_duplicate_groups(make_duplicate_clusters())


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    rows = [
        (2, text),
        (2, text),
        (None, text),
        (3, text),
        (3, other_text),
        (None, "alone"),
        (None, None),
    ]
    docs = with_conflicting_columns(
        make_texts_df(spark, rows), "key", "_key", "node", "kept"
    )
    result = with_duplicate_groups(docs).collect()
    assert Counter((row.doc_id, row.component_id, row.kept) for row in result) == {
        (2, 2, True): 2,
        (None, 2, False): 1,
        (3, 2, False): 1,
        (3, 3, True): 1,
        (None, None, True): 2,
    }
    assert_columns_preserved(result, "key", "_key", "node")
    deduplicated = drop_near_duplicates(docs).collect()
    assert Counter(row[:2] for row in deduplicated) == Counter([rows[0], *rows[4:]])
    assert_columns_preserved(deduplicated, "key", "_key", "node", "kept")


def test_empty_input_returns_no_rows(spark):
    assert collect_duplicate_groups(spark, []) == []


def test_query_matches_sql(spark, sample_dir):
    expected = run_sql(queries.NEAR_DUPLICATE_GROUPS_SQL, sample_dir)
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_lsh_forest_finds_pairs_exactly_at_threshold(spark):
    # Each pair shares 30 of its 40 shingles, and none with any other pair.
    n_pairs = 20_000
    word_expr = "concat_ws('_', id div 2, place, if(place < 34, 0, id % 2))"
    text_expr = (
        f"array_join(transform(sequence(0, 38), place -> {word_expr}), ' ') AS text"
    )
    groups = with_duplicate_groups(
        spark.range(2 * n_pairs).selectExpr("id AS doc_id", text_expr)
    )
    assert groups.filter("component_id = doc_id - doc_id % 2").count() == 2 * n_pairs
