import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from wickline.llm import quality, queries
from wickline.sources.tables import read_table

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
SINGLE_RULE = {"symbol_share": (0.4, 0.01)}


def make_holdout_df(spark, groups):
    """Build labeled quality signals from ``(lang, is_good, symbol_share, n_rows)`` tuples."""
    rows = [(*group[:3], False) for group in groups for _ in range(group[3])]
    return spark.createDataFrame(
        rows, "lang string, ok boolean, symbol_share double, base_failed boolean"
    )


def test_counts_match_brute_force(spark):
    def brute_force_counts(text):
        words = text.split()
        lines = [line for line in text.split("\n") if line.split()]
        ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
        base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
        n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
            set(lines)
        )
        return (
            len(words),
            len("".join(words)),
            n_symbols,
            n_dup_lines,
            len(repeated_positions),
            base_failed,
        )

    rng, fragments = random.Random(1), ["a ", "a ", "é#\n", "\n", "b|\t"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(150)]
    signals = quality.with_quality_signals(
        make_texts_df(spark, enumerate(texts))
    ).select(*COUNT_COLUMNS)
    assert list(map(tuple, signals.collect())) == list(map(brute_force_counts, texts))


def test_counts_for_edge_case_rows(spark):
    eight_gram = "a b c d e f g h"
    filler = " ".join(f"w{n:05}" for n in range(60_000))
    expected = {
        None: (0, 0, 0, 0, 0, True),
        "": (0, 0, 0, 0, 0, True),
        "é😀\xa0x\x0b#<\n \n \nq\nq\nq \nq": (6, 10, 2, 2, 0, True),
        "z " * 8: (8, 8, 0, 0, 0, True),
        "z " * 9: (9, 9, 0, 0, 9, True),
        f"{eight_gram} i x\n{eight_gram} i y": (20, 20, 0, 0, 18, True),
        "z " * 9 + filler[: 21 * 7]: (30, 135, 0, 0, 9, False),
        f"{eight_gram} {filler} {eight_gram}": (60_016, 360_016, 0, 0, 16, False),
    }
    docs = with_conflicting_columns(
        make_texts_df(spark, [(None, text) for text in expected] * 2), "n_words"
    )
    result = quality.with_quality_signals(docs).collect()
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in result] == [
        *expected.values()
    ] * 2
    assert_columns_preserved(result)


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (3, 200), (40, 1000)]
    cdf_df = spark.createDataFrame(cases, "k long, n long").select(
        quality.binomial_cdf(col("k"), col("n"), 0.05)
    )
    expected = [
        sum(math.comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1))
        for k, n in cases
    ]
    assert [row[0] for row in cdf_df.collect()] == pytest.approx(expected, rel=1e-9)


def test_calibrates_thresholds_per_stratum(spark):
    groups = [
        *[
            ("prose", True, 0.0, 200),
            ("prose", False, 0.05, 50),
            ("prose", None, 0.3, 500),
        ],
        *[
            (None, True, 0.0, 180),
            (None, True, 0.1, 20),
            (None, False, 0.05, 90),
            (None, False, 0.3, 9),
        ],
        *[("rare", True, 0.0, 10), ("rare", False, 0.9, 10)],
    ]
    calibration = quality.calibrate_thresholds(
        make_holdout_df(spark, groups), col("ok"), rules=SINGLE_RULE
    ).collect()
    thresholds = {row.stratum[0]: row.cutoffs.symbol_share for row in calibration}
    assert set(thresholds) == {"prose", None}
    assert 0.04 < thresholds["prose"] < 0.05
    assert 0.24 < thresholds[None] < 0.3


def test_calibration_applies_bonferroni_correction_across_strata(spark):
    def count_calibrated_strata(*langs):
        groups = [(lang, True, 0.0, 60) for lang in langs]
        return quality.calibrate_thresholds(
            make_holdout_df(spark, groups), col("ok"), rules=SINGLE_RULE
        ).count()

    # The p-value is 0.95 ** 60 = 0.046: significant at 0.05, but not at 0.05 / 2 for two strata.
    assert (
        count_calibrated_strata("en"),
        count_calibrated_strata("en", "de"),
        count_calibrated_strata(),
    ) == (1, 0, 0)


def test_verdicts_apply_base_rules_and_stratum_thresholds(spark):
    groups = [("en", True, 0.0, 100), ("en", False, 0.2, 5)]
    calibration = quality.calibrate_thresholds(
        make_holdout_df(spark, groups), col("ok"), rules=SINGLE_RULE
    )
    noisy_text = generate_text(1, 40).replace(" ", "### ")
    rows = [
        (1, generate_text(1, 40), "en"),
        (2, noisy_text, "en"),
        (3, noisy_text, None),
        (4, "short", "en"),
    ]
    signals = quality.with_quality_signals(
        make_documents_df(spark, [(*row, None) for row in rows])
    )
    verdicts = quality.with_quality_verdict(
        with_conflicting_columns(signals, "kept", "_cutoffs"), calibration
    )
    result = verdicts.orderBy("doc_id").collect()
    assert [(row.kept, row.broken_rules) for row in result] == [
        (True, []),
        (False, ["symbol_share"]),
        (True, []),
        (False, []),
    ]
    assert_columns_preserved(result, "_cutoffs")
    assert quality.with_quality_verdict(signals.limit(0), calibration).collect() == []


def test_query_matches_sql_and_retains_good_documents(spark, sample_dir):
    verdicts = queries.quality_verdicts(spark, sample_dir)
    assert_same_rows(
        verdicts.select("doc_id", *COUNT_COLUMNS),
        run_sql(queries.QUALITY_COUNTS_SQL, sample_dir),
    )
    labeled_df = verdicts.filter("NOT base_failed").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    retention_by_label = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_by_label[1] >= 0.95 and retention_by_label[0] < 0.6
