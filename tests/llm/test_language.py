import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpora import (
    SYLLABLES,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from wickline.llm import language, queries
from wickline.llm.language import (
    fit_language_filter,
    filter_known_languages,
    with_language,
)
from wickline.sources.tables import read_table


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (i, generate_text(i, 100, lang), lang, "web")
        for lang in SYLLABLES
        for i in range(20)
    ]
    noisy_rows = [
        (1, generate_text(99, 100, "de"), "en", "web"),
        (2, None, "xx", None),
        (3, "zzz", None, None),
    ]
    return make_documents_df(spark, rows + noisy_rows)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_filter(labelled)


def test_predictions_for_edge_case_rows(spark, model):
    ends_in_german = f"{generate_text(50, 2000)} {generate_text(50, 150_000, 'de')}"
    texts = [
        None,
        "",
        "12 ?! ́",
        generate_text(51, 3, "ru").upper(),
        ends_in_german,
        "thering",
        "thering",
    ]
    docs = with_conflicting_columns(
        make_texts_df(spark, [(None, text) for text in texts]), "score", "lang"
    )
    result = with_language(docs, model).collect()
    assert [row.lang_pred for row in result] == [
        "und",
        "und",
        "und",
        "ru",
        "de",
        "en",
        "en",
    ]
    assert [row.score for row in result[:3]] == [0, 0, 0]
    assert all(0.7 < row.score <= 1 for row in result[3:])
    assert_columns_preserved(result, "lang")


def test_chunking_long_texts_preserves_scores(model, monkeypatch):
    texts = pa.array(
        [f"{generate_text(n, 9)} {generate_text(n, n, 'de')}" for n in range(20)]
    )
    expected = model.predict(texts)
    monkeypatch.setattr(language, "BATCH_BYTES", 37)
    assert model.predict(texts) == expected


def test_scores_correct_for_false_positives_in_saturated_filter(labelled):
    saturated_model = fit_language_filter(labelled, slot_bits=10)
    unseen_text = " ".join(chr(0x4E00 + i) * 3 for i in range(3000))
    unseen_pred, german_pred = saturated_model.predict(
        pa.array([unseen_text, generate_text(70, 200, "de")])
    ).to_pylist()
    assert saturated_model.false_positive_rates.min() > 0.2
    assert unseen_pred["score"] < 0.05
    assert german_pred["lang_pred"] == "de" and german_pred["score"] > 0.9


def test_ties_resolve_to_first_language_with_more_than_eight_languages(spark):
    rows = [(i, chr(ord("a") + min(i, 9)) * 5, f"l{i:02}", None) for i in range(11)]
    model = fit_language_filter(make_documents_df(spark, rows))
    predictions = model.predict(pa.array(["aaaaa", "iiiii", "jjjjj"]))
    assert predictions.field("lang_pred").to_pylist() == ["l00", "l08", "l09"]


def test_ignores_spurious_labels_but_learns_rare_language(spark, labelled, model):
    true_langs = enumerate([*SYLLABLES] * 100)
    mislabelled_rows = [
        (i, generate_text(100 + i, 60, lang), f"stray{i}", None)
        for i, lang in true_langs
    ]
    rare_lang_row = (0, "καλημέρα κόσμε", "el", None)
    noisy_model = fit_language_filter(
        labelled.union(make_documents_df(spark, [*mislabelled_rows, rare_lang_row]))
    )
    assert set(noisy_model.languages) == {*SYLLABLES, "el"}
    held_out = pa.array(
        [generate_text(900 + n, 1 + n, lang) for lang in SYLLABLES for n in range(30)]
    )
    assert noisy_model.predict(held_out) == model.predict(held_out)


def test_distinguishes_300_languages(spark):
    texts = {f"script{i}": chr(0x4E00 + i) * 5 for i in range(300)}
    rows = [(0, text, label, None) for label, text in texts.items()]
    model = fit_language_filter(make_documents_df(spark, rows), slot_bits=14)
    assert model.predict(pa.array(list(texts.values()))).field(
        "lang_pred"
    ).to_pylist() == [*texts]


def test_scores_match_exact_ngram_sets(spark):
    def extract_ngrams(text):
        words = (f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower()))
        return [
            w[pos : pos + n]
            for w in words
            for n in (2, 4)
            for pos in range(len(w) - n + 1)
        ]

    corpus = {
        lang: generate_text(1, 300, lang) + " " + generate_text(2, 9, "de")
        for lang in SYLLABLES
    }
    counts = {lang: Counter(extract_ngrams(text)) for lang, text in corpus.items()}
    frequencies = {
        lang: Counter({g: n / c.total() for g, n in c.items()})
        for lang, c in counts.items()
    }
    # With only five documents, each language gets half weight, so the ratio of 4 becomes 8.
    typical_ngrams = {
        lang: {
            g
            for g in lang_freqs
            if 8 * lang_freqs[g] >= max(freqs[g] for freqs in frequencies.values())
        }
        for lang, lang_freqs in frequencies.items()
    }
    rows = [(0, text, lang, None) for lang, text in corpus.items()] * 5
    texts = [
        f"{generate_text(n, 12)}, {generate_text(n, n, 'de')}! {generate_text(n, 30 - n, 'ru')}"
        for n in range(30)
    ]
    predictions = fit_language_filter(
        make_documents_df(spark, rows), slot_bits=24
    ).predict(pa.array(texts))
    for text, prediction in zip(texts, predictions.to_pylist()):
        hits = {
            lang: sum(g in typical_ngrams[lang] for g in extract_ngrams(text))
            for lang in typical_ngrams
        }
        assert hits[prediction["lang_pred"]] == max(hits.values())
        assert prediction["score"] == pytest.approx(
            max(hits.values()) / len(extract_ngrams(text)), abs=1e-4
        )


def test_keeps_only_known_languages(spark, model):
    docs = make_texts_df(
        spark, enumerate([generate_text(60, 30), "日本語 の 文章", "1234", None])
    )
    assert filter_known_languages(docs, model).collect() == docs.take(1)


def test_handles_empty_training_data_and_empty_input(spark, model):
    untrained_model = fit_language_filter(make_documents_df(spark, []))
    docs = make_texts_df(spark, [(1, "word")])
    assert tuple(with_language(docs, untrained_model).first()) == (
        1,
        "word",
        "und",
        0.0,
    )
    assert filter_known_languages(docs, untrained_model).count() == 1
    assert with_language(make_texts_df(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.languages(spark, sample_dir).filter("held_out")
    joined_df = predictions_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        joined_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        >= 0.97
    )
