import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.plans import settings
from wickline.llm import recipe
from wickline.llm.stages import settle

# Fake credential, used only for testing.
LEAKED_SECRET = 'token = "3f9a1c07be52d8e4a6017c93fb28d45e90ab61c7"'


@pytest.fixture(scope="module", autouse=True)
def library():
    return Tokenizer.from_file(get_tokenizer_path(recipe.TRAINING_TOKENIZER))


def test_each_stage_processes_previous_stage_output(spark, library):
    clean_rows = [
        (i, generate_text(i, 80, lang), lang, f"src{i % 3}")
        for i, lang in enumerate(["en", "de"] * 30)
    ]
    edge_case_rows = [
        clean_rows[0],
        (60, replace_random_words(clean_rows[1][1], 1, 1), "de", "src0"),
        (61, f"{generate_text(61, 80)} {LEAKED_SECRET}", "en", "src0"),
        (62, generate_text(62, 80), None, None),
        (None, generate_text(63, 1500), "en", "src9"),
        *[
            (i, text, None, "src0")
            for i, text in enumerate([None, "", "12 34", "日本語 の 文章"], 64)
        ],
    ]
    docs = make_documents_df(spark, clean_rows + edge_case_rows)
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == make_documents_df(spark, []).schema
        docs = settle(
            stage(
                spark,
                with_conflicting_columns(docs, "kept", "secrets", "epoch", "n_tokens"),
                "",
            )
        )
        outputs[name] = docs.collect()

    def get_doc_ids(stage_name):
        return {row.doc_id for row in outputs[stage_name]}

    assert (
        get_doc_ids("language_id") == {*range(63), None}
        and len(outputs["language_id"]) == 65
    )
    assert {row.lang for row in outputs["language_id"] if row.doc_id == 62} == {"en"}
    assert (
        get_doc_ids("near_dedup") == get_doc_ids("language_id") - {60}
        and len(outputs["near_dedup"]) == 63
    )
    [redacted_row] = set(outputs["secret_scan"]) - set(outputs["near_dedup"])
    assert redacted_row.text.endswith(
        'token = "[REDACTED]"'
    ) and redacted_row.n_chars == len(redacted_row.text)
    assert set(outputs["source_mixing"]) < set(outputs["secret_scan"])
    assert len(outputs["source_mixing"]) == len(get_doc_ids("source_mixing")) > 30

    expected = {
        row.doc_id: library.encode(row.text).ids for row in outputs["source_mixing"]
    }
    assert {
        row.doc_id: np.frombuffer(row.token_ids, "<u4").tolist()
        for row in outputs["bpe_encoding"]
    } == expected


@pytest.mark.parametrize(
    ("name", "kept"),
    {
        "language_id": [3, 4, 4],
        "near_dedup": [0, 1, 2, 3, 4],
        "secret_scan": [0, 1, 2, 3, 4, 4],
        "source_mixing": [3, 4, 4],
        "bpe_encoding": [0, 1, 2, 3, 4, 4],
    }.items(),
)
def test_each_stage_handles_null_empty_long_and_duplicate_texts(
    spark, library, name, kept
):
    rows = [
        (i, t, "en", None)
        for i, t in enumerate(
            [None, "", " ", generate_text(1, 100_000), generate_text(2, 50)]
        )
    ]
    result = dict(corpus_pipeline.STAGES)[name](
        spark, make_documents_df(spark, [*rows, rows[4]]), ""
    )
    column, expected_texts = "text", [rows[i][1] for i in kept]
    if name == "bpe_encoding":
        column, expected_texts = "decoded", [
            library.decode(library.encode(t or "").ids) for t in expected_texts
        ]
    assert sorted(result.select("doc_id", column).collect()) == list(
        zip(kept, expected_texts)
    )


def test_mixture_size_is_limited_by_scarcest_domain(spark):
    sources = ["src0"] * 100 + ["src1"] * 50 + ["src5"] * 15
    docs = make_documents_df(
        spark,
        [(i, generate_text(i, 10), "en", source) for i, source in enumerate(sources)],
    )
    for budget, expected_counts in {None: [60, 25, 15], 200: [12, 5, 3]}.items():
        sampled_df = corpus_pipeline.mix_sources(spark, docs, "", budget)
        assert [
            count for _, count in sorted(sampled_df.groupBy("source").count().collect())
        ] == expected_counts


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "12345b"}):
        result = corpus_pipeline.run(spark, str(tmp_path))
        assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "12345b"
    assert result.collect() == [] and "token_ids" in result.columns
