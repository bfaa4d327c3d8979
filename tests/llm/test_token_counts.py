import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    make_texts_df,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.plans import settings
from wickline.llm import queries
from wickline.llm.token_counts import (
    read_cached_counts,
    update_cache,
    with_token_counts,
)


def count_reference_tokens(path: str, texts: list[str]) -> list[int]:
    if path.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    return list(
        map(
            len, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        )
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_edge_case_rows_match_reference_tokenizer(spark, tmp_path, name):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 20_000, "de"),
                generate_text(1, 50, "ru"),
            ]
        ),
        (3, "x"),
        (None, "y z"),
    ]
    docs = with_conflicting_columns(make_texts_df(spark, rows), "digest", "n_tokens")
    result = with_token_counts(docs, get_tokenizer_path(name), str(tmp_path)).collect()
    expected = count_reference_tokens(
        get_tokenizer_path(name), [row.text or "" for row in result]
    )
    assert len(result) == len(rows) and [row.n_tokens for row in result] == expected
    assert_columns_preserved(result, "digest")


def test_encodes_only_distinct_cache_misses_per_tokenizer(spark, tmp_path):
    byte_bpe_path = get_tokenizer_path("byte_bpe_50k.json")
    sentencepiece_path = get_tokenizer_path("piece_bpe_32k.model")
    first_df = make_texts_df(spark, enumerate(["a b", "a b", "", None]))
    second_df = make_texts_df(spark, enumerate(["a b", "A b"]))
    runs = [
        (first_df, byte_bpe_path),
        (first_df, byte_bpe_path),
        (second_df, byte_bpe_path),
        (second_df, sentencepiece_path),
    ]
    assert [update_cache(docs, path, str(tmp_path)) for docs, path in runs] == [
        2,
        0,
        1,
        2,
    ]
    assert read_cached_counts(spark, byte_bpe_path, str(tmp_path)).count() == 3


def test_empty_input_returns_no_rows(spark, tmp_path):
    path = get_tokenizer_path("byte_bpe_50k.json")
    assert (
        with_token_counts(make_texts_df(spark, []), path, str(tmp_path)).collect() == []
    )


def test_query_flags_texts_exceeding_context_length(spark, tmp_path):
    assert count_reference_tokens(
        get_tokenizer_path("byte_bpe_50k.json"), [" a a", "é"]
    ) == [2, 1]
    rows = [(1, " a" * 1024), (2, " a" * 1025), (3, None), (4, "é")]
    make_texts_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, queries.token_counts(spark, str(tmp_path)).collect())) == [
        (1, 2048, 1024, False),
        (2, 2050, 1025, True),
        (3, 0, 0, False),
        (4, 2, 1, False),
    ]


def test_cache_lookup_uses_skew_join_for_heavily_duplicated_text(
    spark, tmp_path, capsys
):
    docs = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 60 > 0, 0, id) AS text"
    )
    result = with_token_counts(
        docs, get_tokenizer_path("byte_bpe_50k.json"), str(tmp_path)
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, skew_join_conf):
        assert len(result.collect()) == 60_000
    result.explain()
    assert "skew=true" in capsys.readouterr().out


def test_warm_cache_run_shuffles_little_more_than_cache_misses(spark, tmp_path):
    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    def measure_cache_update(n_docs):
        bytes_before = get_shuffle_write_bytes()
        docs = make_texts_df(
            spark, [(n, generate_text(n, 1500)) for n in range(n_docs)]
        )
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            n_misses = update_cache(
                docs, get_tokenizer_path("byte_bpe_50k.json"), str(tmp_path)
            )
        return n_misses, get_shuffle_write_bytes() - bytes_before

    (_, cold_shuffle_bytes), (n_misses, warm_shuffle_bytes) = measure_cache_update(
        200
    ), measure_cache_update(202)
    assert n_misses == 2 and 0 < warm_shuffle_bytes < cold_shuffle_bytes / 10
