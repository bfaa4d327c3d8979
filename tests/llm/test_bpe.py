import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    make_texts_df,
    get_tokenizer_path,
    with_conflicting_columns,
)
from wickline.llm import bpe, queries
from wickline.llm.bpe_automaton import compile_merges

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


@cache
def codec_and_library(name: str) -> tuple[bpe.CompiledTokenizer, Tokenizer]:
    return bpe.compile_tokenizer(get_tokenizer_path(name)), Tokenizer.from_file(
        get_tokenizer_path(name)
    )


def round_trip(hf_tokenizer: Tokenizer, text: str | None) -> tuple[bytes, str]:
    ids = hf_tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), hf_tokenizer.decode(
        ids, skip_special_tokens=False
    )


def apply_merges_sequentially(
    word: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    for left, right, merged in merges:
        pos = 0
        while pos < len(word):
            if word[pos : pos + 2] == [left, right]:
                word = [*word[:pos], merged, *word[pos + 2 :]]
            pos += 1
    return word


@settings(max_examples=200, deadline=None)
@given(
    pairs=st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=12),
    word=st.lists(st.integers(0, 1), min_size=1, max_size=30),
    copies=st.sampled_from([1, 25]),
)
def test_automaton_matches_sequential_merges(pairs, word, copies):
    merges = [
        (left % new_id, right % new_id, new_id)
        for new_id, (left, right) in enumerate(pairs, 2)
    ]
    word = word * copies
    tokens, _ = compile_merges([0, 1], merges).encode(
        np.array(word), np.array([0, len(word)])
    )
    assert tokens.tolist() == apply_merges_sequentially(word, merges)


def test_rejects_merges_with_unknown_tokens():
    with pytest.raises(ValueError):
        compile_merges([0, 1], [(0, 3, 2), (0, 1, 3)])


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
@settings(max_examples=60, deadline=None)
@given(
    texts=st.lists(st.text() | st.text(st.characters(max_codepoint=0x36F)), min_size=1)
)
def test_encode_and_decode_match_hf_tokenizer(name, texts):
    codec, hf_tokenizer = codec_and_library(name)
    [ids] = codec.encode([pa.array(texts)])
    [decoded] = codec.decode([ids])
    expected = [round_trip(hf_tokenizer, text) for text in texts]
    assert list(zip(ids.to_pylist(), decoded.to_pylist())) == expected


def test_latin_character_preprocessing_matches_hf_tokenizer():
    codec, hf_tokenizer = codec_and_library(WORD_LEVEL)
    text = " ".join(
        f"a{letter}1{letter}!{letter * 2}" for letter in map(chr, range(0x260))
    )
    assert (
        next(codec.encode([pa.array([text])]))[0].as_py()
        == round_trip(hf_tokenizer, text)[0]
    )


def test_edge_case_rows_match_hf_tokenizer(spark):
    codec, hf_tokenizer = codec_and_library(WORD_LEVEL)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000), "a" * 50_001]),
        (3, "x"),
        (None, "y z"),
    ]
    docs = with_conflicting_columns(make_texts_df(spark, rows), "token_ids", "decoded")
    result = bpe.decode(bpe.encode(docs, codec), codec).collect()
    assert [(row.token_ids, row.decoded) for row in result] == [
        round_trip(hf_tokenizer, text) for _, text in rows
    ]
    assert all(4 * row.n_tokens == len(row.token_ids) for row in result)
    assert_columns_preserved(result)
    assert bpe.round_trip(docs, codec).collect() == result


def test_byte_level_round_trip_is_lossless():
    codec, _ = codec_and_library(BYTE_LEVEL)
    assert (
        next(codec.decode(codec.encode([pa.array(EDGE_CASE_TEXTS[1:])]))).to_pylist()
        == EDGE_CASE_TEXTS[1:]
    )


def test_null_and_unknown_ids_decode_to_empty_string():
    codec, _ = codec_and_library(WORD_LEVEL)
    [decoded] = codec.decode([pa.array([None, b"\xff" * 4, bytes(4)])])
    assert decoded.to_pylist() == ["", "", "!"]


def test_empty_input_returns_no_rows(spark):
    codec, _ = codec_and_library(WORD_LEVEL)
    assert (
        bpe.decode(bpe.encode(make_texts_df(spark, []), codec), codec).collect() == []
    )


def test_round_trip_query_matches_hf_tokenizer(spark, sample_dir):
    _, hf_tokenizer = codec_and_library(WORD_LEVEL)
    expected = []
    for document in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids, decoded = round_trip(hf_tokenizer, document["text"])
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, decoded.encode()))
        expected.append((document["doc_id"], len(ids) // 4, *digests))
    assert sorted(queries.token_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )
