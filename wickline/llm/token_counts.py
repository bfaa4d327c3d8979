"""Token counts cached by content hash and tokenizer version.

The cache is a Parquet table of ``(digest, n_tokens)`` partitioned by tokenizer version. Each run
encodes only the distinct texts missing from the cache, appends their counts, and then looks up
every row in the cache.
"""

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct, unhex

from wickline.llm.batches import (
    make_batch_udf,
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    slice_rows_by_bytes,
)
from wickline.llm.columns import attach, sanitise_text
from wickline.llm.sieve import split_by_bloom_filter
from wickline.llm.stages import settle
from wickline.plans.scratch import scratch_scope
from wickline.sources.filesystem import Folder

_CACHE_SCHEMA = "digest binary, n_tokens long"
# Only distinct words are encoded, and larger batches have fewer distinct words per byte.
_BATCH_BYTES = 4 << 20
_ENCODE_BYTES = 1 << 14


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, cache_dir: str, text_col: str = "text"
) -> DataFrame:
    """Update the cache in ``cache_dir`` and add an ``n_tokens`` column.

    ``tokenizer_path`` points to a ``tokenizers`` .json or a SentencePiece .model file. Texts are
    counted in full, without added special tokens, truncation or padding. Null and empty texts have
    zero tokens. Duplicate rows are encoded once and all returned. Empty input gives empty output.
    """
    update_cache(docs, tokenizer_path, cache_dir, text_col)
    counts_df = read_cached_counts(docs.sparkSession, tokenizer_path, cache_dir)
    # Wrap the digest in a struct, or the join would reuse the cache's partitioning and could not
    # split a skewed partition.
    join_key = struct(_digest(sanitise_text(text_col)).alias("digest"))
    return attach(
        docs, join_key, counts_df.select(struct("digest"), "n_tokens"), "n_tokens"
    )


def update_cache(
    docs: DataFrame, tokenizer_path: str, cache_dir: str, text_col: str = "text"
) -> int:
    """Append token counts for distinct uncached texts and return the number of cache misses.

    Digests are compared before any text is shuffled, and a Bloom filter of the misses keeps nearly
    all cached texts out of the shuffle.
    """
    hashed_df = docs.select(sanitise_text(text_col).alias("text")).withColumn(
        "digest", _digest("text")
    )
    cached_df = read_cached_counts(docs.sparkSession, tokenizer_path, cache_dir)
    with scratch_scope():
        misses_df = settle(
            hashed_df.select("digest").distinct().join(cached_df, "digest", "anti")
        )
        n_misses = misses_df.count()
        if n_misses:
            candidates_df, _ = split_by_bloom_filter(
                hashed_df, col("digest"), misses_df
            )
            uncached_df = candidates_df.dropDuplicates(["digest"]).join(
                misses_df, "digest", "semi"
            )
            counts_df = uncached_df.select(
                "digest",
                _make_token_count_udf(tokenizer_path)("text").alias("n_tokens"),
            )
            settle(counts_df).write.mode("append").parquet(
                _cache_partition_path(cache_dir, tokenizer_path)
            )
    return n_misses


def read_cached_counts(
    spark: SparkSession, tokenizer_path: str, cache_dir: str
) -> DataFrame:
    """Read a tokenizer's cached counts, deduplicated in case two runs appended the same digest."""
    partition_path = _cache_partition_path(cache_dir, tokenizer_path)
    if not Folder(spark, partition_path).last_name("*.parquet"):
        return spark.createDataFrame([], _CACHE_SCHEMA).limit(0)
    cached_df = spark.read.schema(_CACHE_SCHEMA).parquet(partition_path)
    return cached_df.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def tokenizer_version(tokenizer_path: str) -> str:
    """Hash everything that affects a count: the tokenizer file and its library name and version."""
    library = sentencepiece if _is_sentencepiece(tokenizer_path) else tokenizers
    library_version = f"{library.__name__} {library.__version__}\n".encode()
    return hashlib.sha256(
        library_version + Path(tokenizer_path).read_bytes()
    ).hexdigest()


def _digest(content: Column | str) -> Column:
    # Do not normalise beyond sanitise_text: changing case or whitespace would change the count.
    return unhex(sha2(content, 256))


def _cache_partition_path(cache_dir: str, tokenizer_path: str) -> str:
    return f"{str(cache_dir).rstrip('/')}/tokenizer={tokenizer_version(tokenizer_path)}"


def _is_sentencepiece(tokenizer_path: str) -> bool:
    return Path(tokenizer_path).suffix == ".model"


def _make_token_count_udf(tokenizer_path: str) -> Callable[[Column | str], Column]:
    definition = Path(tokenizer_path).read_bytes()
    if _is_sentencepiece(tokenizer_path):
        return make_batch_udf(partial(_count_pieces, definition), "long")
    count = (
        _count_by_word if _splits_before_spaces(json.loads(definition)) else _count_each
    )
    return make_batch_udf(
        partial(_count_tokens, definition, count), "long", _BATCH_BYTES
    )


def _splits_before_spaces(definition: dict) -> bool:
    """Return whether the tokenizer is byte-level BPE, where each word includes its leading space."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in definition["added_tokens"]
        )
    )


def _count_pieces(definition: bytes, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    model = sentencepiece.SentencePieceProcessor(model_proto=definition)
    for texts in batches:
        yield pa.array(
            map(len, model.encode(texts.to_pylist(), num_threads=1)), pa.int64()
        )


def _count_tokens(
    definition: bytes, count: Callable, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for texts in batches:
        yield pa.array(count(tokenizer, texts), pa.int64())


def _count_each(tokenizer: tokenizers.Tokenizer, texts: pa.Array) -> np.ndarray:
    counts = np.zeros(len(texts), np.int64)
    for row_slice in slice_rows_by_bytes(texts, _ENCODE_BYTES):
        chunk = texts[row_slice].to_pylist()
        encoding = tokenizer.encode(
            chunk, is_pretokenized=True, add_special_tokens=False
        )
        counts[row_slice] = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(chunk)
        )
    return counts


def _count_by_word(tokenizer: tokenizers.Tokenizer, texts: pa.Array) -> np.ndarray:
    """Split before spaces that no token can span, and encode each distinct segment once."""
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    # Characters guaranteed not to be whitespace: visible ASCII, and U+00C0 to U+07FF.
    ends_visible_char = (data > 0x20) & (data < 0x7F)
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary[1:-1] |= (data[1:] == 0x20) & ends_visible_char[:-1]
    boundaries = np.flatnonzero(is_boundary)
    segments = to_binary_array(data, boundaries).dictionary_encode()
    counts = _count_each(tokenizer, segments.dictionary.cast(pa.string()))
    cumulative_counts = sizes_to_offsets(counts[segments.indices.to_numpy()])
    return np.diff(cumulative_counts[np.searchsorted(boundaries, offsets)])
