"""BPE encoding and decoding of whole texts with a compiled automaton.

Token ids are stored as one binary value of little-endian unsigned 32-bit integers per text, the
layout that training jobs memory-map.
"""

import json
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

from wickline.llm.batches import (
    make_batch_udf,
    to_binary_array,
    expand_ranges,
    flatten_bytes,
    sizes_to_offsets,
    run_start_mask,
    split_words,
)
from wickline.llm.bpe_automaton import BpeAutomaton, compile_merges
from wickline.llm.columns import sanitise_text, with_struct_fields

ID_TYPE = np.dtype("<u4")

# Byte-level vocabularies map these bytes to their own code points, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(_NON_PRINTABLE_BYTES, 256)
)

# Normalizer and pre-tokenizer config of word-level vocabularies, as written in a tokenizer file.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Visible Latin characters, which all Unicode versions normalise and classify identically. The
# apostrophe and dotted capital I are excluded so that _WORD_PATTERN splits by category alone.
_SIMPLE_CHUNK_PATTERN = r"^[\x21-\x26\x28-\x7E\x{A1}-\x{12F}\x{131}-\x{17F}]+$"
_OTHER, _LETTER, _NUMBER = range(3)
_CHAR_CATEGORIES = np.array(
    [
        {"L": _LETTER, "N": _NUMBER}.get(unicodedata.category(chr(n))[0], _OTHER)
        for n in range(384)
    ],
    np.uint8,
)


class _PreTokenizedChunks(NamedTuple):
    """Concatenated word bytes, each word's byte offset, and each chunk's word offset."""

    data: np.ndarray
    offsets: np.ndarray
    chunk_offsets: np.ndarray


@dataclass(frozen=True)
class CompiledTokenizer:
    """A compiled BPE tokenizer.

    Its size depends only on the vocabulary, so it can be serialised with each task. An input symbol
    is a byte, an end-of-word byte (offset by 256) or a special token (the highest symbol ids).
    """

    automaton: BpeAutomaton
    labels: pa.Array
    separator: bytes
    specials: tuple[str, ...]
    marks_word_ends: bool
    is_word_level: bool
    preparation: str

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Encode batches of texts into batches of packed token ids."""
        hf_tokenizer = Tokenizer.from_str(self.preparation)
        for texts in batches:
            if self.is_word_level:
                chunks, indices, offsets = split_words(texts)
            else:
                chunks = texts
                indices = np.arange(len(texts))
                offsets = np.arange(len(texts) + 1)
            ids, starts, sizes = self._encode_chunks(chunks, hf_tokenizer)
            sizes = sizes[indices]
            ids = ids.take(expand_ranges(starts[indices], sizes))
            yield to_binary_array(ids, sizes_to_offsets(sizes)[offsets])

    def decode(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Decode batches of packed token ids into texts by joining each token's bytes."""
        for packed_ids in batches:
            data, offsets = flatten_bytes(packed_ids)
            if (offsets % ID_TYPE.itemsize).any():
                raise ValueError("token ids must be whole 32-bit integers")
            ids = data.view(ID_TYPE)
            in_vocab = ids < len(self.labels)
            token_offsets = sizes_to_offsets(in_vocab)[offsets // ID_TYPE.itemsize]
            tokens = pa.LargeListArray.from_arrays(
                token_offsets, self.labels.take(ids[in_vocab])
            )
            joined = pc.binary_join(tokens, self.separator).to_pylist()
            yield pa.array(
                [text.decode(errors="replace") for text in joined], pa.string()
            )

    def round_trip(self, batches: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        """Encode and decode batches of texts, yielding structs of packed ids and decoded text."""
        for ids in self.encode(batches):
            yield pa.StructArray.from_arrays(
                [ids, *self.decode([ids])], ["token_ids", "decoded"]
            )

    def _encode_chunks(
        self, chunks: pa.Array, hf_tokenizer: Tokenizer
    ) -> tuple[np.ndarray, ...]:
        """Encode chunks independently; return the flat ids and each chunk's start and size."""
        is_simple = pc.and_(
            pc.match_substring_regex(chunks, _SIMPLE_CHUNK_PATTERN), self.is_word_level
        )
        for special in self.specials:
            is_simple = pc.and_not(is_simple, pc.match_substring(chunks, special))
        # Sort for cache locality: adjacent words then read the same parts of the automaton tables.
        order = pc.sort_indices(chunks)
        simple, other = (
            order.filter(mask.take(order)) for mask in (is_simple, pc.invert(is_simple))
        )
        ids, (starts, sizes) = np.zeros(0, ID_TYPE), np.zeros(
            (2, len(chunks)), np.int64
        )
        for rows, words in (
            (simple.to_numpy(), _pre_tokenize_simple_chunks(chunks.take(simple))),
            (other.to_numpy(), self._split_any(chunks.take(other), hf_tokenizer)),
        ):
            symbols = words.data.astype(np.int64)
            if self.marks_word_ends:
                symbols[words.offsets[1:] - 1] += 256
            new_ids, offsets = self.automaton.encode(
                *self._with_specials(symbols, words.offsets)
            )
            offsets = len(ids) + offsets[words.chunk_offsets]
            starts[rows], sizes[rows] = offsets[:-1], np.diff(offsets)
            ids = np.append(ids, new_ids.astype(ID_TYPE))
        return ids, starts, sizes

    def _split_any(
        self, chunks: pa.Array, hf_tokenizer: Tokenizer
    ) -> _PreTokenizedChunks:
        """Normalise and pre-tokenize with ``tokenizers``, so that its Unicode tables apply."""
        word_lists = [
            list(self._words_of(chunk, hf_tokenizer)) for chunk in chunks.to_pylist()
        ]
        words = pa.array(list(chain.from_iterable(word_lists)), pa.binary())
        return _PreTokenizedChunks(
            *flatten_bytes(words), sizes_to_offsets(list(map(len, word_lists)))
        )

    def _words_of(self, chunk: str, hf_tokenizer: Tokenizer) -> Iterator[bytes]:
        """Yield the chunk's pre-tokenized words as bytes.

        A special token is escaped as the byte 0xFF, which never occurs in UTF-8, and its index.
        """
        pattern = "|".join(map(re.escape, self.specials))
        for i, part in enumerate(
            re.split(f"({pattern})", chunk) if pattern else [chunk]
        ):
            if i % 2:
                yield bytes([0xFF, self.specials.index(part)])
                continue
            if hf_tokenizer.normalizer is not None:
                part = hf_tokenizer.normalizer.normalize_str(part)
            for word, _ in hf_tokenizer.pre_tokenizer.pre_tokenize_str(part):
                yield word.translate(_CHAR_TO_BYTE).encode("latin-1")

    def _with_specials(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        markers = np.flatnonzero(symbols == 0xFF)
        first_special = self.automaton.alphabet - len(self.specials)
        symbols[markers + 1] = first_special + symbols[markers + 1] % 256
        return np.delete(symbols, markers), offsets - np.searchsorted(markers, offsets)


def compile_tokenizer(tokenizer_path: str) -> CompiledTokenizer:
    """Compile a byte-level BPE ``tokenizers`` file, with or without an end-of-word suffix."""
    config = json.loads(Path(tokenizer_path).read_bytes())
    _check_supported(config)
    model = config["model"]
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    specials = tuple(sorted(added_tokens, key=len, reverse=True))
    vocabulary = model["vocab"] | added_tokens
    suffix = model.get("end_of_word_suffix")

    characters = [chr(code) for code in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)]
    word_ends = [character + suffix for character in characters] if suffix else []
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    automaton = compile_merges(
        [vocabulary[symbol] for symbol in [*characters, *word_ends, *specials]],
        [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ],
    )

    has_decoder = config["decoder"] is not None
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        if has_decoder and token not in added_tokens:
            token_bytes[token_id] = token.translate(_CHAR_TO_BYTE).encode("latin-1")
        else:
            token_bytes[token_id] = token.encode()

    preprocess_config = config | {
        "added_tokens": [],
        "model": model | {"vocab": {}, "merges": []},
    }
    return CompiledTokenizer(
        automaton=automaton,
        labels=pa.array(token_bytes, pa.binary()),
        separator=b"" if has_decoder else b" ",
        specials=specials,
        marks_word_ends=bool(suffix),
        is_word_level=(config["normalizer"] or {}).get("normalizers")
        == _WORD_NORMALIZERS
        and _get_pre_tokenizers(config) == _WORD_PRE_TOKENIZERS,
        preparation=json.dumps(preprocess_config),
    )


def encode(
    df: DataFrame, tokenizer: CompiledTokenizer, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns, matching the ``tokenizers`` library's encoding.

    No special tokens are inserted, but any that appear in the text are encoded to their ids. Null
    and empty texts produce no ids, and texts and words are never truncated. Rows are encoded
    independently, so duplicate rows get the same result and empty input gives empty output.
    """
    token_ids = make_batch_udf(tokenizer.encode, "binary")(sanitise_text(text_col))
    return _with_token_count(df.withColumn("token_ids", token_ids))


def decode(
    df: DataFrame, tokenizer: CompiledTokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column, matching ``tokenizers`` decoding with special tokens kept.

    A byte-level decoder restores the text; without a decoder the tokens are joined by spaces.
    Null and empty ids decode to an empty string, and out-of-vocabulary ids are skipped.
    """
    return df.withColumn(
        "decoded", make_batch_udf(tokenizer.decode, "string")(col(ids_col))
    )


def round_trip(
    df: DataFrame, tokenizer: CompiledTokenizer, text_col: str = "text"
) -> DataFrame:
    """Run ``encode`` and then ``decode`` using one Python worker per task instead of two."""
    round_trip_udf = make_batch_udf(
        tokenizer.round_trip, "token_ids binary, decoded string"
    )
    return _with_token_count(
        with_struct_fields(df, round_trip_udf(sanitise_text(text_col)))
    )


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "n_tokens", (length("token_ids") / ID_TYPE.itemsize).cast("long")
    )


def _pre_tokenize_simple_chunks(chunks: pa.Array) -> _PreTokenizedChunks:
    """Lowercase the chunks and split them into letter runs, single digits and other runs."""
    data, offsets = flatten_bytes(pc.utf8_lower(chunks))
    codes = data.astype(np.uint16)
    lead_pos = np.flatnonzero(data >= 0xC0)
    codes[lead_pos] = codes[lead_pos + 1] = (codes[lead_pos] & 0x1F) << 6 | codes[
        lead_pos + 1
    ] & 0x3F
    categories = _CHAR_CATEGORIES.take(codes)
    is_boundary = np.append(run_start_mask(categories) | (categories == _NUMBER), True)
    is_boundary[lead_pos + 1], is_boundary[offsets] = False, True
    word_offsets = np.flatnonzero(is_boundary)
    return _PreTokenizedChunks(
        data, word_offsets, np.searchsorted(word_offsets, offsets)
    )


def _get_pre_tokenizers(config: dict) -> list[dict]:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return pre_tokenizer.get("pretokenizers", [pre_tokenizer])


def _check_supported(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ["single_word", "lstrip", "rstrip"]
    if config["normalizer"]:
        token_options.append("normalized")
    requirements = {
        "a plain BPE model": model["type"] == "BPE"
        and not any(map(model.get, model_options)),
        "a byte-level alphabet": _get_pre_tokenizers(config)[-1].get("type")
        == "ByteLevel",
        "a byte-level decoder or none": (config["decoder"] or {}).get(
            "type", "ByteLevel"
        )
        == "ByteLevel",
        "fewer than 256 added tokens, all matched literally": len(added_tokens) < 256
        and not any(
            token[option] for token in added_tokens for option in token_options
        ),
    }
    for requirement, is_met in requirements.items():
        if not is_met:
            raise ValueError(f"the tokenizer must have {requirement}")
