"""Language identification with a bit-sliced Bloom filter of character n-grams.

Each language has a Bloom filter of its distinctive n-grams. The filters share their hash functions
and are interleaved, one bit per language in every slot, so that a single lookup returns all the
languages that contain an n-gram. The predicted language is the one that matches the most n-grams
in a text, after correcting for its filter's false positive rate.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit, when

from wickline.llm.batches import (
    BATCH_BYTES,
    make_batch_udf,
    sizes_to_offsets,
    slice_rows_by_bytes,
)
from wickline.llm.columns import unique_column_name, sanitise_text, with_struct_fields
from wickline.llm.stages import settle
from wickline.plans.scratch import scratch_scope

UNDETERMINED = "und"

# Sentinel key for counting texts in the same aggregation as n-grams. No n-gram hashes to it.
_TEXTS = -1
# A label with fewer than _TRUSTED_TEXTS texts is dropped as noise if it is explained by a label
# with at least _OUTNUMBERED times as many.
_TRUSTED_TEXTS = 100
_OUTNUMBERED = 4
# A language's core is its most frequent n-grams, covering _CORE_SHARE of its n-gram occurrences.
# It explains another label if it covers at least _EXPLAINED_SHARE of that label's occurrences.
_CORE_SHARE, _EXPLAINED_SHARE = 0.8, 0.65
# Smoothing constant: a label with this many texts has half weight when excluding n-grams from
# other languages.
_HALF_SAY_TEXTS = 5

# Odd multipliers: one for the polynomial n-gram hash, and one per Bloom filter hash function.
_FOLD = np.uint32(0x9E3779B1)
_PROBES = (np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


@dataclass(frozen=True)
class LanguageFilter:
    """A fitted filter. Bit ``b`` of ``planes[p, slot]`` belongs to ``languages[8 * p + b]``."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's top language and the estimated share of its n-grams that match."""
        hits, totals = self._popcounts(texts)
        fp_rates = self.false_positive_rates
        scores = (hits / np.maximum(totals, 1)[:, None] - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pa.array(self.languages).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [
                pc.if_else(has_letter, predictions, UNDETERMINED),
                pc.if_else(has_letter, scores.max(axis=1).clip(0, 1), 0.0),
            ],
            ["lang_pred", "score"],
        )

    def _popcounts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's Bloom filter hits per language and its total n-gram count."""
        mask_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
        hits = np.zeros((len(texts), len(self.planes), 8))
        totals = np.zeros(len(texts))
        for ngrams, sizes in _hash_ngrams(texts, self.orders):
            slots = _compute_bloom_slots(ngrams, self.planes.shape[1])
            row_offsets = np.repeat(np.arange(len(texts)) * 256, sizes)
            totals += sizes
            for i, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane.take(probe) for probe in slots])
                counts = np.bincount(row_offsets + masks, minlength=256 * len(texts))
                hits[:, i] += counts.reshape(-1, 256) @ mask_bits
        return hits.reshape(len(texts), -1)[:, : len(self.languages)], totals


@dataclass(frozen=True)
class _Profile:
    """A label's text count and its frequent n-grams with their shares, most frequent first."""

    label: str
    n_texts: int
    grams: np.ndarray
    shares: np.ndarray

    @cached_property
    def core(self) -> np.ndarray:
        return self.grams[: np.searchsorted(np.cumsum(self.shares), _CORE_SHARE) + 1]

    def explains(self, other: "_Profile") -> bool:
        if (
            other.n_texts >= _TRUSTED_TEXTS
            or self.n_texts < _OUTNUMBERED * other.n_texts
        ):
            return False
        return other.shares[np.isin(other.grams, self.core)].sum() >= _EXPLAINED_SHARE


def fit_language_filter(
    labelled_df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    orders: Sequence[int] = (2, 4),
    min_share: float = 1e-5,
    max_ratio: float = 4.0,
    slot_bits: int = 19,
    min_support: float = 1e-4,
) -> LanguageFilter:
    """Fit a Bloom filter of each language's distinctive n-grams from labelled texts.

    An n-gram is distinctive if it makes up at least ``min_share`` of the language's n-grams and is
    at most ``max_ratio`` times as frequent in any other language. A rare label whose texts resemble
    those of a far more common one, such as ``EN`` alongside ``en``, is dropped as label noise.

    The input may have any number of labels. Only those on at least ``min_support`` of all texts are
    considered, with at most ``1 / min_share`` n-grams each, which bounds the data collected to the
    driver. The filter uses ``2 ** slot_bits`` bits per language. Rows with a null label or no
    letters are ignored, and duplicate rows are counted each time they occur.
    """
    examples_df = labelled_df.where(isnotnull(lang_col)).select(
        col(lang_col).cast("string").alias("lang"),
        sanitise_text(text_col).alias("text"),
    )
    languages: list[_Profile] = []
    for profile in _build_language_profiles(
        examples_df, orders, min_share, min_support
    ):
        if not any(language.explains(profile) for language in languages):
            languages.append(profile)

    planes = np.zeros((-(-len(languages) // 8), 1 << slot_bits), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for i, ngrams in enumerate(_select_distinctive_ngrams(languages, max_ratio)):
        slots = np.unique(_compute_bloom_slots(ngrams, planes.shape[1]))
        planes[i // 8, slots] |= 1 << i % 8
        fill_ratios[i] = len(slots) / planes.shape[1]
    labels = tuple(language.label for language in languages)
    return LanguageFilter(labels, tuple(orders), planes, fill_ratios ** len(_PROBES))


def with_language(
    df: DataFrame, model: LanguageFilter, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the estimated share of the text's n-grams in that language.

    Texts that are null, empty or have no letters get ``und`` and 0, as do all texts if the model
    has no languages. Ties are broken by the most labelled texts, then by language name. Each row is
    scored independently on its full text, so duplicate rows get the same result and empty input
    gives empty output. Existing ``lang_pred`` and ``score`` columns are overwritten, and all other
    columns are preserved.
    """
    if not model.languages:
        return df.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    return with_struct_fields(df, _make_predict_udf(model)(sanitise_text(text_col)))


def filter_known_languages(
    df: DataFrame,
    model: LanguageFilter,
    min_score: float = 0.3,
    text_col: str = "text",
    lang_col: str | None = None,
) -> DataFrame:
    """Keep rows whose text contains a letter and scores at least ``min_score`` in some language.

    Rows are unchanged, except that ``lang_col``, if given, is set to the predicted language. If the
    model has no languages, every row containing a letter is kept and none is relabelled.
    """
    if not model.languages:
        return df.where(sanitise_text(text_col).rlike(r"\p{L}"))
    temp_col = unique_column_name(df, "_language")
    prediction = col(temp_col)
    known_df = df.withColumn(
        temp_col, _make_predict_udf(model)(sanitise_text(text_col))
    ).where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
    return (
        known_df.withColumn(lang_col, prediction["lang_pred"]) if lang_col else known_df
    ).drop(temp_col)


def _build_language_profiles(
    examples_df: DataFrame, orders: Sequence[int], min_share: float, min_support: float
) -> list[_Profile]:
    """Build a profile for each label that meets ``min_support``, by descending text count."""
    is_text_count = col("gram") == _TEXTS
    with scratch_scope():
        counts_df = settle(
            examples_df.mapInArrow(
                partial(_count_ngrams, orders), "lang string, gram long, n long"
            )
            .groupBy("lang", "gram")
            .agg(F.sum("n").alias("n"))
        )
        total_texts = counts_df.where(is_text_count).agg(F.sum("n")).first()[0] or 0
        label_totals_df = counts_df.groupBy("lang").agg(
            F.sum(when(is_text_count, col("n"))).alias("n_texts"),
            F.sum(when(~is_text_count, col("n"))).alias("total"),
        )
        supported_df = label_totals_df.where(
            col("n_texts") >= min_support * total_texts
        )
        frequent_ngrams = (
            counts_df.where(~is_text_count)
            .join(broadcast(supported_df), "lang")
            .selectExpr("lang", "n_texts", "gram", "n / total AS share")
            .where(col("share") >= min_share)
            .toArrow()
        )
    sorted_pdf = frequent_ngrams.sort_by(
        [("share", "descending"), ("gram", "ascending")]
    ).to_pandas()
    profiles = (
        _Profile(
            label, n_texts, group["gram"].to_numpy(np.uint32), group["share"].to_numpy()
        )
        for (label, n_texts), group in sorted_pdf.groupby(["lang", "n_texts"])
    )
    return sorted(profiles, key=lambda profile: (-profile.n_texts, profile.label))


def _select_distinctive_ngrams(
    profiles: Sequence[_Profile], max_ratio: float
) -> Iterator[np.ndarray]:
    """Yield each language's n-grams, excluding those far more frequent in another language."""
    ngrams = np.unique(
        np.concatenate([np.zeros(0, np.uint32), *(p.grams for p in profiles)])
    )
    profile_indices = [np.searchsorted(ngrams, profile.grams) for profile in profiles]
    max_shares = np.zeros(len(ngrams))
    for profile, indices in zip(profiles, profile_indices):
        weight = profile.n_texts / (profile.n_texts + _HALF_SAY_TEXTS)
        max_shares[indices] = np.maximum(max_shares[indices], weight * profile.shares)
    for profile, indices in zip(profiles, profile_indices):
        yield profile.grams[profile.shares * max_ratio >= max_shares[indices]]


def _make_predict_udf(model: LanguageFilter):
    return make_batch_udf(partial(map, model.predict), "lang_pred string, score double")


def _count_ngrams(
    orders: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            n_texts = pc.sum(pc.match_substring_regex(texts, r"\pL")).as_py()
            yield pa.record_batch(
                {"lang": [language], "gram": [_TEXTS], "n": [n_texts]}
            )
            chunks = (
                chunk
                for rows in slice_rows_by_bytes(texts)
                for chunk in _hash_ngrams(texts[rows], orders)
            )
            for hashes, _ in chunks:
                ngrams, counts = np.unique(hashes, return_counts=True)
                columns = [
                    pa.repeat(language, len(ngrams)),
                    ngrams.astype(np.int64),
                    counts,
                ]
                yield pa.record_batch(columns, ["lang", "gram", "n"])


def _hash_ngrams(
    texts: pa.Array, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and per-text n-gram counts in chunks of bounded size.

    An n-gram lies within one word and may include the word boundary on either side.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    joined = "".join(padded)
    offsets = sizes_to_offsets(list(map(len, padded)))
    for chunk_start in range(0, len(joined), BATCH_BYTES):
        chunk_size = min(BATCH_BYTES, len(joined) - chunk_start)
        window_size = chunk_size + max(orders)
        letters = _letters(
            joined[chunk_start : chunk_start + window_size].ljust(window_size)
        )
        in_word = letters != 0
        for order in orders:
            hashes = np.full(chunk_size, order, np.uint32)
            valid = in_word[:chunk_size] | in_word[order // 2 :][:chunk_size]
            for pos in range(order):
                hashes *= _FOLD
                hashes += letters[pos : pos + chunk_size]
                if 0 < pos < order - 1:
                    valid &= in_word[pos : pos + chunk_size]
            starts = np.flatnonzero(valid)
            yield hashes.take(starts), np.diff(
                np.searchsorted(starts, offsets - chunk_start)
            )


def _letters(text: str) -> np.ndarray:
    """Return the text's code points, with 0 for everything except letters and combining marks."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    unique_codes = np.flatnonzero(np.bincount(codes))
    letter_codes = [
        code for code in unique_codes if unicodedata.category(chr(code))[0] in "LM"
    ]
    lookup_table = np.zeros(unique_codes[-1] + 1, np.uint32)
    lookup_table[letter_codes] = letter_codes
    return lookup_table.take(codes)


def _compute_bloom_slots(ngrams: np.ndarray, n_slots: int) -> list[np.ndarray]:
    mixed = ngrams ^ ngrams >> np.uint32(15)
    return [
        mixed * multiplier >> np.uint32(33 - n_slots.bit_length())
        for multiplier in _PROBES
    ]
