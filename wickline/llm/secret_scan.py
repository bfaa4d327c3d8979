"""Credential detection and redaction, using a random forest to filter out false positives.

High-recall patterns match every string that could be a secret. Most are digests, ids, long
identifiers or placeholders. A random forest trained on labelled findings classifies each candidate
by its length, character transitions, dictionary coverage, document path and surrounding words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    inline,
    lit,
    lower,
    sort_array,
    struct,
    xxhash64,
)

from wickline.llm.batches import make_batch_udf
from wickline.llm.columns import attach, replace_spans, row_key, text_bytes
from wickline.llm.secret_features import (
    CONTEXT_BYTES,
    DICTIONARY,
    PREFILTER_PATTERN,
    extract_features,
    find_candidates,
)
from wickline.llm.stages import settle
from wickline.plans.scratch import scratch_scope

REDACTED = "[REDACTED]"

# Path categories: tests, samples and documentation; configuration; generated files.
_PATH_CATEGORY_PATTERNS = (
    r"test|spec|fixture|mock|example|sample|demo|docs?/|\.md$",
    r"\.env|conf|settings|secret|credential|deploy|\.(ya?ml|ini|toml|properties|pem)$",
    r"lock|\.sum$|\.min\.|vendor/",
)
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {"start": pa.int64(), "end": pa.int64(), "traits": pa.list_(pa.float64())}
    )
)


@dataclass(frozen=True)
class SecretModel:
    """A fitted random forest and the dictionary used to compute its coverage feature."""

    forest: RandomForestClassificationModel
    dictionary: frozenset[bytes]


def fit_secret_model(
    findings: DataFrame,
    extra_words: Iterable[str] = (),
    max_findings: int = 200_000,
    n_trees: int = 30,
    seed: int = 0,
) -> SecretModel:
    """Train a classifier on labelled findings ``(candidate, before, after, path, is_secret)``.

    Both classes must be present. At most ``max_findings`` rows are sampled by hash, so row order
    does not matter. Rows with a null candidate or label are dropped, and other nulls are treated
    as empty strings. ``extra_words`` of 3 to 12 letters extend the dictionary.
    """
    dictionary = DICTIONARY | {word.lower().encode() for word in extra_words}
    text_cols = ["candidate", "before", "after"]

    @arrow_udf("array<double>")
    def extract_features_udf(
        candidate: pa.Array, before: pa.Array, after: pa.Array
    ) -> pa.Array:
        rows = zip(candidate.to_pylist(), before.to_pylist(), after.to_pylist())
        return pa.array(
            [extract_features(*row, dictionary) for row in rows], pa.list_(pa.float64())
        )

    sample = (
        findings.dropna(subset=["candidate", "is_secret"])
        .orderBy(xxhash64(lit(seed), *text_cols, "path", "is_secret"))
        .limit(max_findings)
    )
    features = _build_feature_vector(
        extract_features_udf(*map(text_bytes, text_cols)), col("path")
    )
    with scratch_scope():
        train_df = settle(
            sample.select(features, col("is_secret").cast("double").alias("label"))
        )
        if tuple(train_df.agg(F.min("label"), F.max("label")).first()) != (0, 1):
            raise ValueError("the findings must include both secrets and false alarms")
        forest = RandomForestClassifier(
            numTrees=n_trees, maxDepth=10, featureSubsetStrategy="onethird", seed=seed
        ).fit(train_df)
    return SecretModel(forest, dictionary)


def scan_for_secrets(
    docs: DataFrame,
    model: SecretModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """Return one row per candidate: id, ``start`` and ``end`` UTF-8 byte offsets, and ``p_secret``.

    A token inside a key block or named value is reported with the span of the whole block or value.

    The candidate text is omitted so the report cannot leak secrets. Texts are scanned in full
    regardless of length. Null texts, empty texts and empty input produce no rows. A null path
    matches no path category, null ids are preserved, and duplicate rows produce duplicate findings.
    """
    return _score_candidates(
        docs, model, col(id_col), text_col, path_col
    ).withColumnRenamed("key", id_col)


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_probability: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """Replace each secret with ``[REDACTED]`` and add a ``secrets`` column of their byte spans.

    A secret is a ``scan_for_secrets`` candidate that scores at least ``min_probability``. Every
    input row is returned exactly once, even if its id is null or duplicated. Texts without secrets,
    including null and empty ones, are unchanged and have no spans.
    """
    key = row_key(id_col, text_col, _path(path_col))
    spans = settle(
        _score_candidates(docs, model, key, text_col, path_col)
        .filter(col("p_secret") >= min_probability)
        .groupBy("key")
        .agg(sort_array(collect_set(struct("start", "end"))).alias("spans"))
    )
    redacted = replace_spans(col(text_col).cast("binary"), col("secrets"), REDACTED)
    return (
        attach(docs, key, spans, "secrets")
        .withColumn("secrets", coalesce("secrets", array()))
        .withColumn(text_col, redacted.cast("string"))
    )


def _score_candidates(
    docs: DataFrame,
    model: SecretModel,
    key: Column,
    text_col: str,
    path_col: str | None,
) -> DataFrame:
    find_candidates_udf = make_batch_udf(
        partial(_extract_candidate_features, model.dictionary),
        "array<struct<start: long, end: long, traits: array<double>>>",
    )
    candidates = (
        docs.select(key, _path(path_col), find_candidates_udf(text_bytes(text_col)))
        .toDF("key", "path", "found")
        .select("key", "path", inline("found"))
        .select(
            "key", "start", "end", _build_feature_vector(col("traits"), col("path"))
        )
    )
    p_secret = vector_to_array(col("probability"))[1].alias("p_secret")
    return model.forest.transform(candidates).select("key", "start", "end", p_secret)


def _extract_candidate_features(
    dictionary: frozenset, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    def featurize(text: bytes) -> Iterator[tuple]:
        for (start, end), redaction_span in find_candidates(text):
            before = text[max(start - CONTEXT_BYTES, 0) : start]
            after = text[end : end + CONTEXT_BYTES]
            yield *redaction_span, extract_features(
                text[start:end], before, after, dictionary
            )

    for texts in batches:
        prefiltered = pc.if_else(
            pc.match_substring_regex(texts, PREFILTER_PATTERN), texts, b""
        )
        yield pa.array(
            [list(featurize(text)) for text in prefiltered.to_pylist()],
            _CANDIDATES_TYPE,
        )


def _build_feature_vector(text_features: Column, path: Column) -> Column:
    lower_path = lower(coalesce(path, lit("")))
    path_features = array(
        *(
            lower_path.rlike(pattern).cast("double")
            for pattern in _PATH_CATEGORY_PATTERNS
        )
    )
    return array_to_vector(concat(text_features, path_features)).alias("features")


def _path(path_col: str | None) -> Column:
    return (col(path_col) if path_col else lit(None)).cast("string")
