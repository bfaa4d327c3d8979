"""Five-stage pipeline that converts raw documents to training tokens using ``wickline.llm``.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last return the ``documents`` schema: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``.
Extra columns are ignored, texts are never truncated, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from wickline.llm import bpe, recipe
from wickline.llm.language import fit_language_filter, filter_known_languages
from wickline.llm.mixing import sample_mixture
from wickline.llm.near_duplicates import drop_near_duplicates
from wickline.llm.secret_examples import generate_synthetic_findings
from wickline.llm.secret_scan import fit_secret_model, redact_secrets
from wickline.llm.stages import materialize_steps
from wickline.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Spark sends Arrow batches of up to 64 MB to Python, and both sides hold off-heap buffers several
# times that size. Stages that run Python lower this limit, and ``run`` restores it.
ARROW_BATCH_BYTES = 4 << 20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language and drop documents in unknown languages.

    Texts that are null, empty or contain no letters are dropped. Duplicate rows are kept or dropped
    together. Ties resolve to the language with more labelled documents.
    """
    _limit_arrow_batch_size(spark)
    docs = docs.select(*DOCUMENT_COLUMNS)
    return filter_known_languages(docs, fit_language_filter(docs), lang_col="lang")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group.

    Texts that are null, empty or contain no words never match other texts, so they are retained.
    """
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for the affected documents.

    All rows are retained, including duplicates, and null and empty texts are unchanged. A candidate
    with a probability of exactly 0.5 is classified as a secret.
    """
    _limit_arrow_batch_size(spark)
    redacted_df = redact_secrets(
        docs, fit_secret_model(generate_synthetic_findings(spark)), path_col="source"
    )
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(
    spark: SparkSession, docs: DataFrame, sf_dir: str, budget: int | None = None
) -> DataFrame:
    """Sample ``budget`` words of documents without replacement, using the recipe's weights.

    Without a budget, return the largest sample that satisfies the domain weights: the scarcest
    domain is included in full and the others are downsampled. Null and empty texts are dropped.
    Duplicate rows tie, so they are kept or dropped together. Documents are never truncated.
    """
    sampled_df = sample_mixture(
        docs, recipe.build_mixture_levels(), budget=budget, corpus_share=None
    )
    return sampled_df.select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs and ``decoded``, the text decoded from those IDs.

    All rows are retained, including duplicates. Null and empty texts produce no tokens and decode
    to an empty string.
    """
    _limit_arrow_batch_size(spark)
    codec = bpe.compile_tokenizer(recipe.tokenizer_path(recipe.TRAINING_TOKENIZER))
    tokenized_df = bpe.round_trip(docs, codec)
    return tokenized_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "decoded"
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, budget: int | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    original_batch_bytes = spark.conf.get(_ARROW_BATCH_SETTING)
    try:
        for _, stage in STAGES:
            options = {"budget": budget} if stage is mix_sources else {}
            docs = materialize_steps(partial(stage, spark, docs, sf_dir, **options))
    finally:
        spark.conf.set(_ARROW_BATCH_SETTING, original_batch_bytes)
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
