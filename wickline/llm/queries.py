"""Predefined corpus queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
The ``_SQL`` constants are DuckDB reference queries for the tests and are not written to scale.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from wickline.llm import bpe, quality, recipe
from wickline.llm.columns import text_bytes
from wickline.llm.language import fit_language_filter, with_language
from wickline.llm.license_templates import MENTION
from wickline.llm.licenses import fit_license_index, with_licenses
from wickline.llm.mixing import sample_mixture
from wickline.llm.near_duplicates import with_duplicate_groups
from wickline.llm.repeated_passages import remove_repeated_passages
from wickline.llm.secret_examples import generate_synthetic_findings
from wickline.llm.secret_scan import fit_secret_model, redact_secrets
from wickline.llm.stages import settle
from wickline.llm.token_counts import with_token_counts
from wickline.llm.top_k import top_k_inner_products
from wickline.llm.url_filter import classify_urls
from wickline.plans.scratch import create_workspace
from wickline.sources.tables import read_table


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats on removing 50-byte substrings found in an earlier document."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and whether it exceeds the context length.

    Uses the persistent cache in ``cache_dir`` if given, otherwise a new cache.
    """
    counts_df = with_token_counts(
        _read_documents(spark, data_dir).withColumn("n_bytes", _text_byte_length()),
        recipe.tokenizer_path(recipe.COUNTING_TOKENIZER),
        cache_dir or create_workspace(spark, "token-counts"),
    )
    over_limit = col("n_tokens") > recipe.CONTEXT_TOKENS
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    codec = bpe.compile_tokenizer(recipe.tokenizer_path(recipe.TRAINING_TOKENIZER))
    return bpe.round_trip(_read_documents(spark, data_dir), codec).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = _read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = fit_language_filter(docs.filter(~col("held_out")))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and verdict, with thresholds calibrated by language."""
    docs = _read_documents(spark, data_dir).select("doc_id", "lang", "text")
    signals = settle(quality.with_quality_signals(docs).drop("text"))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    calibration = settle(
        quality.calibrate_thresholds(
            signals.join(labels, "doc_id"), col("quality") == 1
        )
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdicts = quality.with_quality_verdict(signals, calibration)
    broken_rules = array_join("broken_rules", ",").alias("broken_rules")
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", broken_rules)


QUALITY_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM placed
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(eight) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a data mixture the size of the corpus, with at most three epochs per source."""
    mixture_df = sample_mixture(
        _read_documents(spark, data_dir), recipe.build_mixture_levels(), max_epochs=3
    )
    return mixture_df.select("doc_id", "lang", "source", "epoch", "draw", "n_tokens")


def url_verdicts(spark: SparkSession, data_dir: str, blocklist: DataFrame) -> DataFrame:
    """Classify each page using ``recipe.URL_RULES`` and a blocklist of ``url`` values."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified_df = classify_urls(pages, blocklist, recipe.URL_RULES)
    return classified_df.select("page_id", "host", "path", "rule", "verdict", "listed")


URL_VERDICTS_SQL = r"""
WITH rules(ruling, site, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts AS (
    SELECT page_id, url,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           string_split(regexp_extract(url, '://[^?#]*\??([^#]*)', 1), '&') AS parameters
    FROM (SELECT page_id, url FROM pages UNION ALL SELECT NULL, url FROM blocklist)
), named AS (
    SELECT *, nullif(regexp_replace(host, '^(.*@)?(www\.)?(.*?)\.?(:80|:443)?$', '\3'), '')
              || rtrim(path, '/') || '?' || list_sort([
                  p FOR p IN parameters
                  IF NOT regexp_matches(p, '^$|^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|$)')
              ])::VARCHAR AS canonical
    FROM parts
), marked AS (
    SELECT *, coalesce(canonical IN (SELECT canonical FROM named WHERE page_id IS NULL), false)
              AS listed
    FROM named WHERE page_id IS NOT NULL
)
SELECT page_id, host, path, site || prefix AS rule,
       coalesce(ruling, CASE WHEN listed THEN 'block' ELSE 'allow' END) AS verdict, listed
FROM marked LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for vectors whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors)


NEAREST_VECTORS_SQL = """
WITH usable AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
           list_inner_product(asking.vector, other.vector)::BIGINT AS score
    FROM usable AS asking JOIN usable AS other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's redacted text and the byte spans of its detected secrets."""
    model = fit_secret_model(generate_synthetic_findings(spark))
    redacted_df = redact_secrets(
        _read_documents(spark, data_dir), model, path_col="source"
    )
    n_secrets = size("secrets").cast("long").alias("n_secrets")
    return redacted_df.select("doc_id", n_secrets, "secrets", "text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    grouped_df = with_duplicate_groups(_read_documents(spark, data_dir))
    return grouped_df.select("doc_id", "n_shingles", "component_id", "kept")


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS n_words
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY 1, 2
), links AS MATERIALIZED (
    SELECT one, other FROM common
    JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n + b.n - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence mention positions, detected licences and best match score."""
    docs = _read_documents(spark, data_dir)
    mentions = F.filter("licenses", lambda match: match["kind"] == MENTION)

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return with_licenses(docs, fit_license_index(docs)).select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


LICENSE_MENTIONS_SQL = r"""
WITH phrases(phrase, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'),
           ('cc by', 'cc-by'), ('mit license', 'mit')
), split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), ahead AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS four
    FROM placed
), mentions AS (
    SELECT doc_id, place, label FROM ahead JOIN phrases ON starts_with(four || ' ', phrase || ' ')
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN mentions USING (doc_id) GROUP BY doc_id, n_words
"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _text_byte_length() -> Column:
    return length(text_bytes("text")).cast("long")
