"""Configuration shared by the predefined corpus queries and the corpus pipeline."""

import os
from pathlib import Path

from pyspark.sql.functions import coalesce, col, lit, when

from wickline.llm.mixing import MixLevel
from wickline.llm.url_filter import ALLOW, BLOCK, UrlRule

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024

# Maps each curated domain to its sources. All other sources belong to the "web" domain.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3", "src4"),
    "science": ("src5", "src6", "src7"),
}
DOMAIN_WEIGHTS = {"web": 0.6, "books": 0.25, "science": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "es": 0.15, "fr": 0.17}
OTHER_LANGUAGE_WEIGHT = 0.01

URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory) / name)


def build_mixture_levels() -> list[MixLevel]:
    """Build the domain, language and source hierarchy, with sibling sources weighted equally."""
    curated_domains = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return [
        MixLevel(coalesce(*curated_domains, lit("web")), DOMAIN_WEIGHTS),
        MixLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixLevel("source"),
    ]
