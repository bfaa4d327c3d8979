"""Small synthetic corpora for tests."""

import os
import random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wickline.llm import recipe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th er in ing wh ea ly sh".split(),
    "de": "sch ung ü ei pf keit ß ge".split(),
    "ru": "ст но ов ра ли ко пр ть".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "İstanbul ΣΑΣ it's I'LL é \x1c\x85\xa0  日本語😀 123 ½\x00",
    "a  <|endoftext|>  b<|startoftext|><|ENDOFTEXT|> é  à \n\n c</w>",
]


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for pos in random.Random(seed).sample(range(len(words)), n_edits):
        words[pos] = f"new{seed}x{pos}"
    return " ".join(words)


def make_texts_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text, lang, source)`` tuples."""
    full_rows = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    return spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA).coalesce(2)


def with_conflicting_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add columns whose names may collide with the operators' own, all set to "mine"."""
    helper_cols = ("_joint", "_value", "_fields", "with.dot")
    return df.withColumns(dict.fromkeys((*col_names, *helper_cols), lit("mine")))


def assert_columns_preserved(rows: list, *col_names: str) -> None:
    helper_cols = ("_joint", "_value", "_fields", "with.dot")
    assert {row[name] for row in rows for name in (*col_names, *helper_cols)} == {
        "mine"
    }


def get_tokenizer_path(name: str) -> str:
    """Return the path to a public tokenizer file, or skip the test if TOKENIZER_DIR is unset."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip(f"set TOKENIZER_DIR to the folder that holds {name}")
    return recipe.tokenizer_path(name)
