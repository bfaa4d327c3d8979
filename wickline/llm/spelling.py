"""Grouping of rare spelling variants under much more frequent words at edit distance 1.

Neighbours are found with frequency-vector tries (see ``frequency_trie``), built locally by each
task. There is one trie per word length, which also indexes the words that are one letter longer.
Oversized tries are partitioned: a single edit leaves either the first or the second half of a word
unchanged, so each distinct half gets its own trie. This recurses on the remaining halves until all
tries are small, however many words share a prefix or are anagrams, and never misses a pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    left,
    length,
    lit,
    negative,
    pmod,
    regexp_extract_all,
    right,
    struct,
    when,
    xxhash64,
)

from wickline.llm.columns import ascii_lower, unique_column_name, sanitise_text
from wickline.llm.frequency_trie import FrequencyTries
from wickline.llm.stages import settle, materialize_steps
from wickline.plans.joins import join_lookup

# ASCII letters and the Latin-1 range U+00C0 to U+00FF.
LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"

_WORDS_PER_TASK = 1 << 16
_PAIRS_SCHEMA = "word string, n long, other string, other_n long"


def find_spelling_variants(
    docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Run ``group_variants`` on the corpus words that meet ``min_length`` and ``min_count``."""
    words = extract_words(docs, text_col, min_length)
    return group_variants(count_words(words, min_length, min_count))


def extract_words(
    docs: DataFrame,
    text_col: str = "text",
    min_length: int = 1,
    letters: str = LATIN_LETTERS,
) -> DataFrame:
    """Tokenize text into one row per maximal run of ``letters``, lowercasing only A to Z.

    The ``word`` column replaces the text column, and other columns are preserved. Texts are read in
    full regardless of length. Null and empty texts produce no rows, and duplicate rows produce
    duplicate words.
    """
    tokens = regexp_extract_all(
        sanitise_text(text_col), lit(f"{letters}{{{min_length},}}"), 0
    )
    token_col = unique_column_name(docs, "_run")
    exploded = docs.withColumn(token_col, explode(tokens)).drop(text_col)
    return exploded.withColumn("word", ascii_lower(col(token_col))).drop(token_col)


def count_words(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """Return ``(word, n)`` for words that meet ``min_length`` (code points) and ``min_count``."""
    counts = words.filter(length("word") >= min_length).groupBy("word").agg(count("*"))
    return counts.toDF("word", "n").filter(col("n") >= min_count)


def group_variants(
    vocabulary: DataFrame, dominance: float = 5, trie_words: int = 1 << 12
) -> DataFrame:
    """Map ``(word, n)`` to one row per word with ``form``, ``root``, ``n_near`` and ``form_n``.

    Two words are neighbours if they differ by one code point insertion, deletion or substitution.
    A word's canonical ``form`` is its most frequent neighbour, if that is at least ``dominance``
    times as frequent, and null otherwise. Ties are broken by ascending code point order. ``root``
    is found by following ``form`` transitively, and may be the word itself.

    Counts of duplicate words are summed. Rows with a null or empty word or without a positive count
    are dropped, as are all other columns. Empty input gives empty output, and words may be of any
    length. ``trie_words`` is the size above which a trie is split; it does not affect the result.
    """
    if dominance <= 1:
        raise ValueError(
            "the dominance must exceed 1, or two words could be each other's form"
        )

    def build_result() -> DataFrame:
        valid_words = vocabulary.filter("word != '' AND n > 0")
        counts = valid_words.groupBy(sanitise_text("word")).agg(F.sum("n").cast("long"))
        words = settle(counts.toDF("word", "n"))
        with_forms = settle(
            _with_canonical_forms(words, near_pairs(words, trie_words), dominance)
        )
        return with_forms.join(_roots(with_forms), "word", "left").select(
            "word",
            "form",
            coalesce("root", "word").alias("root"),
            "n",
            "n_near",
            "form_n",
        )

    return materialize_steps(build_result)


def near_pairs(words: DataFrame, trie_words: int = 1 << 12) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as ``(word, n, other, other_n)``.

    ``words`` must hold distinct ``(word, n)`` rows. Each word has fewer than
    ``alphabet_size * (2 * length + 2)`` neighbours.
    """
    entries = _partition_into_tries(words, trie_words)
    parallelism = words.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(entries.count() // _WORDS_PER_TASK + 1, parallelism)
    return (
        entries.withColumn("shard", pmod("trie", lit(4 * n_tasks)))
        .repartition(n_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(_find_similar_word_pairs, _PAIRS_SCHEMA)
        .distinct()
    )


def _partition_into_tries(words: DataFrame, trie_words: int) -> DataFrame:
    """Assign words to tries, returning ``(word, n, trie, seeks)``.

    Every pair of neighbours shares a trie in which the shorter word is a query (``seeks`` is true).
    During splitting, ``rest`` is the substring in which the words of a trie may still differ, and
    ``free`` is the length of that substring for the query words.
    """
    entries = (
        words.select(
            "word", "n", col("word").alias("rest"), explode(lit([True, False]))
        )
        .withColumnRenamed("col", "seeks")
        .withColumn("free", expr("length(word) - if(seeks, 0, 1)"))
        .withColumn("trie", xxhash64("free"))
    )
    assigned = entries.limit(0)
    while True:
        sizes = entries.filter("free > 1").groupBy("trie").count()
        oversized = settle(sizes.filter(col("count") > trie_words).select("trie"))
        if oversized.isEmpty():
            return assigned.unionByName(entries).select("word", "n", "trie", "seeks")
        assigned = assigned.unionByName(
            join_lookup(entries, oversized, ["trie"], "anti")
        )
        to_split = join_lookup(entries, oversized, ["trie"], "semi")
        entries = settle(
            to_split.select("word", "n", "seeks", inline(_split_entry_by_halves()))
        )


def _split_entry_by_halves() -> Column:
    """Return an entry's two child entries, keyed by its first and second half respectively."""
    suffix_len = expr("int(free div 2)")
    prefix_len = col("free") - suffix_len

    def make_child(
        side: int, fixed_part: Column, remainder: Column, free_len: Column
    ) -> Column:
        trie_id = xxhash64("trie", lit(side), fixed_part)
        return struct(
            trie_id.alias("trie"), remainder.alias("rest"), free_len.alias("free")
        )

    return array(
        make_child(
            0,
            left("rest", prefix_len),
            right("rest", length("rest") - prefix_len),
            suffix_len,
        ),
        make_child(
            1,
            right("rest", suffix_len),
            left("rest", length("rest") - suffix_len),
            prefix_len,
        ),
    )


def _find_similar_word_pairs(entries: pa.Table) -> pa.Table:
    tries = FrequencyTries(entries["word"].to_pylist(), entries["trie"].to_numpy())
    matches = tries.near_pairs(np.flatnonzero(entries["seeks"]))
    pair_indices = np.concatenate(
        [np.zeros((2, 0), np.int64), *map(np.stack, matches)], axis=1
    )
    columns = [
        entries[name].take(indices)
        for indices in pair_indices
        for name in ("word", "n")
    ]
    return pa.table(columns, ["word", "n", "other", "other_n"])


def _with_canonical_forms(
    words: DataFrame, pairs: DataFrame, dominance: float
) -> DataFrame:
    def make_edge(
        word_col: str, neighbour_col: str, neighbour_count_col: str
    ) -> Column:
        neighbour = struct(
            negative(neighbour_count_col).alias("minus_n"),
            col(neighbour_col).alias("word"),
        )
        return struct(col(word_col).alias("word"), neighbour.alias("rival"))

    symmetric_edges = array(
        make_edge("word", "other", "other_n"), make_edge("other", "word", "n")
    )
    neighbours = (
        pairs.select(inline(symmetric_edges))
        .groupBy("word")
        .agg(count("*").alias("n_near"), F.min("rival").alias("best"))
    )
    best_n = -col("best.minus_n")
    dominates = best_n >= col("n").cast("decimal(19, 0)") * dominance
    return words.join(neighbours, "word", "left").select(
        "word",
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(dominates, col("best.word")).alias("form"),
        when(dominates, best_n).alias("form_n"),
    )


def _roots(with_forms: DataFrame) -> DataFrame:
    """Return ``(word, root)`` for words with a form. Pointer jumping doubles the hops each pass."""
    paths = with_forms.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    while not paths.filter("moved").isEmpty():
        next_hops = paths.selectExpr("word AS root", "root AS beyond")
        paths = settle(
            join_lookup(paths, next_hops, ["root"], "left").selectExpr(
                "word", "coalesce(beyond, root) AS root", "beyond IS NOT NULL AS moved"
            )
        )
    return paths.drop("moved")
