"""Bloom filter pre-filtering, to avoid shuffling wide rows that cannot match a join."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from wickline.llm.columns import unique_column_name

# Maximum filter size in 64-bit words, which bounds the size of the broadcast.
MAX_BLOOM_WORDS = 1 << 21
_KEYS_PER_WORD = 6
_BITS_PER_KEY = 4


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame, max_words: int = MAX_BLOOM_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys_df`` and rows whose key is not.

    ``keys_df`` has a single column of the key's type and is read twice, so it should be
    materialized. Possible matches must be confirmed with an exact join: the Bloom filter has no
    false negatives, but its false positive rate is about 2%, and higher once ``max_words`` caps
    its size.
    """
    n_words = min(keys_df.count() // _KEYS_PER_WORD + 1, max_words)
    index_col = unique_column_name(df, "_slot")
    word_col = unique_column_name(df, "_word")
    bloom_filter = keys_df.groupBy(_slot(keys_df[0], n_words).alias(index_col)).agg(
        bit_or(_bit_mask(keys_df[0])).alias(word_col)
    )
    probed = df.join(
        broadcast(bloom_filter), _slot(key, n_words) == col(index_col), "left"
    )
    might_match = coalesce(word_col, lit(0)).bitwiseAND(_bit_mask(key)) == _bit_mask(
        key
    )
    return probed.filter(might_match).drop(index_col, word_col), probed.filter(
        ~might_match
    ).drop(index_col, word_col)


def _slot(key: Column, n_words: int) -> Column:
    return pmod(xxhash64(key), lit(n_words))


def _bit_mask(key: Column) -> Column:
    positions = (
        shiftright(F.hash(key), 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
