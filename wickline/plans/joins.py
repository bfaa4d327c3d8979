"""Helpers for keeping joins balanced under key skew or row fan-out."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

# Maximum Bloom filter size in 64-bit words. More keys only raise the false positive rate.
_SIEVE_WORDS = 1 << 19


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add the non-key columns of ``lookup`` to ``df`` with a null-safe join on ``keys``.

    Spark broadcasts the lookup if it is small, and otherwise splits skewed partitions of ``df``
    across tasks. It skips that optimization when an adjacent aggregate or window shares the join's
    partitioning, so the join uses a temporary key column that no other operator sees.
    """
    join_key = struct(*keys)
    keyed_lookup = lookup.withColumn("_key", join_key).drop(*keys)
    return df.withColumn("_key", join_key).join(keyed_lookup, "_key", how).drop("_key")


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` may be in ``lookup`` and rows that cannot match.

    ``df`` is never shuffled, however large the lookup: its keys are hashed into a bounded bitmap,
    and only the bitmap is broadcast. The keys must have the same types on both sides.
    """
    bit_index = pmod(xxhash64(*keys), lit(64 * _SIEVE_WORDS))
    word_index = shiftright(bit_index, 6)
    mask = call_function("shiftleft", expr("1L"), (bit_index % 64).cast("int"))
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    joined = df.join(broadcast(bitmap), word_index == col("_word"), "left")
    might_match = coalesce("_bits", lit(0)).bitwiseAND(mask) != 0
    return joined.filter(might_match).select(*df.columns), joined.filter(
        ~might_match
    ).select(*df.columns)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate in bytes for a file-backed DataFrame, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a file-backed DataFrame is within Spark's auto-broadcast threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_across_cores(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition rows across all cores ahead of a fan-out.

    Otherwise Spark would coalesce them into a few tasks because the input is still small.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
