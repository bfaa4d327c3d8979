import pytest
from pyspark.sql.functions import col, lit

from wickline.llm.sieve import MAX_BLOOM_WORDS, split_by_bloom_filter


@pytest.mark.parametrize(
    ("max_words", "most_passed"), [(MAX_BLOOM_WORDS, 1300), (2, 10_000)]
)
def test_no_false_negatives_even_when_filter_is_saturated(
    spark, max_words, most_passed
):
    df = spark.range(10_000).withColumn("_slot", lit("mine"))
    splits = split_by_bloom_filter(df, col("id"), spark.range(0, 10_000, 10), max_words)
    candidates, non_matches = (split.collect() for split in splits)
    assert sorted(candidates + non_matches) == df.collect()
    assert all(row.id % 10 for row in non_matches)
    assert len(candidates) <= most_passed


def test_null_key_matches_and_empty_filter_matches_nothing(spark):
    df = spark.createDataFrame([(None,), (1,)], "id long")
    candidates, _ = split_by_bloom_filter(df, col("id"), df.filter("id IS NULL"))
    assert (None,) in candidates.collect()
    candidates, non_matches = split_by_bloom_filter(df, col("id"), spark.range(0))
    assert (candidates.count(), non_matches.count()) == (0, 2)
