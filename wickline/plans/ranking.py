"""Cumulative counts and exact medians over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    log2,
    rint,
    signum,
    spark_partition_id,
)

from wickline.plans.joins import join_lookup
from wickline.plans.scratch import materialize

# Histogram bins per doubling in magnitude. All doubles fit into about a million bins.
_BINS_PER_OCTAVE = 256


def add_count_before(
    counts: DataFrame, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``n_before``, the exclusive prefix sum of ``n`` within each group, sorted by ``order``.

    Rows are range-partitioned, so only the per-partition totals are combined in a single task.
    """
    partitioned = materialize(
        counts.repartitionByRange(*by, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*by, "_range"]
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum("n").alias("n"))
        .select(*range_keys, _exclusive_running_count(by, ["_range"]).alias("_offset"))
    )
    return (
        partitioned.join(offsets, range_keys)
        .withColumn(
            "n_before", col("_offset") + _exclusive_running_count(range_keys, order)
        )
        .drop("_range", "_offset")
    )


def exact_median(
    df: DataFrame, value_col: str, by: Sequence[str], output_col: str
) -> DataFrame:
    """Return the median of the non-null ``value_col`` per group. ``by`` must not contain nulls.

    Spark's built-in ``median`` collects each group in one task. Here a histogram locates the bins
    containing the two middle values, and only those bins are ranked. ``df`` is scanned twice.
    """
    binned = df.filter(isnotnull(value_col)).select(
        *by, value_col, _histogram_bin(value_col).alias("_bin")
    )
    total = F.sum("n").over(Window.partitionBy(*by))
    median_bins = materialize(
        binned.groupBy(*by, "_bin")
        .agg(count("*").alias("n"))
        .withColumns(
            {"n_before": _exclusive_running_count(by, ["_bin"]), "_total": total}
        )
        .filter(_contains_median())
        .select(*by, "_bin", "_total", col("n_before").alias("_below_bin"))
    )
    candidates = (
        join_lookup(binned, median_bins, [*by, "_bin"])
        .groupBy(*median_bins.columns, value_col)
        .agg(count("*").alias("n"))
    )
    return (
        add_count_before(candidates, [value_col], [*by, "_bin"])
        .withColumn("n_before", col("n_before") + col("_below_bin"))
        .filter(_contains_median())
        .groupBy(*by)
        .agg(avg(value_col).alias(output_col))
    )


def _exclusive_running_count(by: Sequence[str], order: Sequence[str]) -> Column:
    running_window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("n").over(running_window) - col("n")


def _contains_median() -> Column:
    """Return whether the ``n`` rows after ``n_before`` include a middle rank out of ``_total``."""
    return expr("2 * n_before <= _total AND _total <= 2 * (n_before + n)")


def _histogram_bin(value_col: str) -> Column:
    """Return a bin number that is non-decreasing in the value: its signed, quantized logarithm."""
    shifted_log2 = log2(F.abs(value_col)) + 1075
    bin_number = signum(value_col) * rint(shifted_log2 * _BINS_PER_OCTAVE)
    return coalesce(bin_number, lit(0.0))
