"""Approximate aggregations over raw rows. Each scans once and shuffles only fixed-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from wickline.functions.clock import trade_date
from wickline.functions.prices import series_key
from wickline.operators.prepare import exclude_external

VOLUME_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def volume_quantiles(raw: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate ``VOLUME_QUANTILES`` by instrument type and hour of day, to within ``rank_error``."""
    # Include a safety margin because merging sketches reduces their accuracy.
    accuracy = math.ceil(4 / rank_error)
    estimates = percentile_approx("volume", list(VOLUME_QUANTILES.values()), accuracy)
    return (
        raw.filter("ts IS NOT NULL AND instrument_type IS NOT NULL AND volume >= 0")
        .groupBy("instrument_type", hour("ts").alias("clock_hour"))
        .agg(
            count("*").alias("n_rows"),
            *(estimates[i].alias(name) for i, name in enumerate(VOLUME_QUANTILES)),
        )
    )


def count_active_series(raw: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate the number of distinct market series with positive volume per day, week and month.

    Weekly and monthly counts merge the daily HyperLogLog sketches. The standard error is
    ``1.04 / sqrt(2 ** precision_bits)``, 0.8% by default.
    """
    daily_sketches = (
        exclude_external(raw)
        .filter("ts IS NOT NULL AND volume > 0")
        .groupBy(trade_date().alias("day"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64(series_key()), precision_bits).alias("sketch"),
        )
    )
    periods_expr = (
        "stack(3, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month'))"
        " AS (grain, period_start)"
    )
    return (
        daily_sketches.selectExpr("n_rows", "sketch", periods_expr)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_series"),
        )
    )


def most_traded_instruments(
    ticks: DataFrame, min_share: float = 0.01, max_error: float = 0.001
) -> DataFrame:
    """Find instruments that account for at least ``min_share`` of a day's rows in the trade feed.

    Counts come from a frequent-items sketch and are accurate to within ``max_error`` of the day's
    row count. There are no false negatives, and no instrument below ``min_share - 2 * max_error``
    is reported.
    """
    cutoff = min_share - max_error
    top_k = call_function(
        "approx_top_k",
        col("instrument_id"),
        lit(math.ceil(1 / (cutoff - max_error))),
        lit(math.ceil(4 / max_error)),
    )
    return (
        ticks.groupBy(trade_date().alias("trade_date"))
        .agg(count("*").alias("day_rows"), top_k.alias("top"))
        .select(
            "trade_date",
            "day_rows",
            inline("top").alias("instrument_id", "approx_rows"),
        )
        .filter(col("approx_rows") >= col("day_rows") * cutoff)
        .select("trade_date", "instrument_id", "day_rows", "approx_rows")
    )
