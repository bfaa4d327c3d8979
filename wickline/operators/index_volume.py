"""Derive index volume from constituent volume, since an index is not traded itself."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wickline.operators.prepare import (
    prepare_all_bars,
    market_bars,
    may_match_types,
    filter_by_type,
)
from wickline.plans.joins import join_lookup
from wickline.schemas import CONSTITUENT, INDEX


def constituent_volume(bars: DataFrame) -> DataFrame:
    """Return the constituent count and total volume (null if all are null) per timestamp."""
    return (
        filter_by_type(bars, CONSTITUENT)
        .groupBy("ts")
        .agg(count("*").alias("n_constituents"), F.sum("volume").alias("volume"))
    )


def index_bars_with_volume(
    bars: DataFrame, volume_totals: DataFrame | None = None
) -> DataFrame:
    """Return index bars with the constituents' ``volume`` and ``n_constituents``, joined on ``ts``.

    Every index gets the same total. Index bars at timestamps without constituents are dropped.
    Pass ``volume_totals`` to reuse a precomputed ``constituent_volume`` result.
    """
    if volume_totals is None:
        volume_totals = constituent_volume(bars)
    joined = join_lookup(
        filter_by_type(bars, INDEX).drop("volume"), volume_totals, ["ts"]
    )
    return joined.select(*bars.columns, "n_constituents")


def merge_index_bars(bars: DataFrame, index_bars: DataFrame | None = None) -> DataFrame:
    """Return the prepared bars with index volume replaced by total constituent volume.

    Pass ``index_bars`` to reuse a precomputed ``index_bars_with_volume`` result.
    """
    if index_bars is None:
        index_bars = index_bars_with_volume(bars)
    return bars.filter(col("instrument_type") != INDEX).unionByName(
        index_bars.select(*bars.columns)
    )


def index_bars_from_raw(raw_bars: DataFrame) -> DataFrame:
    """Compute ``index_bars_with_volume`` from raw bars, scanning only indexes and constituents."""
    return index_bars_with_volume(
        prepare_all_bars(raw_bars.filter(may_match_types(INDEX, CONSTITUENT)))
    )


def merged_bars_from_raw(raw_bars: DataFrame) -> DataFrame:
    """Compute ``merge_index_bars`` for the market from raw bars."""
    return merge_index_bars(market_bars(raw_bars), index_bars_from_raw(raw_bars))
