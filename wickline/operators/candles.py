"""Heikin-Ashi candles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lag, least

from wickline.functions.prices import direction_label
from wickline.operators.prepare import filter_priced_bars, with_smoothed_close
from wickline.plans.smoothing import Average, add_averages
from wickline.plans.timeline import (
    BLOCK,
    SERIES_TIMELINE,
    WindowColumns,
    add_window_columns,
)
from wickline.schemas import PRICE_COLUMNS

HA_PRICES = tuple(f"ha_{name}" for name in PRICE_COLUMNS)


def candle_frames() -> WindowColumns:
    """Define ``ha_open``, ``ha_high`` and ``ha_low`` for bars that already have ``ha_close``."""
    previous_midpoint = (
        lag(col("open") + col("ha_close")).over(SERIES_TIMELINE.window) / 2
    )
    return WindowColumns(
        _heikin_ashi_columns(coalesce(previous_midpoint, "open")), before=1
    )


def with_heikin_ashi(bars: DataFrame) -> DataFrame:
    """Add the indicator table's smoothed candle as the four ``HA_PRICES``.

    The open is the mean of the previous bar's *traded* open and smoothed close, falling back to the
    bar's own open if that is null. See ``with_recursive_heikin_ashi`` for the standard definition.
    """
    return add_window_columns(with_smoothed_close(bars), candle_frames())


def with_recursive_heikin_ashi(bars: DataFrame) -> DataFrame:
    """Return the bars that have all prices, with standard (recursive) Heikin-Ashi candles added.

    Each open is the previous candle's midpoint. This is equivalent to an exponential moving average
    (weight 0.5) of the preceding smoothed closes, seeded with the first open.
    """
    previous_close = coalesce(lag("ha_close").over(SERIES_TIMELINE.window), "open")
    lagged = add_window_columns(
        SERIES_TIMELINE.split(filter_priced_bars(bars)),
        WindowColumns({"_input": previous_close}, before=1),
    )
    smoothed = add_averages(lagged, {"ha_open": Average("_input", weight=0.5)})
    return smoothed.withColumns(_heikin_ashi_columns(col("ha_open"))).drop(
        "_input", BLOCK
    )


def to_heikin_ashi(candles: DataFrame) -> DataFrame:
    """Replace ``open``, ``high``, ``low`` and ``close`` with the Heikin-Ashi prices."""
    return candles.drop(*PRICE_COLUMNS).withColumnsRenamed(
        dict(zip(HA_PRICES, PRICE_COLUMNS))
    )


def with_volume_direction(
    candles: DataFrame, open_col: str = "ha_open", close_col: str = "ha_close"
) -> DataFrame:
    """Add ``volume_direction`` to colour volume bars: ``'up'`` unless the candle fell or is null."""
    return candles.withColumn(
        "volume_direction", direction_label(col(close_col) >= col(open_col))
    )


def _heikin_ashi_columns(ha_open: Column) -> dict[str, Column]:
    return {
        "ha_open": ha_open,
        "ha_high": greatest("high", ha_open, "ha_close"),
        "ha_low": least("low", ha_open, "ha_close"),
    }
