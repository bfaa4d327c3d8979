"""Simple and volume-weighted moving averages. Frames are row-based and span gaps and days.

Narrow frames use native Spark windows, which share one pass with other indicators. Wide frames use
pane-based aggregation (see ``plans.sliding``), whose cost does not grow with the frame length. Both
give the same results.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, try_divide, when

from wickline.functions.clock import trade_date
from wickline.functions.prices import ratio_or_numerator
from wickline.plans.sliding import NARROW_FRAME_ROWS, RollingColumn, add_rolling
from wickline.plans.timeline import SERIES_TIMELINE, WindowColumns, add_window_columns

# The indicator table's default interval and VWAP length, in bars.
DEFAULT_INTERVAL = 14
VWAP_BARS = 5


def trailing_window(length: int) -> WindowSpec:
    """Return a window over the last ``length`` bars, including the current one."""
    if length < 1:
        raise ValueError(f"a frame needs at least one bar, not {length}")
    return SERIES_TIMELINE.window.rowsBetween(1 - length, 0)


def vwap_frames(length: int = VWAP_BARS, price: str = "ha_close") -> WindowColumns:
    """Define ``vwap``. Each sum skips nulls independently, and a zero-volume frame gives 0."""
    frame = trailing_window(length)
    volume = col("volume").cast("double")
    turnover = F.sum(col(price) * volume).over(frame)
    return WindowColumns(
        {"vwap": ratio_or_numerator(turnover, F.sum(volume).over(frame))}, length - 1
    )


def partial_sma_frames(
    length: int = DEFAULT_INTERVAL + 1, price: str = "ha_close"
) -> WindowColumns:
    """Define the indicator table's ``sma_partial``: the mean of the frame's non-null prices."""
    return WindowColumns(
        {"sma_partial": avg(price).over(trailing_window(length))}, length - 1
    )


def strict_sma_frames(
    length: int = DEFAULT_INTERVAL, price: str = "ha_close"
) -> WindowColumns:
    """Define the chart's ``sma``, which is null unless the frame has ``length`` non-null prices."""
    frame = trailing_window(length)
    is_full = count(price).over(frame) == length
    return WindowColumns({"sma": when(is_full, avg(price).over(frame))}, length - 1)


def wide_vwap(length: int, price: str = "ha_close") -> RollingColumn:
    """Return the wide-frame equivalent of ``vwap_frames``."""
    volume = col("volume").cast("double")
    return RollingColumn(length, [col(price) * volume, volume], ratio_or_numerator)


def wide_partial_sma(length: int, price: str = "ha_close") -> RollingColumn:
    """Return the wide-frame equivalent of ``partial_sma_frames``."""
    return RollingColumn(length, _sum_and_count(price), try_divide)


def wide_strict_sma(length: int, price: str = "ha_close") -> RollingColumn:
    """Return the wide-frame equivalent of ``strict_sma_frames``."""
    return RollingColumn(
        length, _sum_and_count(price), lambda total, n: when(n == length, total / n)
    )


def with_vwap(
    bars: DataFrame, length: int = VWAP_BARS, price: str = "ha_close"
) -> DataFrame:
    """Add ``vwap`` over the last ``length`` bars, without a daily reset."""
    if length > NARROW_FRAME_ROWS:
        return add_rolling(bars, {"vwap": wide_vwap(length, price)})
    return add_window_columns(bars, vwap_frames(length, price))


def with_moving_averages(
    bars: DataFrame, interval: int = DEFAULT_INTERVAL, price: str = "ha_close"
) -> DataFrame:
    """Add ``sma`` over exactly ``interval`` bars and ``sma_partial`` over up to ``interval + 1``."""
    if interval > NARROW_FRAME_ROWS:
        partial = wide_partial_sma(interval + 1, price)
        strict = wide_strict_sma(interval, price)
        return add_rolling(bars, {"sma_partial": partial, "sma": strict})
    return add_window_columns(
        bars,
        partial_sma_frames(interval + 1, price),
        strict_sma_frames(interval, price),
    )


def with_session_vwap(bars: DataFrame, price: str = "ha_close") -> DataFrame:
    """Add cumulative intraday ``day_volume`` and ``session_vwap`` over bars with price and volume.

    A series has at most 86,400 bars a day, which bounds the window partition size.
    """
    day_window = Window.partitionBy("_day", "series").orderBy("ts")
    running_window = day_window.rowsBetween(Window.unboundedPreceding, 0)
    valid_volume = when(
        isnotnull(price) & (col("volume") > 0), col("volume")
    ).otherwise(0)
    return (
        bars.withColumn("_day", trade_date())
        .withColumns(
            {
                "day_volume": F.sum(valid_volume).over(running_window),
                "_turnover": F.sum(valid_volume * col(price)).over(running_window),
            }
        )
        .withColumn("session_vwap", try_divide("_turnover", "day_volume"))
        .drop("_day", "_turnover")
    )


def _sum_and_count(price: str) -> list[Column]:
    return [col(price).cast("double"), isnotnull(price).cast("long")]
