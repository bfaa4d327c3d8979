"""Relative strength index (RSI) variants: the indicator table's, Cutler's (for charts) and Wilder's."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, greatest, lag, lit, when

from wickline.functions.prices import OVERBOUGHT, OVERSOLD, classify_rsi_zone
from wickline.operators.averages import DEFAULT_INTERVAL, trailing_window
from wickline.plans.sliding import NARROW_FRAME_ROWS, RollingColumn, add_rolling
from wickline.plans.smoothing import Average, add_averages
from wickline.plans.timeline import (
    BLOCK,
    SERIES_TIMELINE,
    WindowColumns,
    add_window_columns,
)


def price_change_frames(price: str = "ha_close") -> WindowColumns:
    """Build the window columns ``prev_close``, ``change``, ``gain`` and ``loss``.

    Gain and loss are never negative or null: a null change counts as 0.
    """
    previous = lag(price).over(SERIES_TIMELINE.window)
    current = col(price)
    columns = {
        "prev_close": previous,
        "change": current - previous,
        "gain": greatest(current - previous, lit(0.0)),
        "loss": greatest(previous - current, lit(0.0)),
    }
    return WindowColumns(columns, before=1)


def table_rsi_frames(
    length: int = DEFAULT_INTERVAL + 1, price: str = "ha_close"
) -> WindowColumns:
    """Build ``rsi_table``: ``100 - 100 * total loss / (1 + mean gain)`` over up to ``length`` bars.

    This is not the standard RSI: it has no lower bound and depends on the price unit. It is 0 for
    a window with no price movement.
    """
    gain, loss = _gain_and_loss(price)
    window = trailing_window(length)
    rsi = _table_rsi(avg(gain).over(window), F.sum(loss).over(window))
    return WindowColumns({"rsi_table": rsi}, before=length)


def cutler_rsi_frames(
    length: int = DEFAULT_INTERVAL, price: str = "ha_close"
) -> WindowColumns:
    """Build ``rsi``: gains as a percentage of total price movement over ``length`` bars.

    It is null if the window is incomplete or has no price movement.
    """
    gain, loss = _gain_and_loss(price)
    window = trailing_window(length)
    is_full_window = F.row_number().over(SERIES_TIMELINE.window) >= length
    rsi = _gain_share(F.sum(gain).over(window), F.sum(loss).over(window))
    return WindowColumns({"rsi": when(is_full_window, rsi)}, before=length)


def wide_table_rsi(length: int) -> RollingColumn:
    """Build the large-window equivalent of ``table_rsi_frames``. Requires ``gain`` and ``loss``."""
    terms = [col("gain"), col("loss"), expr("1L")]
    return RollingColumn(
        length,
        terms,
        lambda total_gain, total_loss, n: _table_rsi(total_gain / n, total_loss),
    )


def wide_cutler_rsi(
    length: int, gain: str = "gain", loss: str = "loss"
) -> RollingColumn:
    """Build the large-window equivalent of ``cutler_rsi_frames``. Requires gain and loss columns."""

    def compute_rsi(total_gain: Column, total_loss: Column, n: Column) -> Column:
        return when(n == length, _gain_share(total_gain, total_loss))

    return RollingColumn(length, [col(gain), col(loss), expr("1L")], compute_rsi)


def with_price_change(bars: DataFrame, price: str = "ha_close") -> DataFrame:
    """Add ``prev_close``, ``change``, ``gain`` and ``loss``."""
    return add_window_columns(bars, price_change_frames(price))


def with_table_rsi(
    bars: DataFrame, length: int = DEFAULT_INTERVAL + 1, price: str = "ha_close"
) -> DataFrame:
    """Add the indicator table's ``rsi_table`` and the price change columns it is derived from."""
    if length > NARROW_FRAME_ROWS:
        return add_rolling(
            with_price_change(bars, price), {"rsi_table": wide_table_rsi(length)}
        )
    return add_window_columns(
        bars, price_change_frames(price), table_rsi_frames(length, price)
    )


def with_cutler_rsi(
    bars: DataFrame, length: int = DEFAULT_INTERVAL, price: str = "ha_close"
) -> DataFrame:
    """Add Cutler's simple-average ``rsi``, which is used for charts and ranges from 0 to 100."""
    if length > NARROW_FRAME_ROWS:
        change_columns = dict(zip(("_gain", "_loss"), _gain_and_loss(price)))
        with_changes = add_window_columns(
            SERIES_TIMELINE.split(bars), WindowColumns(change_columns, before=1)
        )
        with_rsi = add_rolling(
            with_changes, {"rsi": wide_cutler_rsi(length, *change_columns)}
        )
        return with_rsi.select(*dict.fromkeys([*bars.columns, "rsi"]))
    return add_window_columns(bars, cutler_rsi_frames(length, price))


def with_rsi_zone(
    df: DataFrame, low: float = OVERSOLD, high: float = OVERBOUGHT
) -> DataFrame:
    """Add ``rsi_zone`` based on the existing ``rsi`` column."""
    return df.withColumn("rsi_zone", classify_rsi_zone(col("rsi"), low, high))


def with_wilder_rsi(
    bars: DataFrame, length: int = DEFAULT_INTERVAL, price: str = "ha_close"
) -> DataFrame:
    """Add Wilder's ``avg_gain``, ``avg_loss`` and ``rsi``. All bars must have a non-null price.

    The averages are seeded with the simple mean of the first ``length`` changes and are null
    during the warm-up period.
    """
    row_number = F.row_number().over(SERIES_TIMELINE.window)
    cumulative_window = SERIES_TIMELINE.window.rowsBetween(Window.unboundedPreceding, 0)

    def seed_with_mean(change: Column) -> Column:
        initial_mean = F.sum(change).over(cumulative_window) / length
        return when(row_number > length + 1, change).when(
            row_number == length + 1, initial_mean
        )

    gain, loss = _gain_and_loss(price)
    inputs = WindowColumns(
        {"_gain": seed_with_mean(gain), "_loss": seed_with_mean(loss)},
        before=length + 1,
    )
    smoothed = add_averages(
        add_window_columns(SERIES_TIMELINE.split(bars), inputs),
        {
            "avg_gain": Average("_gain", 1 / length),
            "avg_loss": Average("_loss", 1 / length),
        },
    )
    rsi = _gain_share(col("avg_gain"), col("avg_loss"))
    return smoothed.withColumn("rsi", rsi).drop("_gain", "_loss", BLOCK)


def _gain_and_loss(price: str) -> tuple[Column, Column]:
    columns = price_change_frames(price).columns
    return columns["gain"], columns["loss"]


def _table_rsi(mean_gain: Column, total_loss: Column) -> Column:
    has_movement = mean_gain + total_loss > 0
    return when(has_movement, 100 - 100 * total_loss / (1 + mean_gain)).otherwise(0.0)


def _gain_share(gain: Column, loss: Column) -> Column:
    """Return ``100 * gain / (gain + loss)``, guarding against floating-point results above 100."""
    total = gain + loss
    return when(total > gain, 100 * gain / total).when(total > 0, 100.0)
