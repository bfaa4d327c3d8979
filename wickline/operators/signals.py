"""Signal events and episodes derived from indicators. All operators take prepared market bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    isnotnull,
    lag,
    lit,
    nullif,
    signum,
    when,
)

from wickline.functions.aggregates import earliest, latest
from wickline.functions.clock import trade_date
from wickline.functions.prices import classify_rsi_zone
from wickline.operators.averages import DEFAULT_INTERVAL
from wickline.operators.candles import with_heikin_ashi, with_volume_direction
from wickline.operators.indicators import series_indicators
from wickline.operators.macd import with_macd
from wickline.operators.prepare import (
    filter_priced_bars,
    filter_valid_bars,
    with_smoothed_close,
)
from wickline.operators.rollups import daily_window
from wickline.operators.rsi import cutler_rsi_frames, with_cutler_rsi, with_rsi_zone
from wickline.plans.runs import collapse_runs
from wickline.plans.scratch import materialize
from wickline.plans.sliding import add_lookbacks
from wickline.plans.timeline import (
    SERIES_TIMELINE,
    WindowColumns,
    Timeline,
    MergeableAggregate,
    add_window_columns,
)
from wickline.schemas import BAR_KEY

# Differences below these tolerances are treated as floating-point noise, not signals.
PRICE_TOLERANCE = 1e-7
RSI_TOLERANCE = 1e-9


def macd_direction(histogram: str = "macd_hist") -> Column:
    """Return ``'bullish'`` or ``'bearish'`` from the histogram's sign, or null if it is near zero."""
    value = col(histogram)
    return when(value > PRICE_TOLERANCE, "bullish").when(
        value < -PRICE_TOLERANCE, "bearish"
    )


def macd_crossovers(bars: DataFrame, interval: int = DEFAULT_INTERVAL) -> DataFrame:
    """Return the bars where the MACD line crosses its signal line."""
    directional_bars = (
        with_macd(SERIES_TIMELINE.split(filter_priced_bars(bars)), interval)
        .withColumn("direction", macd_direction())
        .filter(isnotnull("direction"))
    )
    value_columns = ("close", "macd", "macd_hist")
    runs = collapse_runs(
        directional_bars,
        "direction",
        {name: MergeableAggregate(earliest, name) for name in value_columns},
    )
    crossovers = runs.filter("NOT opens_series")
    return crossovers.selectExpr(
        "series", "start_ts AS ts", "direction", *value_columns
    )


def channel_breakouts(
    bars: DataFrame, lookbacks: Sequence[int] = (1, 4, 52)
) -> DataFrame:
    """Return one row per valid bar and lookback (``weeks``) where the close breaks the channel.

    The channel is the lookback's high-low range. ``volume_ratio`` is the bar's volume divided by
    the lookback's mean volume. Negative volumes are treated as null.
    """
    volume = when(col("volume") >= 0, col("volume").cast("double")).alias("volume")
    aggregates = {
        "high": MergeableAggregate(F.max, col("high")),
        "low": MergeableAggregate(F.min, col("low")),
        "bars": MergeableAggregate(F.sum, F.expr("1L")),
        "volume": MergeableAggregate(F.sum, col("volume")),
        "volumes": MergeableAggregate(F.sum, isnotnull("volume").cast("long")),
    }
    valid_bars = filter_valid_bars(bars).select(
        *BAR_KEY, "high", "low", "close", volume
    )
    channel_exprs = (
        f"""struct({n} AS weeks, if(close > high_{n}, 'up', 'down') AS direction, close,
            high_{n} AS channel_high, low_{n} AS channel_low, bars_{n} AS n_bars,
            try_divide(volume, try_divide(volume_{n}, volumes_{n})) AS volume_ratio)"""
        for n in sorted(set(lookbacks))
    )
    return (
        add_lookbacks(valid_bars, aggregates, lookbacks)
        .selectExpr(*BAR_KEY, f"inline(array({', '.join(channel_exprs)}))")
        .filter("close > channel_high OR close < channel_low")
    )


def rsi_zone_episodes(bars: DataFrame, length: int = DEFAULT_INTERVAL) -> DataFrame:
    """Return runs of consecutive overbought or oversold bars, each with its most extreme RSI."""
    with_zones = with_rsi_zone(
        with_cutler_rsi(SERIES_TIMELINE.split(with_smoothed_close(bars)), length)
    )
    runs = collapse_runs(
        with_zones.withColumn("rsi_zone", nullif("rsi_zone", lit("neutral"))),
        "rsi_zone",
        {
            "highest": MergeableAggregate(F.max, "rsi"),
            "lowest": MergeableAggregate(F.min, "rsi"),
        },
    )
    extreme_rsi_expr = "if(rsi_zone = 'overbought', highest, lowest) AS extreme_rsi"
    return runs.selectExpr(
        "series", "start_ts", "end_ts", "rsi_zone", "n_bars", extreme_rsi_expr
    )


def rsi_alerts(
    bars: DataFrame, length: int = DEFAULT_INTERVAL, history: DataFrame | None = None
) -> DataFrame:
    """Return the bars where a series enters the overbought or oversold zone.

    ``history`` provides ``ha_close`` for the preceding ``length + 1`` bars of each series.
    """
    rsi = cutler_rsi_frames(length).columns["rsi"]
    rsi_columns = WindowColumns(
        {"rsi": rsi, "prev_rsi": lag(rsi).over(SERIES_TIMELINE.window)},
        before=length + 1,
    )
    with_zones = with_rsi_zone(
        add_window_columns(with_smoothed_close(bars), rsi_columns, history=history)
    )
    zone_changed = ~equal_null("rsi_zone", classify_rsi_zone(col("prev_rsi")))
    return (
        with_zones.filter(zone_changed)
        .filter("rsi_zone <> 'neutral'")
        .select(*BAR_KEY, "rsi_zone", "rsi")
    )


def candle_trend_runs(bars: DataFrame) -> DataFrame:
    """Return runs of same-direction Heikin-Ashi candles, with the move from first open to last close."""
    runs = collapse_runs(
        with_volume_direction(with_heikin_ashi(SERIES_TIMELINE.split(bars))),
        "volume_direction",
        {
            "opened": MergeableAggregate(earliest, "ha_open"),
            "closed": MergeableAggregate(latest, "ha_close"),
        },
    )
    return runs.selectExpr(
        "series",
        "start_ts",
        "end_ts",
        "volume_direction AS direction",
        "n_bars",
        "closed - opened AS net_move",
    )


def rsi_divergence(
    bars: DataFrame, shoulder: int = 3, length: int = DEFAULT_INTERVAL
) -> DataFrame:
    """Find lower troughs with a higher RSI (bullish) and higher peaks with a lower RSI (bearish).

    A trough is strictly below, and a peak strictly above, the ``shoulder`` bars on each side. All
    of those bars must have a non-null price.
    """
    price = col("ha_close")
    offsets = [offset for offset in range(-shoulder, shoulder + 1) if offset]
    signs = [
        signum(lag(price, offset).over(SERIES_TIMELINE.window) - price)
        for offset in offsets
    ]
    # 1 for a trough, -1 for a peak, in between or null for other bars.
    pivot_sign = WindowColumns(
        {"sign": sum(signs[1:], signs[0]) / len(signs)}, before=shoulder, after=shoulder
    )
    pivots = materialize(
        add_window_columns(
            with_smoothed_close(bars), cutler_rsi_frames(length), pivot_sign
        )
        .filter("abs(sign) = 1")
        .selectExpr(*BAR_KEY, "int(sign) AS sign", "ha_close", "rsi")
    )

    pivot_timeline = Timeline(keys=("series", "sign"))
    lag_columns = {
        f"prev_{name}": lag(name).over(pivot_timeline.window)
        for name in ("ts", "ha_close", "rsi")
    }
    return (
        add_window_columns(
            pivots, WindowColumns(lag_columns, before=1), timeline=pivot_timeline
        )
        .filter(
            f"sign * (ha_close - prev_ha_close) < 0 AND sign * (rsi - prev_rsi) > {RSI_TOLERANCE}"
        )
        .withColumn("direction", F.expr("if(sign > 0, 'bullish', 'bearish')"))
        .select(*BAR_KEY, "direction", "ha_close", "rsi", *lag_columns)
    )


def indicator_screener(
    merged_bars: DataFrame, interval: int = DEFAULT_INTERVAL
) -> DataFrame:
    """Count the bullish indicators at each series' last priced bar of the day.

    The four indicators are the smoothed close relative to VWAP and to SMA, the MACD line and the
    MACD histogram. ``is_new_pick`` marks the first day of each run in which all four are bullish.
    Index bars must already include their constituents' volume.
    """
    value_columns = ("close", "vwap", "sma_partial", "macd", "macd_hist")
    signal_exprs = ("close - vwap", "close - sma_partial", "macd", "macd_hist")
    n_bullish = sum(
        when(F.expr(expr) > PRICE_TOLERANCE, 1).otherwise(0) for expr in signal_exprs
    )
    n_signals = lit(len(signal_exprs))
    return (
        series_indicators(merged_bars, interval)
        .filter(isnotnull("close"))
        .groupBy("series", trade_date().alias("trade_date"))
        .agg(
            F.max("ts").alias("ts"),
            *(latest(name).alias(name) for name in value_columns),
        )
        .withColumn("n_bullish", n_bullish)
        .withColumn("prev_n_bullish", lag("n_bullish").over(daily_window()))
        .withColumn(
            "is_new_pick",
            equal_null("n_bullish", n_signals)
            & ~equal_null("prev_n_bullish", n_signals),
        )
    )
