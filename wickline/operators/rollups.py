"""Hourly, daily, weekly and monthly rollups of bars.

Once a series is aggregated to one row per hour or day, its row count is bounded by the calendar,
so windows can safely be partitioned by series alone.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    floor,
    hour,
    inline,
    isnotnull,
    lag,
    last,
    least,
    lit,
    log,
    row_number,
    struct,
    trunc,
    try_divide,
    year,
)

from wickline.functions.aggregates import earliest, latest
from wickline.functions.clock import floor_time, trade_date, week_start
from wickline.operators.averages import DEFAULT_INTERVAL
from wickline.operators.prepare import with_trade_date
from wickline.plans.smoothing import Average, add_averages
from wickline.plans.timeline import Timeline

_DAILY_TIMELINE = Timeline(keys=("series",), order="trade_date", block_of=year)


def daily_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by trade date."""
    return Window.partitionBy("series").orderBy("trade_date")


def resample(bars: DataFrame) -> DataFrame:
    """Resample bars to hourly, daily and weekly candles, labelled by ``grain``.

    Weeks start on Monday. The input is scanned once: daily and weekly candles are rolled up from
    the hourly ones.
    """
    hourly = (
        bars.withColumns({"hour": floor_time("ts", "1 hour"), "n_bars": lit(1)})
        .groupBy("series", "hour")
        .agg(*_candle_aggregates())
        .withColumnRenamed("hour", "ts")
    )
    period_starts = {"hour": col("ts"), "day": trade_date(), "week": week_start()}
    periods = array(
        *(
            struct(
                lit(grain).alias("grain"), start.cast("timestamp_ntz").alias("start_ts")
            )
            for grain, start in period_starts.items()
        )
    )
    exploded = hourly.select("*", inline(periods))
    return exploded.groupBy("series", "grain", "start_ts").agg(*_candle_aggregates())


def daily_closes(bars: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the last positive close and the previous daily close per series and date with bars.

    ``day_close`` is null on dates without a positive close. ``prev_day_close`` is the most recent
    earlier non-null ``day_close``, regardless of age, and is null on the first date.
    """
    prior_days_window = daily_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        bars.groupBy("series", *extra_keys, trade_date().alias("trade_date"))
        .agg(latest("close", where=col("close") > 0).alias("day_close"))
        .withColumn(
            "prev_day_close",
            last("day_close", ignorenulls=True).over(prior_days_window),
        )
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute ``log_return`` for each row of ``daily_closes``, or null if either close is missing."""
    log_return = log(col("day_close") / col("prev_day_close"))
    return daily_closes(bars).select(
        "series", "trade_date", log_return.alias("log_return")
    )


def average_daily_range(bars: DataFrame, days: int = DEFAULT_INTERVAL) -> DataFrame:
    """Compute the daily high-low range and its rolling mean over up to ``days`` dates per series.

    Only dates with bars count. Bars with a non-positive low or a high below the low are excluded.
    """
    rolling_window = daily_window().rowsBetween(1 - days, 0)
    return (
        bars.filter("low > 0 AND high >= low")
        .groupBy("series", trade_date().alias("trade_date"))
        .agg(F.max("high").alias("day_high"), F.min("low").alias("day_low"))
        .withColumn("day_range", col("day_high") - col("day_low"))
        .withColumn("avg_daily_range", avg("day_range").over(rolling_window))
        .withColumn("n_days", count("*").over(rolling_window))
    )


def relative_volume(bars: DataFrame, days: int = DEFAULT_INTERVAL) -> DataFrame:
    """Compare hourly volume with the mean for the same hour over the previous ``days`` days."""
    hour_window = Window.partitionBy("series", "clock_hour").orderBy("trade_date")
    return (
        bars.filter("volume >= 0")
        .groupBy(
            "series", trade_date().alias("trade_date"), hour("ts").alias("clock_hour")
        )
        .agg(F.sum("volume").alias("volume"))
        .withColumn(
            "usual_volume", avg("volume").over(hour_window.rowsBetween(-days, -1))
        )
        .withColumn("relative_volume", try_divide("volume", "usual_volume"))
    )


def volume_profile(
    bars: DataFrame, bins: int = 20, price: str = "ha_close"
) -> DataFrame:
    """Aggregate volume into ``bins`` equal-width price bins per series and month.

    Volume is pre-aggregated by price, so each monthly window partition holds one row per distinct
    price rather than one per bar.
    """
    month_window = Window.partitionBy("series", "month_start")
    volume_rank_window = month_window.orderBy(desc("volume"), "price_bin")
    lo, hi = col("lo"), col("hi")
    unclamped_bin = floor(try_divide(bins * (col(price) - lo), hi - lo))
    price_bin = least(coalesce(unclamped_bin, lit(0)), lit(bins - 1)).cast("int")
    return (
        bars.filter((col(price) > 0) & (col("volume") > 0))
        .groupBy("series", trunc(trade_date(), "month").alias("month_start"), price)
        .agg(F.sum("volume").alias("volume"))
        .withColumns(
            {
                "lo": F.min(price).over(month_window),
                "hi": F.max(price).over(month_window),
            }
        )
        .groupBy("series", "month_start", "lo", "hi", price_bin.alias("price_bin"))
        .agg(F.sum("volume").alias("volume"))
        .select(
            "series",
            "month_start",
            "price_bin",
            (lo + col("price_bin") * (hi - lo) / bins).alias("bin_low"),
            "volume",
            (col("volume") / F.sum("volume").over(month_window)).alias("volume_share"),
            (row_number().over(volume_rank_window) == 1).alias("is_peak"),
        )
    )


def with_daily_ema(
    bars: DataFrame, span: int = DEFAULT_INTERVAL, price: str = "ha_close"
) -> DataFrame:
    """Add the EMA of end-of-day prices as of the series' previous trade date, along with that date.

    All bars must have a non-null price.
    """
    dated_bars = with_trade_date(bars)
    daily_prices = dated_bars.groupBy("series", "trade_date").agg(
        latest(price).alias("last_price")
    )
    lagged_ema = add_averages(
        daily_prices, {"ema": Average.of_span("last_price", span)}, _DAILY_TIMELINE
    ).select(
        "series",
        "trade_date",
        lag("trade_date").over(daily_window()).alias("daily_date"),
        lag("ema").over(daily_window()).alias("daily_ema"),
    )
    joined = dated_bars.join(lagged_ema, ["series", "trade_date"], "left")
    return joined.select(*bars.columns, "daily_date", "daily_ema")


def _candle_aggregates() -> list[Column]:
    """Return aggregate expressions that roll candles up to a coarser grain, ignoring nulls."""
    return [
        earliest("open", where=isnotnull("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        latest("close", where=isnotnull("close")).alias("close"),
        F.sum("volume").alias("volume"),
        latest("open_interest", where=isnotnull("open_interest")).alias(
            "open_interest"
        ),
        F.sum("n_bars").alias("n_bars"),
    ]
