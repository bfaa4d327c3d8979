"""Align bars with the exchange session calendar, ``trading_days``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    make_dt_interval,
    sequence,
    struct,
    when,
)

from wickline.functions.clock import seconds_between, trade_date, week_start
from wickline.operators.chart import series_extent
from wickline.operators.joins import asof_join
from wickline.plans.joins import repartition_across_cores
from wickline.schemas import BAR_KEY


def forward_fill_grid(
    bars: DataFrame, trading_days: DataFrame, minutes: int = 15
) -> DataFrame:
    """Forward-fill each series onto a regular session time grid, from its first bar to its last.

    ``close`` is the latest non-null close, including off-grid bars, and ``source_ts`` its timestamp.
    Grid timestamps without a matching bar are flagged ``is_missing`` and have a ``volume`` of 0.
    """
    step = make_dt_interval(mins=lit(minutes))
    grid = (
        trading_days.filter("opens_at < closes_at")
        .select(
            "closes_at", explode(sequence("opens_at", "closes_at", step)).alias("ts")
        )
        .filter("ts < closes_at")
        .select("ts", week_start().alias("week"))
        .distinct()
    )
    weeks = sequence(
        week_start("first_ts"), week_start("last_ts"), expr("INTERVAL 7 DAYS")
    )
    series_grid = (
        repartition_across_cores(
            series_extent(bars).withColumn("week", explode(weeks)), "series", "week"
        )
        .join(grid, "week")
        .filter("ts BETWEEN first_ts AND last_ts")
        .select(*BAR_KEY)
    )
    asof_columns = {
        "bar": struct("ts", "volume"),
        "quote": when(isnotnull("close"), struct("ts", "close")),
    }
    is_missing = col("bar.ts") != col("ts")
    return asof_join(series_grid, bars, asof_columns).select(
        *BAR_KEY,
        is_missing.alias("is_missing"),
        "quote.close",
        col("quote.ts").alias("source_ts"),
        when(is_missing, 0).otherwise(col("bar.volume")).alias("volume"),
    )


def session_times(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Return ``series``, ``ts`` and the session's ``closes_at`` for bars within a trading session."""
    dates = sequence(trade_date("opens_at"), trade_date("closes_at"))
    sessions = trading_days.select(
        "opens_at", "closes_at", explode(dates).alias("date")
    )
    return (
        bars.withColumn("date", trade_date())
        .join(sessions, "date")
        .filter("ts >= opens_at AND ts < closes_at")
        .select(*BAR_KEY, "closes_at")
    )


def session_gaps(bar_times: DataFrame) -> DataFrame:
    """Compute the gap from each ``session_times`` row to the series' next bar or the session close."""
    next_ts = lead("ts").over(Window.partitionBy("closes_at", "series").orderBy("ts"))
    end_ts = coalesce("next_ts", "closes_at")
    return (
        bar_times.distinct()
        .withColumn("next_ts", next_ts)
        .select(
            "series",
            col("ts").alias("start_ts"),
            end_ts.alias("end_ts"),
            seconds_between(col("ts"), end_ts).alias("gap_seconds"),
            isnull("next_ts").alias("until_close"),
        )
    )
