"""Backtest a daily list of picks as an equal-weight portfolio."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    product,
    signum,
    try_divide,
    when,
)

from wickline.functions.aggregates import latest
from wickline.functions.clock import trade_date
from wickline.operators.rollups import daily_window
from wickline.plans.scratch import materialize

TRANSACTION_COST = 0.001


def portfolio_backtest(
    bars: DataFrame, picks: DataFrame, cost: float = TRANSACTION_COST
) -> DataFrame:
    """Backtest ``picks`` net of transaction costs, with one row per date that has a positive close.

    ``picks`` has one row per ``series`` and ``trade_date``. At each close the portfolio rebalances
    to equal weights in that date's picks that have had a price so far, or to cash if there are none.
    Missing prices are forward-filled. ``turnover`` is the weight bought and sold, charged at
    ``cost`` per unit. ``equity`` starts at 1, and ``drawdown`` is its decline from the running peak.
    """
    closes = (
        bars.filter("close > 0")
        .groupBy("series", trade_date().alias("trade_date"))
        .agg(latest("close").alias("close"))
    )
    pick_flags = picks.select("series", "trade_date", lit(True).alias("is_picked"))
    series_days = materialize(closes.join(pick_flags, ["series", "trade_date"], "full"))

    # These unpartitioned windows only hold one row per date.
    date_window = Window.orderBy("trade_date")
    calendar = series_days.filter(isnotnull("close")).select("trade_date").distinct()
    calendar = calendar.withColumn("next_date", lead("trade_date").over(date_window))
    holdings = materialize(_build_holdings(series_days, calendar))
    totals = holdings.groupBy("trade_date").agg(
        count("*").alias("n_picks"), F.sum("growth").alias("total_growth")
    )
    daily_summary = materialize(
        calendar.join(totals, "trade_date", "left")
        .fillna(0, ["n_picks"])
        .withColumn(
            "next_weight", try_divide(lit(1), lead("n_picks").over(date_window))
        )
    )

    # Weight retained in a series across a rebalance does not count as turnover.
    drifted_weight = col("growth") / col("total_growth")
    retained_weights = (
        holdings.filter("stays")
        .join(daily_summary, "trade_date")
        .groupBy(col("next_date").alias("trade_date"))
        .agg(F.sum(least(drifted_weight, "next_weight")).alias("untraded"))
    )
    exposure = signum("n_picks")
    prev_exposure = lag(exposure, 1, 0.0).over(date_window)
    gross_growth = lag(try_divide("total_growth", "n_picks")).over(date_window)
    net_growth = (1 + col("day_return")) * (1 - cost * col("turnover"))
    peak_equity = greatest(F.max("equity").over(date_window), lit(1.0))
    return (
        daily_summary.join(retained_weights, "trade_date", "left")
        .select(
            "trade_date",
            "n_picks",
            coalesce(gross_growth - 1, lit(0.0)).alias("day_return"),
            (prev_exposure + exposure - 2 * coalesce("untraded", lit(0.0))).alias(
                "turnover"
            ),
        )
        .withColumn("turnover", greatest("turnover", lit(0.0)))
        .withColumn("equity", product(net_growth).over(date_window))
        .withColumn("drawdown", 1 - col("equity") / peak_equity)
    )


def _build_holdings(series_days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each priced pick's ``growth`` to the next date and whether it ``stays`` picked."""
    last_price = last("close", ignorenulls=True).over(daily_window())
    has_next_date = lead("trade_date").over(daily_window()) == col("next_date")
    next_close, is_picked_next = (
        when(has_next_date, lead(name).over(daily_window()))
        for name in ("close", "is_picked")
    )
    return (
        series_days.join(calendar, "trade_date")
        .withColumns(
            {"price": last_price, "next_close": next_close, "stays": is_picked_next}
        )
        .filter("is_picked AND price IS NOT NULL")
        .selectExpr("trade_date", "coalesce(next_close / price, 1D) AS growth", "stays")
    )
