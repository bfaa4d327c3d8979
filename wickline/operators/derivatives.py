"""Option chains and open interest. A chain is all options with the same underlying and expiry."""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lag,
    lit,
    pandas_udf,
    struct,
    try_divide,
    when,
)

from wickline.functions import black_scholes
from wickline.functions.aggregates import latest, sum_or_zero
from wickline.functions.clock import seconds_between, trade_date
from wickline.functions.prices import is_finite
from wickline.operators.prepare import filter_by_type, option_bars, join_instruments
from wickline.operators.rollups import daily_window
from wickline.operators.sentiment import flow_aggregates, option_flow
from wickline.schemas import BAR_KEY, CALL, FUTURE, OPTIONS, PUT

CHAIN = ("underlying_id", "expiry")

EXPIRES_AT = "CAST(expiry AS TIMESTAMP_NTZ) + INTERVAL '15:30' HOUR TO MINUTE"
_SECONDS_PER_YEAR = 365 * 24 * 3600


def get_chain_options(instruments: DataFrame) -> DataFrame:
    """Return the listed options with a non-null underlying and expiry."""
    return option_bars(instruments).dropna(subset=list(CHAIN))


def chain_sentiment(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute option flow and the volume and open-interest put-call ratios per chain and timestamp."""

    def put_call_ratio(metric: str) -> Column:
        puts, calls = (
            sum_or_zero(
                when((col("instrument_type") == side) & (col(metric) > 0), col(metric))
            )
            for side in (PUT, CALL)
        )
        return try_divide(puts, calls)

    return (
        join_instruments(option_flow(bars), get_chain_options(instruments), *CHAIN)
        .groupBy(*CHAIN, "ts")
        .agg(
            count("*").alias("n_options"),
            *flow_aggregates(),
            put_call_ratio("volume").alias("volume_ratio"),
            put_call_ratio("open_interest").alias("oi_ratio"),
        )
    )


def open_interest_buildup(bars: DataFrame) -> DataFrame:
    """Classify each derivative's trading day by the daily changes in close and open interest."""
    price_change = col("price_change")
    oi_change = col("oi_change")
    buildup = (
        when((price_change == 0) | (oi_change == 0), "flat")
        .when((price_change > 0) & (oi_change > 0), "long_buildup")
        .when(oi_change > 0, "short_buildup")
        .when(price_change > 0, "short_covering")
        .otherwise("long_unwinding")
    )
    return (
        filter_by_type(bars, *OPTIONS, FUTURE)
        .where("close > 0 AND open_interest > 0")
        .groupBy("series", trade_date().alias("trade_date"))
        .agg(latest("close").alias("close"), latest("open_interest").alias("interest"))
        .select(
            "series",
            "trade_date",
            (col("close") - lag("close").over(daily_window())).alias("price_change"),
            (col("interest") - lag("interest").over(daily_window())).alias("oi_change"),
        )
        .where(price_change.isNotNull())
        .withColumn("buildup", buildup)
    )


def max_pain(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Find the strike that minimizes the payout to option holders at expiry, per chain and day.

    The payout is piecewise linear in the settlement price, so two running sums over the chain's
    strikes evaluate it at every candidate strike without a self-join.
    """
    daily_oi = (
        option_bars(bars)
        .where("open_interest >= 0")
        .groupBy("series", "instrument_type", trade_date().alias("trade_date"))
        .agg(latest("open_interest").cast("double").alias("interest"))
    )
    contracts = get_chain_options(instruments).where(is_finite("strike"))
    chain_day_key = (*CHAIN, "trade_date")
    oi_by_strike = (
        join_instruments(daily_oi, contracts, *CHAIN, "strike")
        .groupBy(*chain_day_key, "strike")
        .agg(
            count("*").alias("n_options"),
            *(
                sum_or_zero(
                    when(col("instrument_type") == side, col("interest"))
                ).alias(side)
                for side in OPTIONS
            ),
        )
    )

    def compute_payout(side: str, strike_order: Column) -> Column:
        strike_window = Window.partitionBy(*chain_day_key).orderBy(strike_order)
        in_the_money_oi = F.sum(side).over(
            strike_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        strike_step = F.abs(col("strike") - lag("strike").over(strike_window))
        return coalesce(
            F.sum(in_the_money_oi * strike_step).over(strike_window), lit(0.0)
        )

    return (
        oi_by_strike.withColumn("to_calls", compute_payout(CALL, asc("strike")))
        .withColumn("payout", col("to_calls") + compute_payout(PUT, desc("strike")))
        .groupBy(*chain_day_key)
        .agg(
            F.sum("n_options").alias("n_options"),
            F.min(struct("payout", "strike")).alias("least"),
        )
        .selectExpr(
            *chain_day_key, "n_options", "least.strike AS pain_strike", "least.payout"
        )
    )


def implied_volatility(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute the Black-Scholes implied volatility ``iv`` of each unexpired option bar.

    ``iv`` is null if there is no solution. ``spot`` is the underlying's close at the same timestamp;
    bars without one are dropped.
    """
    priced_bars = bars.where("close > 0")
    contracts = get_chain_options(instruments).where(
        is_finite("strike") & (col("strike") > 0)
    )
    underlyings = instruments.join(
        contracts.selectExpr("underlying_id AS instrument_id").distinct(),
        "instrument_id",
    )
    spot_prices = join_instruments(
        priced_bars, underlyings, "instrument_id"
    ).selectExpr("instrument_id AS underlying_id", "ts", "close AS spot")

    @pandas_udf("double")
    def solve_iv(
        time_value: pd.Series,
        spot: pd.Series,
        strike: pd.Series,
        years_to_expiry: pd.Series,
    ) -> pd.Series:
        arrays = (
            column.to_numpy() for column in (time_value, spot, strike, years_to_expiry)
        )
        return pd.Series(black_scholes.implied_volatility(*arrays))

    years_to_expiry = seconds_between(col("ts"), expr(EXPIRES_AT)) / _SECONDS_PER_YEAR
    payoff_sign = when(col("instrument_type") == CALL, 1).otherwise(-1)
    intrinsic_value = greatest(payoff_sign * (col("spot") - col("strike")), lit(0.0))
    return (
        join_instruments(option_bars(priced_bars), contracts, *CHAIN, "strike")
        .where(years_to_expiry > 0)
        .join(spot_prices, ["underlying_id", "ts"])
        .select(
            *BAR_KEY,
            "close",
            "spot",
            "strike",
            solve_iv(
                col("close") - intrinsic_value, "spot", "strike", years_to_expiry
            ).alias("iv"),
        )
    )
