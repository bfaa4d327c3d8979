"""A continuous at-the-money straddle per underlying, built by rolling short-dated options."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lag, lit, struct, when

from wickline.functions.prices import is_finite
from wickline.operators.derivatives import CHAIN, EXPIRES_AT, get_chain_options
from wickline.operators.joins import asof_join
from wickline.operators.prepare import with_series_key
from wickline.plans.scratch import materialize
from wickline.plans.timeline import (
    WindowColumns,
    Timeline,
    MergeableAggregate,
    add_window_columns,
    add_running_aggregates,
)
from wickline.schemas import CALL, PUT

_UNDERLYING_TIMELINE = Timeline(keys=("underlying_id",))
_UNDERLYING_KEY = ["underlying_id", "ts"]


def continuous_straddle(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the nearest straddle per underlying and timestamp, with its cumulative ``profit``.

    A straddle is an unexpired call and put with the same expiry and strike. Both legs and the
    underlying must have a positive close at that timestamp. Candidates are ranked by earliest
    expiry, then distance from strike to ``spot``, then lowest strike and ids. The position always
    holds the top candidate; on a roll, the previous legs are sold at their latest closes.
    """
    closes = bars.filter("close > 0").select("series", "ts", "close")
    contracts = with_series_key(get_chain_options(instruments)).filter(
        is_finite("strike")
    )
    underlyings = with_series_key(instruments).selectExpr(
        "series", "instrument_id AS underlying_id"
    )
    legs = materialize(
        closes.join(contracts, "series").select(
            *CHAIN, "strike", "instrument_type", "instrument_id", "ts", "close"
        )
    )
    spots = closes.join(underlyings.join(contracts, "underlying_id", "semi"), "series")

    leg_ids = array("call_id", "put_id")
    lag_exprs = {"held": lag(leg_ids), "held_at": lag("straddle")}
    lag_columns = WindowColumns(
        {
            name: expr.over(_UNDERLYING_TIMELINE.window)
            for name, expr in lag_exprs.items()
        },
        1,
    )
    straddles = materialize(
        add_window_columns(
            _select_nearest_straddle(legs, spots),
            lag_columns,
            timeline=_UNDERLYING_TIMELINE,
        ).withColumn("is_roll", coalesce(col("held") != leg_ids, lit(False)))
    )
    pnl = coalesce(coalesce("sold_at", "straddle") - col("held_at"), lit(0.0))
    with_exit_prices = straddles.join(
        materialize(_roll_exit_prices(straddles.filter("is_roll"), legs)),
        _UNDERLYING_KEY,
        "left",
    )
    return add_running_aggregates(
        with_exit_prices,
        {"profit": MergeableAggregate(F.sum, pnl)},
        _UNDERLYING_TIMELINE,
    ).select(
        *_UNDERLYING_KEY,
        "spot",
        "expiry",
        "strike",
        "call_id",
        "put_id",
        "straddle",
        "is_roll",
        "profit"
    )


def _select_nearest_straddle(legs: DataFrame, spots: DataFrame) -> DataFrame:
    def lowest_id_leg(option_type: str) -> Column:
        return F.min(
            when(
                col("instrument_type") == option_type, struct("instrument_id", "close")
            )
        )

    candidate = struct(
        "expiry",
        F.expr("abs(strike - spot) AS distance"),
        "strike",
        F.expr("call.instrument_id AS call_id"),
        F.expr("put.instrument_id AS put_id"),
        F.expr("call.close + put.close AS straddle"),
    )
    return (
        legs.filter(col("ts") < F.expr(EXPIRES_AT))
        # Skew is bounded: each (underlying, timestamp) key has at most one row per option.
        .repartition(*_UNDERLYING_KEY)
        .groupBy(*_UNDERLYING_KEY, "expiry", "strike")
        .agg(lowest_id_leg(CALL).alias("call"), lowest_id_leg(PUT).alias("put"))
        .dropna(subset=["call", "put"])
        .join(spots.selectExpr(*_UNDERLYING_KEY, "close AS spot"), _UNDERLYING_KEY)
        .groupBy(*_UNDERLYING_KEY, "spot")
        .agg(F.min(candidate).alias("choice"))
        .select(*_UNDERLYING_KEY, "spot", "choice.*")
    )


def _roll_exit_prices(rolls: DataFrame, legs: DataFrame) -> DataFrame:
    """Compute ``sold_at`` per roll: the sum of the outgoing legs' latest closes, however stale."""
    sold_legs = rolls.select(*_UNDERLYING_KEY, explode("held").alias("series"))
    quotes = legs.withColumnRenamed("instrument_id", "series").join(
        sold_legs, "series", "semi"
    )
    priced_legs = asof_join(sold_legs, quotes, {"price": col("close")})
    return priced_legs.groupBy(*_UNDERLYING_KEY).agg(F.sum("price").alias("sold_at"))
