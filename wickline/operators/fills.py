"""Simulate order fills by replaying signals against historical trades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    isnotnull,
    lead,
    least,
    lit,
    struct,
)

from wickline.functions.clock import minute_of_day, trade_date
from wickline.operators.averages import DEFAULT_INTERVAL
from wickline.operators.joins import join_bar_features
from wickline.operators.prepare import with_series_key
from wickline.operators.signals import macd_crossovers
from wickline.operators.ticks import filter_valid_ticks
from wickline.plans.joins import join_lookup
from wickline.plans.scratch import materialize
from wickline.plans.timeline import (
    SERIES_TIMELINE,
    WindowColumns,
    Timeline,
    MergeableAggregate,
    add_window_columns,
    add_running_aggregates,
)
from wickline.schemas import BAR_KEY

_ORDER_KEY = ["series", "start_ts"]


def macd_orders(bars: DataFrame, interval: int = DEFAULT_INTERVAL) -> DataFrame:
    """Return one order per MACD crossover that has a next bar, whose timestamp is ``start_ts``."""
    bars = materialize(bars)
    next_bar_ts = WindowColumns(
        {"start_ts": lead("ts").over(SERIES_TIMELINE.window)}, after=1
    )
    start_times = add_window_columns(bars.select(*BAR_KEY), next_bar_ts).filter(
        isnotnull("start_ts")
    )
    return join_bar_features(
        macd_crossovers(bars, interval).drop("macd", "macd_hist"), start_times
    )


def fill_orders(
    orders: DataFrame, ticks: DataFrame, instruments: DataFrame, size: int = 1000
) -> DataFrame:
    """Add the ``filled`` quantity, average ``fill_price``, ``last_fill_ts`` and ``slippage``.

    An order has a ``series``, a unique ``start_ts``, a ``direction`` and a target price ``close``.
    It fills against the series' trades in time order until it reaches ``size`` units, the next
    order starts or the day ends. Orders on a day with no recorded trades for their series are dropped.
    """
    if size < 1:
        raise ValueError(f"an order needs at least one unit, not {size}")
    orders = materialize(orders)
    series_lookup = with_series_key(instruments).select("instrument_id", "series")
    capped_units = least("quantity", lit(size)).alias("units")
    trades = join_lookup(
        filter_valid_ticks(ticks), series_lookup, ["instrument_id"]
    ).select(*BAR_KEY, "tick_id", "price", capped_units)
    # Orders have a null tick_id, so they sort before trades with the same timestamp.
    events = (
        orders.selectExpr("series", "start_ts AS ts", "start_ts")
        .unionByName(trades, allowMissingColumns=True)
        .withColumns({"day": trade_date(), "turn": struct("ts", "tick_id")})
    )
    daily_timeline = _quarter_hour_timeline("series", "day")
    latest_order = {"start_ts": MergeableAggregate(F.max, col("start_ts"))}
    assigned = add_running_aggregates(
        daily_timeline.split_once(events), latest_order, daily_timeline
    )
    assigned = materialize(assigned.filter(isnotnull("units")))

    preceding_units = {"ahead": MergeableAggregate(F.sum, col("units"))}
    matched_trades = assigned.filter(isnotnull("start_ts"))
    fills = (
        add_running_aggregates(
            matched_trades,
            preceding_units,
            _quarter_hour_timeline(*_ORDER_KEY),
            inclusive=False,
        )
        .withColumn("taken", least("units", size - coalesce("ahead", lit(0))))
        .filter("taken > 0")
        .groupBy(*_ORDER_KEY)
        .agg(
            F.sum("taken").alias("filled"),
            expr("sum(taken * price) / sum(taken)").alias("fill_price"),
            F.max("ts").alias("last_fill_ts"),
        )
    )
    traded_days = assigned.select("series", "day").distinct()
    slippage = expr("if(direction = 'bullish', fill_price - close, close - fill_price)")
    return (
        orders.withColumn("day", trade_date("start_ts"))
        .join(traded_days, ["series", "day"], "semi")
        .join(fills, _ORDER_KEY, "left")
        .withColumns({"filled": coalesce("filled", lit(0)), "slippage": slippage})
        .select(*orders.columns, "filled", "fill_price", "last_fill_ts", "slippage")
    )


def _quarter_hour_timeline(*keys: str) -> Timeline:
    """Build an intraday timeline that limits a task to 15 minutes of a series at a time."""
    return Timeline(keys, "turn", lambda _: floor(minute_of_day() / 15))
