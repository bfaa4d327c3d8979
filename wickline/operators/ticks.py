"""Aggregate trade ticks into bars. Delivery is at-least-once, and duplicates are identical rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from wickline.functions.aggregates import sum_or_zero
from wickline.functions.clock import floor_time, trade_date
from wickline.functions.prices import finite_or_null
from wickline.operators.prepare import with_series_key
from wickline.plans.timeline import (
    BLOCK,
    WindowColumns,
    Timeline,
    MergeableAggregate,
    add_window_columns,
    add_running_aggregates,
)
from wickline.schemas import BAR_SCHEMA

BAR_LENGTH = "15 minutes"


def tick_rejection_reason() -> Column:
    """Return the reason a tick fails validation, or null if it is valid."""
    has_valid_price = coalesce(finite_or_null("price") > 0, lit(False))
    has_valid_quantity = coalesce(col("quantity") > 0, lit(False))
    return when(~has_valid_price, "bad_price").when(~has_valid_quantity, "bad_quantity")


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return the deduplicated ticks that have no ``tick_rejection_reason``."""
    return (
        ticks.filter(tick_rejection_reason().isNull()).drop("published_at").distinct()
    )


def rejected_ticks(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the deduplicated ticks that ``ticks_to_bars`` rejects, each with its ``reason``."""
    listed_instruments = instruments.select(
        "instrument_id", lit(True).alias("is_listed")
    )
    reason = coalesce(
        tick_rejection_reason(), when(isnull("is_listed"), "unlisted_instrument")
    )
    return (
        ticks.join(listed_instruments, "instrument_id", "left")
        .select(*ticks.columns, reason.alias("reason"))
        .filter(isnotnull("reason"))
        .distinct()
    )


def aggregate_ticks(ticks: DataFrame, length: str = BAR_LENGTH) -> DataFrame:
    """Aggregate valid, deduplicated ticks into one bar per ``instrument_id`` and time bucket.

    ``ts`` is the start of the bucket. Trades in the same microsecond are ordered by ``tick_id``.
    """
    trade = struct("ts", "tick_id", "price")
    open_interest = when(
        isnotnull("open_interest"), struct("ts", "tick_id", "open_interest")
    )
    return (
        ticks.withColumn("start_ts", floor_time("ts", length))
        .groupBy("instrument_id", "start_ts")
        .agg(
            F.min(trade)["price"].alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max(trade)["price"].alias("close"),
            F.sum("quantity").alias("volume"),
            F.max(open_interest)["open_interest"].alias("open_interest"),
            count("*").alias("n_ticks"),
        )
        .withColumnRenamed("start_ts", "ts")
    )


def ticks_to_bars(
    ticks: DataFrame, instruments: DataFrame, length: str = BAR_LENGTH
) -> DataFrame:
    """Build bars for the listed instruments in the vendor's bar schema, plus ``n_ticks``."""
    enriched_bars = aggregate_ticks(filter_valid_ticks(ticks), length).join(
        instruments, "instrument_id"
    )
    return enriched_bars.select(*BAR_SCHEMA.names, "n_ticks")


def signed_trade_flow(ticks: DataFrame, length: str = BAR_LENGTH) -> DataFrame:
    """Compute buy/sell volume and the running daily balance per ``instrument_id`` and time bucket.

    Trades are signed by the tick rule: an uptick is a buy, a downtick is a sell, and an unchanged
    price keeps the previous trade's side. Trades before the first price change are unsigned.
    Buckets are processed independently, so a task never holds more than one bucket of an
    instrument's trades.
    """
    timeline = Timeline(("instrument_id",), "turn", lambda _: floor_time("ts", length))
    sort_key = struct("ts", "tick_id").alias("turn")
    trades = timeline.label(filter_valid_ticks(ticks)).select(
        BLOCK, "instrument_id", sort_key, "price", "quantity"
    )
    price_change = WindowColumns(
        {"change": col("price") - lag("price").over(timeline.window)}, before=1
    )
    price_move = when(
        col("change") != 0, struct("turn", (col("change") > 0).alias("is_up"))
    )
    with_changes = add_window_columns(
        timeline.split_once(trades), price_change, timeline=timeline
    )
    is_buy = col("last_move.is_up")
    side_conditions = {
        "buy_volume": is_buy,
        "sell_volume": ~is_buy,
        "unsigned_volume": is_buy.isNull(),
    }
    day_window = Window.partitionBy("instrument_id", trade_date("start_ts")).orderBy(
        "start_ts"
    )
    return (
        add_running_aggregates(
            with_changes, {"last_move": MergeableAggregate(F.max, price_move)}, timeline
        )
        .groupBy("instrument_id", col(BLOCK).alias("start_ts"))
        .agg(
            *(
                sum_or_zero(when(condition, col("quantity"))).alias(name)
                for name, condition in side_conditions.items()
            )
        )
        .withColumn(
            "day_balance",
            F.sum(col("buy_volume") - col("sell_volume")).over(day_window),
        )
    )


def reconcile_bars_with_ticks(
    bars: DataFrame, ticks: DataFrame, instruments: DataFrame, length: str = BAR_LENGTH
) -> DataFrame:
    """Reconcile prepared bars with captured ticks for each series and time bucket with trades.

    The tick capture may be incomplete, so only trades the bars cannot account for are flagged.
    """
    tick_summary = with_series_key(
        ticks_to_bars(ticks, instruments, length)
    ).selectExpr(
        "series",
        "ts AS start_ts",
        "low AS tick_low",
        "high AS tick_high",
        "volume AS tick_volume",
    )
    bar_summary = (
        bars.withColumn("start_ts", floor_time("ts", length))
        .groupBy("series", "start_ts")
        .agg(
            F.min("low").alias("bar_low"),
            F.max("high").alias("bar_high"),
            F.sum("volume").alias("bar_volume"),
            count("*").alias("n_bars"),
        )
    )
    status = (
        when(isnull("n_bars"), "no_bar")
        .when(expr("tick_low < bar_low OR tick_high > bar_high"), "outside_range")
        .when(expr("tick_volume > bar_volume"), "over_volume")
        .otherwise("ok")
    )
    joined = tick_summary.join(bar_summary, ["series", "start_ts"], "left")
    return joined.withColumn("status", status).drop("n_bars")
