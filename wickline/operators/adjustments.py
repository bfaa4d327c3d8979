"""Back-adjust bars for splits and dividends so that indicators do not jump on an ex-date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    isnotnull,
    last,
    lit,
    product,
)

from wickline.functions.aggregates import latest
from wickline.operators.prepare import with_series_key, with_trade_date
from wickline.plans.joins import join_lookup
from wickline.schemas import ACTION_SCHEMA, PRICE_COLUMNS, require_columns

_DAY_KEY = ["series", "trade_date"]


def adjust_bars(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Back-adjust prepared bars for corporate actions and add the applied ``price_factor``.

    Volume becomes a double and is adjusted for splits only. Nulls are preserved.
    """
    with_factors = join_lookup(
        with_trade_date(bars), daily_adjustment_factors(bars, actions), _DAY_KEY
    )
    prices = {name: col(name) * col("price_factor") for name in PRICE_COLUMNS}
    adjusted = with_factors.withColumns(
        {**prices, "volume": col("volume") * col("volume_factor")}
    )
    return adjusted.select(*bars.columns, "price_factor")


def daily_adjustment_factors(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute the cumulative ``price_factor`` and ``volume_factor`` of later actions per series and day.

    ``actions`` is not deduplicated, and each row may be a split, a dividend or both. A
    ``split_ratio`` of 2 is a 2-for-1 split. A ``dividend`` scales earlier prices by
    ``1 - dividend / close``, using the last positive close before the ex-date; it is ignored if there
    is no such close or the dividend is at least that large. Ratios and dividends that are not
    positive and finite are also ignored, as are rows without an ex-date.
    """
    require_columns(actions, ACTION_SCHEMA.names, "the actions")
    ratio, dividend = (
        expr(f"if({name} > 0 AND {name} < double('inf'), double({name}), NULL)")
        for name in ("split_ratio", "dividend")
    )
    daily_actions = (
        with_series_key(actions.filter(isnotnull("ex_date")))
        .groupBy("series", col("ex_date").cast("date").alias("trade_date"))
        .agg(product(ratio).alias("ratio"), collect_list(dividend).alias("dividends"))
    )
    daily_close = latest("close", col("close") > 0).alias("close")
    daily_bars = (
        with_trade_date(bars)
        .groupBy(*_DAY_KEY)
        .agg(daily_close, count("*").alias("n_bars"))
    )

    # These windows have one row per day, so partition size is bounded by the number of days.
    series_window = Window.partitionBy("series")
    one = lit(1.0)
    earlier_days, later_days = (
        series_window.orderBy(order("trade_date")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        for order in (asc, desc)
    )
    dividend_factor = expr(
        """aggregate(coalesce(sort_array(dividends), array()), 1D,
            (share, paid) -> share * if(last_close > paid, 1 - paid / last_close, 1))"""
    )
    return (
        daily_bars.join(daily_actions, _DAY_KEY, "full")
        .withColumn("last_close", last("close", ignorenulls=True).over(earlier_days))
        .withColumn("factor", dividend_factor / coalesce("ratio", one))
        .withColumn("price_factor", coalesce(product("factor").over(later_days), one))
        .withColumn("volume_factor", coalesce(product("ratio").over(later_days), one))
        .filter(isnotnull("n_bars"))
        .select(*_DAY_KEY, "price_factor", "volume_factor")
    )
