"""Backtests of indicator signals against subsequent prices. All operators take prepared market bars.

Signals use the smoothed close; returns and profits use the traded close, without transaction costs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    lead,
    lit,
    struct,
    when,
)

from wickline.functions.aggregates import earliest, latest, sum_or_zero
from wickline.functions.clock import week_start
from wickline.functions.prices import classify_rsi_zone
from wickline.operators.averages import DEFAULT_INTERVAL
from wickline.operators.joins import join_market_series
from wickline.operators.macd import with_histograms, with_macd
from wickline.operators.prepare import filter_priced_bars, with_smoothed_close
from wickline.operators.rsi import cutler_rsi_frames, table_rsi_frames, with_rsi_zone
from wickline.operators.signals import macd_direction
from wickline.plans.ranking import exact_median
from wickline.plans.scratch import materialize
from wickline.plans.timeline import (
    BLOCK,
    SERIES_TIMELINE,
    WindowColumns,
    MergeableAggregate,
    add_window_columns,
    add_running_aggregates,
)
from wickline.schemas import BAR_KEY

HORIZONS = (1, 5, 25)
SENTIMENT_BANDS = (0.25, 0.5, 1.0, 2.0)
SWEEP_SPANS = (7, 10, 14, 21, 28)


def rsi_forward_returns(
    bars: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Summarize forward returns by instrument type, RSI zone and horizon, with an exact median."""
    forward_returns = WindowColumns(
        {f"return_{h}": _forward_return(h) for h in horizons}, after=max(horizons)
    )
    zone_returns = materialize(
        with_rsi_zone(
            add_window_columns(
                with_smoothed_close(bars), cutler_rsi_frames(), forward_returns
            )
        )
        .filter(isnotnull("rsi_zone"))
        .select("instrument_type", "rsi_zone", *forward_returns.columns)
    )
    by_horizon = _unpivot_cases(
        "horizon", {h: {"result": col(f"return_{h}")} for h in horizons}
    )
    returns = zone_returns.select("instrument_type", "rsi_zone", by_horizon).filter(
        "result IS NOT NULL"
    )
    group_cols = ["instrument_type", "rsi_zone", "horizon"]
    return (
        returns.groupBy(*group_cols)
        .agg(*_return_statistics())
        .join(exact_median(returns, "result", group_cols, "median_return"), group_cols)
        .select(*group_cols, "n_bars", "mean_return", "median_return", "up_share")
    )


def rsi_agreement(bars: DataFrame) -> DataFrame:
    """Cross-tabulate the indicator table's RSI zones against the chart's, by instrument type.

    The table's RSI depends on the price unit, so this shows the instruments for which it is
    comparable to the standard RSI. ``share`` is the fraction of bars within each instrument type
    and chart zone.
    """
    rsi_bars = add_window_columns(
        with_smoothed_close(bars), cutler_rsi_frames(), table_rsi_frames()
    )
    chart_zone_window = Window.partitionBy("instrument_type", "chart_zone")
    return (
        rsi_bars.filter(isnotnull("rsi"))
        .groupBy(
            "instrument_type",
            classify_rsi_zone(col("rsi")).alias("chart_zone"),
            classify_rsi_zone(col("rsi_table")).alias("table_zone"),
        )
        .agg(count("*").alias("n_bars"))
        .withColumn("share", col("n_bars") / F.sum("n_bars").over(chart_zone_window))
    )


def sentiment_forward_returns(
    bars: DataFrame,
    sentiment: DataFrame,
    horizon: int = 5,
    thresholds: Sequence[float] = SENTIMENT_BANDS,
) -> DataFrame:
    """Summarize ``horizon``-bar forward returns by series and sentiment band.

    ``band`` is the number of ``thresholds`` that the sentiment's ``adr_ema`` meets or exceeds.
    """
    forward_returns = WindowColumns({"result": _forward_return(horizon)}, after=horizon)
    returns = add_window_columns(bars.filter("close > 0"), forward_returns)
    band = sum((col("adr_ema") >= threshold).cast("int") for threshold in thresholds)
    return (
        join_market_series(
            returns.filter("result IS NOT NULL"), sentiment.select("ts", "adr_ema")
        )
        .groupBy("series", band.alias("band"))
        .agg(*_return_statistics())
    )


def macd_round_trips(bars: DataFrame, interval: int = DEFAULT_INTERVAL) -> DataFrame:
    """Return one long trade per bullish MACD crossover, closed at the next bearish one, if any."""
    directions = materialize(
        with_macd(filter_priced_bars(bars), interval).select(
            *BAR_KEY, "close", macd_direction().alias("lean")
        )
    )
    last_seen = {
        f"last_{side}": MergeableAggregate(F.max, when(col("lean") == side, col("ts")))
        for side in ("bullish", "bearish")
    }
    # All bars from entry to exit share the same preceding bearish bar, which identifies the trade.
    trade_bars = add_running_aggregates(
        SERIES_TIMELINE.label(directions), last_seen, inclusive=False
    ).filter(
        "last_bearish IS NOT NULL AND (lean = 'bullish' OR last_bullish > last_bearish)"
    )

    trade_key = ["series", "last_bearish"]
    peak_in_block = F.max("close").over(
        Window.partitionBy(BLOCK, *trade_key).orderBy("ts")
    )
    block_stats = (
        trade_bars.withColumn("drawdown", peak_in_block - col("close"))
        .groupBy(BLOCK, *trade_key)
        .agg(
            earliest("close").alias("entry_price"),
            latest("close").alias("exit_price"),
            count_if(col("lean") == "bearish").alias("n_exits"),
            count("*").alias("n_rows"),
            F.max("close").alias("peak"),
            F.min("close").alias("trough"),
            F.max("drawdown").alias("drawdown"),
            F.max("ts").alias("exit_ts"),
            F.min("ts").alias("ts"),
        )
    )
    trade_window = Window.partitionBy(*trade_key).orderBy("ts")
    earlier_blocks = trade_window.rowsBetween(Window.unboundedPreceding, -1)
    cross_block_drawdown = F.max("peak").over(earlier_blocks) - col("trough")
    entry_price = earliest("entry_price")
    exit_price = latest("exit_price")
    return (
        block_stats.withColumn("drawdown", greatest("drawdown", cross_block_drawdown))
        .groupBy(*trade_key)
        .agg(
            F.min("ts").alias("entry_ts"),
            entry_price.alias("entry_price"),
            F.max("exit_ts").alias("exit_ts"),
            exit_price.alias("exit_price"),
            (F.sum("n_exits") == 0).alias("is_open"),
            (exit_price - entry_price).alias("profit"),
            (F.sum("n_rows") - 1).alias("n_bars"),
            F.max("drawdown").alias("max_drawdown"),
        )
        .drop("last_bearish")
    )


def interval_sweep(bars: DataFrame, spans: Sequence[int] = SWEEP_SPANS) -> DataFrame:
    """Compute the profit per series and MACD interval of being long while the histogram is positive."""
    totals = (
        compute_position_pnl(bars, spans)
        .groupBy("series")
        .agg(
            *(count(f"earned_{span}").alias(f"held_{span}") for span in spans),
            *(sum_or_zero(f"earned_{span}").alias(f"profit_{span}") for span in spans),
        )
    )
    results = {
        span: {"n_held": col(f"held_{span}"), "profit": col(f"profit_{span}")}
        for span in spans
    }
    best = _best_span(results, by="profit")
    return (
        totals.select(
            "series", best["span"].alias("best_span"), _unpivot_cases("span", results)
        )
        .withColumn("is_best", col("span") == col("best_span"))
        .drop("best_span")
    )


def walk_forward_interval(
    bars: DataFrame,
    spans: Sequence[int] = SWEEP_SPANS,
    default_span: int = DEFAULT_INTERVAL,
    train_weeks: int = 4,
) -> DataFrame:
    """For each series and week, select the most profitable interval of the previous ``train_weeks``.

    Reports the selected interval's out-of-sample profit alongside that of ``default_span``.
    """
    all_spans = sorted({*spans, default_span})
    # Attribute each bar's PnL to the week of the next bar, when it becomes known.
    weekly_pnl = (
        compute_position_pnl(bars, all_spans)
        .groupBy("series", coalesce(week_start("next_ts"), BLOCK).alias("week_start"))
        .agg(
            F.min(BLOCK).alias("held_from"),
            *(
                sum_or_zero(f"earned_{span}").alias(f"profit_{span}")
                for span in all_spans
            ),
        )
    )
    weekly_window = Window.partitionBy("series").orderBy("week_start")
    train_window = weekly_window.rowsBetween(-train_weeks, -1)
    candidates = {
        span: {
            "train_profit": coalesce(
                F.sum(f"profit_{span}").over(train_window), lit(0.0)
            ),
            "test_profit": col(f"profit_{span}"),
        }
        for span in spans
    }
    return (
        weekly_pnl.withColumn("best", _best_span(candidates, by="train_profit"))
        .withColumn("first_week", F.min("held_from").over(weekly_window))
        .filter("week_start > first_week")
        .selectExpr(
            "series",
            "week_start",
            "best.span",
            "best.train_profit",
            "best.test_profit",
            f"profit_{default_span} AS default_profit",
        )
    )


def compute_position_pnl(bars: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Return priced bars with ``earned_<span>``: the change to the next close if long, else null."""
    lead_columns = {
        f"next_{name}": lead(name).over(SERIES_TIMELINE.window)
        for name in ("ts", "close")
    }
    with_next = add_window_columns(
        SERIES_TIMELINE.split(filter_priced_bars(bars)),
        WindowColumns(lead_columns, after=1),
    )
    price_change = col("next_close") - col("close")
    return with_histograms(with_next, spans).withColumns(
        {
            f"earned_{n}": when(
                macd_direction(f"macd_hist_{n}") == "bullish", price_change
            )
            for n in spans
        }
    )


def _best_span(candidates: dict[int, dict[str, Column]], by: str) -> Column:
    """Return the ``span`` and fields of the candidate maximizing ``by``; ties go to the smallest span."""
    scored = (
        struct(
            fields[by].alias("score"),
            lit(-span).alias("preference"),
            lit(span).alias("span"),
            *(value.alias(name) for name, value in fields.items()),
        )
        for span, fields in candidates.items()
    )
    return array_max(array(*scored))


def _unpivot_cases(key_col: str, cases: dict[int, dict[str, Column]]) -> Column:
    """Unpivot ``cases`` to one row each, with the case's key in ``key_col``."""
    structs = (
        struct(
            lit(case).alias(key_col),
            *(value.alias(name) for name, value in fields.items()),
        )
        for case, fields in cases.items()
    )
    return inline(array(*structs))


def _forward_return(horizon: int) -> Column:
    """Compute the close-to-close return ``horizon`` bars ahead; null unless both are positive."""
    close = when(col("close") > 0, col("close"))
    return lead(close, horizon).over(SERIES_TIMELINE.window) / close - 1


def _return_statistics() -> list[Column]:
    return [
        count("*").alias("n_bars"),
        avg("result").alias("mean_return"),
        avg((col("result") > 0).cast("int")).alias("up_share"),
    ]
