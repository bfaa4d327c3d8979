"""Option flow and the market-wide ratio of bullish to bearish flow, ``adr``.

Following the contrarian interpretation, a rising put or a falling call counts as bullish. ``adr``
is unrelated to the average daily range in ``rollups``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, every, lag, log1p, when

from wickline.functions.aggregates import sum_or_zero
from wickline.functions.prices import ratio_or_numerator
from wickline.operators.averages import DEFAULT_INTERVAL
from wickline.operators.prepare import (
    deduplicate_bars_by_block,
    deduplicate_bars,
    clean_raw_bars,
    may_match_types,
    option_bars,
    with_smoothed_close,
    exclude_external,
)
from wickline.plans.lanes import BARS_AT_TIME
from wickline.plans.smoothing import Average, add_averages
from wickline.plans.timeline import (
    BLOCK,
    MARKET_TIMELINE,
    SERIES_TIMELINE,
    WindowColumns,
    add_window_columns,
)
from wickline.schemas import INDEX, OPTIONS, PUT

SENTIMENT_COLUMNS = ("ts", "ts_index", "bull", "bear", "adr", "adr_ema")
# Columns required to compute option flow, in addition to the smoothed close and volume.
FLOW_INPUTS = ("instrument_type", "open_interest")


def with_activity_score(bars: DataFrame) -> DataFrame:
    """Add ``oi_volume_score``, defined as ``ln(1 + open_interest) * ln(1 + volume)``.

    The score is null if either input is null or negative.
    """
    return bars.withColumn("oi_volume_score", _activity_score())


def option_flow_frames() -> WindowColumns:
    """Build ``flow``: an option bar's activity score, negated if bearish and null if unchanged."""
    is_option = col("instrument_type").isin(*OPTIONS)
    sign = when(_bullish_price_change() > 0, 1).when(_bullish_price_change() < 0, -1)
    return WindowColumns({"flow": when(is_option, sign * _activity_score())}, before=1)


def option_flow(bars: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Return option bars with each activity score assigned to ``bull``, ``bear`` or neither.

    ``history`` provides earlier rows (``series``, ``ts``, ``ha_close``) for computing price changes.
    """
    options = with_activity_score(with_smoothed_close(option_bars(bars)))
    with_changes = add_window_columns(
        options,
        WindowColumns({"_lean": _bullish_price_change()}, before=1),
        history=history,
    )
    score = col("oi_volume_score")
    return with_changes.withColumns(
        {
            "bull": when(col("_lean") > 0, score).otherwise(0.0),
            "bear": when(col("_lean") < 0, score).otherwise(0.0),
        }
    ).drop("_lean")


def flow_aggregates() -> list[Column]:
    """Return aggregate expressions for option flow: ``bull``, ``bear`` and their ratio ``adr``."""
    bull = sum_or_zero("bull")
    bear = sum_or_zero("bear")
    return [
        bull.alias("bull"),
        bear.alias("bear"),
        ratio_or_numerator(bull, bear).alias("adr"),
    ]


def flow_ratio(bars: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Compute ``flow_aggregates`` from prepared market bars for each indicator table timestamp.

    Timestamps without option bars have a ratio of 0. Those with only index bars are excluded, as
    they are not in the table.
    """
    return _aggregate_flow_by_time(option_flow(bars, history), bars).drop(BARS_AT_TIME)


def flow_ratio_from_raw(
    raw: DataFrame, *, in_blocks: bool = False, counted: bool = False
) -> DataFrame:
    """Compute ``flow_ratio`` from raw bars, reading only timestamps for non-option, non-index types.

    ``in_blocks`` deduplicates by block, which saves a shuffle but is unsuitable for heavily
    duplicated input. ``counted`` adds the market-wide ``BARS_AT_TIME`` count, which may include
    duplicate rows.
    """
    may_be_option_or_index = may_match_types(*OPTIONS, INDEX)
    versions = clean_raw_bars(raw.filter(may_be_option_or_index))
    bars = (
        deduplicate_bars_by_block(SERIES_TIMELINE.label(versions))
        if in_blocks
        else deduplicate_bars(versions)
    )
    other_bars = exclude_external(clean_raw_bars(raw.filter(~may_be_option_or_index)))
    totals = _aggregate_flow_by_time(
        option_flow(bars), bars.drop(BLOCK).unionByName(other_bars)
    )
    return totals if counted else totals.drop(BARS_AT_TIME)


def with_ratio_ema(
    ratios: DataFrame,
    span: int = DEFAULT_INTERVAL,
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Add ``ts_index`` (the 1-based row number) and ``adr_ema``. Expects one ratio per timestamp.

    ``initial_state`` is the ``sentiment_state`` of earlier timestamps to resume from.
    """
    averages = {"adr_ema": Average.of_span("adr", span)}
    smoothed = add_averages(
        ratios, averages, MARKET_TIMELINE, position="ts_index", start=initial_state
    )
    return smoothed.select(*SENTIMENT_COLUMNS)


def sentiment_state(rows: DataFrame) -> DataFrame:
    """Return ``ts``, ``ts_index`` and ``adr_ema`` of the latest row, or no rows for empty input."""
    return rows.select("ts", "ts_index", "adr_ema").orderBy(desc("ts")).limit(1)


def with_series_sentiment(rows: DataFrame, span: int = DEFAULT_INTERVAL) -> DataFrame:
    """Add ``adr_ema``, the per-series EMA of the existing market-wide ``adr`` column."""
    return add_averages(rows, {"adr_ema": Average.of_span("adr", span)})


def _activity_score() -> Column:
    return log1p("open_interest") * log1p("volume")


def _bullish_price_change() -> Column:
    """Return an option's price change, signed so that bullish moves are positive."""
    change = col("ha_close") - lag("ha_close").over(SERIES_TIMELINE.window)
    return change * when(col("instrument_type") == PUT, 1).otherwise(-1)


def _aggregate_flow_by_time(flows: DataFrame, bars: DataFrame) -> DataFrame:
    timestamps = bars.select("ts", (col("instrument_type") == INDEX).alias("is_index"))
    rows = flows.select("ts", "bull", "bear").unionByName(
        timestamps, allowMissingColumns=True
    )
    totals = rows.groupBy("ts").agg(
        *flow_aggregates(),
        count("is_index").alias(BARS_AT_TIME),
        every("is_index").alias("only_index"),
    )
    return totals.filter("NOT only_index").drop("only_index")
