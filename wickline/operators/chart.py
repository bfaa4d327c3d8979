"""Datasets for the four-panel chart (price, MACD, RSI, sentiment)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    negative,
    row_number,
    struct,
)

from wickline.functions.clock import trade_date
from wickline.operators.averages import DEFAULT_INTERVAL, strict_sma_frames
from wickline.operators.candles import with_volume_direction
from wickline.operators.indicators import indicator_table, indicator_table_from_raw
from wickline.operators.macd import with_histogram_sign
from wickline.operators.prepare import with_trade_date
from wickline.operators.rsi import cutler_rsi_frames, with_rsi_zone
from wickline.operators.sentiment import with_series_sentiment
from wickline.plans.timeline import (
    WindowColumns,
    add_window_columns,
    add_row_number,
    get_latest_rows,
)
from wickline.schemas import BAR_KEY, PRICE_COLUMNS, require_columns

CHART_COLUMNS = (
    *BAR_KEY,
    "trade_date",
    *PRICE_COLUMNS,
    "volume",
    "ema_fast",
    "sma",
    "vwap",
    "macd",
    "macd_signal",
    "macd_hist",
    "rsi",
    "adr_ema",
    "rsi_zone",
    "volume_direction",
    "hist_sign",
)

_REQUIRED_COLUMNS = (
    *BAR_KEY,
    *PRICE_COLUMNS,
    "volume",
    "ema_fast",
    "macd",
    "macd_signal",
    "macd_hist",
)


def build_chart_rows(indicators: DataFrame) -> DataFrame:
    """Build the ``CHART_COLUMNS`` from an indicator table.

    ``sma`` and ``rsi`` are computed only if missing. If ``adr_ema`` is missing, it is derived by
    smoothing ``adr`` per series. ``vwap`` and ``adr_ema`` are null if unavailable.
    """
    require_columns(indicators, _REQUIRED_COLUMNS, "the indicators")
    present_cols = {"sma", "rsi", "vwap", "adr_ema", "adr"}.intersection(
        indicators.columns
    )
    indicators = indicators.select(*_REQUIRED_COLUMNS, *sorted(present_cols))
    missing_frames = [
        frame
        for frame in _chart_frames("close")
        if not present_cols.issuperset(frame.columns)
    ]
    if missing_frames:
        indicators = add_window_columns(indicators, *missing_frames)
    if "adr_ema" not in present_cols and "adr" in present_cols:
        indicators = with_series_sentiment(indicators)
    labelled = with_histogram_sign(
        with_rsi_zone(with_volume_direction(indicators, "open", "close"))
    )
    null_double = lit(None).cast("double")
    null_columns = dict.fromkeys(
        {"vwap", "adr_ema"} - set(indicators.columns), null_double
    )
    return with_trade_date(labelled).withColumns(null_columns).select(*CHART_COLUMNS)


def build_chart_dataset(bars: DataFrame, interval: int = DEFAULT_INTERVAL) -> DataFrame:
    """Build chart rows from prepared market bars, in the same pass as the indicator table."""
    return build_chart_rows(
        indicator_table(bars, interval, extra=_chart_frames("ha_close"))
    )


def build_chart_dataset_from_raw(
    raw: DataFrame, interval: int = DEFAULT_INTERVAL, series: str | None = None
) -> DataFrame:
    """Like ``build_chart_dataset``, but from stored raw bars, for all series or a single one."""
    return build_chart_rows(
        indicator_table_from_raw(raw, interval, _chart_frames("ha_close"), series)
    )


def day_sessions(bars: DataFrame) -> DataFrame:
    """Return each series' days with first and last bar times, numbered from 0 for alternate shading."""
    days = bars.groupBy("series", trade_date().alias("trade_date")).agg(
        *_extent_aggregates()
    )
    ordinal = row_number().over(Window.partitionBy("series").orderBy("trade_date")) - 1
    numbered = days.withColumn("day_ordinal", ordinal.cast("long"))
    return numbered.withColumn("is_even", col("day_ordinal") % 2 == 0)


def series_extent(bars: DataFrame) -> DataFrame:
    """Return each series' time-axis extent: first timestamp, last timestamp and bar count."""
    return bars.groupBy("series").agg(*_extent_aggregates())


def macd_extents(
    indicators: DataFrame, scale: float = 2.0, padding: float = 0.2
) -> DataFrame:
    """Compute the axis ranges of the MACD panel for each series.

    The histogram axis spans plus or minus ``hist_bound``, which is ``scale`` times the largest
    absolute value. The line axis spans ``lo`` to ``hi``: the combined range of the MACD and signal
    lines, extended on each side by the fraction ``padding``.
    """
    min_value = F.min(least("macd", "macd_signal"))
    max_value = F.max(greatest("macd", "macd_signal"))
    margin = (max_value - min_value) * padding
    return indicators.groupBy("series").agg(
        (F.max(F.abs("macd_hist")) * scale).alias("hist_bound"),
        (min_value - margin).alias("lo"),
        (max_value + margin).alias("hi"),
    )


def last_n_bars(bars: DataFrame, count: int = 50) -> DataFrame:
    """Return each series' latest bars for the chart's initial view; ``recency`` 1 is the newest."""
    return get_latest_rows(bars, count)


def downsample(
    bars: DataFrame, n_buckets: int = 100, price: str = "ha_close"
) -> DataFrame:
    """Downsample each series to the first, last, lowest and highest bar of equal-sized buckets.

    A line through these points fills the same pixels as one through all bars (the M4 method of
    Jugel et al., 2014). Ties go to the earliest bar. All bars must have a price.
    """
    numbered = add_row_number(bars.select(*BAR_KEY, price), "position", length="n_bars")
    bucket = expr(f"int((position - 1) * {n_buckets} div n_bars)")
    point = struct("ts", price)
    m4_points = array(
        F.min(point),
        F.max(point),
        min_by(point, struct(price, "ts")),
        min_by(point, struct(negative(price), "ts")),
    )
    return (
        numbered.groupBy("series", bucket.alias("bucket"))
        .agg(array_distinct(m4_points).alias("points"))
        .select("series", "bucket", inline("points"))
        .select(*BAR_KEY, "bucket", price)
    )


def _chart_frames(price: str) -> list[WindowColumns]:
    return [strict_sma_frames(price=price), cutler_rsi_frames(price=price)]


def _extent_aggregates() -> list[Column]:
    return [
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("n_bars"),
    ]
