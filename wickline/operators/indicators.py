"""Build the indicator table: every indicator for every bar, in one pass over the blocks."""

from collections.abc import Sequence
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from wickline.operators.averages import (
    DEFAULT_INTERVAL,
    partial_sma_frames,
    vwap_frames,
    wide_partial_sma,
    wide_vwap,
)
from wickline.operators.candles import HA_PRICES, to_heikin_ashi, candle_frames
from wickline.operators.index_volume import (
    index_bars_with_volume,
    merge_index_bars,
    index_bars_from_raw,
)
from wickline.operators.joins import join_market_series
from wickline.operators.macd import MACD_COLUMNS, MACD_STATE, macd_state, with_macd
from wickline.operators.prepare import (
    FLOODED_BLOCK,
    prepare_series_bars,
    deduplicate_bars_by_block,
    market_bars,
    market_versions,
    select_instrument,
    with_smoothed_close,
)
from wickline.operators.rsi import (
    table_rsi_frames,
    wide_cutler_rsi,
    wide_table_rsi,
    with_price_change,
)
from wickline.operators.sentiment import flow_ratio, flow_ratio_from_raw, with_ratio_ema
from wickline.plans.joins import fits_broadcast
from wickline.plans.lanes import Lanes
from wickline.plans.ranges import Ranges
from wickline.plans.scratch import materialize, materialize_async
from wickline.plans.sliding import NARROW_FRAME_ROWS, RollingColumn, add_rolling
from wickline.plans.timeline import (
    BLOCK,
    SERIES_TIMELINE,
    WindowColumns,
    Timeline,
    add_window_columns,
    get_latest_rows,
)
from wickline.schemas import BAR_KEY, INDEX, OPTIONS, PRICE_COLUMNS, SIZE_COLUMNS

MARKET_COLUMNS = ("ts_index", "adr_ema")

INDICATOR_COLUMNS = (
    "ts",
    "series",
    "rsi_table",
    "sma_partial",
    "vwap",
    "close",
    "open",
    "high",
    "low",
    "volume",
    "bar_index",
    *MACD_COLUMNS,
    *MARKET_COLUMNS,
)

_CARRIED_COLUMNS = (
    *BAR_KEY,
    "traded_open",
    "close",
    "volume",
    "bar_index",
    *MACD_STATE,
)


def candles_with_vwap(merged_bars: DataFrame) -> DataFrame:
    """Compute Heikin-Ashi candles, VWAP and ``is_option`` from ``merge_index_bars`` output."""
    return add_window_columns(
        with_smoothed_close(merged_bars), candle_frames(), vwap_frames()
    ).select(
        *BAR_KEY,
        "instrument_type",
        col("instrument_type").isin(*OPTIONS).alias("is_option"),
        *HA_PRICES,
        *SIZE_COLUMNS,
        "vwap",
    )


def indicator_table(
    bars: DataFrame,
    interval: int = DEFAULT_INTERVAL,
    extra: Sequence[WindowColumns] = (),
) -> DataFrame:
    """Compute the ``INDICATOR_COLUMNS`` for prepared market bars.

    Output prices are Heikin-Ashi prices, and every indicator uses the smoothed close.
    Index bars get their constituents' volume and are dropped at timestamps without constituents.
    ``extra`` window columns over ``ha_close`` are computed in the same pass and appended.
    Windows for a long ``interval`` are aggregated in panes, so cost is independent of their length.
    """
    bars = materialize(bars)
    with materialize_async(market_indicators(flow_ratio(bars), interval)) as market:
        merged_bars = merge_index_bars(bars, materialize(index_bars_with_volume(bars)))
        return _build_full_table(merged_bars, bars, market, interval, extra)


def indicator_table_from_raw(
    raw_bars: DataFrame,
    interval: int = DEFAULT_INTERVAL,
    extra: Sequence[WindowColumns] = (),
    series: str | None = None,
    in_lanes: bool | None = None,
    ranges: Ranges | None = None,
) -> DataFrame:
    """Compute ``indicator_table`` directly from stored raw bars, for all series or a single one.

    The bars are fully scanned once and never copied. Index volume and sentiment use scans filtered
    by instrument type, so a single series costs only those scans plus its own bars.

    The market columns are broadcast if they are small enough, and are otherwise replicated to the
    ``Lanes`` that partition the bars. ``in_lanes`` overrides that choice. If ``ranges`` is given,
    the bars are processed in those ranges instead, and the output is partitioned by them.
    """
    # The ranges path deduplicates per block, so only oversized blocks need deduplicating up front.
    dedupe_by_block = ranges is not None and ranges.largest_block <= FLOODED_BLOCK
    prepare_market = market_versions if dedupe_by_block else market_bars
    bars = (
        prepare_market(raw_bars)
        if series is None
        else prepare_series_bars(raw_bars, series)
    )
    if series is None and ranges is None:
        # The sentiment pass reads every bar, so its counts can size the lanes without another scan.
        ratios = timestamps = materialize(flow_ratio_from_raw(raw_bars, counted=True))
    else:
        ratios = flow_ratio_from_raw(raw_bars, in_blocks=dedupe_by_block)
        timestamps = raw_bars.select(col("ts").cast("timestamp_ntz"))
    with materialize_async(market_indicators(ratios, interval)) as market:
        if series is None:
            bars = merge_index_bars(bars, materialize(index_bars_from_raw(raw_bars)))
        elif series.endswith(INDEX):
            index_bars = select_instrument(index_bars_from_raw(raw_bars), series)
            bars = materialize(merge_index_bars(bars, index_bars))
        if series is not None:
            timestamps = bars
        if ranges is not None:
            joined = _deduplicate_and_join_market(
                bars, timestamps, market.result(), in_lanes
            )
            return _compute_by_range(joined, interval, extra, ranges)
        return _build_full_table(bars, timestamps, market, interval, extra, in_lanes)


def series_indicators(
    merged_bars: DataFrame,
    interval: int = DEFAULT_INTERVAL,
    *,
    carried: DataFrame | None = None,
    extra: Sequence[WindowColumns] = (),
    inputs: Sequence[str] = (),
    timeline: Timeline = SERIES_TIMELINE,
) -> DataFrame:
    """Compute the per-series indicator columns from ``merge_index_bars`` output.

    The output also includes ``traded_open``, so it is enough to resume a series incrementally:
    ``carried`` is ``get_carryover_rows`` of the output preceding each series' bars. ``inputs`` lists
    the columns ``extra`` needs besides prices and volume. The output is partitioned by ``timeline``.
    """
    rolling_df = _with_wide_columns(merged_bars, interval, inputs, carried)
    return _compute_by_block(rolling_df, interval, carried, extra, inputs, timeline)


def market_indicators(
    ratios: DataFrame, interval: int = DEFAULT_INTERVAL, start: DataFrame | None = None
) -> DataFrame:
    """Compute ``MARKET_COLUMNS`` from ``flow_ratio`` rows, resuming any ``sentiment_state``."""
    return with_ratio_ema(ratios, interval, start).select("ts", *MARKET_COLUMNS)


def long_range_indicators(
    merged_bars: DataFrame, lengths: Sequence[int] = (200, 5000)
) -> DataFrame:
    """Compute ``sma_partial_<n>``, ``vwap_<n>`` and ``rsi_<n>`` for each window length ``n``.

    They follow the same rules as the short-window versions, and cost the same for any length.
    """
    builders = {
        "sma_partial": wide_partial_sma,
        "vwap": wide_vwap,
        "rsi": wide_cutler_rsi,
    }
    columns = {
        f"{name}_{n}": builder(n) for n in lengths for name, builder in builders.items()
    }
    closes = SERIES_TIMELINE.split_once(
        with_smoothed_close(merged_bars).select(*BAR_KEY, "ha_close", "volume")
    )
    price_changes = with_price_change(closes).drop("prev_close", "change")
    return add_rolling(price_changes, columns).select(*BAR_KEY, "ha_close", *columns)


def get_carryover_rows(df: DataFrame, interval: int = DEFAULT_INTERVAL) -> DataFrame:
    """Return the computed indicator rows, with ``traded_open``, that later bars depend on.

    These are the last rows of each series, up to the maximum window lookback. Rows with and without
    EMAs are counted separately, so the latest EMAs are retained through any run of bars without
    prices. An earlier carryover can be passed in place of the rows it was derived from.
    """
    lookback = frame_lookback(interval)
    flagged = df.select(*_CARRIED_COLUMNS, isnull("ema_fast").alias("_unpriced"))
    return get_latest_rows(flagged, lookback, Timeline(("series", "_unpriced"))).select(
        *_CARRIED_COLUMNS
    )


def frame_lookback(interval: int = DEFAULT_INTERVAL) -> int:
    """Return the maximum number of preceding rows in the table's window frames."""
    frames = [candle_frames(), vwap_frames(), *_interval_frames(interval)]
    return max(frame.before for frame in frames)


def _build_full_table(
    merged_bars: DataFrame,
    timestamps: DataFrame,
    market: Future[DataFrame],
    interval: int,
    extra: Sequence[WindowColumns],
    in_lanes: bool | None = None,
) -> DataFrame:
    """Compute all columns. ``timestamps`` is a cheap proxy for the bars in ``Lanes.sized_for``."""
    # Build this plan while the market job is still running.
    merged_bars = _with_wide_columns(merged_bars, interval)
    series_df = _compute_by_block(merged_bars, interval, extra=extra)
    if in_lanes is None:
        in_lanes = not fits_broadcast(market.result())
    lanes = Lanes.sized_for(timestamps, market.result()) if in_lanes else None
    if lanes:
        series_df = _compute_by_block(
            lanes.label(merged_bars), interval, extra=extra, timeline=lanes
        )
    extra_columns = (name for frame in extra for name in frame.columns)
    joined = join_market_series(series_df, market.result(), lanes)
    return joined.select(*INDICATOR_COLUMNS, *extra_columns)


def _deduplicate_and_join_market(
    bar_versions: DataFrame,
    timestamps: DataFrame,
    market: DataFrame,
    in_lanes: bool | None,
) -> DataFrame:
    """Deduplicate the bars and join the ``MARKET_COLUMNS``, using one shuffle for both.

    The output is in time-ordered runs per series, which compress well in the next shuffle.
    """
    if in_lanes is None:
        in_lanes = not fits_broadcast(market)
    if not in_lanes:
        return join_market_series(deduplicate_bars_by_block(bar_versions), market)
    lanes = Lanes.sized_for(timestamps, market)
    joined = join_market_series(lanes.split(bar_versions), market, lanes)
    return deduplicate_bars_by_block(joined, timeline=lanes).drop(BLOCK)


def _compute_by_range(
    joined: DataFrame, interval: int, extra: Sequence[WindowColumns], ranges: Ranges
) -> DataFrame:
    """Compute all columns. A range spans all timestamps, so market columns must be pre-joined."""
    rolling_df = _with_wide_columns(joined, interval, MARKET_COLUMNS)
    frames = [*extra, WindowColumns({name: col(name) for name in MARKET_COLUMNS})]
    result = _compute_by_block(
        rolling_df, interval, extra=frames, inputs=MARKET_COLUMNS, timeline=ranges
    )
    return result.select(
        *INDICATOR_COLUMNS, *(name for frame in extra for name in frame.columns)
    )


def _with_wide_columns(
    merged_bars: DataFrame,
    interval: int,
    inputs: Sequence[str] = (),
    carried: DataFrame | None = None,
) -> DataFrame:
    """Add the ``_wide_columns`` to the bars. This is a no-op for a short interval."""
    if not (wide_columns := _wide_columns(interval)):
        return merged_bars
    required_columns = (*BAR_KEY, *PRICE_COLUMNS, "volume", *inputs)
    bars = with_smoothed_close(
        merged_bars.select(*required_columns, lit(True).alias("_is_new"))
    )
    if carried is not None:
        bars = bars.unionByName(_carryover_to_bars(carried), allowMissingColumns=True)
    # Spark would infer this filter for only one consumer, which would prevent shuffle reuse.
    blocks = SERIES_TIMELINE.split_once(bars.filter(isnotnull("series")))
    price_changes = with_price_change(blocks).drop("prev_close", "change")
    return (
        add_rolling(price_changes, wide_columns)
        .filter("_is_new")
        .select(*required_columns, *wide_columns)
    )


def _compute_by_block(
    rolling_df: DataFrame,
    interval: int,
    carried: DataFrame | None = None,
    extra: Sequence[WindowColumns] = (),
    inputs: Sequence[str] = (),
    timeline: Timeline = SERIES_TIMELINE,
) -> DataFrame:
    """Compute ``series_indicators`` from ``_with_wide_columns`` output in one pass over the blocks.

    If the input already has the ``timeline`` block column, the output keeps it and stays
    partitioned by it.
    """
    wide_columns = _wide_columns(interval)
    frames = [
        candle_frames(),
        vwap_frames(),
        *([] if wide_columns else _interval_frames(interval)),
        *extra,
    ]
    projected = rolling_df.select(
        *BAR_KEY, *PRICE_COLUMNS, "volume", *inputs, *wide_columns
    )
    blocks = with_smoothed_close(timeline.split_once(projected))
    windowed = add_window_columns(
        blocks, *frames, timeline=timeline, history=_carryover_to_bars(carried)
    )
    start = None if carried is None else macd_state(carried)
    macd_df = with_macd(windowed, interval, start=start, timeline=timeline)
    return to_heikin_ashi(macd_df.withColumn("traded_open", col("open"))).select(
        *(name for name in INDICATOR_COLUMNS if name not in MARKET_COLUMNS),
        *(name for frame in extra for name in frame.columns),
        "traded_open",
        *({BLOCK} & set(rolling_df.columns)),
    )


def _carryover_to_bars(carried: DataFrame | None) -> DataFrame | None:
    """Convert carryover rows back to the input schema of the window frames."""
    if carried is None:
        return None
    return carried.selectExpr(
        *BAR_KEY, "traded_open AS open", "close AS ha_close", "volume"
    )


def _interval_frames(interval: int) -> list[WindowColumns]:
    """Return the window frames that cover the current bar and ``interval`` preceding bars."""
    if interval < 2:
        raise ValueError(f"the interval must be at least 2, not {interval}")
    return [partial_sma_frames(interval + 1), table_rsi_frames(interval + 1)]


def _wide_columns(interval: int) -> dict[str, RollingColumn]:
    """Return rolling versions of ``_interval_frames`` if they are too wide for native windows."""
    length = interval + 1
    if length <= NARROW_FRAME_ROWS:
        return {}
    return {
        "sma_partial": wide_partial_sma(length),
        "rsi_table": wide_table_rsi(length),
    }
