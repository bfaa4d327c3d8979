"""Queries for individual price indicators and the combined indicator table."""

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs import feature_store, publish
from wickline.operators import averages, candles, joins, macd, packing, prepare, rsi
from wickline.operators.indicators import (
    long_range_indicators,
    indicator_table_from_raw,
)
from wickline.plans.scratch import materialize, create_workspace
from wickline.queries import inputs
from wickline.queries import sql_parts as sql
from wickline.schemas import BAR_KEY, BAR_VALUE_COLUMNS


def _candles_sql(columns: str) -> str:
    return sql.build_statement(
        sql.MARKET_CTE, sql.candles_cte(), f"SELECT series, ts, {columns} FROM candles"
    )


def _windowed_sql(columns: str) -> str:
    return sql.build_statement(
        sql.MARKET_CTE, sql.framed_cte(), f"SELECT series, ts, {columns} FROM framed"
    )


def _macd_sql(columns: str) -> str:
    select_sql = (
        f"SELECT series, ts, {columns} FROM framed LEFT JOIN macd USING (series, ts)"
    )
    return sql.build_statement(
        sql.MARKET_CTE, sql.framed_cte(), sql.macd_cte(), select_sql
    )


def indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each bar's Heikin-Ashi candle, VWAP, SMA, RSI, EMAs, MACD and option sentiment."""
    output_dir = create_workspace(spark, "indicator-table")
    return publish.build_indicator_table(
        inputs.load_raw_bars(spark, data_dir), output_dir
    )


INDICATOR_TABLE_SQL = sql.build_statement(
    sql.MARKET_CTE, sql.INDICATORS_CTE, sql.INDICATOR_TABLE_SELECT
)


def indicator_table_in_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the indicator table with the long-history plan, which replicates market data per lane."""
    return indicator_table_from_raw(
        inputs.load_raw_bars(spark, data_dir), in_lanes=True
    )


INDICATOR_TABLE_IN_LANES_SQL = INDICATOR_TABLE_SQL


def long_interval_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the long-term indicator table, with a 200-bar SMA, RSI, MACD and sentiment interval."""
    return indicator_table_from_raw(inputs.load_raw_bars(spark, data_dir), interval=200)


LONG_INTERVAL_TABLE_SQL = sql.build_statement(
    sql.MARKET_CTE, sql.indicators_cte(200), sql.INDICATOR_TABLE_SELECT
)


def heikin_ashi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Heikin-Ashi candles and their direction."""
    df = candles.with_volume_direction(
        candles.with_heikin_ashi(inputs.load_market_bars(spark, data_dir))
    )
    return df.select(*BAR_KEY, *candles.HA_PRICES, "volume_direction")


HEIKIN_ASHI_SQL = _candles_sql("ha_open, ha_high, ha_low, ha_close, volume_direction")


def ha_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars with their OHLC prices replaced by Heikin-Ashi prices."""
    df = candles.to_heikin_ashi(
        candles.with_heikin_ashi(inputs.load_market_bars(spark, data_dir))
    )
    return df.select(*BAR_KEY, *BAR_VALUE_COLUMNS)


HA_CANDLES_SQL = _candles_sql(
    "ha_open AS open, ha_high AS high, ha_low AS low, ha_close AS close, volume, open_interest"
)


def volume_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's volume and the direction used to colour it on the chart."""
    df = candles.with_volume_direction(
        candles.with_heikin_ashi(inputs.load_merged_bars(spark, data_dir))
    )
    return df.select(*BAR_KEY, "volume", "volume_direction")


VOLUME_DIRECTION_SQL = sql.build_statement(
    sql.MARKET_CTE,
    sql.MERGED_CTE,
    sql.candles_cte("merged"),
    "SELECT series, ts, volume, volume_direction FROM candles",
)


def heikin_ashi_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard recursive Heikin-Ashi candles, whose open depends on the full history."""
    df = candles.with_recursive_heikin_ashi(inputs.load_market_bars(spark, data_dir))
    return df.select(*BAR_KEY, *candles.HA_PRICES)


HEIKIN_ASHI_RECURSIVE_SQL = sql.build_statement(
    sql.MARKET_CTE,
    f"""
    steps AS MATERIALIZED (
        SELECT *, row_number() OVER ({sql.SERIES_WINDOW}) AS step FROM market WHERE c IS NOT NULL),
    opens(series, step, ha_open, ha_close) AS (
        SELECT series, step, open, c FROM steps WHERE step = 1
        UNION ALL
        SELECT s.series, s.step, (ha_open + ha_close) / 2, c
        FROM opens o JOIN steps s ON s.series = o.series AND s.step = o.step + 1)
    """,
    """
    SELECT series, ts, ha_open, greatest(high, ha_open, c) AS ha_high,
           least(low, ha_open, c) AS ha_low, ha_close
    FROM steps JOIN opens USING (series, step)
    """,
)


def rolling_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-bar rolling VWAP, using constituent volume for indexes."""
    bars_df = prepare.with_smoothed_close(inputs.load_merged_bars(spark, data_dir))
    return averages.with_vwap(bars_df).select(*BAR_KEY, "ha_close", "volume", "vwap")


ROLLING_VWAP_SQL = sql.build_statement(
    sql.MARKET_CTE,
    sql.MERGED_CTE,
    sql.candles_cte("merged"),
    "SELECT series, ts, ha_close, volume, vwap FROM candles",
)


def session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative VWAP from the start of each day."""
    bars_df = prepare.with_smoothed_close(inputs.load_merged_bars(spark, data_dir))
    return averages.with_session_vwap(bars_df).select(
        *BAR_KEY, "day_volume", "session_vwap"
    )


_SESSIONS = """sessions AS (
    SELECT series, ts, coalesce(sum(counted) OVER day, 0)::BIGINT AS day_volume,
           sum(c * counted) OVER day / sum(counted) OVER day AS session_vwap
    FROM (SELECT *, CASE WHEN c IS NOT NULL AND volume > 0 THEN volume END AS counted FROM merged)
    WINDOW day AS (PARTITION BY series, ts::DATE ORDER BY ts))"""

SESSION_VWAP_SQL = sql.build_statement(
    sql.MARKET_CTE, sql.MERGED_CTE, _SESSIONS, "SELECT * FROM sessions"
)


def join_bar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling and session VWAP separately, then join them on the bar key."""
    bars_df = prepare.with_smoothed_close(
        materialize(inputs.load_merged_bars(spark, data_dir))
    )
    joined_df = joins.join_bar_features(
        averages.with_vwap(bars_df), averages.with_session_vwap(bars_df)
    )
    return joined_df.select(*BAR_KEY, "ha_close", "vwap", "session_vwap")


JOIN_BAR_FEATURES_SQL = sql.build_statement(
    sql.MARKET_CTE,
    sql.MERGED_CTE,
    sql.candles_cte("merged"),
    _SESSIONS,
    "SELECT series, ts, ha_close, vwap, session_vwap FROM candles JOIN sessions USING (series, ts)",
)


def stored_feature_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write VWAP, RSI and MACD as bucketed feature tables, then join them without a shuffle."""
    store_dir = create_workspace(spark, "features")
    bars_df = prepare.with_smoothed_close(
        materialize(inputs.load_merged_bars(spark, data_dir))
    )
    feature_tables = {
        "value": averages.with_vwap(bars_df).select(*BAR_KEY, "ha_close", "vwap"),
        "momentum": rsi.with_cutler_rsi(bars_df).select(*BAR_KEY, "rsi"),
        "trend": macd.with_macd(prepare.filter_priced_bars(bars_df)).select(
            *BAR_KEY, "macd", "macd_hist"
        ),
    }
    for table_name, df in feature_tables.items():
        feature_store.write_features(
            df, store_dir, table_name, spark.sparkContext.defaultParallelism
        )
    return feature_store.read_features(spark, store_dir, *feature_tables)


STORED_FEATURE_JOIN_SQL = sql.build_statement(
    sql.MARKET_CTE,
    sql.INDICATORS_CTE,
    """SELECT series, ts, close AS ha_close, vwap, rsi, macd, macd_hist
    FROM indicators WHERE close IS NOT NULL""",
)


def long_range_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SMA, VWAP and RSI over 200-bar and 5,000-bar windows."""
    return long_range_indicators(inputs.load_merged_bars(spark, data_dir), (200, 5000))


def _rolling_averages_sql(n: int) -> str:
    window = sql.trailing_window(n)
    return f"""avg(c) {window} AS sma_partial_{n},
        sum(c * volume) {window} / if(sum(volume) {window} = 0, 1, sum(volume) {window}) AS vwap_{n},
        CASE WHEN bar_index >= {n}
             THEN 100 * sum(gain) {window} / nullif(sum(gain + loss) {window}, 0) END AS rsi_{n}"""


LONG_RANGE_AVERAGES_SQL = sql.build_statement(
    sql.MARKET_CTE,
    sql.MERGED_CTE,
    sql.framed_cte("merged"),
    f"SELECT series, ts, c AS ha_close, {_rolling_averages_sql(200)}, {_rolling_averages_sql(5000)} FROM changes",
)


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the indicator table's partial-window 15-bar SMA and the chart's full-window 14-bar SMA."""
    df = averages.with_moving_averages(inputs.load_smoothed_bars(spark, data_dir))
    return df.select(*BAR_KEY, "ha_close", "sma_partial", "sma")


MOVING_AVERAGES_SQL = _windowed_sql("c AS ha_close, sma_partial, sma")


def sma_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicator table's SMA, which allows partial windows."""
    return moving_averages(spark, data_dir).select(*BAR_KEY, "sma_partial")


SMA_PARTIAL_SQL = _windowed_sql("sma_partial")


def sma_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart's SMA, which requires a full window."""
    return moving_averages(spark, data_dir).select(*BAR_KEY, "sma")


SMA_STRICT_SQL = _windowed_sql("sma")


def price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's previous Heikin-Ashi close and the change from it."""
    df = rsi.with_price_change(inputs.load_smoothed_bars(spark, data_dir))
    return df.select(*BAR_KEY, "prev_close", "change")


PRICE_CHANGE_SQL = _windowed_sql("prev_close, change")


def gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each change in the Heikin-Ashi close into non-negative gain and loss columns."""
    return rsi.with_price_change(inputs.load_smoothed_bars(spark, data_dir)).select(
        *BAR_KEY, "gain", "loss"
    )


GAIN_LOSS_SQL = _windowed_sql("gain, loss")


def rsi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price changes and the non-standard RSI used in the indicator table."""
    df = rsi.with_table_rsi(inputs.load_smoothed_bars(spark, data_dir))
    return df.select(*BAR_KEY, "prev_close", "change", "gain", "loss", "rsi_table")


RSI_TABLE_SQL = _windowed_sql("prev_close, change, gain, loss, rsi_table")


def rsi_cutler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chart's 14-bar Cutler (simple-average) RSI and its zone."""
    df = rsi.with_rsi_zone(
        rsi.with_cutler_rsi(inputs.load_smoothed_bars(spark, data_dir))
    )
    return df.select(*BAR_KEY, "rsi", "rsi_zone")


RSI_CUTLER_SQL = _windowed_sql("rsi, rsi_zone")


def rsi_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each bar as overbought, oversold or neutral."""
    return rsi_cutler(spark, data_dir).drop("rsi")


RSI_ZONE_SQL = _windowed_sql("rsi_zone")


def rsi_wilder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard 14-bar RSI with Wilder's smoothing."""
    df = rsi.with_wilder_rsi(
        prepare.filter_priced_bars(inputs.load_market_bars(spark, data_dir))
    )
    return df.select(*BAR_KEY, "avg_gain", "avg_loss", "rsi")


RSI_WILDER_SQL = sql.build_statement(
    sql.MARKET_CTE,
    sql.framed_cte("(SELECT * FROM market WHERE c IS NOT NULL)"),
    """
    moves AS MATERIALIZED (SELECT series, ts, bar_index, gain, loss, rises, falls FROM framed),
    wilder(series, bar_index, avg_gain, avg_loss) AS (
        SELECT series, bar_index, rises / 14, falls / 14 FROM moves WHERE bar_index = 15
        UNION ALL
        SELECT m.series, m.bar_index, (avg_gain * 13 + gain) / 14, (avg_loss * 13 + loss) / 14
        FROM wilder w JOIN moves m ON m.series = w.series AND m.bar_index = w.bar_index + 1)
    """,
    """
    SELECT series, ts, avg_gain, avg_loss, 100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi
    FROM moves LEFT JOIN wilder USING (series, bar_index)
    """,
)


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both EMAs and the MACD line, signal and histogram over each series' full history."""
    df = macd.with_macd(inputs.load_smoothed_bars(spark, data_dir))
    return df.select(*BAR_KEY, "bar_index", *macd.MACD_COLUMNS)


EMA_MACD_SQL = _macd_sql(
    "bar_index, ema_fast, ema_slow, macd.macd, macd_signal, macd_hist"
)


def ema_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fast (14-span) and slow (28-span) EMAs."""
    df = macd.with_ema_pair(inputs.load_smoothed_bars(spark, data_dir))
    return df.select(*BAR_KEY, "ema_fast", "ema_slow")


EMA_PAIR_SQL = _macd_sql("ema_fast, ema_slow")


def macd_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line as the fast EMA minus the slow EMA."""
    return macd.with_ema_pair(inputs.load_smoothed_bars(spark, data_dir)).select(
        *BAR_KEY, "macd"
    )


MACD_LINE_SQL = _macd_sql("macd.macd")


def macd_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signal line (9-span EMA of MACD) and the histogram (MACD minus signal)."""
    return ema_macd(spark, data_dir).select(*BAR_KEY, "macd_signal", "macd_hist")


MACD_SIGNAL_SQL = _macd_sql("macd_signal, macd_hist")


def macd_hist_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MACD histogram and the sign used to colour it on the chart."""
    df = macd.with_histogram_sign(ema_macd(spark, data_dir))
    return df.select(*BAR_KEY, "macd_hist", "hist_sign")


MACD_HIST_SIGN_SQL = _macd_sql(
    "macd_hist, CASE WHEN macd_hist >= -1e-9 THEN 'up' ELSE 'down' END AS hist_sign"
)


def bar_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's row number within its series."""
    return packing.with_bar_index(
        inputs.load_market_bars(spark, data_dir).select(*BAR_KEY)
    )


BAR_INDEX_SQL = _windowed_sql("bar_index")


def pack_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each series' Heikin-Ashi closes into an array ordered by timestamp."""
    return packing.pack_series(
        inputs.load_smoothed_bars(spark, data_dir), "ha_close", "ha_closes"
    )


PACK_SERIES_SQL = sql.build_statement(
    sql.MARKET_CTE,
    "SELECT series, count(*) AS n_bars, list(c ORDER BY ts) AS ha_closes FROM market GROUP BY 1",
)


def unpack_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one array of closes per series, then look up each bar's element by its index."""
    bars_df = inputs.load_market_bars(spark, data_dir)
    packed_df = publish.build_packed_closes(
        bars_df, create_workspace(spark, "packed-closes")
    )
    return packing.unpack_series(
        bars_df.select(*BAR_KEY), packed_df, "ha_closes", "packed_value"
    )


UNPACK_SERIES_SQL = _windowed_sql("bar_index, c AS packed_value")
