"""Queries that detect signal events, consecutive-bar runs and chart patterns."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import patterns, signals, swings
from wickline.queries import inputs
from wickline.queries import sql_parts as sql


def macd_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars where the MACD line crosses its signal line."""
    return signals.macd_crossovers(inputs.load_market_bars(spark, data_dir))


CROSSINGS = f"""{sql.macd_cte()},
crossings AS (
    SELECT *, CASE WHEN macd_hist > 0 THEN 'bullish' ELSE 'bearish' END AS direction
    FROM macd WHERE abs(macd_hist) > 1e-7
    QUALIFY sign(macd_hist) <> lag(sign(macd_hist)) OVER ({sql.SERIES_WINDOW}))"""

MACD_CROSSOVERS_SQL = sql.build_statement(
    sql.MARKET_CTE,
    CROSSINGS,
    "SELECT series, ts, direction, close, macd, macd_hist FROM crossings",
)


def rsi_zone_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive overbought or oversold bars into episodes per series."""
    return signals.rsi_zone_episodes(inputs.load_market_bars(spark, data_dir))


RSI_ZONE_EPISODES_SQL = sql.build_statement(
    sql.MARKET_CTE,
    sql.framed_cte(),
    """
    SELECT series, min(ts) AS start_ts, max(ts) AS end_ts, rsi_zone, count(*) AS n_bars,
           CASE rsi_zone WHEN 'overbought' THEN max(rsi) ELSE min(rsi) END AS extreme_rsi
    FROM (SELECT *, bar_index - row_number() OVER (PARTITION BY series, rsi_zone ORDER BY ts) AS run
          FROM framed WHERE rsi_zone <> 'neutral')
    GROUP BY series, rsi_zone, run
    """,
)


def candle_trend_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive Heikin-Ashi candles with the same direction into runs."""
    return signals.candle_trend_runs(inputs.load_market_bars(spark, data_dir))


CANDLE_TREND_RUNS_SQL = sql.build_statement(
    sql.MARKET_CTE,
    sql.candles_cte(),
    f"""
    SELECT series, min(ts) AS start_ts, max(ts) AS end_ts, volume_direction AS direction,
           count(*) AS n_bars, last(c ORDER BY ts) - first(ha_open ORDER BY ts) AS net_move
    FROM (SELECT *, row_number() OVER ({sql.SERIES_WINDOW})
                    - row_number() OVER (PARTITION BY series, volume_direction ORDER BY ts) AS run
          FROM candles)
    GROUP BY series, volume_direction, run
    """,
)


def rsi_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new price lows and highs that the RSI does not confirm."""
    return signals.rsi_divergence(inputs.load_market_bars(spark, data_dir))


RSI_DIVERGENCE_SQL = sql.build_statement(
    sql.MARKET_CTE,
    sql.framed_cte(),
    f"""
    extremes AS (
        SELECT series, ts, CASE WHEN c < min(c) OVER around THEN 'bullish'
                                WHEN c > max(c) OVER around THEN 'bearish' END AS direction,
               c AS ha_close, rsi
        FROM framed
        WINDOW around AS (
            {sql.SERIES_WINDOW} ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW)
        QUALIFY count(c) OVER around = 6 AND direction IS NOT NULL)
    """,
    """
    SELECT *, lag(ts) OVER kind AS prev_ts, lag(ha_close) OVER kind AS prev_ha_close,
           lag(rsi) OVER kind AS prev_rsi
    FROM extremes WINDOW kind AS (PARTITION BY series, direction ORDER BY ts)
    QUALIFY CASE direction WHEN 'bullish' THEN ha_close < prev_ha_close AND rsi - prev_rsi > 1e-9
                           ELSE ha_close > prev_ha_close AND prev_rsi - rsi > 1e-9 END
    """,
)


def indicator_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each series by the number of bullish indicators on its last bar of each day."""
    return signals.indicator_screener(inputs.load_merged_bars(spark, data_dir))


INDICATOR_SCREENER_SQL = sql.build_statement(
    sql.MARKET_CTE,
    sql.INDICATORS_CTE,
    """
    days AS (
        SELECT series, ts::DATE AS trade_date, ts, close, vwap, sma_partial, macd, macd_hist,
               len(list_filter([close - vwap, close - sma_partial, macd, macd_hist],
                               lambda margin: margin > 1e-7))::INT AS n_bullish
        FROM indicators WHERE close IS NOT NULL
        QUALIFY ts = max(ts) OVER (PARTITION BY series, ts::DATE))
    """,
    f"""
    SELECT *, lag(n_bullish) OVER ({sql.SERIES_WINDOW}) AS prev_n_bullish,
           n_bullish = 4 AND coalesce(prev_n_bullish, 0) < 4 AS is_new_pick
    FROM days
    """,
)


def swing_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect alternating peaks and troughs per series, each confirmed by a 2% reversal."""
    return swings.swing_points(inputs.load_market_bars(spark, data_dir))


SWING_POINTS_SQL = sql.build_statement(
    sql.MARKET_CTE,
    f"""
    steps AS MATERIALIZED (
        SELECT series, ts, c, row_number() OVER ({sql.SERIES_WINDOW}) AS step FROM market WHERE c > 0),
    walk(series, step, rising, level, level_ts, confirmed, confirmed_from) AS (
        SELECT series, step, true, c, ts, NULL::DOUBLE, NULL::TIMESTAMP FROM steps WHERE step = 1
        UNION ALL
        SELECT series, step, rising <> turns, if(turns OR extends, c, level),
               if(turns OR extends, ts, level_ts), if(turns, level, NULL), level_ts
        FROM (SELECT s.*, rising, level, level_ts, if(rising, c > level, c < level) AS extends,
                     if(rising, 50 * c <= 49 * level, 50 * c >= 51 * level) AS turns
              FROM walk w JOIN steps s ON s.series = w.series AND s.step = w.step + 1))
    """,
    """
    SELECT series, confirmed_from AS ts, if(rising, 'trough', 'peak') AS kind,
           confirmed AS ha_close, level_ts AS confirmed_ts
    FROM walk WHERE confirmed IS NOT NULL
    """,
)


def chart_pattern_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect double tops and bottoms, head-and-shoulders and triangles from swing points."""
    return patterns.detect_chart_patterns(swing_points(spark, data_dir))
