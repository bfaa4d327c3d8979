"""Trading queries: channel breakouts, stops, profit targets and order fills."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import fills, signals, stops
from wickline.queries import inputs
from wickline.queries import sql_parts as sql
from wickline.queries.signals import CROSSINGS
from wickline.sources.tables import read_table

_SOUND = f"""sound AS MATERIALIZED (
    SELECT *, row_number() OVER ({sql.SERIES_WINDOW}) AS step
    FROM market WHERE 0 < low AND low <= close AND close <= high)"""


def channel_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars that close outside their 1-, 4- or 52-week channel, with relative volume."""
    return signals.channel_breakouts(inputs.load_market_bars(spark, data_dir))


CHANNEL_BREAKOUTS_SQL = sql.build_statement(
    sql.MARKET_CTE,
    _SOUND,
    """
    channels AS (
        SELECT series, ts, weeks, close, max(high) OVER back AS channel_high,
               min(low) OVER back AS channel_low, count(*) OVER back AS n_bars,
               traded / nullif(avg(traded) OVER back, 0) AS volume_ratio
        FROM (SELECT *, if(volume >= 0, volume, NULL) AS traded, unnest([1, 4, 52]) AS weeks
              FROM sound)
        WINDOW back AS (PARTITION BY series, weeks ORDER BY ts
            RANGE BETWEEN to_days(7 * weeks) PRECEDING AND INTERVAL 1 SECOND PRECEDING))
    """,
    """
    SELECT series, ts, weeks, if(close > channel_high, 'up', 'down') AS direction,
           * EXCLUDE (series, ts, weeks)
    FROM channels WHERE close > channel_high OR close < channel_low
    """,
)


def stop_target_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether a long entry at each close hits a 2% target or 1% stop first, and when."""
    return stops.stop_target_outcomes(inputs.load_market_bars(spark, data_dir))


STOP_TARGET_OUTCOMES_SQL = sql.build_statement(
    sql.MARKET_CTE,
    _SOUND,
    """
    exits AS (
        SELECT a.series, a.step, min(b.step) AS exit_step
        FROM sound a JOIN sound b ON a.series = b.series AND a.step < b.step
        WHERE 50 * b.high >= 51 * a.close OR 100 * b.low <= 99 * a.close GROUP BY ALL)
    """,
    """
    SELECT a.series, a.ts, a.close AS entry,
           CASE WHEN b.ts IS NULL THEN 'open' WHEN 50 * b.high < 51 * a.close THEN 'stop'
                WHEN 100 * b.low > 99 * a.close THEN 'target' ELSE 'both' END AS outcome,
           b.ts AS exit_ts, b.step - a.step AS n_bars
    FROM sound a LEFT JOIN exits USING (series, step)
    LEFT JOIN sound b ON b.series = a.series AND b.step = exit_step
    """,
)


def atr_trailing_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average true range, trend and a stop that only tightens until it is crossed."""
    return stops.atr_trailing_stop(inputs.load_market_bars(spark, data_dir))


ATR_TRAILING_STOP_SQL = sql.build_statement(
    sql.MARKET_CTE,
    _SOUND,
    """
    walk(series, step, ts, close, true_range, atr, is_up, stop) AS (
        SELECT series, step, ts, close, high - low, high - low, true,
               (high + low) / 2 - 3 * (high - low)
        FROM sound WHERE step = 1
        UNION ALL
        SELECT series, step, ts, close, span, average, rises,
               CASE WHEN turns THEN band WHEN rises THEN greatest(stop, band)
                    ELSE least(stop, band) END
        FROM (SELECT s.series, s.step, s.ts, s.close, stop,
                     greatest(high, w.close) - least(low, w.close) AS span,
                     (13 * atr + span) / 14 AS average,
                     if(is_up, s.close < stop - 1e-7, s.close > stop + 1e-7) AS turns,
                     is_up <> turns AS rises, (high + low) / 2 + if(rises, -3, 3) * average AS band
              FROM walk w JOIN sound s ON s.series = w.series AND s.step = w.step + 1))
    """,
    "SELECT series, ts, true_range, atr, if(is_up, 'up', 'down') AS trend, stop FROM walk",
)


def signal_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate MACD signal orders against tick data and report filled quantity and slippage."""
    orders = fills.macd_orders(inputs.load_market_bars(spark, data_dir))
    ticks = read_table(spark, data_dir, "ticks")
    return fills.fill_orders(orders, ticks, inputs.load_instruments(spark, data_dir))


SIGNAL_FILLS_SQL = sql.build_statement(
    sql.MARKET_CTE,
    CROSSINGS,
    sql.VALID_TICKS_CTE,
    sql.LISTED_CTE,
    f"""
    orders AS (
        SELECT series, ts, direction, close, start_ts,
               least(lead(start_ts) OVER ({sql.SERIES_WINDOW}), start_ts::DATE + 1) AS end_ts
        FROM crossings
        JOIN (SELECT series, ts, lead(ts) OVER ({sql.SERIES_WINDOW}) AS start_ts FROM market)
            USING (series, ts)),
    trades AS (SELECT series, usable.* FROM usable JOIN listed USING (instrument_id)),
    queued AS (
        SELECT o.series, o.ts, t.ts AS fill_ts, price, least(quantity, 1000 + quantity
               - sum(quantity) OVER (PARTITION BY o.series, o.ts ORDER BY t.ts, tick_id)) AS taken
        FROM orders o JOIN trades t ON t.series = o.series AND t.ts >= start_ts AND t.ts < end_ts),
    fills AS (
        SELECT series, ts, sum(taken) AS units, sum(taken * price) / units AS fill_price,
               max(fill_ts) AS last_fill_ts
        FROM queued WHERE taken > 0 GROUP BY series, ts)
    """,
    """
    SELECT series, ts, direction, close, start_ts, coalesce(units, 0)::BIGINT AS filled, fill_price,
           last_fill_ts, (fill_price - close) * if(direction = 'bullish', 1, -1) AS slippage
    FROM orders o LEFT JOIN fills USING (series, ts)
    WHERE EXISTS (FROM trades t WHERE t.series = o.series AND t.ts::DATE = o.start_ts::DATE)
    """,
)
