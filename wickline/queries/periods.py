"""Queries that aggregate bars by hour, day, week or month."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import rollups, sessions
from wickline.operators.prepare import filter_priced_bars
from wickline.queries import inputs
from wickline.queries import sql_parts as sql
from wickline.schemas import BAR_KEY
from wickline.sources.tables import read_table


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample market bars to hourly, daily and weekly candles."""
    return rollups.resample(inputs.load_market_bars(spark, data_dir))


RESAMPLE_BARS_SQL = sql.build_statement(
    sql.MARKET_CTE,
    """
    SELECT series, grain, date_trunc(grain, ts)::TIMESTAMP AS start_ts,
           first(open ORDER BY ts) FILTER (open IS NOT NULL) AS open,
           max(high) AS high, min(low) AS low,
           last(close ORDER BY ts) FILTER (close IS NOT NULL) AS close,
           sum(volume)::BIGINT AS volume,
           last(open_interest ORDER BY ts) FILTER (open_interest IS NOT NULL) AS open_interest,
           count(*) AS n_bars
    FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM market)
    GROUP BY series, grain, start_ts
    """,
)


def average_daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily high-low range and its 14-day moving average per series."""
    return rollups.average_daily_range(inputs.load_market_bars(spark, data_dir))


AVERAGE_DAILY_RANGE_SQL = sql.build_statement(
    sql.MARKET_CTE,
    """
    SELECT *, avg(day_range) OVER recent AS avg_daily_range, count(*) OVER recent AS n_days
    FROM (SELECT series, ts::DATE AS trade_date, max(high) AS day_high, min(low) AS day_low,
                 max(high) - min(low) AS day_range
          FROM market WHERE low > 0 AND high >= low GROUP BY series, trade_date)
    WINDOW recent AS (PARTITION BY series ORDER BY trade_date ROWS 13 PRECEDING)
    """,
)


def relative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' hourly volume with its trailing average for that hour of day."""
    return rollups.relative_volume(inputs.load_market_bars(spark, data_dir))


RELATIVE_VOLUME_SQL = sql.build_statement(
    sql.MARKET_CTE,
    """
    SELECT *, avg(volume) OVER (PARTITION BY series, clock_hour ORDER BY trade_date
                                ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS usual_volume,
           volume / nullif(usual_volume, 0) AS relative_volume
    FROM (SELECT series, ts::DATE AS trade_date, hour(ts)::INT AS clock_hour,
                 sum(volume)::BIGINT AS volume
          FROM market WHERE volume >= 0 GROUP BY series, trade_date, clock_hour)
    """,
)


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traded volume by price bin for each series and month."""
    return rollups.volume_profile(inputs.load_smoothed_bars(spark, data_dir))


VOLUME_PROFILE_SQL = sql.build_statement(
    sql.MARKET_CTE,
    """
    ranged AS (
        SELECT series, date_trunc('month', ts)::DATE AS month_start, c, volume,
               min(c) OVER month AS lo, max(c) OVER month AS hi
        FROM market WHERE c > 0 AND volume > 0
        WINDOW month AS (PARTITION BY series, date_trunc('month', ts))),
    bins AS (
        SELECT series, month_start, lo, hi, sum(volume)::BIGINT AS volume,
               CASE WHEN hi = lo THEN 0 ELSE least(floor(20 * (c - lo) / (hi - lo)), 19) END::INT
                   AS price_bin
        FROM ranged GROUP BY ALL)
    """,
    """
    SELECT series, month_start, price_bin, lo + price_bin * (hi - lo) / 20 AS bin_low, volume,
           volume / sum(volume) OVER month AS volume_share,
           row_number() OVER (month ORDER BY volume DESC, price_bin) = 1 AS is_peak
    FROM bins WINDOW month AS (PARTITION BY series, month_start)
    """,
)


def multi_timeframe_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each intraday bar to the previous trading day's EMA, avoiding look-ahead bias."""
    bars = filter_priced_bars(inputs.load_market_bars(spark, data_dir))
    return rollups.with_daily_ema(bars.select(*BAR_KEY, "ha_close"))


MULTI_TIMEFRAME_TREND_SQL = sql.build_statement(
    sql.MARKET_CTE,
    f"""
    priced AS (
        SELECT *, dense_rank() OVER (PARTITION BY series ORDER BY ts::DATE) AS day_no
        FROM market WHERE c IS NOT NULL),
    days AS MATERIALIZED (
        SELECT series, day_no, ts::DATE AS day, arg_max(c, ts) AS c FROM priced GROUP BY ALL),
    averages(series, day_no, daily_date, daily_ema) AS (
        SELECT * FROM days WHERE day_no = 1
        UNION ALL
        SELECT d.series, d.day_no, day, {sql.ema_step("c", "daily_ema", 14)}
        FROM averages a JOIN days d ON d.series = a.series AND d.day_no = a.day_no + 1)
    """,
    """
    SELECT p.series, ts, c AS ha_close, daily_date, daily_ema
    FROM priced p LEFT JOIN averages a ON a.series = p.series AND a.day_no = p.day_no - 1
    """,
)


def filled_bar_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each series to the exchange's 15-minute grid, forward-filling the close over gaps."""
    calendar = read_table(spark, data_dir, "trading_days")
    return sessions.forward_fill_grid(
        inputs.load_market_bars(spark, data_dir), calendar
    )


FILLED_BAR_GRID_SQL = sql.build_statement(
    sql.MARKET_CTE,
    """
    grid AS (SELECT unnest(range(opens_at, closes_at, INTERVAL 15 MINUTE)) AS ts FROM trading_days),
    slots AS (
        SELECT series, ts
        FROM (SELECT series, min(ts) AS first_ts, max(ts) AS last_ts FROM market GROUP BY series)
        JOIN grid ON ts BETWEEN first_ts AND last_ts)
    """,
    """
    SELECT s.series, s.ts, b.ts IS NULL AS is_missing, q.close, q.ts AS source_ts,
           CASE WHEN b.ts IS NULL THEN 0 ELSE b.volume END AS volume
    FROM slots s
    ASOF LEFT JOIN (SELECT * FROM market WHERE close IS NOT NULL) q
        ON q.series = s.series AND s.ts >= q.ts
    LEFT JOIN market b ON b.series = s.series AND b.ts = s.ts
    """,
)
