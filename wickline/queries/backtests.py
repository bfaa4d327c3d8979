"""Queries that backtest the indicators against subsequent price movements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickline.models import significance
from wickline.operators import backtests, portfolio, signals
from wickline.plans.scratch import materialize
from wickline.queries import inputs
from wickline.queries import sql_parts as sql
from wickline.queries.options import adr_sentiment
from wickline.queries.preparation import index_volume
from wickline.queries.signals import CROSSINGS, INDICATOR_SCREENER_SQL
from wickline.schemas import CONSTITUENT


def rsi_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise 1-, 5- and 25-bar forward returns after overbought, oversold and neutral bars."""
    return backtests.rsi_forward_returns(inputs.load_market_bars(spark, data_dir))


RSI_FORWARD_RETURNS_SQL = sql.build_statement(
    sql.MARKET_CTE,
    sql.framed_cte(),
    """
    observed AS (
        SELECT now.instrument_type, now.rsi_zone, horizon, later.close / now.close - 1 AS result
        FROM (SELECT *, unnest([1, 5, 25]) AS horizon FROM framed) now
        JOIN framed later ON later.series = now.series AND later.bar_index = now.bar_index + horizon
        WHERE now.rsi_zone IS NOT NULL AND now.close > 0 AND later.close > 0)
    """,
    """
    SELECT instrument_type, rsi_zone, horizon, count(*) AS n_bars, avg(result) AS mean_return,
           median(result) AS median_return, avg((result > 0)::INT) AS up_share
    FROM observed GROUP BY ALL
    """,
)


def rsi_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the table's non-standard RSI is in the same zone as the chart's RSI."""
    return backtests.rsi_agreement(inputs.load_market_bars(spark, data_dir))


RSI_AGREEMENT_SQL = sql.build_statement(
    sql.MARKET_CTE,
    sql.framed_cte(),
    """
    SELECT instrument_type, rsi_zone AS chart_zone,
           CASE WHEN rsi_table > 70 THEN 'overbought' WHEN rsi_table < 30 THEN 'oversold'
                ELSE 'neutral' END AS table_zone,
           count(*) AS n_bars,
           count(*) / sum(count(*)) OVER (PARTITION BY instrument_type, rsi_zone) AS share
    FROM framed WHERE rsi IS NOT NULL GROUP BY 1, 2, 3
    """,
)


def sentiment_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise five-bar forward index returns by option sentiment band."""
    index_bars = index_volume(spark, data_dir).select("series", "ts", "close")
    return backtests.sentiment_forward_returns(
        index_bars, adr_sentiment(spark, data_dir)
    )


SENTIMENT_FORWARD_RETURNS_SQL = sql.build_statement(
    sql.MARKET_CTE,
    sql.MERGED_CTE,
    sql.SENTIMENT_CTE,
    f"""
    SELECT series,
           CASE WHEN adr_ema < 0.25 THEN 0 WHEN adr_ema < 0.5 THEN 1 WHEN adr_ema < 1 THEN 2
                WHEN adr_ema < 2 THEN 3 ELSE 4 END AS band,
           count(*) AS n_bars, avg(result) AS mean_return, avg((result > 0)::INT) AS up_share
    FROM (SELECT series, ts, lead(close, 5) OVER ({sql.SERIES_WINDOW}) / close - 1 AS result
          FROM merged WHERE instrument_type = 'Index' AND close > 0)
    JOIN sentiment USING (ts) WHERE result IS NOT NULL GROUP BY ALL
    """,
)


def macd_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each bullish MACD crossover with the next bearish one and compute the trade's profit."""
    return backtests.macd_round_trips(inputs.load_market_bars(spark, data_dir))


MACD_ROUND_TRIPS_SQL = sql.build_statement(
    sql.MARKET_CTE,
    CROSSINGS,
    f"""
    trips AS (
        SELECT series, ts AS entry_ts, lead(ts) OVER ({sql.SERIES_WINDOW}) AS closed_at
        FROM crossings QUALIFY direction = 'bullish'),
    held AS (
        SELECT t.*, ts, close,
               max(close) OVER (PARTITION BY t.series, entry_ts ORDER BY ts) - close AS drawdown
        FROM steps s ASOF JOIN trips t ON s.series = t.series AND ts >= entry_ts
        WHERE closed_at IS NULL OR ts <= closed_at)
    """,
    """
    SELECT series, entry_ts, arg_min(close, ts) AS entry_price, max(ts) AS exit_ts,
           arg_max(close, ts) AS exit_price, closed_at IS NULL AS is_open,
           exit_price - entry_price AS profit, count(*) - 1 AS n_bars, max(drawdown) AS max_drawdown
    FROM held GROUP BY series, entry_ts, closed_at
    """,
)


def interval_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD strategy's profit per series for each of five intervals."""
    return backtests.interval_sweep(inputs.load_market_bars(spark, data_dir))


_POSITIONS = f"""{sql.macd_cte(spans="7, 10, 14, 21, 28")},
positions AS (
    SELECT series, span, ts,
           CASE WHEN lag(macd_hist) OVER w > 1e-7 THEN close - lag(close) OVER w END AS earned
    FROM macd WINDOW w AS (PARTITION BY series, span ORDER BY ts))"""

INTERVAL_SWEEP_SQL = sql.build_statement(
    sql.MARKET_CTE,
    _POSITIONS,
    """
    SELECT series, span, count(earned) AS n_held, coalesce(sum(earned), 0) AS profit,
           row_number() OVER (PARTITION BY series ORDER BY profit DESC, span) = 1 AS is_best
    FROM positions GROUP BY series, span
    """,
)


def walk_forward_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each week's interval from prior weeks only and report its out-of-sample profit."""
    return backtests.walk_forward_interval(inputs.load_market_bars(spark, data_dir))


WALK_FORWARD_INTERVAL_SQL = sql.build_statement(
    sql.MARKET_CTE,
    _POSITIONS,
    """
    weeks AS (
        SELECT series, date_trunc('week', ts)::DATE AS week_start, span,
               coalesce(sum(earned), 0) AS test_profit
        FROM positions GROUP BY ALL),
    scored AS (
        SELECT series, week_start, span,
               sum(test_profit) OVER (PARTITION BY series, span ORDER BY week_start
                                      ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS train_profit,
               test_profit,
               max(test_profit) FILTER (span = 14) OVER (PARTITION BY series, week_start)
                   AS default_profit
        FROM weeks)
    """,
    """
    SELECT * FROM scored WHERE train_profit IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series, week_start ORDER BY train_profit DESC, span) = 1
    """,
)


def macd_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each series' MACD profit for significance against circular shifts of its positions."""
    return significance.macd_significance(inputs.load_market_bars(spark, data_dir))


MACD_SIGNIFICANCE_SQL = sql.build_statement(
    sql.MARKET_CTE,
    sql.macd_cte(),
    f"""
    moves AS MATERIALIZED (
        SELECT series, step, macd_hist > 1e-7 AS is_held,
               lead(close) OVER ({sql.SERIES_WINDOW}) - close AS move,
               count(*) OVER (PARTITION BY series) - 1 AS n_moves
        FROM macd QUALIFY move IS NOT NULL),
    own AS (
        SELECT series, n_moves, count(*) FILTER (is_held) AS n_held,
               sum(if(is_held, move, 0)) AS profit
        FROM moves GROUP BY ALL),
    shifts AS (
        SELECT series, (m.step - h.step + m.n_moves) % m.n_moves AS shift, sum(m.move) AS earned
        FROM moves h JOIN moves m USING (series) WHERE h.is_held GROUP BY ALL)
    """,
    """
    SELECT own.*, 1 - count(*) FILTER (earned < profit - 1e-6) / n_moves AS p_value
    FROM own LEFT JOIN shifts USING (series) GROUP BY series, n_moves, n_held, profit
    """,
)


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a portfolio of the screener's daily constituent picks: equity, turnover, drawdown."""
    named_constituents = inputs.load_bars_by_type(spark, data_dir, CONSTITUENT).filter(
        col("series") != CONSTITUENT
    )
    bars = materialize(named_constituents)
    picks = signals.indicator_screener(bars).filter("n_bullish = 4")
    return portfolio.portfolio_backtest(bars, picks)


PORTFOLIO_BACKTEST_SQL = sql.build_statement(
    sql.MARKET_CTE,
    f"""
    screened AS ({INDICATOR_SCREENER_SQL}),
    closes AS MATERIALIZED (
        SELECT series, ts::DATE AS trade_date, arg_max(close, ts) AS day_close FROM market
        WHERE instrument_type = 'N50_CONS' AND series <> 'N50_CONS' AND close > 0 GROUP BY ALL),
    grid AS (
        SELECT series, trade_date, n_bullish, last_value(day_close IGNORE NULLS) OVER (
                   PARTITION BY series ORDER BY trade_date) AS price
        FROM (SELECT DISTINCT series FROM closes)
        CROSS JOIN (SELECT DISTINCT trade_date FROM closes)
        LEFT JOIN closes USING (series, trade_date) LEFT JOIN screened USING (series, trade_date)),
    weighted AS (
        SELECT *, if(is_pick, 1 / count_if(is_pick) OVER (PARTITION BY trade_date), 0) AS weight
        FROM (SELECT *, coalesce(n_bullish = 4 AND price > 0, false) AS is_pick FROM grid)),
    moved AS (
        SELECT *, sum(held * change) OVER (PARTITION BY trade_date) AS day_return
        FROM (SELECT *, lag(weight, 1, 0) OVER w AS held,
                     coalesce(price / lag(price) OVER w - 1, 0) AS change
              FROM weighted WINDOW w AS (PARTITION BY series ORDER BY trade_date))),
    dates AS (
        SELECT trade_date, count(*) FILTER (is_pick) AS n_picks, min(day_return) AS day_return,
               sum(abs(weight - held * (1 + change) / (1 + day_return))) AS turnover
        FROM moved GROUP BY trade_date)
    """,
    """
    SELECT *, 1 - equity / greatest(1, max(equity) OVER (ORDER BY trade_date)) AS drawdown
    FROM (SELECT *, product((1 + day_return) * (1 - 0.001 * turnover)) OVER (ORDER BY trade_date)
                    AS equity
          FROM dates)
    """,
)
