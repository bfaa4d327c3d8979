"""Queries on option flow, option chains and open interest."""

from pyspark.sql import DataFrame, SparkSession

from wickline.models import option_activity
from wickline.operators import derivatives, joins, sentiment, straddles
from wickline.plans.scratch import materialize
from wickline.queries import inputs
from wickline.queries import sql_parts as sql
from wickline.schemas import BAR_KEY, FUTURE, OPTIONS


def _sentiment_sql(*parts: str) -> str:
    return sql.build_statement(
        sql.MARKET_CTE, sql.MERGED_CTE, sql.SENTIMENT_CTE, *parts
    )


def oi_volume_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market bar's activity score from its open interest and volume."""
    scored_df = sentiment.with_activity_score(inputs.load_market_bars(spark, data_dir))
    return scored_df.select(*BAR_KEY, "oi_volume_score")


OI_VOLUME_SCORE_SQL = sql.build_statement(
    sql.MARKET_CTE, sql.FLOW_CTE, "SELECT series, ts, oi_volume_score FROM flow"
)


def option_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each option bar's activity score to bullish or bearish flow."""
    flow_df = sentiment.option_flow(inputs.load_bars_by_type(spark, data_dir, *OPTIONS))
    return flow_df.select(
        *BAR_KEY, "instrument_type", "oi_volume_score", "bull", "bear"
    )


OPTION_FLOW_SQL = sql.build_statement(
    sql.MARKET_CTE,
    sql.FLOW_CTE,
    """
    SELECT series, ts, instrument_type, oi_volume_score, bull, bear
    FROM flow WHERE instrument_type IN ('CE', 'PE')
    """,
)


def adr_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market-wide ratio of bullish to bearish option flow per timestamp."""
    return sentiment.flow_ratio_from_raw(inputs.load_raw_bars(spark, data_dir))


ADR_RATIO_SQL = _sentiment_sql("SELECT ts, bull, bear, adr FROM ratios")


def adr_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market-wide option flow ratio per timestamp and its 14-span EMA."""
    return sentiment.with_ratio_ema(adr_ratio(spark, data_dir))


ADR_SENTIMENT_SQL = _sentiment_sql(
    "SELECT ts, ts_index, bull, bear, adr, adr_ema FROM sentiment"
)


def adr_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the EMA of the option flow ratio, as used in the indicator table."""
    return adr_sentiment(spark, data_dir).select("ts", "ts_index", "adr_ema")


ADR_EMA_SQL = _sentiment_sql("SELECT ts, ts_index, adr_ema FROM sentiment")


def join_market_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar to the market-wide option flow ratio on timestamp."""
    bars_df = materialize(inputs.load_merged_bars(spark, data_dir))
    ratios_df = materialize(sentiment.flow_ratio(bars_df).select("ts", "adr"))
    return joins.join_market_series(bars_df.select(*BAR_KEY), ratios_df)


JOIN_MARKET_SERIES_SQL = _sentiment_sql(
    "SELECT series, ts, adr FROM merged JOIN ratios USING (ts)"
)


def adr_ema_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EMA of the market-wide option flow ratio over each series' own timestamps."""
    return sentiment.with_series_sentiment(join_market_series(spark, data_dir))


ADR_EMA_PER_SERIES_SQL = _sentiment_sql(
    f"""
    steps AS MATERIALIZED (
        SELECT series, ts, adr, row_number() OVER ({sql.SERIES_WINDOW}) AS step
        FROM merged JOIN ratios USING (ts)),
    own(series, step, adr_ema) AS (
        SELECT series, step, adr FROM steps WHERE step = 1
        UNION ALL
        SELECT s.series, s.step, {sql.ema_step("adr", "adr_ema", 14)}
        FROM own o JOIN steps s ON s.series = o.series AND s.step = o.step + 1)
    """,
    "SELECT series, ts, adr, adr_ema FROM steps JOIN own USING (series, step)",
)


def chain_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute option flow and put-call ratios per underlying, expiry and timestamp."""
    options_df = inputs.load_bars_by_type(spark, data_dir, *OPTIONS)
    return derivatives.chain_sentiment(
        options_df, inputs.load_instruments(spark, data_dir)
    )


CHAIN_SENTIMENT_SQL = sql.build_statement(
    sql.MARKET_CTE,
    sql.FLOW_CTE,
    sql.LISTED_CTE,
    f"""
    SELECT underlying_id, expiry, ts, count(*) AS n_options, {sql.FLOW_AGGREGATES},
           coalesce(sum(volume) FILTER (instrument_type = 'PE' AND volume > 0), 0)
               / sum(volume) FILTER (instrument_type = 'CE' AND volume > 0) AS volume_ratio,
           coalesce(sum(open_interest) FILTER (instrument_type = 'PE' AND open_interest > 0), 0)
               / sum(open_interest) FILTER (instrument_type = 'CE' AND open_interest > 0)
               AS oi_ratio
    FROM flow JOIN listed USING (series, instrument_type)
    WHERE instrument_type IN ('CE', 'PE') AND underlying_id IS NOT NULL AND expiry IS NOT NULL
    GROUP BY underlying_id, expiry, ts
    """,
)


def open_interest_buildup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each derivative's trading days by the direction of price and open interest changes."""
    return derivatives.open_interest_buildup(
        inputs.load_bars_by_type(spark, data_dir, *OPTIONS, FUTURE)
    )


OPEN_INTEREST_BUILDUP_SQL = sql.build_statement(
    sql.MARKET_CTE,
    """
    days AS (
        SELECT series, ts::DATE AS trade_date, arg_max(close, ts) AS price,
               arg_max(open_interest, ts) AS interest
        FROM market WHERE instrument_type IN ('CE', 'PE', 'FUT') AND close > 0 AND open_interest > 0
        GROUP BY ALL),
    moves AS (
        SELECT series, trade_date, price - lag(price) OVER w AS price_change,
               interest - lag(interest) OVER w AS oi_change
        FROM days WINDOW w AS (PARTITION BY series ORDER BY trade_date))
    """,
    """
    SELECT *, CASE WHEN price_change > 0 AND oi_change > 0 THEN 'long_buildup'
                   WHEN price_change < 0 AND oi_change < 0 THEN 'long_unwinding'
                   WHEN price_change < 0 AND oi_change > 0 THEN 'short_buildup'
                   WHEN price_change > 0 AND oi_change < 0 THEN 'short_covering'
                   ELSE 'flat' END AS buildup
    FROM moves WHERE price_change IS NOT NULL
    """,
)


def max_pain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strike with the lowest total payout to option holders, per option chain and day."""
    options_df = inputs.load_bars_by_type(spark, data_dir, *OPTIONS)
    return derivatives.max_pain(options_df, inputs.load_instruments(spark, data_dir))


MAX_PAIN_SQL = sql.build_statement(
    sql.MARKET_CTE,
    sql.LISTED_CTE,
    """
    held AS (
        SELECT underlying_id, expiry, ts::DATE AS trade_date, series, instrument_type, strike,
               arg_max(open_interest, ts) AS interest
        FROM market JOIN listed USING (series, instrument_type)
        WHERE instrument_type IN ('CE', 'PE') AND open_interest >= 0 AND isfinite(strike)
          AND underlying_id IS NOT NULL AND expiry IS NOT NULL
        GROUP BY ALL),
    candidates AS (
        SELECT DISTINCT underlying_id, expiry, trade_date, strike AS pain_strike FROM held)
    """,
    """
    SELECT underlying_id, expiry, trade_date, count(*) AS n_options, pain_strike,
           sum(interest * greatest(0, CASE instrument_type WHEN 'CE' THEN pain_strike - strike
                                                           ELSE strike - pain_strike END)) AS payout
    FROM held JOIN candidates USING (underlying_id, expiry, trade_date)
    GROUP BY underlying_id, expiry, trade_date, pain_strike
    QUALIFY row_number() OVER (
        PARTITION BY underlying_id, expiry, trade_date ORDER BY payout, pain_strike) = 1
    """,
)


def continuous_straddle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each underlying's at-the-money straddle and P&L, rolling across strikes and expiries."""
    bars_df = inputs.load_market_bars(spark, data_dir)
    return straddles.continuous_straddle(
        bars_df, inputs.load_instruments(spark, data_dir)
    )


CONTINUOUS_STRADDLE_SQL = sql.build_statement(
    sql.MARKET_CTE,
    sql.LISTED_CTE,
    """
    quotes AS MATERIALIZED (
        SELECT listed.*, ts, close FROM market JOIN listed USING (series) WHERE close > 0),
    chosen AS (
        SELECT c.underlying_id, c.ts, u.close AS spot, c.expiry, c.strike,
               c.instrument_id AS call_id, p.instrument_id AS put_id, c.close + p.close AS straddle
        FROM quotes c JOIN quotes p USING (underlying_id, expiry, strike, ts)
        JOIN quotes u ON u.instrument_id = c.underlying_id AND u.ts = c.ts
        WHERE c.instrument_type = 'CE' AND p.instrument_type = 'PE' AND isfinite(c.strike)
          AND c.ts < c.expiry + TIME '15:30'
        QUALIFY row_number() OVER (PARTITION BY c.underlying_id, c.ts
            ORDER BY c.expiry, abs(c.strike - spot), c.strike, call_id, put_id) = 1),
    held AS MATERIALIZED (
        SELECT *, lag(call_id, 1, call_id) OVER w AS old_call,
               lag(put_id, 1, put_id) OVER w AS old_put, lag(straddle, 1, straddle) OVER w AS paid
        FROM chosen WINDOW w AS (PARTITION BY underlying_id ORDER BY ts))
    """,
    """
    SELECT h.* EXCLUDE (old_call, old_put, paid),
           old_call <> call_id OR old_put <> put_id AS is_roll,
           sum(c.close + p.close - paid) OVER (PARTITION BY h.underlying_id ORDER BY h.ts) AS profit
    FROM held h ASOF JOIN quotes c ON c.instrument_id = old_call AND h.ts >= c.ts
    ASOF JOIN quotes p ON p.instrument_id = old_put AND h.ts >= p.ts
    """,
)


def implied_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Black-Scholes implied volatility for each option bar."""
    bars_df = inputs.load_market_bars(spark, data_dir)
    return derivatives.implied_volatility(
        bars_df, inputs.load_instruments(spark, data_dir)
    )


def unusual_option_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all option bars whose volume, open interest or price change exceeds their chain's baseline."""
    options_df = inputs.load_bars_by_type(spark, data_dir, *OPTIONS)
    return option_activity.unusual_option_activity(
        options_df, inputs.load_instruments(spark, data_dir)
    )
