"""Data quality queries that validate vendor bars and reconcile them with tick data."""

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs import ingest
from wickline.operators import quality, ticks
from wickline.operators.prepare import prepare_all_bars
from wickline.plans.scratch import create_workspace
from wickline.queries import inputs
from wickline.queries import sql_parts as sql
from wickline.sources.tables import read_table


def bar_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw bars that violate the indicators' assumptions and report failures by rule."""
    return ingest.validate_bars(
        inputs.load_raw_bars(spark, data_dir), create_workspace(spark, "validation")
    )


BAR_VALIDATION_SQL = sql.build_statement(
    """
    counted AS (
        SELECT *, list_filter([open, high, low, close], lambda price: isfinite(price)) AS prices,
               ts IS NULL OR symbol IS NULL OR instrument_type IS NULL AS keyless,
               count(*) OVER (PARTITION BY date_trunc('second', ts), symbol, instrument_type) AS n
        FROM bars),
    tested AS (
        SELECT ts, symbol, n, unnest([
            {rule: 'missing_key', fails: keyless},
            {rule: 'missing_price', fails: len(prices) < 4},
            {rule: 'non_positive_price', fails: list_min(prices) <= 0},
            {rule: 'bad_range',
             fails: len(prices) = 4 AND (high <> list_max(prices) OR low <> list_min(prices))},
            {rule: 'missing_volume', fails: volume IS NULL},
            {rule: 'negative_size', fails: volume < 0 OR open_interest < 0},
            {rule: 'repeated_key', fails: NOT keyless AND n > 1}], recursive := true)
        FROM (FROM counted UNION ALL BY NAME SELECT NULL AS n))
    """,
    """
    SELECT rule, count(n) FILTER (fails) AS n_rows,
           count(DISTINCT symbol) FILTER (fails) AS n_symbols,
           min(ts) FILTER (fails) AS first_ts, max(ts) FILTER (fails) AS last_ts
    FROM tested GROUP BY rule
    """,
)


def distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from raw bars and count the conflicting versions of each key."""
    return quality.distinct_bars(inputs.load_raw_bars(spark, data_dir))


DISTINCT_BARS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY ts, symbol, instrument_type) AS n_versions
FROM (SELECT date_trunc('second', ts) AS ts, symbol, instrument_type, {sql.FINITE_PRICES},
             volume, open_interest, count(*) AS n_copies
      FROM bars GROUP BY ALL)
"""


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated outliers in the close price that would distort the indicators."""
    return quality.detect_price_spikes(inputs.load_market_bars(spark, data_dir))


PRICE_SPIKES_SQL = sql.build_statement(
    sql.MARKET_CTE,
    f"""
    around AS (
        SELECT series, ts, close, median(close) OVER w AS median_close, list(close) OVER w AS closes
        FROM market WHERE close IS NOT NULL
        WINDOW w AS ({sql.SERIES_WINDOW} ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING))
    """,
    """
    SELECT series, ts, close, median_close,
           list_median(list_transform(closes, lambda other: abs(other - median_close))) AS mad
    FROM around WHERE len(closes) = 15 AND mad > 0 AND abs(close - median_close) > 10 * mad
    """,
)


def ticks_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into 15-minute bars and write them, quarantining invalid ticks."""
    return ingest.build_bars_from_ticks(
        read_table(spark, data_dir, "ticks"),
        inputs.load_instruments(spark, data_dir),
        create_workspace(spark, "tick-bars"),
    )


TICKS_TO_BARS_SQL = sql.build_statement(
    sql.VALID_TICKS_CTE,
    f"""
    SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS ts, symbol, instrument_type, {sql.TICK_CANDLE_AGGREGATES},
           last(open_interest ORDER BY usable.ts, tick_id) FILTER (open_interest IS NOT NULL)
               AS open_interest,
           count(*) AS n_ticks
    FROM usable JOIN instruments USING (instrument_id) GROUP BY ALL
    """,
)


def tick_bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ticks with vendor bars to flag missing bars, bad ranges and understated volume."""
    return ticks.reconcile_bars_with_ticks(
        prepare_all_bars(inputs.load_raw_bars(spark, data_dir)),
        read_table(spark, data_dir, "ticks"),
        inputs.load_instruments(spark, data_dir),
    )


TICK_BAR_RECONCILIATION_SQL = sql.build_statement(
    sql.prepared_cte(),
    sql.LISTED_CTE,
    sql.VALID_TICKS_CTE,
    """
    traded AS (
        SELECT series, time_bucket(INTERVAL 15 MINUTE, ts) AS start_ts, min(price) AS tick_low,
               max(price) AS tick_high, sum(quantity)::BIGINT AS tick_volume
        FROM usable JOIN listed USING (instrument_id) GROUP BY ALL),
    reported AS (
        SELECT series, time_bucket(INTERVAL 15 MINUTE, ts) AS start_ts, min(low) AS bar_low,
               max(high) AS bar_high, sum(volume)::BIGINT AS bar_volume
        FROM prepared GROUP BY ALL)
    """,
    """
    SELECT *, CASE WHEN reported.series IS NULL THEN 'no_bar'
                   WHEN tick_low < bar_low OR tick_high > bar_high THEN 'outside_range'
                   WHEN tick_volume > bar_volume THEN 'over_volume' ELSE 'ok' END AS status
    FROM traded LEFT JOIN reported USING (series, start_ts)
    """,
)


def signed_trade_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buy and sell volume per 15-minute interval, with the day's cumulative net volume."""
    return ticks.signed_trade_flow(read_table(spark, data_dir, "ticks"))


SIGNED_TRADE_FLOW_SQL = sql.build_statement(
    sql.VALID_TICKS_CTE,
    """
    sided AS (
        SELECT *, last_value(nullif(change, 0) IGNORE NULLS) OVER (
                      PARTITION BY instrument_id ORDER BY ts, tick_id) AS side
        FROM (SELECT *, price - lag(price) OVER (
                            PARTITION BY instrument_id ORDER BY ts, tick_id) AS change
              FROM usable)),
    periods AS (
        SELECT instrument_id, time_bucket(INTERVAL 15 MINUTE, ts) AS start_ts,
               sum(if(side > 0, quantity, 0))::BIGINT AS buy_volume,
               sum(if(side < 0, quantity, 0))::BIGINT AS sell_volume,
               sum(if(side IS NULL, quantity, 0))::BIGINT AS unsigned_volume
        FROM sided GROUP BY ALL)
    """,
    """
    SELECT *, (sum(buy_volume - sell_volume) OVER (
                  PARTITION BY instrument_id, start_ts::DATE ORDER BY start_ts))::BIGINT
              AS day_balance
    FROM periods
    """,
)
