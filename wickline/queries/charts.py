"""Queries that produce chart data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from wickline.jobs import indicator_store, publish
from wickline.operators import chart
from wickline.operators.macd import with_macd
from wickline.operators.prepare import filter_priced_bars
from wickline.plans.scratch import create_workspace
from wickline.queries import inputs
from wickline.queries import sql_parts as sql
from wickline.schemas import BAR_KEY, BAR_VALUE_COLUMNS


def chart_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the chart dataset for all series, including the chart's SMA, RSI and colour labels."""
    return publish.build_chart_dataset(
        inputs.load_raw_bars(spark, data_dir), create_workspace(spark, "chart")
    )


CHART_DATASET_SQL = sql.build_statement(
    sql.MARKET_CTE, sql.INDICATORS_CTE, sql.CHART_SELECT
)


def stored_instrument_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the indicator table, then read the perpetual future's chart data from that table only."""
    store_dir = create_workspace(spark, "stored-chart")
    publish.build_indicator_table(
        inputs.load_raw_bars(spark, data_dir), store_dir, clustered=True
    )
    return publish.read_instrument_chart(
        spark, store_dir, inputs.PERPETUAL_FUTURE_SERIES
    )


STORED_INSTRUMENT_CHART_SQL = (
    f"{CHART_DATASET_SQL} WHERE series = '{inputs.PERPETUAL_FUTURE_SERIES}'"
)


def published_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the indicator table clustered by series, then read the top ten series by volume."""
    store_dir = create_workspace(spark, "watchlist")
    publish.build_indicator_table(
        inputs.load_raw_bars(spark, data_dir), store_dir, clustered=True
    )
    total_volume = F.sum(col("volume").cast("decimal(38, 0)")).alias("traded")
    series_volume_df = (
        inputs.load_market_bars(spark, data_dir).groupBy("series").agg(total_volume)
    )
    watchlist = series_volume_df.orderBy(desc("traded"), "series").take(10)
    return publish.read_stored_indicators(
        spark, store_dir, [row.series for row in watchlist]
    )


PUBLISHED_WATCHLIST_SQL = sql.build_statement(
    sql.MARKET_CTE,
    sql.INDICATORS_CTE,
    f"""{sql.INDICATOR_TABLE_SELECT} WHERE series IN (
        SELECT series FROM market GROUP BY series
        ORDER BY sum(volume) DESC NULLS LAST, series LIMIT 10)""",
)


def stored_opening_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the indicator store, then read each series' last 50 rows from its most recent weeks."""
    store_dir = create_workspace(spark, "opening-view")
    indicator_store.add_bars(inputs.load_raw_bars(spark, data_dir), store_dir)
    return indicator_store.latest_indicators(spark, store_dir, 50)


STORED_OPENING_VIEW_SQL = sql.build_statement(
    sql.MARKET_CTE,
    sql.INDICATORS_CTE,
    f"""SELECT *, (row_number() OVER ({sql.SERIES_WINDOW} DESC))::INT AS recency
    FROM ({sql.INDICATOR_TABLE_SELECT}) QUALIFY recency <= 50""",
)


def day_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last timestamp per series and day, with a flag for alternate-day shading."""
    return chart.day_sessions(inputs.load_market_bars(spark, data_dir))


DAY_SESSIONS_SQL = sql.build_statement(
    sql.MARKET_CTE,
    """
    SELECT series, ts::DATE AS trade_date, min(ts) AS first_ts, max(ts) AS last_ts,
           count(*) AS n_bars,
           row_number() OVER (PARTITION BY series ORDER BY trade_date) - 1 AS day_ordinal,
           day_ordinal % 2 = 0 AS is_even
    FROM market GROUP BY series, trade_date
    """,
)


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first timestamp, last timestamp and bar count for each series."""
    return chart.series_extent(inputs.load_market_bars(spark, data_dir))


SERIES_EXTENT_SQL = sql.build_statement(
    sql.MARKET_CTE,
    """
    SELECT series, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_bars
    FROM market GROUP BY series
    """,
)


def macd_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the axis ranges of the MACD panel for each series."""
    return chart.macd_extents(
        with_macd(filter_priced_bars(inputs.load_market_bars(spark, data_dir)))
    )


MACD_EXTENTS_SQL = sql.build_statement(
    sql.MARKET_CTE,
    sql.macd_cte(),
    """
    SELECT series, hist_bound, lowest - 0.2 * (highest - lowest) AS lo,
           highest + 0.2 * (highest - lowest) AS hi
    FROM (SELECT series, 2 * max(abs(macd_hist)) AS hist_bound,
                 least(min(macd.macd), min(macd_signal)) AS lowest,
                 greatest(max(macd.macd), max(macd_signal)) AS highest
          FROM macd GROUP BY series)
    """,
)


def last_n_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 bars of each series for the chart's initial view."""
    latest_df = chart.last_n_bars(inputs.load_market_bars(spark, data_dir))
    return latest_df.select(*BAR_KEY, "recency", *BAR_VALUE_COLUMNS)


LAST_N_BARS_SQL = sql.build_statement(
    sql.MARKET_CTE,
    f"""
    SELECT series, ts, (row_number() OVER ({sql.SERIES_WINDOW} DESC))::INT AS recency, {sql.VALUE_COLUMNS}
    FROM market QUALIFY recency <= 50
    """,
)


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to at most 400 bars, preserving the shape of its price line."""
    return chart.downsample(
        filter_priced_bars(inputs.load_market_bars(spark, data_dir))
    )


CHART_DOWNSAMPLE_SQL = sql.build_statement(
    sql.MARKET_CTE,
    f"""
    bucketed AS (
        SELECT series, ts, ((row_number() OVER ({sql.SERIES_WINDOW}) - 1) * 100
                            // count(*) OVER (PARTITION BY series))::INT AS bucket, c AS ha_close
        FROM market WHERE c IS NOT NULL)
    """,
    """
    SELECT * FROM bucketed
    WINDOW b AS (PARTITION BY series, bucket)
    QUALIFY 1 IN (row_number() OVER (b ORDER BY ts), row_number() OVER (b ORDER BY ts DESC),
                  row_number() OVER (b ORDER BY ha_close, ts),
                  row_number() OVER (b ORDER BY ha_close DESC, ts))
    """,
)
