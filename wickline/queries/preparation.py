"""Queries that prepare, filter and combine bars."""

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs import publish
from wickline.operators import index_volume as volume
from wickline.operators import prepare
from wickline.operators.indicators import candles_with_vwap
from wickline.plans.scratch import create_workspace
from wickline.queries import inputs
from wickline.queries import sql_parts as sql
from wickline.schemas import BAR_KEY, BAR_VALUE_COLUMNS, CONSTITUENT, OPTIONS

_DESCRIBED = f"series, ts, instrument_type, ts::DATE AS trade_date, {sql.VALUE_COLUMNS}, close - open AS body"
_PREPARED = f"series, ts, instrument_type, {sql.VALUE_COLUMNS}"
_CANDLES_WITH_VWAP = sql.build_statement(
    sql.MARKET_CTE,
    sql.MERGED_CTE,
    sql.candles_cte("merged"),
    """
    SELECT series, ts, instrument_type, instrument_type IN ('CE', 'PE') AS is_option,
           ha_open, ha_high, ha_low, ha_close, volume, open_interest, vwap
    FROM candles
    """,
)


def market_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, deduplicated market bars with their trade date and candle body."""
    return _select_bar_output(inputs.load_market_bars(spark, data_dir))


MARKET_BARS_SQL = sql.build_statement(
    sql.MARKET_CTE, f"SELECT {_DESCRIBED} FROM market"
)


def external_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars of external series, prepared the same way as market bars."""
    return _select_bar_output(
        prepare.prepare_external_bars(inputs.load_raw_bars(spark, data_dir))
    )


EXTERNAL_BARS_SQL = sql.build_statement(
    sql.prepared_cte(),
    f"SELECT {_DESCRIBED} FROM prepared WHERE instrument_type = 'EXT'",
)


def normalize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate raw bar timestamps to whole seconds and add the trade date."""
    return prepare.normalize_time(inputs.load_raw_bars(spark, data_dir))


NORMALIZE_TIME_SQL = """
SELECT * REPLACE (date_trunc('second', ts) AS ts), ts::DATE AS trade_date FROM bars
"""


def instrument_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the series key to each raw bar."""
    return prepare.with_series_key(inputs.load_raw_bars(spark, data_dir))


INSTRUMENT_KEY_SQL = (
    "SELECT *, concat_ws('|', symbol, instrument_type) AS series FROM bars"
)


def candle_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unsmoothed close minus open for every bar, including external series."""
    bars = prepare.prepare_all_bars(inputs.load_raw_bars(spark, data_dir))
    return prepare.with_candle_body(bars).select(*BAR_KEY, "body")


CANDLE_BODY_SQL = sql.build_statement(
    sql.prepared_cte(), "SELECT series, ts, close - open AS body FROM prepared"
)


def select_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared bars for the benchmark index series."""
    return prepare.prepare_series_bars(
        inputs.load_raw_bars(spark, data_dir), inputs.BENCHMARK_SERIES
    )


SELECT_INSTRUMENT_SQL = sql.build_statement(
    sql.MARKET_CTE,
    f"SELECT {_PREPARED} FROM market WHERE series = '{inputs.BENCHMARK_SERIES}'",
)


def sort_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort market bars by series and timestamp."""
    return prepare.sort_bars(inputs.load_market_bars(spark, data_dir))


SORT_BARS_SQL = sql.build_statement(
    sql.MARKET_CTE, f"SELECT {_PREPARED} FROM market ORDER BY series, ts"
)


def constituent_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count constituent bars and sum their volume per timestamp."""
    return volume.constituent_volume(
        inputs.load_bars_by_type(spark, data_dir, CONSTITUENT)
    )


CONSTITUENT_VOLUME_SQL = sql.build_statement(
    sql.MARKET_CTE, sql.MERGED_CTE, "SELECT * FROM totals"
)


def index_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return index bars with the total volume of their constituents."""
    bars = volume.index_bars_from_raw(inputs.load_raw_bars(spark, data_dir))
    return bars.select(*BAR_KEY, "close", "n_constituents", "volume")


INDEX_VOLUME_SQL = sql.build_statement(
    sql.MARKET_CTE,
    sql.MERGED_CTE,
    """
    SELECT series, ts, close, n_constituents, totals.volume
    FROM market JOIN totals USING (ts) WHERE instrument_type = 'Index'
    """,
)


def merge_index_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market bars with index volume replaced by total constituent volume."""
    return inputs.load_merged_bars(spark, data_dir)


MERGE_INDEX_BARS_SQL = sql.build_statement(
    sql.MARKET_CTE, sql.MERGED_CTE, f"SELECT {_PREPARED} FROM merged"
)


def option_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Heikin-Ashi candles and VWAP for call and put options."""
    return candles_with_vwap(inputs.load_bars_by_type(spark, data_dir, *OPTIONS))


OPTION_BARS_SQL = f"{_CANDLES_WITH_VWAP} WHERE is_option"


def non_option_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Heikin-Ashi candles and VWAP for non-option instruments."""
    return candles_with_vwap(
        prepare.filter_non_option_bars(inputs.load_merged_bars(spark, data_dir))
    )


NON_OPTION_BARS_SQL = f"{_CANDLES_WITH_VWAP} WHERE NOT is_option"


def option_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Heikin-Ashi candles and VWAP to separate option and non-option tables."""
    return publish.split_options(
        inputs.load_raw_bars(spark, data_dir), create_workspace(spark, "option-split")
    )


OPTION_SPLIT_SQL = _CANDLES_WITH_VWAP


def _select_bar_output(bars: DataFrame) -> DataFrame:
    return prepare.with_candle_body(prepare.with_trade_date(bars)).select(
        *BAR_KEY, "instrument_type", "trade_date", *BAR_VALUE_COLUMNS, "body"
    )
