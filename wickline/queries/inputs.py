"""Input loaders shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import prepare
from wickline.operators.index_volume import merged_bars_from_raw
from wickline.sources.tables import read_table
from wickline.sources.vendor_csv import write_lines

BENCHMARK_SERIES = "QX_INDEX|Broad|Index"
PERPETUAL_FUTURE_SERIES = "QX_FO|1000|PERP|FUT"


def load_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw vendor bars."""
    return read_table(spark, data_dir, "bars")


def load_market_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load prepared bars, excluding external series."""
    return prepare.market_bars(load_raw_bars(spark, data_dir))


def load_smoothed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load prepared market bars with the Heikin-Ashi close, ``ha_close``."""
    return prepare.with_smoothed_close(load_market_bars(spark, data_dir))


def load_merged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load prepared market bars, using total constituent volume for index bars."""
    return merged_bars_from_raw(load_raw_bars(spark, data_dir))


def load_bars_by_type(
    spark: SparkSession, data_dir: str, *instrument_types: str
) -> DataFrame:
    """Load prepared bars for the given instrument types."""
    return prepare.prepare_bars_by_type(
        load_raw_bars(spark, data_dir), *instrument_types
    )


def load_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exchange's instrument reference table."""
    return read_table(spark, data_dir, "instruments")


def restore_csv_files(spark: SparkSession, data_dir: str, workspace: str) -> str:
    """Restore the vendor's CSV files from the ``bar_lines`` archive and return their directory."""
    csv_dir = f"{workspace}/csv"
    write_lines(read_table(spark, data_dir, "bar_lines"), csv_dir)
    return csv_dir
