"""Approximate queries that trade accuracy for speed within documented error bounds."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import sketches
from wickline.operators.macd import estimate_latest_macd
from wickline.operators.prepare import filter_priced_bars
from wickline.queries import inputs
from wickline.sources.tables import read_table


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bar volume quantiles by instrument type and hour, with at most 0.1% rank error."""
    return sketches.volume_quantiles(inputs.load_raw_bars(spark, data_dir))


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct series traded per day, week and month, to within 5%."""
    return sketches.count_active_series(inputs.load_raw_bars(spark, data_dir))


def approx_most_traded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the instruments that account for at least 1% of a day's trade feed."""
    return sketches.most_traded_instruments(read_table(spark, data_dir, "ticks"))


def approx_latest_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' latest EMAs and MACD, to within 0.01% of its price range."""
    return estimate_latest_macd(
        filter_priced_bars(inputs.load_market_bars(spark, data_dir))
    )
