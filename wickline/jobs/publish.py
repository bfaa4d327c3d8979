"""Jobs that compute a result from scratch and publish it.

A job with an ``output`` writes its tables to a ``Store`` there and returns the written tables.
A rerun overwrites them, and an interrupted run leaves the previous version intact.
"""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, encode, when

from wickline import __version__
from wickline.jobs.clustering import (
    overwrite_clustered,
    overwrite_unclustered,
    read_series,
)
from wickline.jobs.indicator_store import INDICATOR_ROWS, stored_indicators
from wickline.jobs.ingest import route_lines
from wickline.jobs.transaction import transaction
from wickline.operators.adjustments import adjust_bars
from wickline.operators.averages import DEFAULT_INTERVAL
from wickline.operators.chart import build_chart_rows, build_chart_dataset_from_raw
from wickline.operators.corrections import version_history
from wickline.operators.index_volume import merged_bars_from_raw
from wickline.operators.indicators import candles_with_vwap, indicator_table_from_raw
from wickline.operators.macd import with_macd
from wickline.operators.packing import pack_series
from wickline.operators.prepare import (
    prepare_all_bars,
    clean_raw_bars,
    market_bars,
    select_instrument,
    with_smoothed_close,
    exclude_external,
)
from wickline.plans.ranges import Ranges
from wickline.plans.scratch import materialize
from wickline.plans.timeline import SERIES_TIMELINE
from wickline.schemas import BAR_KEY, BAR_SCHEMA, PRICE_COLUMNS
from wickline.sources.store import Store
from wickline.sources.vendor_csv import ACCEPTED, fingerprint, parse_files

INDICATORS = "indicators"
CHART = "chart"


def build_indicator_table(
    raw_df: DataFrame,
    output: str,
    interval: int = DEFAULT_INTERVAL,
    *,
    clustered: bool = False,
) -> DataFrame:
    """Build the ``indicators`` table from raw typed bars.

    A ``clustered`` table costs up to one extra shuffle, but lets reads prune files by series.
    """
    with transaction(raw_df.sparkSession, output) as store:
        return _publish_indicators(store, raw_df, interval, clustered)


def build_indicator_table_from_csv(
    spark: SparkSession,
    input_dir: str,
    output: str,
    interval: int = DEFAULT_INTERVAL,
    *,
    by_header: bool = False,
    clustered: bool = False,
) -> DataFrame:
    """Build ``indicators`` from vendor CSV files, writing malformed lines to ``rejected_lines``.

    A rerun on the same input, even after an interruption, reuses completed output without
    duplicating it.
    """
    run_fingerprint = f"{__version__} {interval} {clustered} {fingerprint(spark, input_dir, by_header)}"
    with transaction(spark, output, run_fingerprint) as store:
        raw_df = route_lines(
            store, parse_files(spark, input_dir, by_header), replace=True
        ).bars
        return _publish_indicators(store, raw_df, interval, clustered)


def instrument_chart_from_csv(
    spark: SparkSession, input_dir: str, series: str, interval: int = DEFAULT_INTERVAL
) -> DataFrame:
    """Compute the chart rows for one series from vendor CSV files, ordered by time.

    Nothing is stored, and malformed lines are skipped. Index volume and sentiment require all
    instruments; the other indicators are computed for this series only.
    """
    parsed_df = materialize(
        parse_files(spark, input_dir).select("outcome", *BAR_SCHEMA.names)
    )
    raw_df = parsed_df.filter(col("outcome") == ACCEPTED)
    return build_chart_dataset_from_raw(raw_df, interval, series).orderBy("ts")


def read_stored_indicators(
    spark: SparkSession, location: str, series: Sequence[str]
) -> DataFrame:
    """Read the given series from an existing indicator table, pruning as far as its layout allows.

    ``location`` is a published or incrementally maintained store, or a plain Parquet table.
    """
    store = Store(spark, location)
    if INDICATOR_ROWS in store:
        return stored_indicators(spark, location, series)
    if store.version:
        return read_series(store, INDICATORS, series)
    return spark.read.parquet(store.root).filter(col("series").isin(list(series)))


def read_instrument_chart(spark: SparkSession, location: str, series: str) -> DataFrame:
    """Return the chart rows for one series from ``read_stored_indicators``, ordered by time.

    Indicators missing from the table are computed for this series only.
    """
    return build_chart_rows(read_stored_indicators(spark, location, [series])).orderBy(
        "ts"
    )


def build_chart_dataset(
    raw_df: DataFrame,
    output: str,
    interval: int = DEFAULT_INTERVAL,
    n_buckets: int = 16,
) -> DataFrame:
    """Build the ``chart`` table from raw bars, partitioned for ``lookup_chart``.

    Each series is hashed to one of ``n_buckets`` partitions. Files are sorted by series and time.
    """
    with transaction(raw_df.sparkSession, output) as store:
        chart_df = build_chart_dataset_from_raw(raw_df, interval)
        store.forget(CHART)
        store.put_parts(
            CHART, chart_df, crc32(encode("series", "UTF-8")) % n_buckets, BAR_KEY
        )
        store.notes["chart_buckets"] = n_buckets
    return store.read(CHART)


def lookup_chart(spark: SparkSession, output: str, series: str) -> DataFrame:
    """Read one series from a stored chart dataset, ordered by time."""
    store = Store(spark, output)
    bucket = zlib.crc32(series.encode()) % store.notes.get("chart_buckets", 1)
    return select_instrument(store.read(CHART, [str(bucket)]), series).orderBy("ts")


def split_options(raw_df: DataFrame, output: str) -> DataFrame:
    """Write smoothed candles with VWAP to ``option_bars`` and ``other_bars``; return the union."""
    with transaction(raw_df.sparkSession, output) as store:
        candles_df = candles_with_vwap(merged_bars_from_raw(raw_df))
        table_columns = dict.fromkeys(["option_bars", "other_bars"], candles_df.columns)
        target_table = when(col("is_option"), "option_bars").otherwise("other_bars")
        store.route(candles_df, target_table, table_columns, replace=True)
    return store.read("option_bars").unionByName(store.read("other_bars"))


def build_adjusted_bars(
    raw_df: DataFrame,
    actions_df: DataFrame,
    output: str,
    interval: int = DEFAULT_INTERVAL,
) -> DataFrame:
    """Write ``adjusted_bars``: split- and dividend-adjusted bars with EMA and MACD histogram."""
    columns = (*BAR_KEY, "price_factor", *PRICE_COLUMNS, "volume")
    with transaction(raw_df.sparkSession, output) as store:
        adjusted_df = adjust_bars(materialize(market_bars(raw_df)), actions_df).select(
            *columns
        )
        macd_df = with_macd(
            with_smoothed_close(SERIES_TIMELINE.split_once(adjusted_df)), interval
        )
        store.replace(
            "adjusted_bars", macd_df.select(*columns, "ema_fast", "macd_hist")
        )
    return store.read("adjusted_bars")


def build_version_history(
    raw_df: DataFrame, updates_df: DataFrame, output: str
) -> DataFrame:
    """Write every version of each bar to ``bar_versions``."""
    with transaction(raw_df.sparkSession, output) as store:
        store.replace(
            "bar_versions", version_history(prepare_all_bars(raw_df), updates_df)
        )
    return store.read("bar_versions")


def build_packed_closes(bars_df: DataFrame, output: str) -> DataFrame:
    """Write the smoothed closes of each prepared series to ``packed_closes`` as one array."""
    packed_df = pack_series(with_smoothed_close(bars_df), "ha_close", "ha_closes")
    with transaction(bars_df.sparkSession, output) as store:
        store.replace("packed_closes", packed_df)
    return store.read("packed_closes")


def write_indicators(
    store: Store, indicators_df: DataFrame, interval: int, ranges: Ranges | None = None
) -> DataFrame:
    """Overwrite the store's ``indicators`` table within a transaction, and read it back.

    Input that is already partitioned by ``ranges`` is stored as a clustered table.
    """
    if ranges is None:
        overwrite_unclustered(store, INDICATORS, indicators_df)
    else:
        overwrite_clustered(store, INDICATORS, indicators_df, ranges=ranges)
    store.notes["interval"] = interval
    return store.read(INDICATORS)


def _publish_indicators(
    store: Store, raw_df: DataFrame, interval: int, clustered: bool
) -> DataFrame:
    ranges = (
        Ranges.sized_for(exclude_external(clean_raw_bars(raw_df)))
        if clustered
        else None
    )
    indicators_df = indicator_table_from_raw(raw_df, interval, ranges=ranges)
    return write_indicators(store, indicators_df, interval, ranges)
