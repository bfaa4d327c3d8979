"""Clean and deduplicate raw vendor bars into prepared bars, one row per ``(series, ts)``."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lead, struct

from wickline.functions.clock import floor_time, trade_date, truncate_to_second
from wickline.functions.prices import finite_or_null, series_key, smoothed_close
from wickline.plans.timeline import BLOCK, SERIES_TIMELINE, Timeline
from wickline.schemas import (
    BAR_KEY,
    BAR_SCHEMA,
    BAR_VALUE_COLUMNS,
    EXTERNAL,
    INDEX,
    OPTIONS,
    PRICE_COLUMNS,
    SIZE_COLUMNS,
    require_columns,
)

PREPARED_COLUMNS = (*BAR_KEY, "instrument_type", *BAR_VALUE_COLUMNS)

# Sort order for deduplicating versions of a bar, nulls first. Volume only increases while a bar
# is open, so the highest-ranked version is the final one.
VERSION_ORDER = (
    "volume",
    "open_interest",
    "close",
    "open",
    "high",
    "low",
    "instrument_type",
)
# A week has 604,800 seconds, so a series with this many rows in one week is heavily duplicated.
FLOODED_BLOCK = 1 << 20


def normalize_time(raw: DataFrame) -> DataFrame:
    """Truncate ``ts`` to whole seconds and add ``trade_date``. Null timestamps stay null."""
    return raw.withColumn("ts", truncate_to_second()).withColumn(
        "trade_date", trade_date()
    )


def with_series_key(df: DataFrame) -> DataFrame:
    """Add ``series``, the composite key of symbol and instrument type."""
    return df.withColumn("series", series_key())


def with_candle_body(bars: DataFrame) -> DataFrame:
    """Add ``body``, the traded close minus the traded open."""
    return bars.withColumn("body", col("close") - col("open"))


def with_trade_date(df: DataFrame) -> DataFrame:
    """Add ``trade_date``, the calendar date of ``ts``."""
    return df.withColumn("trade_date", trade_date())


def with_smoothed_close(bars: DataFrame) -> DataFrame:
    """Add ``ha_close``, the input price for the indicators."""
    return bars.withColumn("ha_close", smoothed_close())


def filter_priced_bars(bars: DataFrame) -> DataFrame:
    """Keep bars that have all four OHLC prices and add ``ha_close``."""
    return with_smoothed_close(bars).filter(isnotnull("ha_close"))


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with a positive low and a close between the low and the high."""
    return bars.filter("0 < low AND low <= close AND close <= high")


def clean_raw_bars(raw: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Add the series key, truncate timestamps to seconds and set non-finite prices to null.

    Rows with a null timestamp or instrument type cannot be keyed and are dropped. Duplicates are
    retained. ``extra_columns`` lists additional columns to pass through.
    """
    require_columns(raw, BAR_SCHEMA.names, "the bars")
    return raw.filter("ts IS NOT NULL AND instrument_type IS NOT NULL").select(
        series_key().alias("series"),
        floor_time(col("ts").cast("timestamp_ntz"), "1 second").alias("ts"),
        "instrument_type",
        *(finite_or_null(name).cast("double").alias(name) for name in PRICE_COLUMNS),
        *(col(name).cast("long").alias(name) for name in SIZE_COLUMNS),
        *extra_columns,
    )


def deduplicate_bars(
    versions: DataFrame, order_by: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Keep the highest-ranked version of each bar. ``order_by`` must list all non-key columns.

    Uses an aggregation, so partial aggregation reduces heavily duplicated keys before the shuffle.
    """
    deduplicated = versions.groupBy("ts", "series").agg(
        F.max(struct(*order_by)).alias("best")
    )
    return deduplicated.select(
        *(name if name in BAR_KEY else f"best.{name}" for name in versions.columns)
    )


def deduplicate_bars_by_block(
    versions: DataFrame,
    order_by: Sequence[str] = VERSION_ORDER,
    timeline: Timeline = SERIES_TIMELINE,
) -> DataFrame:
    """Like ``deduplicate_bars``, but the output is partitioned by block and sorted within each.

    Every version is shuffled, so heavily duplicated keys must be reduced first.
    """
    window = Window.partitionBy(BLOCK, "series").orderBy("ts", *order_by)
    with_next_ts = timeline.split(versions).withColumn("_next", lead("ts").over(window))
    return with_next_ts.filter("NOT ts <=> _next").select(*versions.columns)


def prepare_all_bars(raw: DataFrame) -> DataFrame:
    """Clean and deduplicate bars of every instrument type."""
    return deduplicate_bars(clean_raw_bars(raw))


def market_bars(raw: DataFrame) -> DataFrame:
    """Clean and deduplicate bars, excluding external series."""
    return deduplicate_bars(exclude_external(clean_raw_bars(raw)))


def market_versions(raw: DataFrame) -> DataFrame:
    """Return the cleaned bar versions that deduplicate to ``market_bars``.

    Potential index bars are deduplicated up front, so indexes can be identified by instrument type.
    """
    non_index_versions = exclude_external(
        clean_raw_bars(raw.filter(~may_match_types(INDEX)))
    )
    return non_index_versions.unionByName(
        market_bars(raw.filter(may_match_types(INDEX)))
    )


def prepare_external_bars(raw: DataFrame) -> DataFrame:
    """Clean and deduplicate bars of external series, such as commodities and currencies."""
    return deduplicate_bars(filter_by_type(clean_raw_bars(raw), EXTERNAL))


def prepare_bars_by_type(raw: DataFrame, *types: str) -> DataFrame:
    """Prepare bars of the given instrument types. The filter is pushed down to the scan."""
    return filter_by_type(prepare_all_bars(raw.filter(may_match_types(*types))), *types)


def prepare_series_bars(raw: DataFrame, series: str) -> DataFrame:
    """Prepare the market bars of one series, pushing symbol and type filters down to the scan.

    Symbols and types may both contain the separator, so every possible split of the key is matched.
    """
    symbol = col("symbol")
    type_col = col("instrument_type")
    separator_positions = [i for i, char in enumerate(series) if char == "|"]
    predicates = (
        (symbol == series[:i]) & (type_col == series[i + 1 :])
        for i in separator_positions
    )
    return market_bars(
        raw.filter(reduce(or_, predicates, symbol.isNull() & (type_col == series)))
    )


def may_match_types(*types: str) -> Column:
    """Match raw rows that have one of ``types`` or could share a key with a bar that does.

    Series keys can collide: symbol ``A`` with type ``B|CE`` has the same key as symbol ``A|B`` with
    type ``CE``.
    """
    type_col = col("instrument_type")
    return reduce(
        or_, (type_col.endswith(f"|{name}") for name in types), type_col.isin(*types)
    )


def filter_by_type(df: DataFrame, *types: str) -> DataFrame:
    """Keep rows whose instrument type exactly matches one of ``types``."""
    return df.filter(col("instrument_type").isin(*types))


def exclude_external(df: DataFrame) -> DataFrame:
    """Drop rows whose instrument type is external or null."""
    return df.filter(col("instrument_type") != EXTERNAL)


def option_bars(bars: DataFrame) -> DataFrame:
    """Keep call and put bars."""
    return filter_by_type(bars, *OPTIONS)


def filter_non_option_bars(bars: DataFrame) -> DataFrame:
    """Keep bars that are neither calls nor puts."""
    return bars.filter(~col("instrument_type").isin(*OPTIONS))


def select_instrument(df: DataFrame, series: str) -> DataFrame:
    """Keep rows whose series key exactly matches ``series``."""
    return df.filter(col("series") == series)


def sort_bars(df: DataFrame) -> DataFrame:
    """Sort rows by series, then timestamp."""
    return df.orderBy(*BAR_KEY)


def join_instruments(df: DataFrame, instruments: DataFrame, *columns: str) -> DataFrame:
    """Inner join ``columns`` from ``instruments`` on exact symbol and type, dropping unmatched rows.

    Skewed series are left to adaptive query execution's size-based broadcast or skew join.
    """
    lookup = with_series_key(instruments).select("series", "instrument_type", *columns)
    return df.join(lookup, ["series", "instrument_type"])
