"""Vendor feed schemas and instrument type constants."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Values of ``instrument_type`` that need special handling. They are matched exactly.
INDEX = "Index"
CONSTITUENT = "N50_CONS"
CALL = "CE"
PUT = "PE"
FUTURE = "FUT"
EXTERNAL = "EXT"
OPTIONS = (CALL, PUT)

BAR_KEY = ("series", "ts")
PRICE_COLUMNS = ("open", "high", "low", "close")
SIZE_COLUMNS = ("volume", "open_interest")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, *SIZE_COLUMNS)

# Maps bar schema columns to vendor header names where they differ by more than case.
VENDOR_COLUMN_NAMES = {"ts": "timestamp", "open_interest": "openinterest"}

BAR_SCHEMA = StructType(
    [
        StructField("ts", TimestampNTZType()),
        StructField("symbol", StringType()),
        StructField("instrument_type", StringType()),
        *(StructField(name, DoubleType()) for name in PRICE_COLUMNS),
        *(StructField(name, LongType()) for name in SIZE_COLUMNS),
    ]
)

UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("sent_at", TimestampNTZType()),
        StructField("change_kind", StringType()),
        *BAR_SCHEMA,
    ]
)

TICK_SCHEMA = StructType(
    [
        StructField("tick_id", LongType()),
        StructField("instrument_id", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("published_at", TimestampNTZType()),
        StructField("price", DoubleType()),
        StructField("quantity", LongType()),
        StructField("open_interest", LongType()),
    ]
)

ACTION_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("instrument_type", StringType()),
        StructField("ex_date", DateType()),
        StructField("split_ratio", DoubleType()),
        StructField("dividend", DoubleType()),
    ]
)


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise ``MissingColumnsError`` unless ``df``'s lowercased names include all ``columns``."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{description} lack the column(s) {', '.join(missing)}; "
            f"found {', '.join(df.columns)}"
        )
