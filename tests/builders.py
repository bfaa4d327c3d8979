"""Helpers for building small test inputs and collecting results."""

import datetime as dt
import random
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.operators.prepare import market_bars
from wickline.schemas import BAR_SCHEMA

START = dt.datetime(2025, 7, 21, 9, 15)
MINUTE = dt.timedelta(minutes=1)
DAY = dt.timedelta(days=1)


class Bar(NamedTuple):
    ts: dt.datetime | None = START
    symbol: str | None = "X"
    instrument_type: str | None = "EQ"
    open: float | None = 10.0
    high: float | None = 10.0
    low: float | None = 10.0
    close: float | None = 10.0
    volume: int | None = 100
    open_interest: int | None = 0


def make_flat_bars(
    prices: Iterable[float | None],
    step: dt.timedelta = MINUTE,
    start: dt.datetime = START,
    **fields: object,
) -> list[Bar]:
    """Build bars with identical OHLC prices, so the smoothed close equals the input price."""
    return [
        Bar(
            start + i * step,
            **dict.fromkeys(["open", "high", "low", "close"], price),
            **fields,
        )
        for i, price in enumerate(prices)
    ]


def random_prices(count: int, seed: int = 0, level: float = 500.0) -> list[float]:
    """Generate a random walk whose steps are multiples of 1/16."""
    rng = random.Random(seed)
    return [level := level + rng.randint(-40, 40) / 16 for _ in range(count)]


def make_arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str = BAR_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows``, using the raw bar schema by default."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_market_bars_df(spark: SparkSession, bars: Sequence[Bar]) -> DataFrame:
    return market_bars(table(spark, bars))


def columns(df: DataFrame, *sort_cols: str) -> dict[str, list]:
    """Collect ``df`` into one list per column, sorted by ``sort_cols`` (default: ``ts``)."""
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in sort_cols or ["ts"]])
        .to_pydict()
    )


def close_to(values: object, tolerance: float = 1e-6) -> object:
    return pytest.approx(values, abs=tolerance)


def sequential_ema(values: Iterable[float | None], alpha: float) -> list[float | None]:
    """Compute a reference EMA by applying the recurrence to each value in order."""
    ema, ema_values = None, []
    for value in values:
        if value is not None:
            ema = value if ema is None else value * alpha + ema * (1 - alpha)
        ema_values.append(None if value is None else ema)
    return ema_values
