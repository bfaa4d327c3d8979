"""Row-level column expressions for price bars."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, substring_index, when

# RSI thresholds, drawn as guide lines on the RSI panel.
OVERSOLD = 30
OVERBOUGHT = 70

# MACD histogram values this close to zero are floating-point noise and are plotted as zero.
HISTOGRAM_TOLERANCE = 1e-9


def is_finite(name: str) -> Column:
    """Return whether the column is neither NaN nor infinite, or null for null input."""
    return F.abs(name) < math.inf


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(name), col(name))


def series_key() -> Column:
    """Build the key ``symbol|instrument_type`` verbatim, or just the type if the symbol is null."""
    return concat_ws("|", "symbol", "instrument_type")


def series_has_type_suffix(*types: str) -> Column:
    """Return whether the ``series`` key ends in one of ``types``, as it does for all such bars."""
    return substring_index("series", "|", -1).isin(*types)


def smoothed_close() -> Column:
    """Return the Heikin-Ashi close: the mean of the OHLC prices, or null if any is missing."""
    return expr("(close + open + high + low) / 4")


def direction_label(is_up: Column) -> Column:
    """Return ``'up'`` if the condition is true, and ``'down'`` if it is false or null."""
    return when(is_up, "up").otherwise("down")


def classify_rsi_zone(
    rsi: Column, low: float = OVERSOLD, high: float = OVERBOUGHT
) -> Column:
    """Label RSI as ``'overbought'``, ``'oversold'`` or ``'neutral'``; the thresholds are neutral."""
    return (
        when(rsi > high, "overbought")
        .when(rsi < low, "oversold")
        .when(rsi.isNotNull(), "neutral")
    )


def ratio_or_numerator(numerator: Column, divisor: Column) -> Column:
    """Divide ``numerator`` by ``divisor``, treating a divisor of 0 as 1."""
    return numerator / when(divisor == 0, 1).otherwise(divisor)
