"""Detect classic chart patterns in consecutive swing points.

Every pattern has an inverse, such as the double top and the double bottom. Each is therefore
defined once, ending on a peak, and prices are negated when the latest point is a trough.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    get,
    greatest,
    inline,
    least,
    reverse,
    struct,
    when,
)

from wickline.plans.scratch import materialize
from wickline.plans.timeline import SERIES_TIMELINE, WindowColumns, add_window_columns

_MAX_PATTERN_POINTS = 5
_OPPOSITE_BIAS = {"bullish": "bearish", "bearish": "bullish", "neutral": "neutral"}


class _ChartPattern(NamedTuple):
    name: str
    mirrored_name: str
    bias: str
    n_points: int
    fits: Column
    breakout: Column


def detect_chart_patterns(points: DataFrame, tolerance: float = 0.15) -> DataFrame:
    """Return one row per chart pattern found in ``swing_points`` output.

    Two points are level if they differ by at most ``tolerance`` times the pattern's ``height``.
    ``bias`` is the conventionally expected direction once the price crosses ``breakout_level``.
    No data after ``confirmed_ts`` is used, so trading from then on has no look-ahead bias.
    """
    window = SERIES_TIMELINE.window.rowsBetween(1 - _MAX_PATTERN_POINTS, 0)
    points_newest_first = reverse(collect_list(struct("ts", "ha_close")).over(window))
    candidates = (
        add_window_columns(
            materialize(points),
            WindowColumns(
                {"recent": points_newest_first}, before=_MAX_PATTERN_POINTS - 1
            ),
        )
        .withColumn("mirror", when(col("kind") == "peak", 1).otherwise(-1))
        .withColumns(
            {
                f"p{n}": get("recent", n)["ha_close"] * col("mirror")
                for n in range(_MAX_PATTERN_POINTS)
            }
        )
    )
    matches = array_compact(
        array(*map(_build_pattern_struct, _define_patterns(tolerance)))
    )
    return candidates.select("*", inline(matches)).selectExpr(
        "series",
        "pattern",
        "bias",
        "start_ts",
        "ts AS end_ts",
        "confirmed_ts",
        "breakout_level",
        "height",
    )


def _define_patterns(tolerance: float) -> list[_ChartPattern]:
    """Define the patterns. From the latest point ``p0`` back, even points are peaks, odd troughs."""
    p0, p1, p2, p3, p4 = (col(f"p{n}") for n in range(_MAX_PATTERN_POINTS))

    def is_level(
        left: Column, right: Column, n_points: int = _MAX_PATTERN_POINTS
    ) -> Column:
        return F.abs(left - right) <= tolerance * _pattern_height(n_points)

    def is_above(left: Column, right: Column) -> Column:
        return left - right > tolerance * _pattern_height(_MAX_PATTERN_POINTS)

    flat_highs = is_level(p4, p2) & is_level(p2, p0)
    falling_highs = is_above(p4, p2) & is_above(p2, p0)
    flat_lows = is_level(p3, p1)
    rising_lows = is_above(p1, p3)
    return [
        _ChartPattern(
            "double_top",
            "double_bottom",
            "bearish",
            n_points=3,
            fits=is_level(p0, p2, n_points=3) & (p3 < p1),
            breakout=p1,
        ),
        _ChartPattern(
            "head_and_shoulders",
            "inverse_head_and_shoulders",
            "bearish",
            n_points=5,
            fits=is_above(p2, p0) & is_above(p2, p4) & is_level(p0, p4) & flat_lows,
            breakout=(p1 + p3) / 2,
        ),
        _ChartPattern(
            "ascending_triangle",
            "descending_triangle",
            "bullish",
            n_points=5,
            fits=flat_highs & rising_lows,
            breakout=greatest(p0, p2, p4),
        ),
        _ChartPattern(
            "descending_triangle",
            "ascending_triangle",
            "bearish",
            n_points=5,
            fits=falling_highs & flat_lows,
            breakout=least(p1, p3),
        ),
        _ChartPattern(
            "symmetrical_triangle",
            "symmetrical_triangle",
            "neutral",
            n_points=5,
            fits=falling_highs & rising_lows,
            breakout=p0,
        ),
    ]


def _build_pattern_struct(formation: _ChartPattern) -> Column:
    """Build a struct of the pattern's output fields, or null if the pattern does not match."""
    ends_on_peak = col("mirror") == 1
    fields = struct(
        when(ends_on_peak, formation.name)
        .otherwise(formation.mirrored_name)
        .alias("pattern"),
        when(ends_on_peak, formation.bias)
        .otherwise(_OPPOSITE_BIAS[formation.bias])
        .alias("bias"),
        get("recent", formation.n_points - 1)["ts"].alias("start_ts"),
        (formation.breakout * col("mirror")).alias("breakout_level"),
        _pattern_height(formation.n_points).alias("height"),
    )
    return when(formation.fits, fields)


def _pattern_height(n_points: int) -> Column:
    price_columns = [f"p{n}" for n in range(n_points)]
    return greatest(*price_columns) - least(*price_columns)
