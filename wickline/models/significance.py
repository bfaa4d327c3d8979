"""Circular-shift permutation test of whether the MACD strategy outperforms chance.

The P&L of every circular shift is computed by cross-correlating positions with price moves.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, isnotnull

from wickline.functions.aggregates import sum_or_zero
from wickline.operators.averages import DEFAULT_INTERVAL
from wickline.operators.backtests import compute_position_pnl
from wickline.plans.cross_correlation import cross_correlate
from wickline.plans.joins import join_lookup
from wickline.plans.scratch import materialize
from wickline.plans.timeline import add_row_number
from wickline.schemas import BAR_KEY

# P&L values within this tolerance are treated as equal.
_TIE_TOLERANCE = 1e-6


def macd_significance(
    bars: DataFrame, interval: int = DEFAULT_INTERVAL, lane_moves: int = 1 << 18
) -> DataFrame:
    """Compute MACD ``profit`` and its ``p_value`` for each series with at least two priced bars.

    The p-value is the fraction of circular shifts that earn at least the observed profit.
    ``lane_moves`` sets how many of a series' price moves one task holds and does not affect results.
    """
    moves = materialize(
        compute_position_pnl(bars, [interval])
        .filter(isnotnull("next_close"))
        .selectExpr(
            *BAR_KEY, "next_close - close AS move", f"earned_{interval} AS earned"
        )
    )
    totals = moves.groupBy("series").agg(
        count("*").alias("n_moves"),
        count("earned").alias("n_held"),
        sum_or_zero("earned").alias("profit"),
    )
    indexed_moves = add_row_number(moves, "number", length="length").selectExpr(
        "series",
        "number - 1 AS place",
        "length",
        "int(earned IS NOT NULL) AS weight",
        "move AS value",
    )
    pnl_by_shift = materialize(cross_correlate(indexed_moves, lane_moves))
    observed_pnl = pnl_by_shift.filter("shift = 0").selectExpr(
        "series", "total AS unshifted"
    )
    is_at_least_observed = col("total") >= col("unshifted") - _TIE_TOLERANCE
    shifts_by_series = join_lookup(pnl_by_shift, observed_pnl, ["series"]).groupBy(
        "series"
    )
    return totals.join(
        shifts_by_series.agg(avg(is_at_least_observed.cast("int")).alias("p_value")),
        "series",
    )
