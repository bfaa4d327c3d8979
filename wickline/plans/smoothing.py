"""Exact exponential moving averages (EMAs), computed in parallel with built-in functions.

The recurrence ``e[t] = w * x[t] + d * e[t - 1]`` with ``d = 1 - w`` looks sequential, but it is
linear. Counting steps from 0 within a range of rows, it unrolls to a running sum::

    e[t] = (e[0] + sum(w * x[i] / d**i for i in 1..t)) * d**t

``1 / d**i`` would overflow over a long range, so each block is split into segments of about a
thousand values. One aggregation reduces each segment to its contribution to the average, a window
over those summary rows computes each segment's ``e[0]``, and the running sum gives the remaining
values. No task processes more than one block of a series, and all rows stay in the JVM.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    first,
    isnotnull,
    shiftleft,
)

from wickline.plans.timeline import BLOCK, SERIES_TIMELINE, Timeline

# Within a segment, the terms of the sum grow by at most this factor.
_MAX_GROWTH = 1e100
# All terms are first scaled down by more than _MAX_GROWTH, so no finite value can overflow. The
# scale is a power of two, so values above 1e-200 lose no precision.
_SCALE = 2.0**-340


class Average(NamedTuple):
    """An EMA of the column ``source`` with smoothing factor ``weight``."""

    source: str
    weight: float

    @classmethod
    def of_span(cls, source: str, span: int) -> "Average":
        """Create an EMA with the given span, using the weight ``2 / (span + 1)``."""
        if span < 2:
            raise ValueError(f"the span of an average must be at least 2, not {span}")
        return cls(source, 2 / (span + 1))

    @property
    def decay(self) -> float:
        return 1 - self.weight

    def steps_to_fade(self, fraction: float) -> int:
        """Return the number of steps for an earlier value's weight to decay to ``fraction``."""
        return math.ceil(math.log(fraction) / math.log(self.decay))


def add_averages(
    rows: DataFrame,
    averages: Mapping[str, Average],
    timeline: Timeline = SERIES_TIMELINE,
    *,
    position: str | None = None,
    start: DataFrame | None = None,
) -> DataFrame:
    """Add EMAs over each series' full history, seeded with its first value.

    A row with a null source gets null averages and does not affect the averages of later rows.
    ``position`` names an optional column for the row number in the series, added at no extra cost.

    ``start`` resumes from previously computed state. It has at most one row per series, with the
    keys, the latest value of every average (null if none) and, if requested, the last position.
    """
    segment_length = min(
        average.steps_to_fade(1 / _MAX_GROWTH) for average in averages.values()
    )
    segmented_df = _split_into_segments(
        timeline.split(rows), averages, timeline, segment_length
    )
    summaries_df = _summarise_segments(segmented_df, averages, timeline)
    if start is not None:
        summaries_df = summaries_df.unionByName(
            _build_seed_segment(start, averages, timeline, position),
            allowMissingColumns=True,
        )
    initial_states = _segment_initial_states(
        summaries_df, averages, timeline, segment_length
    )

    weighted_terms = {
        name: expr(f"if(_step > 0, _inflow_{name}, NULL)") for name in averages
    }
    # An initial-state row has a null order value, so it sorts first in its segment.
    running_window = (
        Window.partitionBy(BLOCK, *timeline.keys, "_segment")
        .orderBy(timeline.order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    output_cols = {position: F.sum("_rows").over(running_window)} if position else {}
    output_cols |= {
        name: F.sum(name).over(running_window) / col(f"_growth_{name}")
        for name in averages
    }
    return (
        segmented_df.withColumns({**weighted_terms, "_rows": expr("1L")})
        .unionByName(timeline.split(initial_states), allowMissingColumns=True)
        .withColumns(output_cols)
        .filter(isnotnull(timeline.order))
        .select(*dict.fromkeys([*rows.columns, *output_cols]))
    )


def _split_into_segments(
    blocks_df: DataFrame,
    averages: Mapping[str, Average],
    timeline: Timeline,
    segment_length: int,
) -> DataFrame:
    """Add each row's segment and, if its sources are non-null, its step ``i`` and sum terms.

    For each average, ``_growth_<name>`` is ``_SCALE / d**i`` and ``_inflow_<name>`` is
    ``w * x[i]`` times that. Multi-week blocks are split at week boundaries, so floating-point
    results do not depend on the block layout.
    """
    source_cols = sorted({average.source for average in averages.values()})
    has_values = " AND ".join(f"`{source}` IS NOT NULL" for source in source_cols)
    running_window = timeline.window.rowsBetween(Window.unboundedPreceding, 0)
    segment_id = expr(f"greatest(_seen - 1, 0) div {segment_length}")
    if (week := timeline.week_number()) is not None:
        running_window = running_window.partitionBy(BLOCK, *timeline.keys, week)
        segment_id += shiftleft(week, 32)
    growth_exprs = (
        f"{_SCALE}D * pow({average.decay}D, -_step) AS _growth_{name}"
        for name, average in averages.items()
    )
    term_exprs = (
        f"{average.weight}D * `{average.source}` * _growth_{name} AS _inflow_{name}"
        for name, average in averages.items()
    )
    return (
        blocks_df.withColumn("_seen", count_if(expr(has_values)).over(running_window))
        .withColumn("_segment", segment_id)
        .withColumn(
            "_step", expr(f"if({has_values}, (_seen - 1) % {segment_length}, NULL)")
        )
        .selectExpr("*", *growth_exprs)
        .selectExpr("*", *term_exprs)
    )


def _summarise_segments(
    segmented_df: DataFrame, averages: Mapping[str, Average], timeline: Timeline
) -> DataFrame:
    """Return each segment's counts, first values and final EMAs assuming an initial state of 0."""
    agg_exprs = ["count(*) AS _rows", "count(_step) AS _steps"]
    for name, average in averages.items():
        agg_exprs += [
            f"min_by(`{average.source}`, _step) AS _first_{name}",
            f"sum(_inflow_{name}) / max(_growth_{name}) AS {name}",
        ]
    return segmented_df.groupBy(BLOCK, *timeline.keys, "_segment").agg(
        *map(expr, agg_exprs)
    )


def _build_seed_segment(
    start: DataFrame,
    averages: Mapping[str, Average],
    timeline: Timeline,
    position: str | None,
) -> DataFrame:
    """Convert prior state to a segment with no block or steps whose first values seed the EMAs."""
    seed_exprs = (f"{name} AS _first_{name}" for name in averages)
    return start.selectExpr(
        *timeline.keys, f"{position or 0} AS _rows", "0 AS _steps", *seed_exprs
    )


def _segment_initial_states(
    summaries_df: DataFrame,
    averages: Mapping[str, Average],
    timeline: Timeline,
    segment_length: int,
) -> DataFrame:
    """Return each segment's row offset and its scaled EMAs at its first value."""
    series_window = Window.partitionBy(*timeline.keys)
    running_window = series_window.orderBy(BLOCK, "_segment").rowsBetween(
        Window.unboundedPreceding, 0
    )
    cumulative_df = summaries_df.select(
        "*",
        F.sum("_steps").over(running_window).alias("_end"),
        F.sum("_rows").over(running_window).alias("_rows_so_far"),
        *(
            first(f"_first_{name}", ignorenulls=True)
            .over(running_window)
            .alias(f"_seed_{name}")
            for name in averages
        ),
    )

    # Beyond this many steps, an earlier segment's weight underflows to exactly 0.
    max_lookback = segment_length + max(
        average.steps_to_fade(math.ulp(0.0)) for average in averages.values()
    )
    contribution = expr(f"if(_steps > 0, struct(_end, {', '.join(averages)}), NULL)")
    prior_contributions = collect_list(contribution).over(
        series_window.orderBy("_end").rangeBetween(-max_lookback, -1)
    )

    # Sum the decayed seed and earlier segment contributions, then apply one step of the recurrence.
    initial_state_exprs = (f"""aggregate(
            _earlier,
            _seed_{name} * pow({average.decay}D, _end - _steps),
            (level, other) -> level + other.{name} * pow({average.decay}D, _end - _steps - other._end),
            level -> {_SCALE}D * (level + {average.weight}D * (_first_{name} - level))
        ) AS {name}""" for name, average in averages.items())
    return (
        cumulative_df.withColumn("_earlier", prior_contributions)
        .filter(isnotnull(BLOCK))
        .selectExpr(
            BLOCK,
            *timeline.keys,
            "_segment",
            "_rows_so_far - _rows AS _rows",
            *initial_state_exprs,
        )
    )
