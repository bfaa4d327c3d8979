"""Stop-loss and target operators on traded prices. All take prepared bars and use the valid ones.

Each week of a series is processed independently as one row of arrays. Cross-week state comes from
a small per-week summary, so no task holds an entire series.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_repeat,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    element_at,
    expr,
    get,
    greatest,
    inline,
    isnan,
    lag,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from wickline.functions.first_touch import flatten_lists, find_first_at_least
from wickline.functions.prices import direction_label
from wickline.functions.trailing_stop import TrailingStop
from wickline.operators.averages import DEFAULT_INTERVAL
from wickline.operators.prepare import filter_valid_bars
from wickline.operators.signals import PRICE_TOLERANCE
from wickline.plans.scratch import materialize
from wickline.plans.smoothing import Average, add_averages
from wickline.plans.timeline import (
    BLOCK,
    SERIES_TIMELINE,
    WindowColumns,
    add_window_columns,
)
from wickline.schemas import BAR_KEY

_TRANSITIONS_SCHEMA = "array<struct<from_up boolean, price double, turns boolean, is_up boolean, level double>>"


def stop_target_outcomes(
    bars: DataFrame, target: float = 0.02, stop: float = 0.01
) -> DataFrame:
    """For a long entry at each close, find the first later bar that hits the target or the stop.

    Both are fractions of the entry price, interpreted as exact decimals. The ``outcome`` is
    ``target``, ``stop``, ``both``, or ``open`` if no bar ever hits either.
    """
    if target <= 0 or not 0 < stop < 1:
        raise ValueError("the target must be positive and the stop between 0 and 1")
    target_ratio = 1 + Fraction(str(target))
    stop_ratio = 1 - Fraction(str(stop))
    # Prices are scaled and, for the stop, negated so that a hit is always ``reach >= goal``.
    point = expr(
        f"""struct(ts, close AS entry,
            high * {target_ratio.denominator} AS reach_up, close * {target_ratio.numerator} AS goal_up,
            low * -{stop_ratio.denominator} AS reach_down, close * -{stop_ratio.numerator} AS goal_down)"""
    )
    weeks = materialize(_collect_weekly_arrays(filter_valid_bars(bars), point))
    indexed_weeks = weeks.join(
        _with_week_offsets_and_extremes(weeks), [BLOCK, "series"]
    )

    same_week_exits = _first_hit_indices(
        "points", "points", sequence(lit(1), size("points"))
    )
    later_exit_weeks = _first_hit_indices(
        "extremes", "points", array_repeat("number", size("points"))
    )
    trades = materialize(
        indexed_weeks.withColumns(
            {"exits": same_week_exits, "exit_weeks": later_exit_weeks}
        ).selectExpr(
            "series",
            "number AS entry_week",
            f"""inline(transform(points, (point, i) -> struct(
                point.ts, point.entry, point.goal_up, point.goal_down, offset + i AS position,
                {_exit_struct_sql("exits[i]")}, exit_weeks[i] + 1 AS number)))""",
        )
    )
    exits_later = expr("exit IS NULL AND number > 0")
    resolved = (
        trades.filter(exits_later)
        .groupBy("series", "number", "entry_week")
        .agg(
            expr(
                "collect_list(struct(ts, entry, goal_up, goal_down, position)) AS waiting"
            )
        )
        .join(indexed_weeks.drop("extremes"), ["series", "number"])
        .withColumn(
            "exits",
            _first_hit_indices(
                "points", "waiting", expr("array_repeat(0, size(waiting))")
            ),
        )
        .selectExpr(
            "series",
            f"""inline(transform(waiting, (trade, i) -> struct(
                trade.ts, trade.entry, trade.position, {_exit_struct_sql("exits[i]")},
                trade.goal_up, trade.goal_down)))""",
        )
    )
    hits_target, hits_stop = (
        expr(f"exit.reach_{direction} >= goal_{direction}")
        for direction in ("up", "down")
    )
    outcome = when(hits_target & hits_stop, "both").when(hits_target, "target")
    return resolved.union(trades.filter(~exits_later).select(*resolved.columns)).select(
        *BAR_KEY,
        "entry",
        outcome.when(hits_stop, "stop").otherwise("open").alias("outcome"),
        col("exit.ts").alias("exit_ts"),
        (col("exit.position") - col("position")).alias("n_bars"),
    )


def with_average_true_range(
    bars: DataFrame, length: int = DEFAULT_INTERVAL
) -> DataFrame:
    """Return the valid bars with ``true_range`` and its Wilder-smoothed average, ``atr``."""
    prev_close = lag("close").over(SERIES_TIMELINE.window)
    true_range = greatest("high", prev_close) - least("low", prev_close)
    with_true_range = add_window_columns(
        SERIES_TIMELINE.split_once(filter_valid_bars(bars)),
        WindowColumns({"true_range": true_range}, 1),
    )
    smoothed = add_averages(with_true_range, {"atr": Average("true_range", 1 / length)})
    return smoothed.select(*bars.columns, "true_range", "atr")


def atr_trailing_stop(
    bars: DataFrame, length: int = DEFAULT_INTERVAL, multiple: float = 3.0
) -> DataFrame:
    """Compute each bar's ``trend`` and a ``stop`` that only tightens until a close crosses it.

    The stop trails a band ``multiple`` ATRs from the bar's midpoint. A series starts in an uptrend.
    Each week is summarized as a few state transitions, a fold over the transitions gives every
    week's initial state, and the weeks are then processed independently.
    """
    inputs = SERIES_TIMELINE.label(bars.select(*BAR_KEY, "high", "low", "close"))
    midpoint = expr("(high + low) / 2")
    band_offset = col("atr") * multiple
    bands = (midpoint - band_offset).alias("lower"), (midpoint + band_offset).alias(
        "upper"
    )
    point = struct("ts", "true_range", "atr", "close", *bands)
    weeks = materialize(
        _collect_weekly_arrays(with_average_true_range(inputs, length), point)
    )

    @arrow_udf(_TRANSITIONS_SCHEMA)
    def compute_transitions(
        closes: pa.Array, lower: pa.Array, upper: pa.Array
    ) -> pa.Array:
        transitions = _build_trailing_stop(closes, lower, upper).gates()
        offsets = np.searchsorted(transitions.pop("block"), np.arange(len(closes) + 1))
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(transitions).to_struct_array()
        )

    @arrow_udf("array<struct<is_up boolean, stop double>>")
    def compute_stops(
        closes: pa.Array, lower: pa.Array, upper: pa.Array, initial_state: pa.Array
    ) -> pa.Array:
        states = _build_trailing_stop(closes, lower, upper).follow(
            *map(np.asarray, initial_state.flatten())
        )
        state_structs = pa.StructArray.from_arrays(states, ["is_up", "stop"])
        return pa.ListArray.from_arrays(flatten_lists(closes)[1], state_structs)

    array_cols = ("points.close", "points.lower", "points.upper")
    initial_states = (
        weeks.select(
            "series",
            struct(BLOCK, compute_transitions(*array_cols).alias("gates")).alias(
                "week"
            ),
        )
        .groupBy("series")
        .agg(sort_array(collect_list("week")).alias("weeks"))
        .withColumns(
            {
                "start": _propagate_weekly_state(col("weeks.gates")),
                BLOCK: col("weeks")[BLOCK],
            }
        )
        .select("series", inline(arrays_zip(BLOCK, "start")))
    )
    return (
        weeks.join(initial_states, [BLOCK, "series"])
        .withColumn("states", compute_stops(*array_cols, "start"))
        .select("series", inline(arrays_zip("points", "states")))
        .withColumn("trend", direction_label(col("states.is_up")))
        .select(
            "series",
            "points.ts",
            "points.true_range",
            "points.atr",
            "trend",
            "states.stop",
        )
    )


def _collect_weekly_arrays(df: DataFrame, point: Column) -> DataFrame:
    points = sort_array(collect_list(point)).alias("points")
    return SERIES_TIMELINE.split(df).groupBy(BLOCK, "series").agg(points)


def _with_week_offsets_and_extremes(weeks: DataFrame) -> DataFrame:
    """Return each week's 1-based ``number``, first-bar ``offset``, and all weeks' ``extremes``."""
    ordered_window = Window.partitionBy("series").orderBy(BLOCK)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    extremes = (
        array_max(f"points.{name}").alias(name) for name in ("reach_up", "reach_down")
    )
    summaries = weeks.select(BLOCK, "series", size("points"), struct(*extremes))
    return summaries.toDF(BLOCK, "series", "n", "reach").select(
        BLOCK,
        "series",
        row_number().over(ordered_window).alias("number"),
        (F.sum("n").over(ordered_window) - col("n")).alias("offset"),
        collect_list("reach").over(full_window).alias("extremes"),
    )


def _first_hit_indices(
    ranges_col: str, trades_col: str, start_indices: Column
) -> Column:
    """Return, per trade, the index of the first price range that hits its target or stop, or -1.

    Each trade is searched from its own start index.
    """

    @arrow_udf("array<int>")
    def find_first_hits(start_indices: pa.Array, *arrays: pa.Array) -> pa.Array:
        flat_starts, offsets = flatten_lists(start_indices)
        row_indices = np.repeat(np.arange(len(start_indices)), np.diff(offsets))
        bounds = flatten_lists(arrays[0])[1]
        target_hits, stop_hits = (
            find_first_at_least(
                flatten_lists(prices)[0],
                bounds[row_indices] + flat_starts,
                flatten_lists(thresholds)[0],
            )
            for prices, thresholds in (arrays[:2], arrays[2:])
        )
        first_hits = np.minimum(target_hits, stop_hits)
        local_indices = np.where(
            first_hits < bounds[row_indices + 1], first_hits - bounds[row_indices], -1
        )
        return pa.ListArray.from_arrays(offsets, local_indices.astype(np.int32))

    array_cols = (
        name
        for direction in ("up", "down")
        for name in (
            f"{ranges_col}.reach_{direction}",
            f"{trades_col}.goal_{direction}",
        )
    )
    return find_first_hits(start_indices, *array_cols)


def _exit_struct_sql(index_sql: str) -> str:
    """Build the SQL for the ``exit`` struct: the bar at an index of ``points``, or null for -1."""
    fields = ", ".join(
        f"points[{index_sql}].{name} AS {name}"
        for name in ("ts", "reach_up", "reach_down")
    )
    return f"if({index_sql} < 0, NULL, struct({fields}, offset + {index_sql} AS position)) AS exit"


def _build_trailing_stop(*arrays: pa.Array) -> TrailingStop:
    values = (flatten_lists(list_array)[0] for list_array in arrays)
    return TrailingStop(*values, flatten_lists(arrays[0])[1], PRICE_TOLERANCE)


def _propagate_weekly_state(transitions_by_week: Column) -> Column:
    """Return the state at the start of each week, followed by the final state."""

    def append_next_state(states: Column, transitions: Column) -> Column:
        state = element_at(states, -1)

        def is_triggered(transition: Column) -> Column:
            is_crossed = isnan(transition["price"]) | (
                transition["price"] < state["level"] - PRICE_TOLERANCE
            )
            return (transition["from_up"] == state["is_up"]) & is_crossed

        transition = get(F.filter(transitions, is_triggered), 0)
        level = greatest(
            transition["level"], when(~transition["turns"], state["level"])
        )
        return array_append(
            states, struct(transition["is_up"].alias("is_up"), level.alias("level"))
        )

    initial = array(struct(lit(True), lit(-math.inf)))
    return aggregate(
        transitions_by_week,
        initial.cast("array<struct<is_up boolean, level double>>"),
        append_next_state,
    )
