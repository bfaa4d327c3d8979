"""Swing point detection: the alternating peaks and troughs of a series."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_agg,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    element_at,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from wickline.functions.clock import from_epoch_seconds, to_epoch_seconds
from wickline.functions.zigzag import Zigzag, confirms_peak, confirms_trough
from wickline.operators.prepare import with_smoothed_close
from wickline.plans.scratch import materialize
from wickline.plans.timeline import BLOCK, SERIES_TIMELINE

_TRANSITIONS_SCHEMA = (
    f"series string, {BLOCK} date, turn bigint, rising boolean, price double,"
    " last_rising boolean, last_price double, last_time bigint"
)
_SWINGS_SCHEMA = (
    "series string, is_peak boolean, price double, time bigint, confirmed_time bigint"
)

# Weeks are processed in batches of up to roughly this many bars.
_BARS_PER_BATCH = 1 << 16


def swing_points(bars: DataFrame, reversal_parts: int = 50) -> DataFrame:
    """Return the confirmed peaks and troughs in the positive smoothed closes of prepared bars.

    A point is confirmed by a reversal of ``1 / reversal_parts``, 2% by default. Each week of a
    series is summarized as a few state transitions, a fold over the transitions gives every week's
    initial swing candidate, and the weeks are then scanned independently.
    """
    point = struct(to_epoch_seconds("ts").alias("time"), "ha_close")
    weeks = materialize(
        SERIES_TIMELINE.split(with_smoothed_close(bars).filter("ha_close > 0"))
        .groupBy(BLOCK, "series")
        .agg(sort_array(collect_list(point)).alias("points"))
        .selectExpr(
            BLOCK, "series", "points.ha_close AS prices", "points.time AS times"
        )
    )
    end_state = _candidate_struct(
        *map(col, ["last_rising", "last_price", "last_time"])
    ).alias("leaves")
    initial_candidates = (
        weeks.mapInArrow(
            partial(_compute_transitions, reversal_parts), _TRANSITIONS_SCHEMA
        )
        .repartition("series")
        .groupBy("series", BLOCK)
        .agg(
            sort_array(array_agg(struct("turn", "rising", "price", end_state))).alias(
                "gates"
            )
        )
        .groupBy("series")
        .agg(sort_array(collect_list(struct(BLOCK, "gates"))).alias("weeks"))
        .withColumn(
            "start", _propagate_weekly_state(reversal_parts, col("weeks.gates"))
        )
        .withColumn(BLOCK, col("weeks")[BLOCK])
        .select("series", inline(arrays_zip(BLOCK, "start")))
        .select("series", BLOCK, "start.*")
    )
    return (
        weeks.join(initial_candidates, [BLOCK, "series"])
        .mapInArrow(partial(_detect_swings, reversal_parts), _SWINGS_SCHEMA)
        .select(
            "series",
            from_epoch_seconds("time").alias("ts"),
            when(col("is_peak"), "peak").otherwise("trough").alias("kind"),
            col("price").alias("ha_close"),
            from_epoch_seconds("confirmed_time").alias("confirmed_ts"),
        )
    )


def _propagate_weekly_state(parts: int, transitions_by_week: Column) -> Column:
    """Return the swing candidate at the start of each week, followed by the final candidate."""

    def append_next_state(candidates: Column, transitions: Column) -> Column:
        current = element_at(candidates, -1)
        rising = current["rising"]
        level = current["price"]

        def is_triggered(transition: Column) -> Column:
            price = transition["price"]
            triggers_up = when(rising, price > level).otherwise(
                confirms_trough(parts, level, price)
            )
            triggers_down = when(rising, confirms_peak(parts, level, price)).otherwise(
                price < level
            )
            return when(transition["rising"], triggers_up).otherwise(triggers_down)

        end_state = get(F.filter(transitions, is_triggered), 0)["leaves"]
        return array_append(candidates, coalesce(end_state, current))

    # Any positive price replaces this sentinel, so a series starts rising from its first bar.
    initial = array(_candidate_struct(lit(True), lit(0), lit(0)))
    typed_initial = initial.cast(
        "array<struct<rising: boolean, price: double, time: bigint>>"
    )
    return aggregate(transitions_by_week, typed_initial, append_next_state)


def _candidate_struct(rising: Column, price: Column, time: Column) -> Column:
    return struct(rising.alias("rising"), price.alias("price"), time.alias("time"))


def _compute_transitions(
    parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for weeks, zigzag, prices, times in _unpack_batches(parts, batches):
        transitions, end_states = zigzag.gates()
        row_indices = zigzag.block[transitions.place]
        yield pa.record_batch(
            {
                "series": weeks["series"].take(row_indices),
                BLOCK: weeks[BLOCK].take(row_indices),
                "turn": transitions.place,
                "rising": transitions.rising,
                "price": prices[transitions.place],
                "last_rising": end_states.rising,
                "last_price": prices[end_states.place],
                "last_time": times[end_states.place],
            }
        )


def _detect_swings(
    parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for weeks, zigzag, prices, times in _unpack_batches(parts, batches):
        initial_rising, initial_price, initial_time = (
            np.asarray(weeks[name]) for name in ("rising", "price", "time")
        )
        points, confirmation_indices = zigzag.swings(initial_rising, initial_price)
        row_indices = zigzag.block[confirmation_indices]
        is_carried_over = points.place < 0
        yield pa.record_batch(
            {
                "series": weeks["series"].take(row_indices),
                "is_peak": points.rising,
                "price": np.where(
                    is_carried_over, initial_price[row_indices], prices[points.place]
                ),
                "time": np.where(
                    is_carried_over, initial_time[row_indices], times[points.place]
                ),
                "confirmed_time": times[confirmation_indices],
            }
        )


def _unpack_batches(
    parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, Zigzag, np.ndarray, np.ndarray]]:
    """Yield chunks of weeks, each with its ``Zigzag`` and its flattened prices and times."""
    for batch in batches:
        chunk_ids = batch["prices"].offsets.to_numpy()[:-1] // _BARS_PER_BATCH
        _, chunk_starts, chunk_sizes = np.unique(
            chunk_ids, return_index=True, return_counts=True
        )
        for weeks in map(batch.slice, chunk_starts, chunk_sizes):
            prices, times = (
                weeks[name].flatten().to_numpy() for name in ("prices", "times")
            )
            offsets = weeks["prices"].offsets.to_numpy()
            yield weeks, Zigzag(parts, prices, offsets - offsets[0]), prices, times
