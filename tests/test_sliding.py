"""Test that wide window frames give the same results as narrow ones, at a length-independent cost."""

import math
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.builders import (
    DAY,
    START,
    columns,
    make_flat_bars,
    make_market_bars_df,
    random_prices,
    table,
)
from tests.compare import assert_same_rows
from tests.plans import tables_written
from wickline.operators import averages, rsi
from wickline.operators.indicators import (
    get_carryover_rows,
    indicator_table_from_raw,
    series_indicators,
)
from wickline.operators.prepare import with_smoothed_close
from wickline.plans.scratch import materialize
from wickline.plans.sliding import NARROW_FRAME_ROWS, RollingColumn, add_rolling
from wickline.plans.timeline import add_window_columns


def make_rolling_sum(length):
    return RollingColumn(length, [col("value")], lambda total: total)


def test_rolling_sums_match_reference_for_any_pane_count(spark):
    values = [*range(1, 30), *[None] * 15, 2.0**200, *[0.0] * 45, *range(7)]
    rows = [("long", START + n * DAY, value) for n, value in enumerate(values)]
    bars_df = table(
        spark,
        [*rows, ("short", START, 5.0)],
        "series string, ts timestamp_ntz, value double",
    )
    lengths = {f"last_{length}": length for length in (3, 4, 6, 13, 500)}
    sums_df = add_rolling(
        bars_df,
        {name: make_rolling_sum(length) for name, length in lengths.items()},
        max_pane=2,
    )
    result = columns(sums_df, "series", "ts")
    for name, length in lengths.items():
        frames = (
            values[max(end - length, 0) : end] for end in range(1, len(values) + 1)
        )
        non_null_frames = (
            [value for value in frame if value is not None] for frame in frames
        )
        assert result[name] == [
            *(math.fsum(frame) if frame else None for frame in non_null_frames),
            5,
        ]
    with pytest.raises(ValueError):
        add_rolling(bars_df, {"none": make_rolling_sum(0)})


@pytest.mark.parametrize("length", [1, 5])
def test_single_length_frames_span_partitions_without_materializing(spark, length):
    values = [*range(1, 30), *[None] * 15, 2.0**200, *[0.0] * 28, *range(8)]
    rows = [("long", START + n * DAY, value) for n, value in enumerate(values)]
    bars_df = table(
        spark,
        [*rows, ("short", START, 5.0)],
        "series string, ts timestamp_ntz, value double",
    )
    with tables_written() as written_tables:
        result = columns(
            add_rolling(bars_df, {"total": make_rolling_sum(length)}, max_pane=5),
            "series",
            "ts",
        )
    frames = (values[max(end - length, 0) : end] for end in range(1, len(values) + 1))
    non_null_frames = (
        [value for value in frame if value is not None] for frame in frames
    )
    assert result["total"] == [
        *(math.fsum(frame) if frame else None for frame in non_null_frames),
        5,
    ]
    assert not written_tables


def test_wide_frame_indicators_match_narrow_frame_implementation(spark):
    length = NARROW_FRAME_ROWS + 2
    prices = [
        *random_prices(300),
        None,
        *random_prices(50),
        *[None] * 140,
        *[7.0] * 300,
    ]
    volumes = [*range(400), *[None] * 150, *[0] * 241]
    bars = [
        bar._replace(volume=volume)
        for bar, volume in zip(make_flat_bars(prices, DAY / 9), volumes)
    ]
    bars = materialize(with_smoothed_close(make_market_bars_df(spark, bars)))
    expected = add_window_columns(
        bars,
        averages.vwap_frames(length),
        averages.partial_sma_frames(length + 1),
        averages.strict_sma_frames(length),
        rsi.price_change_frames(),
        rsi.table_rsi_frames(length),
        rsi.cutler_rsi_frames(length),
    ).toArrow()
    operators = (
        averages.with_vwap,
        averages.with_moving_averages,
        rsi.with_table_rsi,
        rsi.with_cutler_rsi,
    )
    for operator in operators:
        actual_df = operator(bars, length)
        assert_same_rows(actual_df, expected.select(actual_df.columns))


def test_long_interval_incremental_run_matches_full_run(spark):
    interval = NARROW_FRAME_ROWS + 20
    prices = [*random_prices(400), *[None] * 170, *random_prices(230, seed=1)]
    bars_df = materialize(make_market_bars_df(spark, make_flat_bars(prices, DAY / 9)))
    full_df = materialize(series_indicators(bars_df, interval))
    is_new = expr(f"ts >= TIMESTAMP_NTZ'{START + 50 * DAY}'")
    carryover_df = materialize(get_carryover_rows(full_df.filter(~is_new), interval))
    incremental_df = series_indicators(
        bars_df.filter(is_new), interval, carried=carryover_df
    )
    assert_same_rows(incremental_df, full_df.filter(is_new))


def test_long_interval_matches_window_frames_with_lanes_enabled(spark):
    interval = NARROW_FRAME_ROWS + 20
    bars = sum(
        (
            make_flat_bars(random_prices(400, n), DAY / 9, symbol=str(n))
            for n in range(6)
        ),
        [],
    )
    frames = averages.partial_sma_frames(interval + 1), rsi.table_rsi_frames(
        interval + 1
    )
    expected_df = add_window_columns(
        materialize(with_smoothed_close(make_market_bars_df(spark, bars))), *frames
    )
    actual_df = indicator_table_from_raw(table(spark, bars), interval, in_lanes=True)
    compare_cols = ["series", "ts", "sma_partial", "rsi_table"]
    assert_same_rows(actual_df.select(compare_cols), expected_df.select(compare_cols))


def test_runtime_does_not_scale_with_frame_length(spark):
    ts_expr = f"TIMESTAMP_NTZ'{START}' + make_dt_interval(0, 0, int(id)) AS ts"
    bars_df = materialize(
        spark.range(300_000).selectExpr("'busy' AS series", ts_expr, "sin(id) AS value")
    )

    def measure_runtime(length):
        start = time.perf_counter()
        add_rolling(bars_df, {"total": make_rolling_sum(length)}).agg(
            F.max("total")
        ).collect()
        return time.perf_counter() - start

    narrow_seconds, wide_seconds = (
        min(measure_runtime(length) for _ in range(2)) for length in (15, 5000)
    )
    assert wide_seconds < 3 * narrow_seconds
