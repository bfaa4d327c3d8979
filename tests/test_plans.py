"""Tests that compare block-wise algorithms with sequential reference implementations."""

import datetime as dt
import itertools
import random
import statistics
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead

from tests.builders import START, columns, random_prices, sequential_ema, table
from tests.compare import assert_same_rows
from wickline.operators.joins import asof_join
from wickline.plans.components import connected_components
from wickline.plans.ranking import add_count_before, exact_median
from wickline.plans.runs import collapse_runs
from wickline.plans.scratch import (
    materialize,
    materialize_async,
    scratch_scope,
    get_checkpoint_folder,
)
from wickline.plans.smoothing import Average, add_averages
from wickline.plans.timeline import (
    SERIES_TIMELINE,
    WindowColumns,
    MergeableAggregate,
    add_window_columns,
    add_row_number,
    add_running_aggregates,
    get_latest_rows,
)

SCHEMA = "series string, ts timestamp_ntz, x double"

few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)


def series_window():
    return Window.partitionBy("series").orderBy("ts")


@st.composite
def histories(draw):
    """Generate series of varying length, with gaps from a second to weeks and some null values."""
    rng = random.Random(draw(st.integers()))
    rows = []
    for series, length in enumerate([1, 2, 3, 8, 40, 150]):
        weights = [20, 20, 5, rng.randint(1, 30)]
        gap_seconds = rng.choices([1, 900, 200_000, 2_000_000], weights, k=length)
        for elapsed in itertools.accumulate(gap_seconds):
            value = rng.choice([None, -1.0, 0.0, 2.0, 2.0, 2.0])
            rows.append((str(series), START + dt.timedelta(seconds=elapsed), value))
    return rows


@few_examples
@given(histories(), st.integers(1, 12), st.integers(0, 12))
def test_blockwise_window_columns_match_full_series_window(
    spark, rows, preceding, following
):
    def build_window_exprs(window):
        return {
            "earlier": lag("ts", preceding).over(window),
            "later": lead("ts", following).over(window),
            "total": F.sum("x").over(window.rowsBetween(-preceding, following)),
        }

    df = table(spark, rows, SCHEMA)
    blockwise_df = add_window_columns(
        df,
        WindowColumns(build_window_exprs(SERIES_TIMELINE.window), preceding, following),
    )
    assert_same_rows(blockwise_df, df.withColumns(build_window_exprs(series_window())))


@few_examples
@given(histories(), st.booleans())
def test_running_aggregates_and_row_numbers_match_full_series_window(
    spark, rows, inclusive
):
    df = table(spark, rows, SCHEMA)
    aggregates = {
        "total": MergeableAggregate(F.sum, col("x")),
        "least": MergeableAggregate(F.min, col("x")),
    }
    blockwise_df = add_row_number(
        add_running_aggregates(df, aggregates, inclusive=inclusive), "place", length="n"
    )
    running_window = series_window().rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    expected_df = df.withColumns(
        {
            "total": F.sum("x").over(running_window),
            "least": F.min("x").over(running_window),
            "place": F.count("*").over(series_window()),
            "n": F.count("*").over(Window.partitionBy("series")),
        }
    )
    assert_same_rows(blockwise_df, expected_df)


@few_examples
@given(histories())
def test_collapse_runs_matches_grouping_consecutive_rows(spark, rows):
    expected, seen_series = [], set()
    for (series, label), run in itertools.groupby(
        rows, key=lambda row: (row[0], row[2])
    ):
        timestamps = [ts for _, ts, _ in run]
        if label is not None:
            expected.append(
                (
                    series,
                    timestamps[0],
                    timestamps[-1],
                    len(timestamps),
                    series not in seen_series,
                )
            )
        seen_series.add(series)
    runs_df = collapse_runs(table(spark, rows, SCHEMA), "x", {})
    actual = runs_df.select(
        "series", "start_ts", "end_ts", "n_bars", "opens_series"
    ).collect()
    assert sorted(map(tuple, actual)) == expected


@few_examples
@given(histories())
def test_asof_join_returns_latest_non_null_value(spark, rows):
    observations = rows[1::2]
    probes = [row[:2] for row in rows[::3]]
    newest_first = [row for row in reversed(observations) if row[2] is not None]
    expected = [
        next((x for s, t, x in newest_first if s == series and t <= ts), None)
        for series, ts in probes
    ]
    joined_df = asof_join(
        table(spark, probes, "series string, ts timestamp_ntz"),
        table(spark, observations, SCHEMA),
        {"seen": col("x")},
    )
    assert columns(joined_df, "series", "ts")["seen"] == expected


@pytest.mark.parametrize("seconds_apart", [1, 100, 50_000])
def test_averages_match_sequential_ema_on_long_series(spark, seconds_apart):
    values = random_prices(12_000)
    values[:3] = [None] * 3
    values[2000:3500] = [None] * 1500
    values[5000] = 1e18
    values[7000:7100:33] = [1e250, 1e300, 1e250, 1e308]
    rows = [
        ("A", START + dt.timedelta(seconds=n * seconds_apart), x)
        for n, x in enumerate(values)
    ]
    weights = {"quick": 0.9, "usual": 2 / 15, "slow": 0.001}
    averages = {name: Average("x", weight) for name, weight in weights.items()}
    result = columns(
        add_averages(table(spark, rows, SCHEMA), averages, position="place")
    )
    assert result["place"] == list(range(1, len(values) + 1))
    for name, weight in weights.items():
        actual, expected = np.array(
            [result[name], sequential_ema(values, weight)], dtype=float
        )
        np.testing.assert_allclose(actual, expected, rtol=1e-11)


@pytest.mark.parametrize("count", [3, 1100])
def test_latest_rows_below_and_above_spark_limit_threshold(spark, count):
    rows = [("A", START + dt.timedelta(hours=n), float(n)) for n in range(1200)]
    result = columns(get_latest_rows(table(spark, rows, SCHEMA), count), "recency")
    assert result["recency"] == list(range(1, count + 1))
    assert result["x"] == list(range(1199, 1199 - count, -1))


def test_count_before_accumulates_across_range_partitions(spark):
    counts = [(key, key % 7) for key in range(500)]
    ranked_df = add_count_before(
        table(spark, counts[::-1], "key int, n bigint"), ["key"]
    )
    expected = itertools.accumulate((n for _, n in counts[:-1]), initial=0)
    assert columns(ranked_df, "key")["n_before"] == list(expected)


def test_medians_are_exact(spark):
    rng = random.Random(0)
    groups = {
        "one": [4.0],
        "far apart": [-1e300, 5e-324],
        "mostly zero": [0.0] * 50 + [-0.0] * 9 + [1.0] * 20,
        "one bin": [1 + n * 1e-12 for n in range(300)],
        "odd": [rng.gauss(0, 1) for _ in range(301)],
        "even": [rng.gauss(-3, 1) for _ in range(300)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    medians_df = exact_median(
        table(spark, rows, "name string, x double"), "x", ["name"], "median"
    )
    assert dict(medians_df.collect()) == {
        name: statistics.median(x) for name, x in groups.items()
    }


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(24), 24)
    edges = [
        *itertools.pairwise(chain),
        *((150, leaf) for leaf in range(100, 110)),
        (200, 200),
    ]
    roots = dict(
        connected_components(table(spark, edges, "node int, other int")).collect()
    )
    assert roots == dict.fromkeys(range(1, 24), 0) | dict.fromkeys(
        [*range(101, 110), 150], 100
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_first_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_file(materialize(spark.range(3)))
    with scratch_scope():
        scoped_file = get_first_file(materialize(spark.range(3)))
        assert scoped_file.exists()
    assert scoped_file.is_relative_to(urlparse(get_checkpoint_folder(spark)).path)
    assert outer_file.exists()
    assert not scoped_file.exists()


def test_checkpoint_dir_is_required_outside_local_mode():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None

    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)
    session.sparkContext.setCheckpointDir.assert_not_called()

    session.sparkContext.master = "local[2]"
    get_checkpoint_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_async_materialization_uses_callers_scratch_scope(spark):
    with scratch_scope():
        with materialize_async(spark.range(3)) as future:
            assert spark.range(2).count() == 2
        assert future.result().count() == 3
        written_file = Path(urlparse(future.result().inputFiles()[0]).path)
    assert not written_file.exists()
