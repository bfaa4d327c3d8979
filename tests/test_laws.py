"""Tests for indicator invariants that hold for any input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.compare import assert_same_rows
from wickline.functions.clock import timestamp_ntz_literal
from wickline.operators.chart import build_chart_dataset
from wickline.operators.prepare import market_bars
from wickline.plans.scratch import materialize
from wickline.queries import inputs, maintenance
from wickline.schemas import BAR_KEY, BAR_VALUE_COLUMNS


@pytest.fixture(scope="module")
def raw(spark, awkward_dir):
    return inputs.load_raw_bars(spark, awkward_dir)


@pytest.fixture(scope="module")
def chart(raw):
    return materialize(build_chart_dataset(market_bars(raw)))


def test_chart_is_invariant_to_row_order_partitioning_and_duplicates(raw, chart):
    shuffled_df = (
        raw.unionByName(raw).repartition(13).sortWithinPartitions(F.hash(*raw.columns))
    )
    assert_same_rows(build_chart_dataset(market_bars(shuffled_df)), chart)


def test_later_bars_never_change_earlier_rows(raw, chart):
    before_cutoff = col("ts") < timestamp_ntz_literal(dt.datetime(2025, 2, 26, 11, 7))
    assert_same_rows(
        build_chart_dataset(market_bars(raw.filter(before_cutoff))),
        chart.filter(before_cutoff),
    )


def test_high_low_bound_open_close_and_rsi_spans_0_to_100(chart):
    assert chart.filter(
        "greatest(open, close) > high OR least(open, close) < low"
    ).isEmpty()
    assert tuple(chart.agg(F.min("rsi"), F.max("rsi")).first()) == (0, 100)


def test_current_versions_match_upserted_bars(spark, awkward_dir):
    shared_columns = (*BAR_KEY, "update_id", *BAR_VALUE_COLUMNS)
    current_df = maintenance.bar_version_history(spark, awkward_dir).filter(
        "valid_to IS NULL"
    )
    upserted_df = maintenance.bar_upsert(spark, awkward_dir)
    assert_same_rows(
        current_df.select(*shared_columns), upserted_df.select(*shared_columns)
    )
