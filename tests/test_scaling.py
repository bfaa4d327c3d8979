"""Query plan tests that catch performance regressions small correctness tests would miss."""

import datetime as dt
import re

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from tests.builders import DAY, make_flat_bars, random_prices, table
from tests.plans import get_final_plan, settings
from wickline.operators import averages, candles, macd, packing, rsi
from wickline.operators.index_volume import merged_bars_from_raw
from wickline.operators.indicators import indicator_table, indicator_table_from_raw
from wickline.operators.prepare import (
    prepare_series_bars,
    prepare_bars_by_type,
    market_bars,
    filter_priced_bars,
    select_instrument,
    with_smoothed_close,
)
from wickline.plans.joins import join_lookup
from wickline.plans.scratch import materialize


@pytest.fixture(scope="module")
def raw(spark):
    """Return two years of raw bars, heavily skewed toward one series."""
    skewed_bars = make_flat_bars(
        random_prices(17_000), dt.timedelta(hours=1), symbol="Busy"
    )
    return materialize(
        table(spark, skewed_bars + make_flat_bars(random_prices(100), DAY))
    )


@pytest.mark.parametrize(
    "operator",
    [
        candles.with_heikin_ashi,
        candles.with_recursive_heikin_ashi,
        averages.with_moving_averages,
        averages.with_session_vwap,
        rsi.with_wilder_rsi,
        macd.with_macd,
        packing.with_bar_index,
    ],
)
def test_skewed_series_is_distributed_across_partitions(spark, raw, operator):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = operator(filter_priced_bars(market_bars(raw))).withColumn(
            "task", spark_partition_id()
        )
        partition_shares = result_df.toPandas()["task"].value_counts(normalize=True)
    assert partition_shares.max() < 0.25


@pytest.mark.parametrize(
    ("operator", "column"),
    [(rsi.with_cutler_rsi, "rsi"), (macd.with_macd, "macd_hist")],
)
def test_indicator_scans_once_and_shuffles_bars_twice(raw, operator, column):
    plan = get_final_plan(
        operator(with_smoothed_close(market_bars(raw))).select("series", column)
    )
    assert plan.count("FileScan") == 1
    assert "partial_max(struct(" in plan
    # Shuffles: deduplicate bars, partition into blocks, and send the few carryover rows to their series and back.
    assert len(re.findall(r"- Exchange ", plan)) == 4


def test_indicator_table_avoids_python_udfs_cross_joins_and_single_partitions(raw):
    plan = get_final_plan(indicator_table(market_bars(raw)))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_filters_are_pushed_down_to_scans(raw):
    assert "EqualTo(instrument_type,EQ)" in get_final_plan(
        prepare_bars_by_type(raw, "EQ")
    )
    series_df = select_instrument(indicator_table(market_bars(raw)), "X|EQ")
    scans = [
        line
        for line in get_final_plan(series_df).splitlines()
        if "parquet [series" in line
    ]
    assert scans
    assert all("EqualTo(series,X|EQ)" in scan for scan in scans)


def test_series_and_index_filters_are_pushed_down_to_raw_scans(raw, capsys):
    def get_pushed_filters(df):
        df.explain("formatted")
        return re.findall(r"PushedFilters: .*", capsys.readouterr().out)

    [series_filters] = get_pushed_filters(prepare_series_bars(raw, "X|EQ"))
    assert "And(EqualTo(symbol,X),EqualTo(instrument_type,EQ))" in series_filters
    type_filter = "In(instrument_type, [Index,N50_CONS])"
    assert sorted(
        type_filter in filters
        for filters in get_pushed_filters(merged_bars_from_raw(raw))
    ) == [False, True, True]


def test_indicator_table_scans_raw_bars_once(raw):
    plan = get_final_plan(indicator_table_from_raw(raw))
    assert len(re.findall(r"FileScan parquet \[ts#\d+,symbol#", plan)) == 1


def test_lookup_too_large_to_broadcast_uses_skew_join(spark):
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "id", "if(id % 9 > 0, 0, id) AS key"
    )
    lookup_df = (
        spark.range(1000).groupBy(col("id").alias("key")).agg(count("*").alias("n"))
    )
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, low_threshold_conf):
        totals_df = (
            join_lookup(skewed_df, lookup_df, ["key"]).groupBy("key").sum("id", "n")
        )
        assert "skew=true" in get_final_plan(totals_df)
