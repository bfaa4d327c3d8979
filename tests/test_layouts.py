"""Tests for table layouts and join strategies that reduce I/O and shuffles."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.builders import DAY, MINUTE, START, Bar, make_flat_bars, random_prices, table
from tests.compare import assert_same_rows, run_sql
from tests.plans import get_final_plan, get_initial_plan, settings
from wickline.jobs.clustering import (
    overwrite_clustered,
    overwrite_unclustered,
    read_series,
)
from wickline.jobs.feature_store import write_features, read_features
from wickline.jobs.transaction import transaction
from wickline.operators import indicators
from wickline.operators.indicators import indicator_table_from_raw
from wickline.operators.joins import join_bar_features, join_market_series
from wickline.operators.prepare import clean_raw_bars
from wickline.operators.sentiment import flow_ratio_from_raw
from wickline.plans.lanes import Lanes
from wickline.plans.ranges import Ranges
from wickline.plans.scratch import materialize
from wickline.plans.timeline import BLOCK

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_skewed_series_df(spark, n_rows, n_series=400):
    """Return rows of random values, with a third in one hot series and the rest interleaved."""
    return spark.range(n_rows, numPartitions=4).selectExpr(
        f"if(id % 3 = 0, 'busy', 'S' || id % {n_series}) AS series",
        f"TIMESTAMP_NTZ'{START}' + make_dt_interval(0, 0, int(id)) AS ts",
        *(f"xxhash64(id, {seed}) / 1e19 AS value{seed}" for seed in range(4)),
    )


def measure_bytes_read(spark, df) -> int:
    """Return the bytes read from Hadoop file systems while evaluating the DataFrame."""

    def get_total_bytes_read() -> int:
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(fs_stats.getBytesRead() for fs_stats in statistics)

    # Vectored reads bypass these statistics.
    with settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        bytes_before = get_total_bytes_read()
        df.write.format("noop").mode("append").save()
        return get_total_bytes_read() - bytes_before


@pytest.fixture(scope="module")
def clustered(spark, tmp_path_factory):
    with transaction(spark, tmp_path_factory.mktemp("clustered")) as store:
        overwrite_clustered(
            store, "rows", make_skewed_series_df(spark, 400_000), rows_per_file=50_000
        )
    return store


def test_series_lookup_reads_small_fraction_of_clustered_table(spark, clustered):
    series_df = read_series(clustered, "rows", ["S7"])
    full_df = clustered.read("rows")
    assert_same_rows(
        series_df, make_skewed_series_df(spark, 400_000).filter("series = 'S7'")
    )
    assert len(series_df.inputFiles()) <= 2 and len(full_df.inputFiles()) >= 8
    assert (
        0
        < measure_bytes_read(spark, series_df)
        < 0.03 * measure_bytes_read(spark, full_df)
    )


def test_bloom_filters_skip_absent_series_within_file_key_range(spark, clustered):
    absent_df, present_df = (
        read_series(clustered, "rows", [key]) for key in ("S7 ", "S7")
    )
    assert (
        absent_df.inputFiles()
        and measure_bytes_read(spark, absent_df)
        < measure_bytes_read(spark, present_df) / 2
    )
    [table_dir] = clustered.paths("rows")
    from_clause = f"FROM parquet_metadata('{table_dir}/*.parquet') WHERE path_in_schema = 'series'"
    filter_sizes = run_sql(f"SELECT bloom_filter_length {from_clause}", clustered.root)[
        0
    ].to_pylist()
    assert all(size and size < 5000 for size in filter_sizes)


def test_time_range_prunes_files_of_hot_series(clustered):
    day_df = read_series(
        clustered, "rows", ["busy"], START + 30 * DAY, START + 31 * DAY
    )
    assert day_df.count() == 481
    assert (
        len(day_df.inputFiles())
        < len(read_series(clustered, "rows", ["busy"]).inputFiles()) - 1
    )
    assert read_series(clustered, "rows", ["~"]).count() == 0
    assert read_series(clustered, "rows", []).count() == 0


def test_unclustered_overwrite_falls_back_to_full_scan(spark, tmp_path):
    with transaction(spark, tmp_path) as store:
        overwrite_clustered(store, "rows", make_skewed_series_df(spark, 0))
        assert read_series(store, "rows", ["busy"]).count() == 0
        overwrite_unclustered(store, "rows", make_skewed_series_df(spark, 30))
    assert read_series(store, "rows", ["busy"]).count() == 10


def test_bucketed_features_join_without_exchange_or_sort(spark, tmp_path):
    root = tmp_path / "the desk's features"
    df = make_skewed_series_df(spark, 9000)
    tables = {
        "a": df.select("series", "ts", "value0"),
        "b": df.filter("value1 > -0.5").selectExpr(
            "series", "ts", "value1", "0 AS value0"
        ),
        "c": df.filter("value2 > -0.5").select("series", "ts", "value2"),
    }
    write_features(df.limit(1), root, "a", buckets=5)
    for name, features_df in tables.items():
        write_features(features_df, root, name)
    for catalog_table in spark.catalog.listTables(pattern="wickline_features_*"):
        spark.sql(f"DROP TABLE {catalog_table.name}")

    with settings(spark, NO_BROADCAST_CONF):
        joined_df = read_features(spark, root)
        plan = get_final_plan(joined_df)
        partition_sizes = (
            joined_df.groupBy(spark_partition_id())
            .count()
            .toArrow()["count"]
            .to_numpy()
        )
    assert plan.count("SortMergeJoin") == 2 and not re.search(r"Exchange|- Sort ", plan)
    assert (
        len(partition_sizes) == 5
        and partition_sizes.max() < 0.25 * partition_sizes.sum()
    )
    assert_same_rows(
        joined_df,
        join_bar_features(join_bar_features(tables["a"], tables["b"]), tables["c"]),
    )
    with pytest.raises(ValueError, match="feature_buckets 5"):
        write_features(df, root, "d", buckets=6)


def test_lane_join_matches_plain_join_and_spreads_skewed_timestamp(spark):
    hot_ts_df = spark.range(3000).selectExpr(
        "string(id) AS series", f"TIMESTAMP_NTZ'{START}' AS ts"
    )
    df = make_skewed_series_df(spark, 6000).selectExpr(
        "series", "ts + (ts - TIMESTAMP_NTZ'2025-07-21') * 9"
    )
    df = materialize(hot_ts_df.union(df))
    timestamps_df = df.select("ts").distinct().filter("minute(ts) % 4 = 3")
    market_df = materialize(
        timestamps_df.selectExpr("ts", "nullif(hour(ts), 9) AS level")
    )
    lanes = Lanes.sized_for(df, market_df)
    assert_same_rows(
        join_market_series(df, market_df, lanes), join_market_series(df, market_df)
    )
    assert (
        lanes.label(hot_ts_df).groupBy(BLOCK).count().agg(F.max("count")).first()[0]
        < 1000
    )


def test_indicator_table_sizes_lanes_without_rescanning_bars(spark):
    index_bars = [Bar(symbol=str(n), instrument_type="Index") for n in range(39)]
    raw_df = materialize(table(spark, [*index_bars, Bar(instrument_type="N50_CONS")]))
    collect_patch = mock.patch.object(
        type(raw_df), "collect", autospec=True, side_effect=type(raw_df).collect
    )
    join_patch = mock.patch.object(
        indicators, "join_market_series", wraps=join_market_series
    )
    with collect_patch as collect_spy, join_patch as join_spy:
        result_df = indicator_table_from_raw(raw_df, in_lanes=True)
    [sizes_df] = (call.args[0] for call in collect_spy.call_args_list)
    assert set(sizes_df.inputFiles()).isdisjoint(raw_df.inputFiles())
    _, market_df, lanes = join_spy.call_args.args
    assert market_df.columns == ["ts", "ts_index", "adr_ema"]
    assert (
        lanes.counts == Lanes.sized_for(raw_df, market_df).counts == {START.date(): 20}
    )
    assert result_df.count() == 40


def test_counting_bars_adds_no_market_timestamps(spark):
    types_by_minute = [
        ["CE", "Index", "EXT"],
        ["Index"],
        ["EXT", None],
        ["Y|Index"],
        [""],
    ]
    bars = [
        Bar(START + n * MINUTE, None, type_)
        for n, types in enumerate(types_by_minute)
        for type_ in types
    ]
    # Both bars map to the same series key; deduplication keeps the Index version.
    conflicting_bars = [
        Bar(START - MINUTE, "X|Y", "Index", volume=101),
        Bar(START - MINUTE, "X", "Y|Index"),
    ]
    raw_df = table(spark, [*bars, *conflicting_bars, Bar(ts=None)] * 2)
    expected = [
        (START + n * MINUTE, 0, 0, 0, count) for n, count in [(0, 2), (3, 1), (4, 2)]
    ]
    assert sorted(flow_ratio_from_raw(raw_df, counted=True).collect()) == expected
    assert sorted(flow_ratio_from_raw(raw_df).collect()) == [
        row[:-1] for row in expected
    ]
    assert indicator_table_from_raw(table(spark, []), in_lanes=True).count() == 0


def test_indicator_table_shuffles_bars_at_most_twice_without_broadcast(spark):
    instrument_types = ["Index", "N50_CONS", "CE", "PE"] * 5
    bars = [
        bar
        for n, instrument_type in enumerate(instrument_types)
        for bar in make_flat_bars(
            random_prices(60, n),
            600 * MINUTE,
            symbol=f"{n}",
            instrument_type=instrument_type,
            open_interest=9,
        )
    ]
    raw_df = materialize(table(spark, bars))
    with settings(spark, NO_BROADCAST_CONF):
        no_broadcast_df = indicator_table_from_raw(raw_df)
        plan = get_final_plan(no_broadcast_df)
    assert_same_rows(no_broadcast_df, indicator_table_from_raw(raw_df))
    assert "Join" not in plan
    # Bars are shuffled once to deduplicate and once into lanes. The other exchanges carry only
    # boundary, opening and market rows.
    exchanges = re.findall(r"- Exchange hashpartitioning\((.*?), \d+\).*\n(.*)", plan)
    shuffle_keys = [re.sub(r"#\w+", "", key) for key, _ in exchanges]
    assert shuffle_keys.count("ts, series") == 1 and set(shuffle_keys) == {
        "ts, series",
        "series",
        BLOCK,
    }
    assert sum("_packed" in source for _, source in exchanges) <= 1
    assert len(re.findall(r"FileScan parquet \[ts#\d+,symbol#", plan)) == 1


@pytest.fixture(scope="module")
def with_rivals(spark):
    """Return raw bars with exact duplicates and conflicting versions, some via key collisions."""
    bars = [
        bar
        for n, instrument_type in enumerate(["Index", "N50_CONS", "CE", "PE"])
        for bar in make_flat_bars(
            random_prices(30, n),
            DAY / 2,
            symbol="A|B",
            instrument_type=instrument_type,
            open_interest=9,
        )
    ]
    revised_bars = [bar._replace(volume=101, close=7.0) for bar in bars[::4]]
    colliding_bars = [
        bar._replace(
            symbol="A", instrument_type=f"B|{bar.instrument_type}", volume=n % 2 * 200
        )
        for n, bar in enumerate(bars[::5])
    ]
    return materialize(
        table(spark, [*bars, *bars[::3], *revised_bars, *colliding_bars])
    )


@pytest.mark.parametrize("interval", [14, 130])
def test_one_shuffle_deduplicates_and_joins_market_before_range_partitioning(
    spark, with_rivals, interval
):
    ranges = Ranges.sized_for(clean_raw_bars(with_rivals))
    with settings(spark, NO_BROADCAST_CONF):
        result_df = indicator_table_from_raw(with_rivals, interval, ranges=ranges)
        assert not re.search(
            r"hashpartitioning\(ts#\d+, \d+\)", get_initial_plan(result_df)
        )
        actual = result_df.toArrow()
    assert_same_rows(indicator_table_from_raw(with_rivals, interval), actual)


def test_oversized_blocks_are_deduplicated_before_range_partitioning(
    with_rivals, monkeypatch
):
    monkeypatch.setattr(indicators, "FLOODED_BLOCK", 5)
    monkeypatch.setattr(indicators, "market_versions", None)
    result_df = indicator_table_from_raw(
        with_rivals, ranges=Ranges.sized_for(clean_raw_bars(with_rivals))
    )
    assert_same_rows(result_df, indicator_table_from_raw(with_rivals))
