"""Test how many times the jobs shuffle and write each bar."""

import re
import shutil

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    DAY,
    START,
    make_flat_bars,
    make_market_bars_df,
    random_prices,
    table,
)
from tests.compare import assert_same_rows
from tests.plans import get_initial_plan, settings, tables_written
from wickline.jobs import point_in_time, publish
from wickline.operators.indicators import indicator_table
from wickline.plans import joins
from wickline.schemas import UPDATE_SCHEMA
from wickline.sources.store import Store

MARKET_BARS = [
    bar
    for n, instrument_type in enumerate(["Index", "N50_CONS", "CE", "PE"] * 3)
    for bar in make_flat_bars(
        random_prices(60, n),
        DAY / 5,
        symbol=str(n),
        instrument_type=instrument_type,
        open_interest=9,
    )
]


@pytest.fixture(scope="module")
def expected(spark):
    return indicator_table(make_market_bars_df(spark, MARKET_BARS)).toArrow()


def test_only_uncommitted_partitions_can_be_extended(spark, tmp_path):
    store = Store(spark, tmp_path)
    df = spark.range(30)
    partition_key = (df.id / 10).cast("int")
    store.put_parts("t", df.filter("id < 15"), partition_key)
    store.extend_parts("t", df.filter("id >= 15"), partition_key)
    store.commit()
    assert_same_rows(Store(spark, tmp_path).read("t"), df)
    with pytest.raises(ValueError, match="still being written"):
        store.extend_parts("t", df, partition_key)


def test_saturated_bloom_filter_has_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", 2)
    split_dfs = joins.split_by_bloom_filter(spark.range(1000), spark.range(100), ["id"])
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert set(candidate_ids) > set(range(100)) and unmatched_ids
    assert sorted(candidate_ids + unmatched_ids) == list(range(1000))


def test_partitions_disable_dictionary_encoding_for_doubles(spark, tmp_path):
    df = spark.range(100).selectExpr("'X' AS series", "1.5D AS close")
    Store(spark, tmp_path).put_parts("t", df, df.series)
    [file] = tmp_path.rglob("*.parquet")
    row_group = pq.read_metadata(file).row_group(0)
    assert [row_group.column(n).has_dictionary_page for n in range(2)] == [True, False]


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Build a clustered table without broadcast joins; return its root and the indicator writes."""
    root = tmp_path_factory.mktemp("published")
    no_broadcasts = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_broadcasts, tables_written() as writes:
        publish.build_indicator_table(table(spark, MARKET_BARS), root, clustered=True)
    return root, [(name, df) for name, df in writes if "macd_hist" in df.columns]


def test_clustered_table_is_written_once_without_range_shuffle(
    spark, published, expected
):
    root, [(name, df)] = published
    assert name == publish.INDICATORS and "rangepartitioning" not in get_initial_plan(
        df
    )
    stored_df = Store(spark, root).read(name)
    assert_same_rows(stored_df, expected)
    sort_keys = [("series", "ascending"), ("ts", "ascending")]
    actual_signal, expected_signal = (
        t.sort_by(sort_keys)["macd_signal"] for t in (stored_df.toArrow(), expected)
    )
    assert actual_signal.to_pylist() == expected_signal.to_pylist()


def test_chart_read_prunes_files_by_range_and_reads_each_once(spark, published):
    root, writes = published
    all_files = Store(spark, root).read(publish.INDICATORS).inputFiles()
    series_df = publish.read_stored_indicators(spark, root, ["2|CE"])
    assert len(writes) == 1 and len(series_df.inputFiles()) < len(all_files)
    timestamps = [
        row.ts for row in publish.read_instrument_chart(spark, root, "2|CE").collect()
    ]
    assert timestamps == [bar.ts for bar in MARKET_BARS if bar.symbol == "2"]
    all_series = sorted({f"{bar.symbol}|{bar.instrument_type}" for bar in MARKET_BARS})
    assert publish.read_stored_indicators(spark, root, all_series).count() == len(
        MARKET_BARS
    )


def test_revision_history_and_as_of_bars_stay_sorted_by_series(
    spark, tmp_path, expected
):
    incorrect_bar = MARKET_BARS[0]._replace(close=1.0)
    history_dir = tmp_path / "history"
    changes = [
        (START, "upsert", incorrect_bar),
        (START, "upsert", MARKET_BARS[0]),
        (START + 99 * DAY, "delete", incorrect_bar),
    ]
    updates = [
        (seq, sent_at, operation, *bar)
        for seq, (sent_at, operation, bar) in enumerate(changes)
    ]
    raw_df = table(spark, [incorrect_bar, *MARKET_BARS[1:]])
    point_in_time.write_revision_history(
        raw_df, table(spark, updates, UPDATE_SCHEMA), history_dir
    )
    with tables_written() as writes:
        result_df = point_in_time.build_indicators_as_of(
            spark, history_dir, START + 50 * DAY, tmp_path / "table"
        )
    assert_same_rows(result_df, expected)
    assert (
        re.search(r"Exchange hashpartitioning\((\w+)", get_initial_plan(writes[0][1]))[
            1
        ]
        == "_block"
    )
    for file in history_dir.rglob("*.parquet"):
        keys = pq.read_table(file, columns=["series", "ts"])
        assert keys == keys.sort_by([("series", "ascending"), ("ts", "ascending")])
