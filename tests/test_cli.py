import pytest

from tests.awkward_market import HIGH_VOLUME_SYMBOL
from tests.builders import START, columns, make_flat_bars, table
from wickline.cli import main
from wickline.streaming.ordered import MACD
from wickline.streaming.output import read_results


def test_indicator_table_is_readable_as_plain_parquet(spark, tmp_path, capsys):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "bars.csv").write_text(f"{START},X,EQ,10,12,9,11,100,0\n")
    store_dir = str(tmp_path / "store")
    main(
        [
            "indicators",
            "--csv",
            str(tmp_path / "csv"),
            "--store",
            store_dir,
            "--interval",
            "5",
        ]
    )
    main(["paths", "--store", store_dir])
    paths = dict(line.split("\t") for line in capsys.readouterr().out.splitlines())
    assert columns(spark.read.parquet(paths["indicators"]))["close"] == [10.5]


def test_stream_processes_available_data_and_exits(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    store_dir = str(tmp_path / "store")
    table(spark, make_flat_bars([1, 2])).write.parquet(input_dir)
    main(["stream", "macd", "--inbox", input_dir, "--store", store_dir])
    assert columns(read_results(spark, store_dir, MACD))["bar_index"] == [1, 2]


def test_latest_returns_page_before_timestamp_after_update(spark, tmp_path):
    bars_dir, store_dir, output_dir = (
        str(tmp_path / name) for name in ("bars", "store", "page")
    )
    bars = make_flat_bars([1, 2, 3, 4, 5])
    table(spark, bars).write.parquet(bars_dir)
    main(["update", "--store", store_dir, "--bars", bars_dir])
    cutoff = str(bars[3].ts)
    main(
        [
            "latest",
            "--store",
            store_dir,
            "--count",
            "2",
            "--before",
            cutoff,
            "--output",
            output_dir,
        ]
    )
    assert columns(spark.read.parquet(output_dir))["bar_index"] == [2, 3]


def test_listed_query_writes_output(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    assert "series_extent" in capsys.readouterr().out
    main(
        [
            "query",
            "series_extent",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    result = columns(spark.read.parquet(str(tmp_path / "out")), "series")
    assert f"{HIGH_VOLUME_SYMBOL}|FUT" in result["series"]


def test_missing_column_exits_with_error_message(spark, tmp_path, capsys):
    table(spark, make_flat_bars([1])).drop("high").write.parquet(str(tmp_path / "bars"))
    with pytest.raises(SystemExit):
        main(
            [
                "indicators",
                "--bars",
                str(tmp_path / "bars"),
                "--store",
                str(tmp_path / "store"),
            ]
        )
    assert "lack the column(s) high" in capsys.readouterr().err
