"""The command line: ``python -m wickline --help``."""

import argparse
import datetime as dt
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs import indicator_store, inferred_load, ingest, point_in_time, publish
from wickline.operators.averages import DEFAULT_INTERVAL
from wickline.queries.catalog import all_queries
from wickline.schemas import TICK_SCHEMA, UPDATE_SCHEMA, MissingColumnsError
from wickline.session import session_builder
from wickline.sources.store import Store
from wickline.sources.vendor_csv import stream_lines
from wickline.streaming import ordered, ticks, unordered
from wickline.streaming.runner import parquet_feed

_BAR_STREAMS = {
    "indicator-table": unordered.start_indicator_table,
    "index-volume": unordered.start_index_volume,
    "macd": ordered.start_macd,
    "rsi-alerts": ordered.start_rsi_alerts,
    "sentiment": ordered.start_sentiment,
}
_OTHER_STREAMS = ("feed-gaps", "csv-ingest", "bar-upsert", "minute-bars")


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that ``arguments``, or else the process's own, describe."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        options.run(options)
    except (MissingColumnsError, inferred_load.ColumnTypeError) as error:
        parser.exit(1, f"wickline: {error}\n")


def _indicators(options: argparse.Namespace) -> None:
    """Build the indicator table from CSV files or typed bars, replacing any earlier one."""
    settings = {"interval": options.interval, "clustered": options.clustered}
    if folder := options.csv or options.csv_by_header:
        publish.build_indicator_table_from_csv(
            _get_spark(), folder, options.store, by_header=not options.csv, **settings
        )
    else:
        publish.build_indicator_table(
            _read_raw_bars(options), options.store, **settings
        )


def _load(options: argparse.Namespace) -> None:
    """Add new CSV files of any layout to a typed table, and print its columns and their types."""
    inferred_load.load_with_inferred_schema(
        _get_spark(), options.csv, options.store, options.utc_offset
    )
    if inferred_load.RECORDS in Store(_get_spark(), options.store):
        for name, kind in inferred_load.read_loaded_records(
            _get_spark(), options.store
        ).dtypes:
            print(f"{name}\t{kind}")


def _adjust(options: argparse.Namespace) -> None:
    """Store the bars as adjusted for splits and dividends, with their EMA and MACD histogram."""
    raw, actions = map(_get_spark().read.parquet, (options.bars, options.actions))
    publish.build_adjusted_bars(raw, actions, options.store, options.interval)


def _latest(options: argparse.Namespace) -> None:
    """Fetch the last rows of all series, or of some, from a table that is kept current."""
    rows = indicator_store.latest_indicators(
        _get_spark(), options.store, options.count, options.series, options.before
    )
    _write_or_show(rows, options.output)


def _chart(options: argparse.Namespace) -> None:
    """Compute one series' chart rows from CSV files, or serve them from a stored table."""
    spark, series = _get_spark(), options.series
    if options.table:
        rows = publish.read_instrument_chart(spark, options.table, series)
    else:
        rows = publish.instrument_chart_from_csv(
            spark, options.csv, series, options.interval
        )
    _write_or_show(rows, options.output)


def _update(options: argparse.Namespace) -> None:
    """Take bars, new CSV files or corrections into an indicator table that is kept current."""
    spark = _get_spark()
    if options.bars or options.loaded:
        raw = _read_raw_bars(options)
        indicator_store.add_bars(raw, options.store, options.interval, options.buckets)
    elif options.csv:
        unordered.append_csv_files(spark, options.csv, options.store, options.interval)
    else:
        indicator_store.restate(spark.read.parquet(options.corrections), options.store)


def _history(options: argparse.Namespace) -> None:
    """Store every version of every bar, so that the indicators of any past time can be rebuilt."""
    raw, updates = map(_get_spark().read.parquet, (options.bars, options.corrections))
    point_in_time.write_revision_history(raw, updates, options.store)


def _rewind(options: argparse.Namespace) -> None:
    """Build the indicator table as it stood at a past time."""
    point_in_time.build_indicators_as_of(
        _get_spark(), options.history, options.as_of, options.store, options.interval
    )


def _validate(options: argparse.Namespace) -> None:
    """Quarantine the typed bars that break a rule, and print the report."""
    ingest.validate_bars(_get_spark().read.parquet(options.bars), options.store).show(
        truncate=False
    )


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    spark = _get_spark()
    inbox = options.inbox
    store = options.store
    every = options.every
    if options.job == "csv-ingest":
        query = unordered.start_csv_ingest(stream_lines(spark, inbox), store, every)
    elif options.job == "bar-upsert":
        query = unordered.start_bar_upsert(
            parquet_feed(spark, inbox, UPDATE_SCHEMA), store, every
        )
    elif options.job == "minute-bars":
        query = ticks.start_minute_bars(
            parquet_feed(spark, inbox, TICK_SCHEMA), store, every=every
        )
    elif options.job == "feed-gaps":
        if not options.calendar:
            raise SystemExit("wickline: feed-gaps needs --calendar")
        calendar = spark.read.parquet(options.calendar)
        query = ordered.start_feed_gaps(
            parquet_feed(spark, inbox), calendar, store, every=every
        )
    else:
        query = _BAR_STREAMS[options.job](
            parquet_feed(spark, inbox), store, every=every
        )
    query.awaitTermination()


def _paths(options: argparse.Namespace) -> None:
    """Print the Parquet folders that make up a store's tables."""
    store = Store(_get_spark(), options.store)
    if options.unused:
        lines = store.unused_paths()
    else:
        lines = [f"{table}\t{path}" for table in store for path in store.paths(table)]
    for line in lines:
        print(line)


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables."""
    _write_or_show(
        all_queries()[options.name].run(_get_spark(), options.data), options.output
    )


def _list(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:28}{inspect.getdoc(query.run)}")


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _read_raw_bars(options: argparse.Namespace) -> DataFrame:
    if options.loaded:
        return inferred_load.read_loaded_bars(_get_spark(), options.loaded)
    return _get_spark().read.parquet(options.bars)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=False)


def _interval(text: str) -> int:
    if not text.isdecimal() or int(text) < 2:
        raise argparse.ArgumentTypeError("must be a whole number of at least 2")
    return int(text)


def _utc_offset(text: str) -> dt.timedelta:
    try:
        return dt.datetime.strptime(text, "%z").utcoffset()
    except ValueError:
        raise argparse.ArgumentTypeError("must look like +05:30") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wickline", description="Indicators for price bars, on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable[[argparse.Namespace], None]) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        return sub

    bars = {"metavar": "PATH", "help": "raw bars as Parquet"}
    corrections = {"metavar": "PATH", "help": "the correction feed as Parquet"}
    csv = {"metavar": "DIR", "help": "folder of the vendor's CSV files"}
    loaded = {"metavar": "DIR", "help": "store that 'load' wrote"}
    store = {"metavar": "DIR", "required": True, "help": "folder of the stored tables"}
    output = {
        "metavar": "DIR",
        "help": "new Parquet folder; without it, print the first rows",
    }
    interval = {
        "type": _interval,
        "help": f"indicator interval (default {DEFAULT_INTERVAL})",
    }

    sub = command(_indicators)
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument("--csv", **csv)
    source.add_argument(
        "--csv-by-header", metavar="PATH", help="CSV with columns in any order"
    )
    source.add_argument("--bars", **bars)
    source.add_argument("--loaded", **loaded)
    sub.add_argument("--store", **store)
    sub.add_argument("--interval", default=DEFAULT_INTERVAL, **interval)
    sub.add_argument(
        "--clustered", action="store_true", help="lay the table out for lookups"
    )

    sub = command(_load)
    sub.add_argument(
        "--csv", metavar="DIR", required=True, help="folder of CSV files with headers"
    )
    sub.add_argument("--store", **store)
    sub.add_argument(
        "--utc-offset", type=_utc_offset, required=True, help="the exchange's offset"
    )

    sub = command(_adjust)
    sub.add_argument("--bars", required=True, **bars)
    sub.add_argument(
        "--actions", metavar="PATH", required=True, help="splits and dividends"
    )
    sub.add_argument("--store", **store)
    sub.add_argument("--interval", default=DEFAULT_INTERVAL, **interval)

    sub = command(_latest)
    sub.add_argument("--store", **store)
    sub.add_argument(
        "--count", type=int, default=50, help="rows per series (default 50)"
    )
    sub.add_argument("--series", action="append", help="one series; may be repeated")
    sub.add_argument(
        "--before", type=dt.datetime.fromisoformat, help="only rows before this time"
    )
    sub.add_argument("--output", **output)

    sub = command(_chart)
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument("--csv", **csv)
    source.add_argument("--table", metavar="DIR", help="a stored indicator table")
    sub.add_argument("--series", required=True, help="symbol and type, joined by '|'")
    sub.add_argument("--interval", default=DEFAULT_INTERVAL, **interval)
    sub.add_argument("--output", **output)

    sub = command(_update)
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument("--csv", **csv)
    source.add_argument("--bars", **bars)
    source.add_argument("--loaded", **loaded)
    source.add_argument("--corrections", **corrections)
    sub.add_argument("--store", **store)
    sub.add_argument("--interval", **interval)
    sub.add_argument(
        "--buckets", type=int, help="parts per week, when --bars creates the store"
    )

    sub = command(_history)
    sub.add_argument("--bars", required=True, **bars)
    sub.add_argument("--corrections", required=True, **corrections)
    sub.add_argument("--store", **store)

    sub = command(_rewind)
    sub.add_argument(
        "--history", metavar="DIR", required=True, help="store that 'history' wrote"
    )
    sub.add_argument(
        "--as-of", type=dt.datetime.fromisoformat, required=True, help="exchange time"
    )
    sub.add_argument("--store", **store)
    sub.add_argument("--interval", default=DEFAULT_INTERVAL, **interval)

    sub = command(_validate)
    sub.add_argument("--bars", required=True, **bars)
    sub.add_argument("--store", **store)

    sub = command(_stream)
    sub.add_argument("job", choices=[*_BAR_STREAMS, *_OTHER_STREAMS])
    sub.add_argument(
        "--inbox", metavar="DIR", required=True, help="folder in which files arrive"
    )
    sub.add_argument("--store", **store)
    sub.add_argument(
        "--every", help="poll at this interval, like '1 minute', instead of ending"
    )
    sub.add_argument(
        "--calendar", metavar="PATH", help="trading days as Parquet, for feed-gaps"
    )

    sub = command(_paths)
    sub.add_argument("--store", **store)
    sub.add_argument(
        "--unused", action="store_true", help="print the superseded folders instead"
    )

    sub = command(_query)
    sub.add_argument("name", choices=all_queries(), metavar="NAME")
    sub.add_argument(
        "--data", metavar="DIR", required=True, help="folder of <table>.parquet"
    )
    sub.add_argument("--output", **output)

    command(_list)
    return parser
