"""Jobs that ingest vendor data, keep valid records and quarantine the rest.

Each job writes its tables to a ``Store`` at ``output_dir`` in one commit; a rerun overwrites them.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count_if, lit, size, when

from wickline.jobs.transaction import transaction
from wickline.operators.quality import summarise_rule_failures, with_failed_rules
from wickline.operators.ticks import BAR_LENGTH, rejected_ticks, ticks_to_bars
from wickline.schemas import BAR_SCHEMA
from wickline.sources.store import Store
from wickline.sources.vendor_csv import ACCEPTED, REJECTED, SKIPPED, parse_files

ACCEPTED_LINES = f"{ACCEPTED}_lines"
REJECTED_LINES = f"{REJECTED}_lines"
SKIPPED_LINES = f"{SKIPPED}_lines"

_LINE_TABLE_COLUMNS = {
    ACCEPTED_LINES: ["file_name", *BAR_SCHEMA.names],
    REJECTED_LINES: ["file_name", "line_text", "reason"],
    SKIPPED_LINES: ["file_name", "line_text"],
}


class RoutedLines(NamedTuple):
    """Newly routed lines: the accepted lines as raw bars, and per-file counts by outcome."""

    bars: DataFrame
    files: DataFrame


def route_lines(
    store: Store, parsed_df: DataFrame, *, replace: bool = False
) -> RoutedLines:
    """Append each parsed CSV line to the accepted, rejected or skipped table in a single pass."""
    target_table = concat("outcome", lit("_lines"))
    label = store.route(parsed_df, target_table, _LINE_TABLE_COLUMNS, replace=replace)
    routed_dfs = {name: store.read(name, [label]) for name in _LINE_TABLE_COLUMNS}
    tagged_dfs = (
        df.select("file_name", lit(name).alias("table"))
        for name, df in routed_dfs.items()
    )
    counts = (count_if(col("table") == name).alias(name) for name in routed_dfs)
    file_counts_df = (
        reduce(DataFrame.union, tagged_dfs).groupBy("file_name").agg(*counts)
    )
    return RoutedLines(routed_dfs[ACCEPTED_LINES], file_counts_df)


def load_csv(
    spark: SparkSession, input_dir: str, output_dir: str, *, by_header: bool = False
) -> DataFrame:
    """Load the CSV files under ``input_dir`` into a typed table, and return that table.

    Fields are read in the vendor's default order, or by each file's header if ``by_header`` is set.
    """
    with transaction(spark, output_dir) as store:
        return route_lines(
            store, parse_files(spark, input_dir, by_header), replace=True
        ).bars


def validate_bars(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Split raw bars into ``passed_bars`` and ``quarantined_bars``; return failures by rule."""
    table_columns = {
        "passed_bars": raw_df.columns,
        "quarantined_bars": [*raw_df.columns, "failed_rules"],
    }
    target_table = when(size("failed_rules") == 0, "passed_bars").otherwise(
        "quarantined_bars"
    )
    with transaction(raw_df.sparkSession, output_dir) as store:
        store.route(
            with_failed_rules(raw_df), target_table, table_columns, replace=True
        )
    return summarise_rule_failures(store.read("quarantined_bars"))


def build_bars_from_ticks(
    ticks_df: DataFrame,
    instruments_df: DataFrame,
    output_dir: str,
    bar_length: str = BAR_LENGTH,
) -> DataFrame:
    """Write ``tick_bars`` and ``rejected_ticks``, and return the bars."""
    with transaction(ticks_df.sparkSession, output_dir) as store:
        store.replace("tick_bars", ticks_to_bars(ticks_df, instruments_df, bar_length))
        store.replace("rejected_ticks", rejected_ticks(ticks_df, instruments_df))
    return store.read("tick_bars")
