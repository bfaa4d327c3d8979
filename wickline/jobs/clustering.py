"""Bar-level tables clustered for selective lookups by series.

Rows are range-partitioned into files by series and timestamp and sorted within each file, so a
large series spans several files while the others occupy one or two. Lookups skip data in three
stages:

1. File pruning uses a small index table of each file's key range.
2. Row group pruning uses min/max statistics and a Bloom filter on the series. The Bloom filter
   rules out keys that are within the min/max range but absent.
3. Page pruning uses Parquet's page index to read only the pages that contain the series.

The last two stages also benefit other tools that read the directory.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit, struct

from wickline.functions.clock import timestamp_ntz_literal
from wickline.plans.ranges import Ranges
from wickline.plans.scratch import materialize
from wickline.plans.timeline import BLOCK
from wickline.schemas import BAR_KEY
from wickline.sources.store import Store

ROWS_PER_FILE = 1 << 21

_PARQUET_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.row.count.limit": 2048,
    "parquet.bloom.filter.enabled#series": "true",
    # Parquet does not write a Bloom filter for a dictionary-encoded column.
    "parquet.enable.dictionary#series": "false",
    # Size each Bloom filter to its row group's distinct series instead of a fixed 1 MB.
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#series": 10,
}


def overwrite_clustered(
    store: Store,
    table: str,
    df: DataFrame,
    rows_per_file: int = ROWS_PER_FILE,
    ranges: Ranges | None = None,
) -> None:
    """Overwrite the table with ``df``, clustered by series and timestamp, as part of a transaction.

    Input that is already partitioned by ``ranges`` is written without materializing or shuffling.
    """
    if ranges is None:
        # Range partitioning samples its input, so materialize it to avoid computing it twice.
        df = materialize(df)
        parallelism = store.spark.sparkContext.defaultParallelism
        df = df.repartitionByRange(
            max(-(-df.count() // rows_per_file), parallelism), *BAR_KEY
        )
    sorted_df = df.sortWithinPartitions(*BAR_KEY)
    store.replace(table, sorted_df, sorted_df.write.options(**_PARQUET_OPTIONS).parquet)

    key = struct(*BAR_KEY)
    keys_df = (ranges or Ranges()).label(
        store.read(table).select("_metadata.file_name", *BAR_KEY)
    )
    file_ranges_df = keys_df.groupBy(BLOCK, "file_name").agg(
        F.min(key).alias("first"), F.max(key).alias("last")
    )
    store.replace(_ranges_table_name(table), file_ranges_df.drop(BLOCK))


def overwrite_unclustered(store: Store, table: str, df: DataFrame) -> None:
    """Overwrite the table with ``df`` without clustering. Writes are cheaper but lookups slower."""
    store.replace(table, df)
    store.forget(_ranges_table_name(table))


def read_series(
    store: Store,
    table: str,
    series: Sequence[str],
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Read rows for the given series keys (exact match) from ``start`` to ``end``, inclusive."""
    df = store.read(table, [])
    if not store.parts(_ranges_table_name(table)):
        df = store.read(table)
    elif series:
        file_ranges_df = store.read(_ranges_table_name(table))
        matching_df = file_ranges_df.filter(
            exists(lit(list(series)), lambda key: _file_range_overlaps(key, start, end))
        )
        [table_dir] = store.paths(table)
        if files := {
            f"{table_dir}/{row.file_name}"
            for row in matching_df.select("file_name").collect()
        }:
            df = store.spark.read.schema(df.schema).parquet(*sorted(files))
    if start is not None:
        df = df.filter(col("ts") >= timestamp_ntz_literal(start))
    if end is not None:
        df = df.filter(col("ts") <= timestamp_ntz_literal(end))
    return df.filter(col("series").isin(list(series)))


def _file_range_overlaps(
    series: Column, start: dt.datetime | None, end: dt.datetime | None
) -> Column:
    """Return whether a file's key range may contain rows of ``series`` from ``start`` to ``end``."""
    overlaps = series.between(col("first.series"), col("last.series"))
    if start is not None:
        overlaps &= (series < col("last.series")) | (
            timestamp_ntz_literal(start) <= col("last.ts")
        )
    if end is not None:
        overlaps &= (series > col("first.series")) | (
            timestamp_ntz_literal(end) >= col("first.ts")
        )
    return overlaps


def _ranges_table_name(table: str) -> str:
    return f"{table}_ranges"
