"""Partition layout of incrementally maintained per-bar tables: by week and series bucket.

An update reads and rewrites only the partitions it changes. More buckets make updates cheaper and
files smaller. Index series have a dedicated bucket, since any constituent can change them.
"""

import datetime as dt
import zlib
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    concat_ws,
    crc32,
    encode,
    pmod,
    size,
    when,
    xxhash64,
    year,
)

from wickline.functions.clock import week_start
from wickline.functions.prices import series_has_type_suffix
from wickline.plans.lanes import Lanes
from wickline.plans.timeline import BLOCK
from wickline.schemas import INDEX
from wickline.sources.store import Store

INDEX_BUCKET = "index"
# By default, the bucket count is sized for the busiest week of a store's initial load.
BARS_PER_PARTITION = 500_000
MIN_BUCKETS = 4
# A partition with more rows than this is split into several lanes, each of which writes one file.
ROWS_PER_WRITE_TASK = 1 << 18
# An update copies unchanged rows file by file until their partitions average this many files.
FILES_PER_PARTITION = 4


class Part(NamedTuple):
    """A partition key: the week's Monday as an ISO date, and the series bucket."""

    week: str
    bucket: str

    @classmethod
    def of(cls, label: str) -> "Part":
        return cls(*label.rsplit("-", 1))

    @property
    def label(self) -> str:
        return f"{self.week}-{self.bucket}"


@dataclass(frozen=True)
class PartLanes(Lanes):
    """Lanes that each fall within one table partition, so rows are written without a reshuffle.

    ``counts`` is the number of lanes per partition for each week. ``largest_block`` is the maximum
    row count of any series in one week, and ``n_rows`` is the total row count.
    """

    buckets: int = MIN_BUCKETS
    largest_block: int = 0
    n_rows: int = 0

    @classmethod
    def of(cls, block_counts_df: DataFrame, n_buckets: int) -> "PartLanes":
        """Size lanes from the output of ``count_rows_per_block``. Collects one row per week."""
        monday = when(year("week").between(dt.MINYEAR, dt.MAXYEAR), col("week"))
        rows_per_partition = F.sum("n_rows") / size(
            collect_set(_bucket_number(n_buckets))
        )
        weekly_stats = (
            block_counts_df.groupBy(monday.alias("monday"))
            .agg(
                ceil(rows_per_partition / ROWS_PER_WRITE_TASK).alias("lanes"),
                F.max("n_rows").alias("largest"),
                F.sum("n_rows").alias("total"),
            )
            .collect()
        )
        return cls(
            counts={week.monday: week.lanes for week in weekly_stats if week.monday},
            buckets=n_buckets,
            largest_block=max((week.largest for week in weekly_stats), default=0),
            n_rows=sum(week.total for week in weekly_stats),
        )

    def label(self, df: DataFrame) -> DataFrame:
        if BLOCK in df.columns:
            return df
        lanes_per_partition = super()._count()
        lane = _bucket_number(self.buckets) * lanes_per_partition + pmod(
            xxhash64("series"), lanes_per_partition
        )
        return df.withColumn(BLOCK, self._first() + lane)

    def split(self, df: DataFrame) -> DataFrame:
        """Size tasks by row count; by compressed bytes, each would sort millions of rows."""
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        return self.label(df).repartition(
            max(n_cores, -(-self.n_rows // ROWS_PER_WRITE_TASK)), BLOCK
        )

    def _count(self) -> Column:
        return super()._count() * (self.buckets + 1)


def resolve_immutable_setting(
    store: Store, name: str, requested: int | None, default: int
) -> int:
    """Return a store setting that is fixed on first use. Requesting a different value raises."""
    stored_value = store.notes.setdefault(
        name, default if requested is None else requested
    )
    if requested not in (None, stored_value):
        raise ValueError(
            f"the store at {store.root} uses {name} {stored_value}, not {requested}"
        )
    return stored_value


def is_layout_initialised(store: Store) -> bool:
    """Return whether ``initialise_layout`` has set the store's bucket count."""
    return "series_buckets" in store.notes


def initialise_layout(
    store: Store, block_counts_df: DataFrame, n_buckets: int | None = None
) -> int:
    """Set the bucket count, either as given or from the initial load's ``count_rows_per_block``."""
    default_buckets = MIN_BUCKETS
    if n_buckets is None and not is_layout_initialised(store):
        weekly_counts_df = block_counts_df.groupBy("week").agg(
            F.sum("n_rows").alias("n_rows")
        )
        max_weekly_rows = weekly_counts_df.agg(F.max("n_rows")).first()[0] or 0
        default_buckets = max(
            default_buckets, -(-max_weekly_rows // BARS_PER_PARTITION)
        )
    return resolve_immutable_setting(
        store, "series_buckets", n_buckets, default_buckets
    )


def partition_label(store: Store, time_col: str = "ts") -> Column:
    """Return each row's partition label in this store, from its ``series`` and ``time_col``."""
    hash_bucket = _hash_bucket(store.notes["series_buckets"])
    bucket = when(series_has_type_suffix(INDEX), INDEX_BUCKET).otherwise(
        hash_bucket.cast("string")
    )
    return concat_ws("-", week_start(time_col), bucket)


def repartition_for_write(store: Store, df: DataFrame) -> DataFrame:
    """Rebalance rows so that a small partition goes to one task and a large one to several."""
    return (
        df.withColumn("_part", partition_label(store))
        .hint("rebalance", "_part")
        .drop("_part")
    )


def needs_compaction(stored_df: DataFrame, partitions: Collection[str]) -> bool:
    """Return whether the rows read from ``partitions`` span enough files to need compaction."""
    return len(stored_df.inputFiles()) >= FILES_PER_PARTITION * len(partitions)


def get_series_bucket(store: Store, series: str) -> str:
    """Return the bucket used in the partition labels of a series."""
    if series.rpartition("|")[2] == INDEX:
        return INDEX_BUCKET
    return str(zlib.crc32(series.encode()) % store.notes["series_buckets"])


def get_partitions_for_rows(
    store: Store, df: DataFrame, time_col: str = "ts"
) -> list[str]:
    """Collect the distinct partition labels of ``df``. Their number is bounded by the calendar."""
    return sorted(df.agg(collect_set(partition_label(store, time_col))).first()[0])


def get_partitions_in_buckets(
    store: Store, table: str, buckets: Collection[str]
) -> list[str]:
    """Return a table's partitions in the given buckets, across all weeks."""
    return [label for label in store.parts(table) if Part.of(label).bucket in buckets]


def get_index_partitions(weeks: Collection[str]) -> set[str]:
    """Return the partitions that contain the index bars for the given weeks."""
    return {Part(week, INDEX_BUCKET).label for week in weeks}


def get_partition_weeks(labels: Collection[str]) -> list[str]:
    """Return the sorted, distinct weeks of the given partitions."""
    return sorted({Part.of(label).week for label in labels})


def _hash_bucket(n_buckets: int) -> Column:
    return crc32(encode("series", "UTF-8")) % n_buckets


def _bucket_number(n_buckets: int) -> Column:
    """Return each row's bucket number, with the index bucket numbered last."""
    return when(series_has_type_suffix(INDEX), n_buckets).otherwise(
        _hash_bucket(n_buckets)
    )
