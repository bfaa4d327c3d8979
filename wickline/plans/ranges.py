"""A timeline that is range-partitioned by series and whole week.

Indicators computed in these blocks come out clustered by key. Only the narrow input bars are
shuffled, and the much wider result is written without another shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, get, lit, unix_date, when, xxhash64

from wickline.functions.clock import week_start
from wickline.plans.timeline import BLOCK, Timeline, count_rows_per_block
from wickline.schemas import BAR_KEY

ROWS_PER_RANGE = 1 << 18

# Hash partitioning is only balanced if each core gets several ranges.
_RANGES_PER_CORE = 4
_SAMPLES_PER_RANGE = 32


@dataclass(frozen=True)
class Ranges(Timeline):
    """``starts`` holds the lower bound (series, ``week_number``) of every range except the first.

    The bounds affect only load balancing, not results. A large series spans many ranges.
    ``largest_block`` is the maximum row count of any series in a single week.
    """

    keys: tuple[str, ...] = ("series",)
    starts: tuple[tuple[str, int], ...] = ()
    largest_block: int = 0

    @classmethod
    def sized_for(cls, df: DataFrame) -> "Ranges":
        """Build ranges of roughly equal size for ``df``, collecting a few sample keys per range."""
        total_rows, max_block_rows = (
            count_rows_per_block(df).agg(F.sum("n_rows"), F.max("n_rows")).first()
        )
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        range_size = min(
            (total_rows or 0) // (_RANGES_PER_CORE * n_cores), ROWS_PER_RANGE
        )
        is_sampled = xxhash64(*BAR_KEY) % (range_size // _SAMPLES_PER_RANGE + 1) == 0
        sample = df.filter(is_sampled).select(*BAR_KEY).distinct()
        sampled_keys = sorted(
            map(tuple, sample.select("series", cls().week_number()).collect())
        )
        starts = sorted(set(sampled_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]))
        return cls(starts=tuple(starts), largest_block=max_block_rows or 0)

    def week_number(self) -> Column:
        return unix_date(week_start()).cast("long")

    def label(self, df: DataFrame) -> DataFrame:
        return df if BLOCK in df.columns else df.withColumn(BLOCK, self._number())

    def split(self, df: DataFrame) -> DataFrame:
        return self.label(df).repartition(len(self.starts) + 1, BLOCK)

    def _number(self) -> Column:
        """Return a row's range index, found by binary search over ``starts``."""
        series_bounds = lit([series for series, _ in self.starts]).cast("array<string>")
        week_bounds = lit([week for _, week in self.starts]).cast("array<long>")
        steps = [1 << bit for bit in reversed(range(len(self.starts).bit_length()))]

        def advance_index(index: Column, step: Column) -> Column:
            start_series, start_week = (
                get(bounds, index + step - 1) for bounds in (series_bounds, week_bounds)
            )
            is_at_or_after = (col("series") == start_series) & (
                self.week_number() >= start_week
            )
            return when(
                (col("series") > start_series) | is_at_or_after, index + step
            ).otherwise(index)

        return aggregate(lit(steps).cast("array<int>"), lit(0), advance_index)
