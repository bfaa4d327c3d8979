"""Join bars with a market-wide table that is too large to broadcast, without reshuffling the bars.

This is a fragment-and-replicate join. Each week's series are hashed into buckets called *lanes*,
and that week's market rows are replicated to every lane. A lane holds whole blocks of series, so
per-series windows and the join can share one partitioning: bars already shuffled into lanes for
their indicators are joined in place. A busy timestamp is spread over all lanes, avoiding hot keys.
"""

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    expr,
    first,
    get,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    unix_date,
    xxhash64,
    year,
)

from wickline.functions.clock import EPOCH, week_start
from wickline.plans.timeline import BLOCK, Timeline

# In a table with one row per timestamp, the column holding the bar count across all series.
BARS_AT_TIME = "bars_at_time"

# Target maximum bars per lane, unless the week has more than half this many timestamps.
_BARS_PER_LANE = 1 << 20
# Hash partitioning is only balanced if each partition gets several lanes.
_LANES_PER_PARTITION = 4


@dataclass(frozen=True)
class Lanes(Timeline):
    """A per-series timeline with one block for each week and lane.

    ``counts`` maps a week's Monday to its number of lanes. Other weeks default to one.
    """

    keys: tuple[str, ...] = ("series",)
    counts: Mapping[dt.date, int] = field(default_factory=dict)

    @classmethod
    def sized_for(cls, df: DataFrame, market: DataFrame) -> "Lanes":
        """Build lanes of roughly equal size for ``df``, reading only its timestamps.

        ``df`` may be pre-aggregated: one row per market timestamp, with ``BARS_AT_TIME``.

        Each additional lane covers at least twice as many bars as its week has market rows, so the
        replicated rows stay below half the bar count. One row per busy week is collected to the
        driver.
        """
        if BARS_AT_TIME in df.columns:
            counts = df.selectExpr("ts", f"{BARS_AT_TIME} AS n_bars", "1 AS n_times")
        else:
            bar_counts = df.selectExpr("ts", "1 AS n_bars", "0 AS n_times")
            counts = bar_counts.union(market.selectExpr("ts", "0", "1"))
        busy_weeks = (
            counts.filter(year("ts").between(dt.MINYEAR + 1, dt.MAXYEAR))
            .groupBy(week_start())
            .agg(F.sum("n_bars").alias("bars"), F.sum("n_times").alias("times"))
            .filter("bars > 2 * times")
            .collect()
        )
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        balanced_size = (
            sum(week.bars for week in busy_weeks)
            // (_LANES_PER_PARTITION * n_partitions)
            + 1
        )
        lane_size = min(balanced_size, _BARS_PER_LANE)
        return cls(
            counts={
                monday: -(-n_bars // max(lane_size, 2 * n_times))
                for monday, n_bars, n_times in busy_weeks
            }
        )

    def label(self, df: DataFrame) -> DataFrame:
        if BLOCK in df.columns:
            return df
        return df.withColumn(
            BLOCK, self._first() + pmod(xxhash64(*self.keys), self._count())
        )

    def split(self, df: DataFrame) -> DataFrame:
        return self.label(df).repartition(BLOCK)

    def join(self, df: DataFrame, market: DataFrame) -> DataFrame:
        """Inner-join ``df`` on ``ts`` with a table that has one row per timestamp.

        Rows already partitioned into these lanes are not shuffled again.
        """
        market_cols = [name for name in market.columns if name != "ts"]
        replicated_market = market.filter(isnotnull("ts")).select(
            "ts",
            struct(*market_cols).alias("_market"),
            explode(sequence(self._first(), self._first() + self._count() - 1)).alias(
                BLOCK
            ),
        )
        partitioned = df if BLOCK in df.columns else self.split(df)
        combined = partitioned.unionByName(
            self.split(replicated_market), allowMissingColumns=True
        )
        market_row = first("_market", ignorenulls=True).over(
            Window.partitionBy(BLOCK, "ts")
        )
        return (
            combined.withColumn("_found", market_row)
            .filter("_market IS NULL AND _found IS NOT NULL")
            .select(*df.columns, "_found.*")
        )

    def _first(self) -> Column:
        """Return the block id of a week's first lane. ``Timeline`` needs ids to rise by week."""
        return shiftleft(unix_date(week_start()).cast("long"), 32)

    def _count(self) -> Column:
        multi_lane_weeks = sorted(
            monday for monday, count in self.counts.items() if count > 1
        )
        if not multi_lane_weeks:
            return lit(1)
        day_offsets = range(0, (multi_lane_weeks[-1] - multi_lane_weeks[0]).days + 1, 7)
        lane_counts = (
            str(self.counts.get(multi_lane_weeks[0] + dt.timedelta(offset), 1))
            for offset in day_offsets
        )
        week_index = (
            (unix_date(week_start()) - (multi_lane_weeks[0] - EPOCH.date()).days) / 7
        ).cast("int")
        return coalesce(
            get(expr(f"array({', '.join(lane_counts)})"), week_index), lit(1)
        )
