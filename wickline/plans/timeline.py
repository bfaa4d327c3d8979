"""Skew-resistant window functions that never load a whole series into one task.

One instrument can account for a third of all bars, so ``Window.partitionBy("series")`` over bars
does not scale. A ``Timeline`` instead partitions every series into calendar-week blocks. With at
most one bar per second, a block has no more than 604,800 rows. Windows run within blocks, and a few
boundary or summary rows per block supply the context from other blocks, so the results are exact.

Every function here accepts unpartitioned input. To share one shuffle across several of them, pass
the DataFrame through ``Timeline.split`` first and drop the ``BLOCK`` column at the end.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    equal_null,
    explode,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    struct,
)

from wickline.functions.clock import week_start

BLOCK = "_block"
_IS_OVERLAP = "_borrowed"


@dataclass(frozen=True)
class Timeline:
    """The partitioning and ordering of a series. ``order`` is non-null and unique per ``keys``.

    ``block_of`` maps the order column to blocks of bounded size and must be non-decreasing.
    """

    keys: tuple[str, ...]
    order: str = "ts"
    block_of: Callable[[str], Column] = week_start

    @property
    def window(self) -> WindowSpec:
        """The ordered window over one block. Use it to build ``WindowColumns`` expressions."""
        return Window.partitionBy(BLOCK, *self.keys).orderBy(self.order)

    @property
    def earlier_blocks(self) -> WindowSpec:
        """The window over a series' preceding blocks, for a table with one row per block."""
        series_window = Window.partitionBy(*self.keys).orderBy(BLOCK)
        return series_window.rowsBetween(Window.unboundedPreceding, -1)

    def week_number(self) -> Column | None:
        """Return the row's week as an increasing long if blocks can span weeks, otherwise None."""
        return None

    def label(self, df: DataFrame) -> DataFrame:
        """Add the ``BLOCK`` column if it is missing."""
        return (
            df
            if BLOCK in df.columns
            else df.withColumn(BLOCK, self.block_of(self.order))
        )

    def split(self, df: DataFrame) -> DataFrame:
        """Repartition by block and keys. A union of such DataFrames needs no further shuffle."""
        return self.label(df).repartition(BLOCK, *self.keys)

    def split_once(self, df: DataFrame) -> DataFrame:
        """Repartition like ``split``, reusing one shuffle for consumers of different columns.

        Column pruning would otherwise give each consumer a different plan and its own shuffle.
        Columns packed into an array of structs cannot be pruned, so the exchange is reused.
        """
        partition_cols = (BLOCK, *self.keys)
        packed_col = array(
            struct(*(name for name in df.columns if name not in partition_cols))
        )
        shuffled_df = self.split(
            self.label(df).select(*partition_cols, packed_col.alias("_packed"))
        )
        return shuffled_df.select(*partition_cols, inline("_packed"))


SERIES_TIMELINE = Timeline(keys=("series",))
MARKET_TIMELINE = Timeline(keys=())


class WindowColumns(NamedTuple):
    """Columns over ``Timeline.window``, with how many preceding and following rows they need."""

    columns: Mapping[str, Column]
    before: int = 0
    after: int = 0


class MergeableAggregate(NamedTuple):
    """An aggregate that can also combine its own partial results, like ``F.sum`` or ``F.max``."""

    combine: Callable[[Column | str], Column]
    value: Column | str


def add_window_columns(
    df: DataFrame,
    *specs: WindowColumns,
    timeline: Timeline = SERIES_TIMELINE,
    history: DataFrame | None = None,
) -> DataFrame:
    """Add lags, leads and sliding aggregates that span block boundaries.

    Each block is padded with as many overlap rows from its neighbours as the frames need. Within
    that range, ``row_number`` over the window therefore also equals the position in the series.

    ``history`` holds earlier rows that are included in the frames but not returned.
    """
    before = max(spec.before for spec in specs)
    after = max(spec.after for spec in specs)
    columns = {name: column for spec in specs for name, column in spec.columns.items()}

    blocks_df = timeline.split(df)
    boundary_df = _block_boundary_rows(blocks_df, timeline, first=after, last=before)
    if history is not None:
        boundary_df = boundary_df.unionByName(history, allowMissingColumns=True).select(
            *blocks_df.columns
        )
    overlap_df = timeline.split(
        _replicate_boundary_rows(boundary_df, timeline, before, after)
    )
    result_df = (
        blocks_df.withColumn(_IS_OVERLAP, lit(False))
        .unionByName(overlap_df.withColumn(_IS_OVERLAP, lit(True)))
        .withColumns(columns)
        .filter(~col(_IS_OVERLAP))
        .drop(_IS_OVERLAP)
    )
    return _drop_internal_block_column(df, result_df)


def add_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, MergeableAggregate],
    timeline: Timeline = SERIES_TIMELINE,
    *,
    inclusive: bool = True,
) -> DataFrame:
    """Add cumulative aggregates per series, including the current row if ``inclusive``."""
    values_df = timeline.label(df).withColumns(
        {name: agg.value for name, agg in aggregates.items()}
    )

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg.combine(name).over(window) for name, agg in aggregates.items()
        }

    # An initial-state row aggregates all earlier blocks. Its null order sorts it first in its block.
    initial_states = (
        values_df.groupBy(BLOCK, *timeline.keys)
        .agg(*(agg.combine(name).alias(name) for name, agg in aggregates.items()))
        .withColumns(aggregate_over(timeline.earlier_blocks))
    )
    running_window = timeline.window.rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    result_df = (
        timeline.split(values_df)
        .unionByName(timeline.split(initial_states), allowMissingColumns=True)
        .withColumns(aggregate_over(running_window))
        .filter(isnotnull(timeline.order))
    )
    return _drop_internal_block_column(df, result_df)


def add_row_number(
    df: DataFrame,
    output_col: str,
    timeline: Timeline = SERIES_TIMELINE,
    *,
    length: str | None = None,
) -> DataFrame:
    """Number each series' rows from 1. ``length`` names an optional column for its row count."""
    block_keys = [BLOCK, *timeline.keys]
    block_counts = (
        timeline.label(df).groupBy(*block_keys).agg(count("*").alias("_rows"))
    )
    if length:
        block_counts = block_counts.withColumn(
            length, F.sum("_rows").over(Window.partitionBy(*timeline.keys))
        )
    block_offsets = block_counts.withColumn(
        "_offset", F.sum("_rows").over(timeline.earlier_blocks)
    )
    numbered_df = (
        timeline.split(df)
        .withColumn(output_col, row_number().over(timeline.window))
        .join(block_offsets, block_keys, "left")
        .withColumn(output_col, coalesce("_offset", lit(0)) + col(output_col))
    )
    return numbered_df.select(*df.columns, output_col, *([length] if length else []))


def get_latest_rows(
    df: DataFrame, limit: int, timeline: Timeline = SERIES_TIMELINE
) -> DataFrame:
    """Return each series' latest ``limit`` rows, ranked by ``recency`` (1 is the latest).

    Up to the window group limit threshold, Spark applies the limit in each task before the shuffle.
    Above it, rows are numbered block by block so a long series never ends up in a single task.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit <= int(threshold):
        recency_window = Window.partitionBy(*timeline.keys).orderBy(
            desc(timeline.order)
        )
        ranked_df = df.withColumn("recency", row_number().over(recency_window))
    else:
        ranked_df = add_row_number(
            df, "_position", timeline, length="_length"
        ).selectExpr(*df.columns, "int(_length - _position + 1) AS recency")
    return ranked_df.filter(col("recency") <= limit)


def count_rows_per_block(df: DataFrame) -> DataFrame:
    """Count rows per ``series`` and ``week`` as ``n_rows``. Only the key columns are read."""
    return df.groupBy("series", week_start().alias("week")).agg(
        count("*").alias("n_rows")
    )


def _drop_internal_block_column(input_df: DataFrame, result_df: DataFrame) -> DataFrame:
    """Drop ``BLOCK`` from the result unless the input already had it."""
    return result_df if BLOCK in input_df.columns else result_df.drop(BLOCK)


def _block_boundary_rows(
    blocks_df: DataFrame, timeline: Timeline, first: int, last: int
) -> DataFrame:
    """Return the leading ``first`` rows and trailing ``last`` rows of every block."""
    descending_window = Window.partitionBy(BLOCK, *timeline.keys).orderBy(
        desc(timeline.order)
    )
    ranked_df = blocks_df.withColumn("_from_end", row_number().over(descending_window))
    at_boundary = col("_from_end") <= last
    if first:
        ranked_df = ranked_df.withColumn(
            "_earlier", lead(timeline.order, first).over(descending_window)
        )
        at_boundary |= isnull("_earlier")
    return ranked_df.filter(at_boundary).drop("_from_end", "_earlier")


def _replicate_boundary_rows(
    boundary_df: DataFrame, timeline: Timeline, before: int, after: int
) -> DataFrame:
    """Copy each boundary row to every other block with a row whose frame includes it.

    Rows around a block boundary are consecutive in the full series, and a short block consists
    entirely of boundary rows, so offsets counted over boundary rows alone match the true offsets.
    """
    overlap_window = (
        Window.partitionBy(*timeline.keys)
        .orderBy(timeline.order)
        .rowsBetween(-after, before)
    )
    return (
        boundary_df.withColumn("_borrowers", collect_set(BLOCK).over(overlap_window))
        .withColumn("_borrower", explode("_borrowers"))
        .filter(~equal_null("_borrower", BLOCK))
        .withColumn(BLOCK, col("_borrower"))
        .drop("_borrowers", "_borrower")
    )
