"""Find runs of consecutive bars with the same label (gaps and islands), block by block."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    equal_null,
    isnotnull,
    lag,
    lead,
    lit,
    when,
)

from wickline.plans.timeline import BLOCK, SERIES_TIMELINE, MergeableAggregate


def collapse_runs(
    df: DataFrame, label_col: str, aggregates: Mapping[str, MergeableAggregate]
) -> DataFrame:
    """Return one row per maximal run of consecutive series rows with the same non-null label.

    The result has ``series``, ``start_ts``, ``end_ts``, ``label_col``, ``n_bars``, the run's
    ``aggregates`` and ``opens_series``, which flags a run that starts on the series' first row.
    """
    aggregates = {
        "end_ts": MergeableAggregate(F.max, "ts"),
        "n_bars": MergeableAggregate(F.sum, lit(1)),
        **aggregates,
    }
    block_runs = _collapse_block_runs(df, label_col, aggregates)

    # Only a block's first and last runs can cross a block boundary. Those (at most two per week)
    # share one window partition per series; all other runs stay partitioned by their block.
    at_boundary = col("_opens_block") | col("_closes_block")
    merge_window = Window.partitionBy("_lane", "series").orderBy("ts")
    continues_run = col("_opens_block") & equal_null(
        label_col, lag(label_col).over(merge_window)
    )
    return (
        block_runs.filter(at_boundary | isnotnull(label_col))
        .withColumn("_lane", when(~at_boundary, col(BLOCK)))
        .withColumns(
            {
                "_starts": ~continues_run,
                "opens_series": col("_opens_block")
                & lag("ts").over(merge_window).isNull(),
            }
        )
        .withColumn("_run", count_if("_starts").over(merge_window))
        .filter(isnotnull(label_col))
        .groupBy("_lane", "series", "_run", label_col)
        .agg(
            F.min("ts").alias("start_ts"),
            bool_or("opens_series").alias("opens_series"),
            *(agg.combine(name).alias(name) for name, agg in aggregates.items()),
        )
        .drop("_lane", "_run")
    )


def _collapse_block_runs(
    df: DataFrame, label_col: str, aggregates: Mapping[str, MergeableAggregate]
) -> DataFrame:
    """Return one row per run within each block, with ``ts`` set to the run's start."""
    window = SERIES_TIMELINE.window
    return (
        SERIES_TIMELINE.split(df)
        .withColumns(
            {
                "_changes": ~equal_null(label_col, lag(label_col).over(window)),
                "_opens_block": lag("ts").over(window).isNull(),
                "_closes_block": lead("ts").over(window).isNull(),
            }
        )
        .withColumn("_piece", count_if("_changes").over(window))
        .groupBy(BLOCK, "series", "_piece", label_col)
        .agg(
            *(agg.combine(agg.value).alias(name) for name, agg in aggregates.items()),
            bool_or("_opens_block").alias("_opens_block"),
            bool_or("_closes_block").alias("_closes_block"),
            F.min("ts").alias("ts"),
        )
    )
