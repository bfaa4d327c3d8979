"""Pack a series into an array column, for consumers that need its full history in one row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    posexplode,
    size,
    sort_array,
    struct,
)

from wickline.plans.timeline import BLOCK, SERIES_TIMELINE, add_row_number


def with_bar_index(bars: DataFrame) -> DataFrame:
    """Add ``bar_index``, the bar's 1-based position in its series."""
    return add_row_number(bars, "bar_index")


def pack_weeks(bars: DataFrame, value_column: str, array_column: str) -> DataFrame:
    """Collect ``value_column`` into a time-ordered array per series and ``week_start``.

    Nulls are preserved in position. Unlike ``pack_series``, this bounds the row size.
    """
    sorted_values = sort_array(collect_list(struct("ts", value_column)))[value_column]
    weekly_arrays = (
        SERIES_TIMELINE.split(bars)
        .groupBy(BLOCK, "series")
        .agg(sorted_values.alias(array_column))
    )
    return weekly_arrays.select("series", col(BLOCK).alias("week_start"), array_column)


def pack_series(bars: DataFrame, value_column: str, array_column: str) -> DataFrame:
    """Return one row per series with ``n_bars`` and a time-ordered array of ``value_column``.

    Weeks are sorted and packed in parallel, so the last step only concatenates arrays. That step
    holds a whole series in memory: a 1.8 GB heap is enough for 15 million bars, but not 30 million.
    """
    sorted_arrays = sort_array(collect_list(struct("week_start", array_column)))[
        array_column
    ]
    return (
        pack_weeks(bars, value_column, array_column)
        .groupBy("series")
        .agg(flatten(sorted_arrays).alias(array_column))
        .select("series", size(array_column).cast("long").alias("n_bars"), array_column)
    )


def unpack_series(
    bars: DataFrame, arrays: DataFrame, array_column: str, value_column: str
) -> DataFrame:
    """Add ``bar_index`` and ``value_column``, the element of the series' array at that index.

    The value is null if the array is missing or too short. Arrays are exploded before the join,
    to avoid copying a whole array to every bar.
    """
    elements = arrays.select(
        "series", posexplode(array_column).alias("offset", value_column)
    ).select(
        "series", (col("offset").cast("long") + 1).alias("bar_index"), value_column
    )
    joined = with_bar_index(bars).join(elements, ["series", "bar_index"], "left")
    return joined.select(*bars.columns, "bar_index", value_column)
