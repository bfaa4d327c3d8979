"""Export prepared bars as globally sorted CSV files with row numbers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, row_number

from wickline.plans.ranking import add_count_before
from wickline.plans.scratch import materialize, scratch_scope
from wickline.plans.timeline import BLOCK, SERIES_TIMELINE
from wickline.schemas import BAR_KEY, BAR_VALUE_COLUMNS

_SCHEMA = (
    "row_no bigint, series string, ts timestamp_ntz, bar_index bigint, open double, high double,"
    " low double, close double, volume bigint, open_interest bigint"
)
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Spark pads part file numbers to five digits, so additional files would not sort correctly by name.
_MAX_FILES = 100_000


def with_row_numbers(bars: DataFrame) -> DataFrame:
    """Add a global ``row_no``, ordered by series and timestamp, and a per-series ``bar_index``.

    The result is globally sorted. Offsets are computed from the row counts of weekly blocks, and
    each block is then shuffled once to its range partition. ``bars`` is read several times.
    """
    block_key = ["series", BLOCK]
    labelled_df = SERIES_TIMELINE.label(bars)
    block_counts_df = labelled_df.groupBy(*block_key).agg(count("*").alias("n"))
    offsets_df = add_count_before(block_counts_df, block_key).withColumn(
        "n_before_series", F.min("n_before").over(Window.partitionBy("series"))
    )
    n_partitions = min(
        int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_FILES
    )
    return (
        labelled_df.join(materialize(offsets_df), block_key)
        .repartitionByRange(n_partitions, "n_before")
        .withColumn(
            "in_block", row_number().over(Window.partitionBy("n_before").orderBy("ts"))
        )
        .sortWithinPartitions("n_before", "ts")
        .selectExpr(
            "n_before + in_block AS row_no",
            *BAR_KEY,
            "n_before - n_before_series + in_block AS bar_index",
            *BAR_VALUE_COLUMNS,
        )
    )


def export_sorted_csv(bars: DataFrame, output_dir: str) -> None:
    """Write ``with_row_numbers(bars)`` to a new directory as CSV files whose names sort in row order."""
    with scratch_scope():
        with_row_numbers(materialize(bars)).write.options(**_CSV_OPTIONS).csv(
            str(output_dir)
        )


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read a CSV export, preserving the values exactly as they were written."""
    df = spark.read.options(**_CSV_OPTIONS).csv(
        str(export_dir), _SCHEMA, multiLine=True
    )
    return df.fillna({"series": ""})
