"""Data quality checks for vendor bars."""

from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sort_array,
    split,
    when,
)

from wickline.functions.clock import truncate_to_second
from wickline.functions.prices import finite_or_null, is_finite
from wickline.plans.joins import join_lookup
from wickline.plans.scratch import materialize
from wickline.plans.timeline import SERIES_TIMELINE, WindowColumns, add_window_columns
from wickline.schemas import BAR_KEY, BAR_SCHEMA, PRICE_COLUMNS, require_columns

RULES = (
    "missing_key",
    "missing_price",
    "non_positive_price",
    "bad_range",
    "missing_volume",
    "negative_size",
    "repeated_key",
)

_RAW_KEY = ("ts", "symbol", "instrument_type")


def with_failed_rules(raw: DataFrame) -> DataFrame:
    """Add ``failed_rules`` to raw bars: the names of the ``RULES`` that each row violates."""
    require_columns(raw, BAR_SCHEMA.names, "the bars")
    key_columns = ["_second", "symbol", "instrument_type"]
    keyed = raw.withColumn("_second", truncate_to_second())
    duplicate_keys = materialize(
        keyed.dropna(subset=list(_RAW_KEY))
        .groupBy(*key_columns)
        .agg((count("*") > 1).alias("_is_repeated"))
        .filter("_is_repeated")
    )

    def any_price(predicate: Callable[[str], Column]) -> Column:
        return reduce(or_, map(predicate, PRICE_COLUMNS))

    out_of_range = (col("high") < greatest(*PRICE_COLUMNS)) | (
        col("low") > least(*PRICE_COLUMNS)
    )
    violations = {
        "missing_key": reduce(or_, map(isnull, _RAW_KEY)),
        "missing_price": any_price(lambda name: finite_or_null(name).isNull()),
        "non_positive_price": any_price(lambda name: finite_or_null(name) <= 0),
        "bad_range": reduce(and_, map(is_finite, PRICE_COLUMNS)) & out_of_range,
        "missing_volume": isnull("volume"),
        "negative_size": expr("volume < 0 OR open_interest < 0"),
        "repeated_key": col("_is_repeated"),
    }
    failed_names = concat_ws(",", *(when(violations[rule], rule) for rule in RULES))
    failed_rules = when(failed_names != "", split(failed_names, ",")).otherwise(array())
    flagged = join_lookup(keyed, duplicate_keys, key_columns, "left")
    return flagged.select(*raw.columns, failed_rules.alias("failed_rules"))


def summarise_rule_failures(checked_bars: DataFrame) -> DataFrame:
    """Aggregate ``with_failed_rules`` output to one row per rule, including rules with no failures."""
    failures = (
        checked_bars.groupBy("failed_rules", "symbol")
        .agg(
            count("*").alias("n"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn("rule", explode("failed_rules"))
    )
    all_rules = checked_bars.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(RULES))).alias("rule"), lit(0).alias("n")
    )
    return (
        failures.unionByName(all_rules, allowMissingColumns=True)
        .groupBy("rule")
        .agg(
            F.sum("n").alias("n_rows"),
            count_distinct("symbol").alias("n_symbols"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def distinct_bars(raw: DataFrame) -> DataFrame:
    """Return distinct raw rows after truncating timestamps to seconds and nulling non-finite prices.

    ``n_copies`` counts the occurrences of each row, and ``n_versions`` the distinct rows sharing its
    timestamp, symbol and type. Nulls compare equal, so null keys can cause severe skew. Versions
    are therefore counted with an aggregation and joined back instead of using a window.
    """
    require_columns(raw, BAR_SCHEMA.names, "the bars")
    normalized = {
        "ts": truncate_to_second(),
        **{name: finite_or_null(name) for name in PRICE_COLUMNS},
    }
    versions = materialize(
        raw.withColumns(normalized)
        .groupBy(*BAR_SCHEMA.names)
        .agg(count("*").alias("n_copies"))
    )
    conflicting_keys = materialize(
        versions.groupBy(*_RAW_KEY)
        .agg(count("*").alias("n_versions"))
        .filter("n_versions > 1")
    )
    return join_lookup(versions, conflicting_keys, _RAW_KEY, "left").fillna(
        {"n_versions": 1}
    )


def detect_price_spikes(
    bars: DataFrame, reach: int = 7, threshold: float = 10.0
) -> DataFrame:
    """Find closes more than ``threshold`` median absolute deviations from the rolling median.

    The centered window covers the current bar and ``reach`` non-null closes on each side. Bars with
    an incomplete window are skipped.
    """
    offsets = range(-reach, reach + 1)
    shifted_closes = {
        f"close_{reach + n}": lead("close", n).over(SERIES_TIMELINE.window)
        for n in offsets
    }
    # Spark sorts an array much faster when its elements are non-nullable.
    closes = [coalesce(name, lit(0.0)) for name in shifted_closes]

    def compute_median(values: list[Column]) -> Column:
        # Use a generator so the optimizer does not inline this into every expression that uses it.
        return explode(F.slice(sort_array(array(*values)), reach + 1, 1))

    return (
        add_window_columns(
            bars.filter(isnotnull("close")),
            WindowColumns(shifted_closes, before=reach, after=reach),
        )
        .filter(f"close_0 IS NOT NULL AND close_{2 * reach} IS NOT NULL")
        .withColumn("median_close", compute_median(closes))
        .withColumn(
            "mad",
            compute_median([F.abs(close - col("median_close")) for close in closes]),
        )
        .filter(expr("abs(close - median_close)") > threshold * col("mad"))
        .filter("mad > 0")
        .select(*BAR_KEY, "close", "median_close", "mad")
    )
