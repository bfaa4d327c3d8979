"""Apply vendor corrections to historical bars.

Delivered bars and corrections are both *revisions*: prepared bars with an ``update_id`` (null for a
delivered bar) and ``is_deleted``. A bar's current revision is the greatest by ``REVISION_ORDER``.
This makes merging order-independent and idempotent, as long as deletions are kept as tombstones.
"""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    equal_null,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    min_by,
    shiftright,
    struct,
    when,
)

from wickline.functions.clock import timestamp_ntz_literal
from wickline.operators.prepare import (
    PREPARED_COLUMNS,
    VERSION_ORDER,
    deduplicate_bars_by_block,
    deduplicate_bars,
    clean_raw_bars,
)
from wickline.plans.scratch import materialize
from wickline.plans.timeline import (
    BLOCK,
    WindowColumns,
    Timeline,
    add_window_columns,
    add_row_number,
)
from wickline.schemas import BAR_KEY, BAR_VALUE_COLUMNS

UPSERT = "upsert"
DELETE = "delete"
REVISION_ORDER = ("update_id", *VERSION_ORDER, "is_deleted")

# Corrections can be heavily skewed to one bar, so sort them in blocks of about a million ids.
_CORRECTIONS_TIMELINE = Timeline(
    BAR_KEY, order="update_id", block_of=lambda name: shiftright(name, 20)
)


def bars_to_revisions(raw: DataFrame) -> DataFrame:
    """Convert raw bars to revisions."""
    return clean_raw_bars(raw).withColumns(
        {"update_id": lit(None).cast("long"), "is_deleted": lit(False)}
    )


def updates_to_revisions(updates: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert the valid rows of the correction feed to revisions, retaining ``extra_cols``."""
    valid_updates = clean_raw_bars(
        updates.filter(_rejection_reason().isNull()),
        ["update_id", "change_kind", *extra_cols],
    )
    is_deleted = (col("change_kind") == DELETE).alias("is_deleted")
    return valid_updates.select(*PREPARED_COLUMNS, "update_id", is_deleted, *extra_cols)


def rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct invalid rows of the correction feed, each with its rejection ``reason``."""
    return (
        updates.withColumn("reason", _rejection_reason())
        .filter(isnotnull("reason"))
        .distinct()
    )


def standing_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each bar, which may be a tombstone."""
    return deduplicate_bars(revisions, REVISION_ORDER)


def current_bars(latest_revisions: DataFrame) -> DataFrame:
    """Return the current bars by dropping tombstones from the output of ``standing_revisions``."""
    return latest_revisions.filter("NOT is_deleted").drop("is_deleted")


def all_revisions(
    raw: DataFrame,
    updates: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame] = standing_revisions,
) -> DataFrame:
    """Union the deduplicated delivered bars and corrections, including tombstones and ``sent_at``.

    Pass ``deduplicate`` to replace ``standing_revisions`` for the delivered bars.
    """
    corrections = updates_to_revisions(updates, "sent_at").distinct()
    return deduplicate(bars_to_revisions(raw)).unionByName(
        corrections, allowMissingColumns=True
    )


def get_bars_as_of(revisions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Return a point-in-time snapshot of the prepared bars from the output of ``all_revisions``.

    ``as_of`` must be a timezone-naive whole second. A bar is visible once it has started, and a
    correction from the moment it was first sent.
    """
    if as_of.microsecond or as_of.tzinfo:
        raise ValueError(f"{as_of} is not a whole second on the exchange's wall clock")
    was_sent = isnull("update_id") | (col("sent_at") <= timestamp_ntz_literal(as_of))
    visible = revisions.filter(
        (col("ts") < timestamp_ntz_literal(as_of)) & was_sent
    ).drop("sent_at")
    # Only corrections can be skewed, so deduplicate them first. Sorted bars take far less space downstream.
    corrections = standing_revisions(visible.filter(isnotnull("update_id")))
    candidates = visible.filter(isnull("update_id")).unionByName(corrections)
    return current_bars(deduplicate_bars_by_block(candidates, REVISION_ORDER)).drop(
        "update_id"
    )


def version_history(bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Return every version of each prepared bar with its validity period (SCD Type 2).

    The delivered bar is version 0, and corrections are numbered from 1. A deletion uses a version
    number and closes the previous version, but produces no row. Open-ended bounds are null.
    """
    corrections = materialize(updates_to_revisions(updates, "sent_at").distinct())
    valid_to = WindowColumns(
        {"valid_to": lead("sent_at").over(_CORRECTIONS_TIMELINE.window)}, after=1
    )
    with_valid_to = add_window_columns(
        _CORRECTIONS_TIMELINE.split(corrections),
        valid_to,
        timeline=_CORRECTIONS_TIMELINE,
    )
    corrected = current_bars(
        add_row_number(with_valid_to, "version", _CORRECTIONS_TIMELINE)
    ).drop(BLOCK)

    first_corrections = corrections.groupBy(*BAR_KEY).agg(
        min_by("sent_at", "update_id").alias("valid_to")
    )
    delivered = bars.join(first_corrections, list(BAR_KEY), "left").withColumn(
        "version", lit(0)
    )
    return corrected.unionByName(delivered, allowMissingColumns=True).selectExpr(
        *BAR_KEY,
        "version",
        "update_id",
        *BAR_VALUE_COLUMNS,
        "sent_at AS valid_from",
        "valid_to",
    )


def correction_impact(bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarize the net effect of corrections on the prepared bars of each corrected series.

    ``restate_from`` is the earliest changed bar; the series' indicators also change from there on.
    ``largest_close_change`` is null if no bar has a close both before and after.
    """
    before = bars.select(*BAR_KEY, struct(*BAR_VALUE_COLUMNS).alias("before"))
    after = when(~col("is_deleted"), struct(*BAR_VALUE_COLUMNS))
    is_changed = ~equal_null("before", "after")
    return (
        standing_revisions(updates_to_revisions(updates))
        .select(*BAR_KEY, after.alias("after"))
        .join(before, list(BAR_KEY), "left")
        .groupBy("series")
        .agg(
            count_if(is_changed & isnull("before")).alias("n_added"),
            count_if(is_changed & isnotnull("before") & isnotnull("after")).alias(
                "n_changed"
            ),
            count_if(is_changed & isnull("after")).alias("n_removed"),
            count_if(~is_changed).alias("n_unchanged"),
            F.max(expr("abs(after.close - before.close)")).alias(
                "largest_close_change"
            ),
            F.min(when(is_changed, col("ts"))).alias("restate_from"),
        )
    )


def _rejection_reason() -> Column:
    is_known_kind = coalesce(col("change_kind").isin(UPSERT, DELETE), lit(False))
    return (
        when(~is_known_kind, "unknown_kind")
        .when(isnull("ts"), "missing_ts")
        .when(isnull("instrument_type"), "missing_type")
    )
