"""Point-in-time indicator tables, for backtests that must avoid look-ahead bias."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.clock import week_start
from wickline.jobs.bar_store import standing_in_lanes
from wickline.jobs.publish import write_indicators
from wickline.jobs.transaction import transaction
from wickline.operators.averages import DEFAULT_INTERVAL
from wickline.operators.corrections import all_revisions, get_bars_as_of
from wickline.operators.indicators import indicator_table
from wickline.operators.prepare import exclude_external
from wickline.schemas import BAR_KEY
from wickline.sources.store import Store

REVISIONS = "bar_revisions"


def write_revision_history(
    raw_df: DataFrame, updates_df: DataFrame, history_dir: str
) -> None:
    """Write every version of every bar, including deletions, to support point-in-time queries."""
    with transaction(raw_df.sparkSession, history_dir) as store:
        store.forget(REVISIONS)
        revisions_df = all_revisions(raw_df, updates_df, standing_in_lanes)
        originals_df = revisions_df.filter("update_id IS NULL")
        corrections_df = revisions_df.filter("update_id IS NOT NULL")
        store.put_parts(REVISIONS, originals_df, week_start(), BAR_KEY, rebalance=False)
        store.extend_parts(REVISIONS, corrections_df, week_start(), BAR_KEY)


def build_indicators_as_of(
    spark: SparkSession,
    history_dir: str,
    as_of: dt.datetime,
    output_dir: str,
    interval: int = DEFAULT_INTERVAL,
) -> DataFrame:
    """Write and return the ``indicators`` table for the bars known at ``as_of``.

    The history is not modified, and only its weekly partitions up to ``as_of`` are read.
    """
    history_store = Store(spark, history_dir)
    weeks = [
        week
        for week in history_store.parts(REVISIONS)
        if week <= as_of.date().isoformat()
    ]
    bars_df = exclude_external(
        get_bars_as_of(history_store.read(REVISIONS, weeks), as_of)
    )
    with transaction(spark, output_dir) as store:
        store.notes["as_of"] = as_of.isoformat()
        return write_indicators(store, indicator_table(bars_df, interval), interval)
