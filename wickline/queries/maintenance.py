"""Queries that build a stored table and then apply updates to it."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs import bar_store, indicator_store, point_in_time, publish
from wickline.operators import corrections, drift
from wickline.operators.prepare import prepare_all_bars
from wickline.plans.scratch import create_workspace
from wickline.queries import inputs
from wickline.queries import sql_parts as sql
from wickline.sources.tables import read_table
from wickline.streaming.unordered import append_csv_files

AS_OF = dt.datetime(2025, 2, 27, 12)


def bar_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the bar store, then upsert vendor corrections and late bars and apply deletes."""
    store_dir = create_workspace(spark, "bar-upsert")
    bar_store.load_bars(inputs.load_raw_bars(spark, data_dir), store_dir)
    bar_store.apply_updates(read_table(spark, data_dir, "bar_updates"), store_dir)
    return bar_store.stored_bars(spark, store_dir)


BAR_UPSERT_SQL = sql.build_statement(sql.CORRECTED_CTE, "SELECT * FROM corrected")


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each bar with its validity interval (SCD Type 2)."""
    return publish.build_version_history(
        inputs.load_raw_bars(spark, data_dir),
        read_table(spark, data_dir, "bar_updates"),
        create_workspace(spark, "bar-versions"),
    )


BAR_VERSION_HISTORY_SQL = sql.build_statement(
    sql.prepared_cte(),
    sql.UPDATES_CTE,
    f"""
    SELECT series, ts, count(update_id) OVER bar AS version, update_id, {sql.VALUE_COLUMNS},
           sent_at AS valid_from, lead(sent_at) OVER bar AS valid_to
    FROM (SELECT * FROM prepared UNION ALL BY NAME SELECT * FROM updates)
    WINDOW bar AS (PARTITION BY series, ts ORDER BY update_id NULLS FIRST)
    QUALIFY change_kind IS DISTINCT FROM 'delete'
    """,
)


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the corrections and report the bars they would add, change or remove per series."""
    bars_df = prepare_all_bars(inputs.load_raw_bars(spark, data_dir))
    return corrections.correction_impact(
        bars_df, read_table(spark, data_dir, "bar_updates")
    )


CORRECTION_IMPACT_SQL = sql.build_statement(
    sql.CORRECTED_CTE,
    f"""
    compared AS (
        SELECT series, ts, abs(new.close - old.close) AS close_change,
               CASE WHEN old.bar IS NOT DISTINCT FROM new.bar THEN 'unchanged'
                    WHEN old.bar IS NULL THEN 'added'
                    WHEN new.bar IS NULL THEN 'removed' ELSE 'changed' END AS effect
        FROM (SELECT DISTINCT series, ts FROM updates)
        LEFT JOIN (SELECT *, [{sql.VALUE_COLUMNS}] AS bar FROM prepared) old USING (series, ts)
        LEFT JOIN (SELECT *, [{sql.VALUE_COLUMNS}] AS bar FROM corrected) new USING (series, ts))
    """,
    """
    SELECT series, count(*) FILTER (effect = 'added') AS n_added,
           count(*) FILTER (effect = 'changed') AS n_changed,
           count(*) FILTER (effect = 'removed') AS n_removed,
           count(*) FILTER (effect = 'unchanged') AS n_unchanged,
           max(close_change) AS largest_close_change,
           min(ts) FILTER (effect <> 'unchanged') AS restate_from
    FROM compared GROUP BY series
    """,
)


def indicator_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write indicators for historical bars, then append to them incrementally from new CSV files."""
    workspace = create_workspace(spark, "indicator-append")
    store_dir = f"{workspace}/store"
    indicator_store.add_bars(inputs.load_raw_bars(spark, data_dir), store_dir)
    append_csv_files(
        spark, inputs.restore_csv_files(spark, data_dir, workspace), store_dir
    )
    return indicator_store.stored_indicators(spark, store_dir)


INDICATOR_APPEND_SQL = sql.build_statement(
    sql.ACCEPTED_CTE,
    sql.prepared_cte("(SELECT * FROM bars UNION ALL BY NAME SELECT * FROM accepted)"),
    sql.market_cte(),
    sql.INDICATORS_CTE,
    sql.INDICATOR_TABLE_SELECT,
)


def indicator_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the indicators, then restate them after historical bars are corrected or deleted."""
    store_dir = create_workspace(spark, "indicator-restatement")
    indicator_store.add_bars(inputs.load_raw_bars(spark, data_dir), store_dir)
    indicator_store.restate(read_table(spark, data_dir, "bar_updates"), store_dir)
    return indicator_store.stored_indicators(spark, store_dir)


INDICATOR_RESTATEMENT_SQL = sql.build_statement(
    sql.CORRECTED_CTE,
    sql.market_cte("corrected"),
    sql.INDICATORS_CTE,
    sql.INDICATOR_TABLE_SELECT,
)


def market_sums_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write option flow and constituent volume per timestamp, then apply the correction deltas."""
    store_dir = create_workspace(spark, "market-sums")
    indicator_store.add_bars(inputs.load_raw_bars(spark, data_dir), store_dir)
    indicator_store.restate(read_table(spark, data_dir, "bar_updates"), store_dir)
    return indicator_store.stored_market_sums(spark, store_dir)


MARKET_SUMS_RESTATEMENT_SQL = sql.build_statement(
    sql.CORRECTED_CTE,
    sql.market_cte("corrected"),
    sql.MERGED_CTE,
    sql.SENTIMENT_CTE,
    "SELECT ts, bull, bear, adr, n_constituents, volume FROM ratios LEFT JOIN totals USING (ts)",
)


def correction_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much corrections change each series' stored EMAs and count MACD histogram sign flips."""
    store_dir = create_workspace(spark, "correction-reach")
    indicator_store.add_bars(inputs.load_raw_bars(spark, data_dir), store_dir)
    before_df = indicator_store.stored_indicators(spark, store_dir, market=False)
    indicator_store.restate(read_table(spark, data_dir, "bar_updates"), store_dir)
    after_df = indicator_store.stored_indicators(spark, store_dir, market=False)
    return drift.correction_reach(before_df, after_df)


CORRECTION_REACH_SQL = f"""
SELECT series, count(*) AS n_moved, min(ts) AS first_ts, max(ts) AS last_ts,
       max(move) AS largest_move, count(*) FILTER (is_flipped) AS n_flipped
FROM (SELECT series, ts,
             greatest(abs(a.ema_fast - b.ema_fast), abs(a.ema_slow - b.ema_slow),
                      abs(a.macd_signal - b.macd_signal)) AS move,
             least(a.macd_hist, b.macd_hist) < -1e-6
                 AND greatest(a.macd_hist, b.macd_hist) > 1e-6 AS is_flipped
      FROM ({sql.build_statement(sql.MARKET_CTE, sql.INDICATORS_CTE, sql.INDICATOR_TABLE_SELECT)}) a
      JOIN ({INDICATOR_RESTATEMENT_SQL}) b USING (series, ts))
WHERE move > 1e-6 GROUP BY series
"""


def indicator_table_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bar revision history, then rebuild the point-in-time indicators for ``AS_OF``."""
    workspace = create_workspace(spark, "as-known")
    history_dir = f"{workspace}/history"
    updates_df = read_table(spark, data_dir, "bar_updates")
    point_in_time.write_revision_history(
        inputs.load_raw_bars(spark, data_dir), updates_df, history_dir
    )
    return point_in_time.build_indicators_as_of(
        spark, history_dir, AS_OF, f"{workspace}/table"
    )


INDICATOR_TABLE_AS_KNOWN_SQL = f"""
WITH known_bars AS (SELECT * FROM bars WHERE ts < '{AS_OF}'),
known_updates AS (SELECT * FROM bar_updates WHERE ts < '{AS_OF}' AND sent_at <= '{AS_OF}')
SELECT * FROM (
    WITH bars AS (SELECT * FROM known_bars), bar_updates AS (SELECT * FROM known_updates)
    SELECT * FROM ({INDICATOR_RESTATEMENT_SQL}))
"""
