"""Streaming jobs for raw bars that arrive in event-time order, with arbitrary batch boundaries.

The watermark is the latest second seen. A bar at the watermark can still be superseded, so results
for that second are provisional and all earlier ones are final; see ``streaming.output``.

State is kept in store tables, and each micro-batch runs the batch operators on it. Unlike per-key
state functions, this distributes the backlog of a single hot series across the cluster.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from wickline.operators.averages import DEFAULT_INTERVAL
from wickline.operators.macd import MACD_COLUMNS, macd_state, with_macd
from wickline.operators.prepare import (
    deduplicate_bars,
    clean_raw_bars,
    option_bars,
    with_smoothed_close,
    exclude_external,
)
from wickline.operators.sentiment import flow_ratio, sentiment_state, with_ratio_ema
from wickline.operators.sessions import session_times, session_gaps
from wickline.operators.signals import rsi_alerts
from wickline.plans.scratch import materialize
from wickline.plans.timeline import get_latest_rows
from wickline.schemas import BAR_KEY
from wickline.sources.store import Store
from wickline.streaming.output import write_results
from wickline.streaming.runner import start_job

MACD = "macd"
RSI_ALERTS = "rsi_alerts"
SENTIMENT = "sentiment"
FEED_GAPS = "feed_gaps"
OUT_OF_ORDER = "out_of_order_bars"


def start_macd(
    raw: DataFrame,
    store_dir: str,
    interval: int = DEFAULT_INTERVAL,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that incrementally writes each series' EMAs and MACD to ``macd``."""

    def process_bars(store: Store, bars_df: DataFrame, watermark: Column) -> None:
        macd_df = with_macd(
            with_smoothed_close(bars_df), interval, start=store.get("averages")
        )
        macd_df = macd_df.select(*BAR_KEY, "bar_index", *MACD_COLUMNS)
        _update_state(
            store,
            "averages",
            write_results(store, MACD, macd_df, col("ts") < watermark),
            macd_state,
        )

    return _start(raw, store_dir, MACD, process_bars, every)


def start_rsi_alerts(
    raw: DataFrame,
    store_dir: str,
    length: int = DEFAULT_INTERVAL,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that writes to ``rsi_alerts`` when a series becomes overbought or oversold."""

    def process_bars(store: Store, bars_df: DataFrame, watermark: Column) -> None:
        is_final = col("ts") < watermark
        write_results(
            store,
            RSI_ALERTS,
            rsi_alerts(bars_df, length, store.get("closes")),
            is_final,
        )
        _update_recent_closes(store, bars_df.filter(is_final), length + 1)

    return _start(raw, store_dir, RSI_ALERTS, process_bars, every)


def start_sentiment(
    raw: DataFrame,
    store_dir: str,
    span: int = DEFAULT_INTERVAL,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that writes the market-wide option ratio and its EMA to ``sentiment``."""

    def process_bars(store: Store, bars_df: DataFrame, watermark: Column) -> None:
        is_final = col("ts") < watermark
        ratios_df = flow_ratio(bars_df, store.get("closes"))
        final_df = write_results(
            store,
            SENTIMENT,
            with_ratio_ema(ratios_df, span, store.get("average")),
            is_final,
        )
        _update_state(store, "average", final_df, sentiment_state)
        _update_recent_closes(store, option_bars(bars_df).filter(is_final), 1)

    return _start(raw, store_dir, SENTIMENT, process_bars, every)


def start_feed_gaps(
    raw: DataFrame,
    trading_days_df: DataFrame,
    store_dir: str,
    longer_than_seconds: int = 1800,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that writes gaps in a series' bars during a session to ``feed_gaps``.

    A gap is final once the series' next bar has arrived or the watermark has reached the session
    close.
    """

    def process_bars(store: Store, bars_df: DataFrame, watermark: Column) -> None:
        times_df = session_times(bars_df, trading_days_df)
        if "last_heard" in store:
            times_df = times_df.unionByName(store.read("last_heard"))
        gaps_df = session_gaps(times_df).filter(
            col("gap_seconds") > longer_than_seconds
        )
        write_results(
            store,
            FEED_GAPS,
            gaps_df,
            ~col("until_close") | (col("end_ts") <= watermark),
        )
        open_sessions = times_df.filter(col("closes_at") > watermark).groupBy(
            "series", "closes_at"
        )
        store.replace("last_heard", open_sessions.agg(F.max("ts").alias("ts")))

    return _start(raw, store_dir, FEED_GAPS, process_bars, every)


def _start(
    raw: DataFrame,
    store_dir: str,
    job_name: str,
    process_bars: Callable[[Store, DataFrame, Column], None],
    every: str | None,
) -> StreamingQuery:
    """Call ``process_bars`` per micro-batch with the cleaned new or open bars and the watermark.

    Bars older than the previous watermark are out of order and are quarantined in ``OUT_OF_ORDER``.
    """

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        versions_df = exclude_external(clean_raw_bars(batch_df))
        if "open_bars" in store:
            versions_df = versions_df.unionByName(store.read("open_bars"))
        bars_df = materialize(deduplicate_bars(versions_df))

        previous_watermark = lit(store.notes.get("newest_second")).cast("timestamp_ntz")
        is_late = coalesce(col("ts") < previous_watermark, lit(False))
        store.notes["newest_second"], late_count = bars_df.agg(
            greatest(F.max("ts"), previous_watermark).cast("string"), count_if(is_late)
        ).first()
        if late_count:
            store.append(OUT_OF_ORDER, bars_df.filter(is_late))
            bars_df = bars_df.filter(~is_late)

        watermark = lit(store.notes["newest_second"]).cast("timestamp_ntz")
        process_bars(store, bars_df, watermark)
        store.replace("open_bars", bars_df.filter(col("ts") == watermark))

    return start_job(raw, store_dir, job_name, process_batch, every)


def _update_state(
    store: Store,
    table: str,
    df: DataFrame,
    compute_state: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite a state table with ``compute_state`` applied to the union of it and ``df``."""
    if table in store:
        df = df.unionByName(store.read(table), allowMissingColumns=True)
    store.replace(table, compute_state(df))


def _update_recent_closes(store: Store, bars_df: DataFrame, num_closes: int) -> None:
    closes_df = with_smoothed_close(bars_df).select(*BAR_KEY, "ha_close")
    _update_state(
        store,
        "closes",
        closes_df,
        lambda df: get_latest_rows(df, num_closes).drop("recency"),
    )
