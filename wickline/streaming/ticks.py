"""One-minute bars from the live trade feed, which should arrive in order of ``published_at``."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.clock import timestamp_ntz_literal
from wickline.operators.ticks import aggregate_ticks, tick_rejection_reason
from wickline.plans.scratch import materialize
from wickline.sources.store import Store
from wickline.streaming.output import write_results
from wickline.streaming.runner import start_job

MINUTE_BARS = "minute_bars"
COUNTED_TICKS = "counted_ticks"
LATE_TICKS = "late_ticks"
OUT_OF_ORDER_TICKS = "out_of_order_ticks"
UNUSABLE_TICKS = "unusable_ticks"

_TICK_TABLES = (COUNTED_TICKS, LATE_TICKS, OUT_OF_ORDER_TICKS, UNUSABLE_TICKS)


def start_minute_bars(
    ticks: DataFrame, store_dir: str, grace_minutes: int = 10, every: str | None = None
) -> StreamingQuery:
    """Write ``minute_bars`` and store each tick exactly once, regardless of arrival order.

    A bar is final once the watermark has passed its minute; until then it is provisional (see
    ``streaming.output``). Each tick is routed to the first matching table:

    * ``late_ticks``: published more than ``grace_minutes`` after the trade, regardless of batch.
    * ``unusable_ticks``: lacks a positive price or a positive quantity.
    * ``out_of_order_ticks``: published on time, but received after the watermark passed its minute.
    * ``counted_ticks``: aggregated into a bar.
    """
    grace_period = dt.timedelta(minutes=grace_minutes)

    def process_batch(store: Store, batch: DataFrame) -> None:
        new_ticks = materialize(batch.distinct())
        min_published, max_published = new_ticks.agg(
            F.min("published_at"), F.max("published_at")
        ).first()
        if max_published is None and MINUTE_BARS in store:
            return
        watermark = dt.datetime.fromisoformat(
            store.notes.get("open_from", "0001-01-01")
        )
        target_table = (
            when(col("published_at") > col("ts") + lit(grace_period), LATE_TICKS)
            .when(tick_rejection_reason().isNotNull(), UNUSABLE_TICKS)
            .when(col("ts") < timestamp_ntz_literal(watermark), OUT_OF_ORDER_TICKS)
            .otherwise(COUNTED_TICKS)
        )
        if max_published is not None:
            new_ticks = _drop_already_stored_ticks(
                store, new_ticks, since=min_published
            )
            watermark = max(
                watermark,
                (max_published - grace_period).replace(second=0, microsecond=0),
            )
        part_label = store.route(
            new_ticks, target_table, dict.fromkeys(_TICK_TABLES, batch.columns)
        )

        pending_ticks = store.read(COUNTED_TICKS, [part_label])
        if "open_ticks" in store:
            pending_ticks = pending_ticks.unionByName(store.read("open_ticks"))
        is_final = col("ts") < timestamp_ntz_literal(watermark)
        bars = aggregate_ticks(pending_ticks, "1 minute").drop("open_interest")
        write_results(store, MINUTE_BARS, bars, is_final)
        store.replace("open_ticks", pending_ticks.filter(~is_final))
        store.notes["open_from"] = watermark.isoformat()

    return start_job(ticks, store_dir, MINUTE_BARS, process_batch, every)


def _drop_already_stored_ticks(
    store: Store, ticks: DataFrame, since: dt.datetime
) -> DataFrame:
    """Deduplicate ``ticks`` by ``tick_id`` against stored ticks published at or after ``since``.

    Duplicates have the same ``published_at``, so older files can safely be skipped using Parquet
    min/max statistics.
    """
    stored_ids = ticks.select("tick_id").limit(0)
    for table in filter(store.parts, _TICK_TABLES):
        recent_ticks = store.read(table).filter(
            col("published_at") >= timestamp_ntz_literal(since)
        )
        stored_ids = stored_ids.union(recent_ticks.select("tick_id"))
    return ticks.join(stored_ids, "tick_id", "anti")
