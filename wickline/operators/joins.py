"""Join per-bar tables with each other and with market-wide series."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from wickline.plans.lanes import Lanes
from wickline.plans.timeline import (
    SERIES_TIMELINE,
    Timeline,
    MergeableAggregate,
    add_running_aggregates,
)
from wickline.schemas import BAR_KEY


def join_bar_features(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join on the bar key, adding the columns of ``right`` that are not in ``left``."""
    new_columns = [name for name in right.columns if name not in left.columns]
    return left.join(right.select(*BAR_KEY, *new_columns), list(BAR_KEY))


def join_market_series(
    rows: DataFrame, market: DataFrame, lanes: Lanes | None = None
) -> DataFrame:
    """Inner join ``rows`` on ``ts`` with a market table that has one row per timestamp.

    The market series grows with the history, so there is no broadcast hint. Spark broadcasts it
    while it is small, and otherwise shuffles the rows by timestamp and splits skewed partitions.
    Rows partitioned by ``lanes`` are not reshuffled; the market series is replicated to them.
    """
    if lanes is not None:
        return lanes.join(rows, market)
    market_columns = [name for name in market.columns if name != "ts"]
    return rows.join(market, "ts").select(*rows.columns, *market_columns)


def asof_join(
    probes: DataFrame, observations: DataFrame, values: Mapping[str, Column]
) -> DataFrame:
    """Add to each probe row the latest non-null ``values`` of its series at or before ``ts``.

    ``values`` are expressions on the observations, which have one row per ``(series, ts)``. The
    tables are unioned and the values forward-filled in time order, which avoids a range join.
    """
    observed_values = observations.select(
        *BAR_KEY,
        lit(False).alias("_is_probe"),
        *(
            when(value.isNotNull(), struct("ts", value.alias("value"))).alias(name)
            for name, value in values.items()
        ),
    )
    unioned = probes.withColumn("_is_probe", lit(True)).unionByName(
        observed_values, allowMissingColumns=True
    )
    forward_filled = add_running_aggregates(
        SERIES_TIMELINE.label(unioned).withColumn("_turn", struct("ts", "_is_probe")),
        {name: MergeableAggregate(F.max, col(name)) for name in values},
        Timeline(SERIES_TIMELINE.keys, order="_turn"),
    )
    return forward_filled.filter("_is_probe").select(
        *probes.columns, *(col(name)["value"].alias(name) for name in values)
    )
