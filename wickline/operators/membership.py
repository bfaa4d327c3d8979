"""Index aggregates based on point-in-time membership from ``index_members``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    expr,
    greatest,
    isnotnull,
    least,
    struct,
)

from wickline.functions.prices import is_finite
from wickline.operators.prepare import (
    filter_by_type,
    join_instruments,
    with_series_key,
    with_trade_date,
)
from wickline.operators.rollups import daily_returns
from wickline.plans.joins import repartition_across_cores
from wickline.plans.scratch import materialize
from wickline.schemas import BAR_KEY, CONSTITUENT, INDEX


def index_volume_by_membership(
    bars: DataFrame, instruments: DataFrame, index_members: DataFrame
) -> DataFrame:
    """Return the member count, reporting member count and member volume per index bar.

    Only indexes in ``instruments`` are included. Membership is as of the trade date, and a member
    is reporting if it has a bar at the same timestamp.
    """

    def get_bars_with_id(instrument_type: str, id_column: str) -> DataFrame:
        joined = join_instruments(
            filter_by_type(bars, instrument_type), instruments, "instrument_id"
        )
        return with_trade_date(joined).withColumnRenamed("instrument_id", id_column)

    index_bars = materialize(
        get_bars_with_id(INDEX, "index_id").select(*BAR_KEY, "trade_date", "index_id")
    )
    members = materialize(
        _explode_membership_dates(index_members, index_bars)
        .select("index_id", "member_id", "trade_date")
        .distinct()
    )
    member_counts = members.groupBy("index_id", "trade_date").agg(
        count("*").alias("n_members")
    )
    reporting_totals = (
        get_bars_with_id(CONSTITUENT, "member_id")
        .join(members, ["member_id", "trade_date"])
        .groupBy("index_id", "ts")
        .agg(count("*").alias("n_reporting"), F.sum("volume").alias("volume"))
    )
    return (
        index_bars.join(member_counts, ["index_id", "trade_date"], "left")
        .join(reporting_totals, ["index_id", "ts"], "left")
        .fillna(0, subset=["n_members", "n_reporting"])
        .select(*BAR_KEY, "index_id", "n_members", "n_reporting", "volume")
    )


def index_contribution(
    bars: DataFrame, instruments: DataFrame, index_members: DataFrame
) -> DataFrame:
    """Return the total member weight and weighted daily log return per index, day and sector.

    If membership periods overlap, the latest ``valid_from`` is used, with ties broken by the
    largest weight.
    """
    series_returns = daily_returns(filter_by_type(bars, CONSTITUENT)).filter(
        isnotnull("log_return")
    )
    member_lookup = with_series_key(
        filter_by_type(instruments, CONSTITUENT)
    ).selectExpr(
        "series", "instrument_id AS member_id", "coalesce(sector, 'unknown') AS sector"
    )
    member_returns = materialize(
        series_returns.join(member_lookup, "series").drop("series")
    )
    weights = (
        _explode_membership_dates(
            index_members.filter(is_finite("weight")), member_returns
        )
        .groupBy("index_id", "member_id", "trade_date")
        .agg(F.max(struct("valid_from", "weight"))["weight"].alias("member_weight"))
    )
    return (
        weights.join(member_returns, ["member_id", "trade_date"])
        .groupBy("index_id", "trade_date", "sector")
        .agg(
            count("*").alias("n_members"),
            F.sum("member_weight").alias("weight"),
            F.sum(col("member_weight") * col("log_return")).alias("contribution"),
        )
    )


def _explode_membership_dates(
    index_members: DataFrame, dates_df: DataFrame
) -> DataFrame:
    """Explode memberships to one row per active ``trade_date`` within the range of ``dates_df``.

    This turns a range join into an equi-join on the date.
    """
    date_bounds = dates_df.selectExpr(
        "struct(min(trade_date) AS first, max(trade_date) AS last)"
    )
    return (
        repartition_across_cores(index_members, "member_id", "valid_from")
        .withColumn("span", date_bounds.scalar())
        .withColumns(
            {
                "first_day": greatest("valid_from", "span.first"),
                "last_day": least(date_sub("valid_to", 1), "span.last"),
            }
        )
        .filter("span.first IS NOT NULL AND first_day <= last_day")
        .select(
            *index_members.columns,
            expr("explode(sequence(first_day, last_day)) trade_date")
        )
    )
