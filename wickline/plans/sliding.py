"""Sliding window aggregates with a constant cost per row, regardless of frame size.

Spark recomputes a sliding frame for every row. This module instead splits each series into *panes*
no longer than the frame. A frame then consists of a prefix of the row's own pane plus *carryover*
rows from earlier panes. Each row's values are replicated to the pane in which it leaves the frame,
so the carryover is a suffix of those replicas, plus totals for rows that stay in the frame for the
whole pane. Prefixes and suffixes are running aggregates (van Herk, 1992; Gil and Werman, 1993).

When every frame is exactly one pane long, those replicas are unnecessary. Panes are shuffled in
*blocks* that also include the preceding pane, and each row reads its suffix with a one-pane lag.

No values are subtracted, so a very large value leaves no rounding error after it exits the frame,
an all-zero frame sums to exactly zero, and an all-null frame sums to null. No window partition
holds more than one block or pane.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    least,
    lit,
    unix_date,
    when,
)

from wickline.plans.scratch import materialize
from wickline.plans.timeline import (
    BLOCK,
    SERIES_TIMELINE,
    Timeline,
    MergeableAggregate,
    add_row_number,
)

# Up to about this many rows, Spark's native window frames are cheaper than shuffling into panes.
NARROW_FRAME_ROWS = 128

_MAX_PANE_ROWS = 1 << 16
# Each block overlaps the previous one by a pane, so this caps the fraction of rows shuffled twice.
_MIN_STRETCH_PANES = 4
_PANE_TIMELINE = Timeline(SERIES_TIMELINE.keys, order="_place")
_MERGE_FUNCTIONS = {
    F.sum: lambda left, right: coalesce(left + right, left, right),
    F.max: greatest,
    F.min: least,
}


class RollingColumn(NamedTuple):
    """A column computed by ``finish`` from the sums of ``terms`` over the last ``length`` rows."""

    length: int
    terms: Sequence[Column]
    finish: Callable[..., Column]


def add_rolling(
    df: DataFrame, columns: Mapping[str, RollingColumn], max_pane: int = _MAX_PANE_ROWS
) -> DataFrame:
    """Add rolling columns with arbitrary frame lengths per series, in one pass over the panes."""
    if min(column.length for column in columns.values()) < 1:
        raise ValueError("a frame needs at least one row")
    terms, frame_lengths, output_cols = {}, {}, {}
    for name, column in columns.items():
        sum_terms = {
            f"_sum{len(terms) + i}": term for i, term in enumerate(column.terms)
        }
        terms |= sum_terms
        frame_lengths |= dict.fromkeys(sum_terms, column.length)
        output_cols[name] = column.finish(*map(col, sum_terms))
    numbered_df = add_row_number(df, "_place", length="_length").drop(BLOCK)
    numbered_df = numbered_df.withColumn("_place", col("_place") - 1)
    if (max_length := max(frame_lengths.values())) == min(
        max_pane, *frame_lengths.values()
    ):
        sums_df = _add_single_pane_sums(numbered_df, terms, max_length, max_pane)
    else:
        sums_df = _compute_sliding_sums(
            numbered_df.withColumns(terms), frame_lengths, max_pane
        )
    result_df = SERIES_TIMELINE.label(sums_df).withColumns(output_cols)
    return result_df.select(*dict.fromkeys([*df.columns, *columns]))


def add_lookbacks(
    df: DataFrame, aggregates: Mapping[str, MergeableAggregate], weeks: Sequence[int]
) -> DataFrame:
    """Add ``<name>_<n>`` columns aggregating each series over exactly ``n`` weeks before each row.

    The current row is excluded, and an empty lookback yields null. The panes are calendar weeks.
    """
    if min(weeks) < 1:
        raise ValueError("a lookback needs at least one week")
    blocks_df = materialize(SERIES_TIMELINE.label(df))
    weekly_df = blocks_df.groupBy(BLOCK, "series").agg(
        *(agg.combine(agg.value).alias(name) for name, agg in aggregates.items())
    )
    week_window = Window.partitionBy("series").orderBy(unix_date(BLOCK))
    output_aggs, carryover_dfs, full_week_cols = {}, [], {}
    for n_weeks in sorted(set(weeks)):
        lookback_aggs = {f"{name}_{n_weeks}": agg for name, agg in aggregates.items()}
        output_aggs |= lookback_aggs
        expiry_ts = expr(f"ts + INTERVAL {7 * n_weeks} DAYS AS ts")
        values_df = blocks_df.withColumns(
            {name: agg.value for name, agg in lookback_aggs.items()}
        )
        carryover_dfs.append(
            SERIES_TIMELINE.label(values_df.select("series", expiry_ts, *lookback_aggs))
        )
        if n_weeks > 1:
            frame = week_window.rangeBetween(-7 * (n_weeks - 1), -7)
            full_week_cols |= {
                f"{name}_{n_weeks}": agg.combine(name).over(frame)
                for name, agg in aggregates.items()
            }
    if full_week_cols:
        carryover_dfs.append(
            weekly_df.withColumns(full_week_cols).select(
                BLOCK, "series", *full_week_cols
            )
        )
    values_df = blocks_df.withColumns(
        {name: agg.value for name, agg in output_aggs.items()}
    )
    result_df = _aggregate_with_carryover(
        values_df, carryover_dfs, output_aggs, SERIES_TIMELINE, inclusive=False
    )
    return result_df.select(*df.columns, *output_aggs)


def _add_single_pane_sums(
    numbered_df: DataFrame, terms: Mapping[str, Column], pane_size: int, max_pane: int
) -> DataFrame:
    """Add the sums of ``terms`` over frames of ``pane_size`` rows.

    Requires the same ``_place`` and ``_length`` columns as ``_compute_sliding_sums``.
    """
    block_size = pane_size * max(max_pane // pane_size, _MIN_STRETCH_PANES)
    target_blocks = expr(
        f"sequence(_place div {block_size}, least(_place + {pane_size}, _length - 1) div {block_size})"
    )
    pane_window = Window.partitionBy(BLOCK, "series", "_pane")
    suffix_window = pane_window.orderBy(desc("_place")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_window = pane_window.orderBy("_place").rowsBetween(
        Window.unboundedPreceding, 0
    )
    carryover_cols = {
        name: lag(f"_rest_{name}", pane_size).over(_PANE_TIMELINE.window)
        for name in terms
    }
    return (
        _PANE_TIMELINE.split(numbered_df.withColumn(BLOCK, explode(target_blocks)))
        .withColumns({**terms, "_pane": expr(f"_place div {pane_size}")})
        .withColumns(
            {f"_rest_{name}": F.sum(name).over(suffix_window) for name in terms}
        )
        .withColumns({name: F.sum(name).over(prefix_window) for name in terms})
        .withColumns(
            {
                name: _MERGE_FUNCTIONS[F.sum](col(name), carryover_cols[name])
                for name in terms
            }
        )
        .filter(f"_place div {block_size} = {BLOCK}")
    )


def _compute_sliding_sums(
    numbered_df: DataFrame, frame_lengths: Mapping[str, int], max_pane: int
) -> DataFrame:
    """Replace each column in ``frame_lengths`` with its sliding sum over that many rows.

    Requires ``_place`` (the zero-based index in the series) and ``_length`` (the series' row count).
    """
    pane_size = min(max_pane, *frame_lengths.values())
    panes_df = materialize(numbered_df).withColumn(
        BLOCK, expr(f"_place div {pane_size}")
    )
    carryover_dfs = [
        carryover_df.filter(col(BLOCK) * pane_size < col("_length"))
        for frame_length in sorted(set(frame_lengths.values()))
        for carryover_df in _pane_carryover(
            panes_df,
            [name for name in frame_lengths if frame_lengths[name] == frame_length],
            frame_length,
            pane_size,
            max_pane,
        )
    ]
    return _aggregate_with_carryover(
        panes_df,
        carryover_dfs,
        {name: MergeableAggregate(F.sum, name) for name in frame_lengths},
        _PANE_TIMELINE,
    )


def _pane_carryover(
    panes_df: DataFrame,
    value_cols: Sequence[str],
    frame_length: int,
    pane_size: int,
    max_pane: int,
) -> Iterator[DataFrame]:
    """Yield the rows and totals that a frame needs from earlier panes, keyed by target pane."""
    carryover_cols = ("series", "_length", *value_cols)
    yield panes_df.selectExpr(
        *carryover_cols,
        f"(_place + {frame_length}) div {pane_size} AS {BLOCK}",
        f"_place + {frame_length - 1} AS _place",
    )
    # A frame longer than a pane also covers the tail of one earlier pane and some full panes,
    # which are the same for every row of the target pane.
    n_full_panes, remainder = divmod(frame_length, pane_size)
    if remainder:
        tails_df = panes_df.filter(col("_place") % pane_size >= pane_size - remainder)
        yield tails_df.selectExpr(
            *carryover_cols, f"{BLOCK} + {n_full_panes} AS {BLOCK}"
        )
    if n_full_panes > 1:
        pane_totals = (
            panes_df.groupBy("series", "_length", BLOCK)
            .agg(*(F.sum(name).alias(name) for name in value_cols))
            .withColumnsRenamed({BLOCK: "_place", "_length": "_rows"})
            .withColumn("_length", expr(f"(_rows + {pane_size - 1}) div {pane_size}"))
        )
        if n_full_panes > 2:
            pane_totals = _compute_sliding_sums(
                pane_totals, dict.fromkeys(value_cols, n_full_panes - 1), max_pane
            )
        yield pane_totals.selectExpr(
            "series", "_rows AS _length", *value_cols, f"_place + 1 AS {BLOCK}"
        )


def _aggregate_with_carryover(
    df: DataFrame,
    carryover_dfs: Sequence[DataFrame],
    aggregates: Mapping[str, MergeableAggregate],
    timeline: Timeline,
    *,
    inclusive: bool = True,
) -> DataFrame:
    """Replace each ``aggregates`` column with its running block aggregate, including carryover.

    A carryover row applies up to and including its order value, or to the whole block if null.
    """
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    suffix_window = (
        Window.partitionBy(BLOCK, *timeline.keys)
        .orderBy(desc_nulls_first(timeline.order), asc_nulls_first("_own"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_window = timeline.window.rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    suffix_cols, merged_cols = {}, {}
    for name, (combine, _) in aggregates.items():
        suffix_cols[f"_rest_{name}"] = combine(when(isnull("_own"), col(name))).over(
            suffix_window
        )
        merged_cols[name] = _MERGE_FUNCTIONS[combine](
            combine(name).over(prefix_window), col(f"_rest_{name}")
        )
    combined_df = reduce(union_by_name, carryover_dfs, df.withColumn("_own", lit(True)))
    return (
        combined_df.withColumns(suffix_cols)
        .filter("_own")
        .withColumns(merged_cols)
        .select(*df.columns)
    )
