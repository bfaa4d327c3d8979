"""Test that cross-correlation matches direct summation and uses bounded memory per task."""

import re

import numpy as np

from tests.builders import close_to, columns, table
from tests.plans import get_final_plan
from wickline.plans.cross_correlation import cross_correlate


def test_single_and_multi_lane_series_match_direct_summation(spark):
    rng = np.random.default_rng(0)
    rows = []
    expected = []
    for length in (1, 2, 8, 9, 50, 300):
        weights, values = rng.integers(0, 2, length), rng.normal(size=length)
        indexed_pairs = enumerate(zip(weights.tolist(), values.tolist()))
        rows += [
            (f"{length:03d}", position, length, *pair)
            for position, pair in indexed_pairs
        ]
        expected += [weights @ np.roll(values, -shift) for shift in range(length)]
    schema = "series string, place long, length long, weight int, value double"
    totals_df = cross_correlate(table(spark, rows[::-1], schema), lane_length=16)
    assert columns(totals_df, "series", "shift")["total"] == close_to(expected, 1e-12)


def test_plan_uses_per_lane_grouped_map_without_scalar_udfs_or_collect_list(spark):
    df = spark.range(400).selectExpr(
        "string(id div 40) AS series",
        "id % 40 AS place",
        "40L AS length",
        "1 weight",
        "1D value",
    )
    plan = get_final_plan(cross_correlate(df, lane_length=16))
    assert (
        len(re.findall(r"FlatMapGroupsInArrow \[series#\d+, number#\d+\]", plan)) == 3
    )
    assert not re.search("EvalPython|collect_list", plan)
