"""Tests comparing distributions, regression fits and sketches with NumPy and exact counts."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from growthmill.operators.distributions import describe, histogram
from growthmill.operators.regression import fit_line, fit_parabola, evaluate_polynomial
from growthmill.operators.sketches import (
    estimate_cumulative_distinct,
    find_frequent_items,
)
from tests.support import assert_rows, make_df


def test_describe_is_exact_for_group_ranked_across_partitions(at_scale):
    groups = {
        "large": np.random.default_rng(0).normal(1e6, 50, 15_000).round(2),
        None: np.array([4.0, 1.0, 1.0, -0.0]),
    }
    rows = [
        (key, value)
        for key, values in groups.items()
        for value in [*values, math.nan, math.inf, None]
    ]
    summary_df = describe(
        make_df(
            at_scale, "key string, x double", [*rows, ("one", 2.0), ("none", None)]
        ),
        ["key"],
        "x",
    )
    expected = [
        (key, len(x), x.mean(), x.std(ddof=1), *np.percentile(x, [0, 25, 50, 75, 100]))
        for key, x in groups.items()
    ]
    assert_rows(
        summary_df,
        [*expected, ("one", 1, 2.0, None, *[2.0] * 5), ("none", 0, *[None] * 7)],
    )


@pytest.mark.parametrize("values", [[-3.0, 0.0, 0.0, 1.0, 5.0, 13.0], [2.0, 2.0]])
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, bins=4)
    df = make_df(spark, "x double", zip([*values, None, math.nan]))
    assert_rows(
        histogram(df, "x", bins=4),
        zip(range(1, 5), edges, edges[1:], counts),
        ordered=True,
    )


def test_polynomial_fits_match_numpy_and_are_null_with_too_few_points(spark):
    x = [0, 1, 3, 4, 5]
    y = [10.0, 22.0, 31.0, 33.5, 34.0]
    rows = [(size, *point) for size in (1, 2, 5) for point in zip(x[:size], y)] + [
        (5, 9, None),
        (5, None, 9.0),
    ]
    grouped = make_df(spark, "size int, x int, y double", rows).groupBy("size")
    line = fit_line(col("x"), col("y"))
    parabola = fit_parabola(col("x"), col("y"))
    one_point_fit, two_point_fit, five_point_fit = (
        grouped.agg(line, parabola, evaluate_polynomial(parabola, lit(8)))
        .orderBy("size")
        .collect()
    )
    assert one_point_fit[1:] == (None, None, None) and two_point_fit[1:] == (
        [10.0, 12.0],
        None,
        None,
    )
    assert five_point_fit[1] == pytest.approx(np.polyfit(x, y, 1)[::-1])
    assert five_point_fit[2] == pytest.approx(np.polyfit(x, y, 2)[::-1])
    assert five_point_fit[3] == pytest.approx(np.polyval(np.polyfit(x, y, 2), 8))


def test_frequent_items_meet_error_bounds_when_sketch_exceeds_capacity(spark):
    items_df = spark.range(200_000, numPartitions=20).selectExpr(
        "string(if(id % 2 = 0, -id, floor(100000 / (1 + id * 7919 % 100003)))) AS item"
    )
    exact_counts = dict(
        items_df.groupBy("item").count().filter("count > 100").collect()
    )
    frequent_items = find_frequent_items(
        items_df, "item", share=0.01, error=0.002
    ).collect()
    assert {item for item, count in exact_counts.items() if count >= 2_000} <= {
        row["item"] for row in frequent_items
    }
    for item, frequency, total in frequent_items:
        assert (
            total == 200_000
            and exact_counts[item] >= 1_200
            and abs(frequency - exact_counts[item]) <= 400
        )


def test_frequent_items_returns_no_rows_for_all_null_input(spark):
    assert_rows(
        find_frequent_items(
            make_df(spark, "item string", [(None,)]), "item", share=0.01, error=0.002
        ),
        [],
    )


def test_cumulative_distinct_counts_repeated_values_once(spark):
    visits_df = spark.range(150_000).selectExpr(
        "id DIV 50000 AS day", "id % 50000 + 10000 * (id DIV 50000) AS user"
    )
    for (
        day,
        row_count,
        daily_distinct,
        cumulative_distinct,
    ) in estimate_cumulative_distinct(visits_df, [], "day", "user").collect():
        assert (row_count, daily_distinct) == (50_000, pytest.approx(50_000, rel=0.03))
        assert cumulative_distinct == pytest.approx(50_000 + 10_000 * day, rel=0.03)
