"""Tests comparing resampling operators with exact distributions, full enumeration and row-level resampling."""

from __future__ import annotations

import itertools
import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from growthmill.operators import resampling
from tests.support import make_df


def p_value(df, replicates=5_000):
    differences_df = resampling.compute_permutation_differences(
        df, col("treated"), "value", replicates, seed=1
    )
    return (
        df.sparkSession.range(1)
        .select(resampling.permutation_p_value(differences_df))
        .first()[0]
    )


def test_draws_without_replacement_are_hypergeometric():
    counts = np.array([1, 3, 5])
    sample_size = 4
    num_draws = 200_000
    samples = resampling.draw_without_replacement(
        np.random.default_rng(0), counts, np.full(num_draws, sample_size)
    )
    outcome_counts = Counter(map(tuple, samples.tolist()))
    assert len(outcome_counts) == 8
    for outcome, frequency in outcome_counts.items():
        exact_probability = math.prod(map(math.comb, counts, outcome)) / math.comb(
            counts.sum(), sample_size
        )
        assert frequency / num_draws == pytest.approx(exact_probability, abs=0.004)


def test_draws_without_replacement_handle_trillions_of_rows_and_extreme_sizes():
    counts = np.array([9 * 10**12, 10**12])
    sample_sizes = np.array([0, 10**13, *[5 * 10**12] * 4_000])
    samples = resampling.draw_without_replacement(
        np.random.default_rng(0), counts, sample_sizes
    )
    assert (samples.sum(axis=1) == sample_sizes).all() and (samples <= counts).all()
    assert samples[2:, 1].std() == pytest.approx(
        math.sqrt(5e12 * 0.1 * 0.9 * 0.5), rel=0.05
    )


@pytest.mark.parametrize(
    ("treated", "control"),
    [
        (["1", "1"], ["0", "0"]),
        (["0.1", "0.2", "0.7", "9.3"], ["0.3", "0.1", "0.6", "0.4", "0"]),
    ],
)
def test_p_value_matches_exact_permutation_test_including_ties(spark, treated, control):
    values = [Fraction(value) for value in treated + control]
    num_treated = len(treated)

    def abs_mean_diff(sample):
        return abs(
            sum(sample) / num_treated - (sum(values) - sum(sample)) / len(control)
        )

    expected = np.mean(
        [
            abs_mean_diff(sample) >= abs_mean_diff(values[:num_treated])
            for sample in itertools.combinations(values, num_treated)
        ]
    )
    rows = [(index < num_treated, float(value)) for index, value in enumerate(values)]
    invalid_rows = [(True, None), (False, math.nan), (None, 50.0)]
    assert p_value(
        make_df(spark, "treated boolean, value double", rows + invalid_rows)
    ) == pytest.approx(expected, abs=0.025)


def test_p_value_is_null_for_empty_control_group(spark):
    assert (
        p_value(
            make_df(
                spark, "treated boolean, value double", [(True, 1.0), (False, None)]
            )
        )
        is None
    )


def test_permutations_across_blocks_match_theoretical_variance(at_scale):
    df = at_scale.range(3_000).selectExpr("id % 10 = 0 AS treated", "id * id AS value")
    differences_pdf = resampling.compute_permutation_differences(
        df, col("treated"), "value", 1_100
    ).toPandas()
    expected_std = math.sqrt(
        np.var(np.arange(3_000.0) ** 2, ddof=1) * (1 / 300 + 1 / 2_700)
    )
    assert sorted(differences_pdf["replicate"]) == list(range(1_100))
    assert differences_pdf["difference"].std() == pytest.approx(expected_std, rel=0.08)
    assert abs(differences_pdf["difference"].mean()) < 0.12 * expected_std


def test_bootstrap_matches_row_level_resampling_regardless_of_partitioning(at_scale):
    rng = np.random.default_rng(2)
    values = 1_000 + rng.lognormal(0, 1.5, 2_500)
    rows = [
        *((None, value) for value in values),
        *[("flat", 0.1)] * 3,
        ("flat", None),
        ("void", math.inf),
    ]
    input_df = make_df(at_scale, "key string, value double", rows)

    def compute_intervals(df, seed):
        result_df = resampling.bootstrap_mean_interval(df, ["key"], "value", seed=seed)
        return {row[0]: row[1:] for row in result_df.collect()}

    actual = compute_intervals(input_df, seed=7)
    count, mean, lower, upper = actual[None]
    means = rng.choice(values, (10_000, len(values))).mean(axis=1)
    assert (count, mean) == (2_500, pytest.approx(values.mean()))
    assert (
        0.015 < (means < lower).mean() < 0.035
        and 0.965 < (means < upper).mean() < 0.985
    )
    assert actual == {None: actual[None], "flat": (3, 0.1, 0.1, 0.1)}
    assert (
        actual
        == compute_intervals(input_df.repartition(5), seed=7)
        != compute_intervals(input_df, seed=8)
    )


def test_rate_interval_edge_cases(spark):
    counts_df = make_df(
        spark,
        "key int, trials bigint, wins bigint",
        [(1, 5, 0), (2, 5, 5), (3, 0, 0), (4, 10**12, 10**11)],
    )
    actual = (
        resampling.with_rate_interval(counts_df, ["key"], "trials", "wins")
        .orderBy("key")
        .collect()
    )
    assert [row[3:] for row in actual[:3]] == [(0.0, 0.0), (1.0, 1.0), (None, None)]
    assert actual[3]["ci_upper"] - actual[3]["ci_lower"] == pytest.approx(
        2 * 1.96 * 0.3e-6, rel=0.06
    )
