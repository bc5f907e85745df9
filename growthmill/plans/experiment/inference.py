"""Significance tests and confidence intervals for comparing the experiment arms."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    percentile,
    posexplode,
    try_divide,
    when,
)

from growthmill.functions.numbers import chi_square_tail
from growthmill.operators.distributions import histogram
from growthmill.operators.resampling import (
    REPLICATES,
    get_interval_quantiles,
    permutation_p_value,
    compute_permutation_differences,
    bootstrap_success_counts,
    with_rate_interval,
)
from growthmill.plans.experiment.conversion import (
    ARMS,
    TREATMENT,
    pivot_arms,
    conversion_counts,
    filter_experiment_users,
)

STABILITY_REPLICATES = (100, 500, 1_000, 5_000, 10_000)
MIN_REPORTED_P_VALUE = 1e-12

# The campaign's target lift over the control arm.
TARGET_LIFT_PCT = 10.0


def _value_for_arm(arm: str, column: str) -> Column:
    return when(col("test_group") == arm, col(column))


def bootstrap_intervals(
    users: DataFrame, seed: int, replicate_counts: Sequence[int] = (REPLICATES,)
) -> DataFrame:
    """Return conversion counts and a 95% bootstrap interval per arm, resampled separately for each replicate count."""
    counts = conversion_counts(filter_experiment_users(users)).select(
        "test_group",
        explode(lit(list(replicate_counts))).alias("replicates"),
        "users",
        "converted_users",
        "rate",
    )
    keys = ["test_group", "replicates"]
    return with_rate_interval(
        counts, keys, "users", "converted_users", col("replicates"), seed
    )


def lift_interval(
    users: DataFrame, seed: int, target_pct: float = TARGET_LIFT_PCT
) -> DataFrame:
    """Return one row with 95% bootstrap intervals for the difference and lift, and the share meeting the lift target.

    Arms are resampled independently and all ``replicates`` are included. A replicate in which only the treatment arm
    converts has infinite lift, meets any target and is counted in ``unbounded_lifts``. A replicate with no
    conversions has a lift of 0.
    """
    success_counts = bootstrap_success_counts(
        ["test_group"], "users", "converted_users", REPLICATES, seed
    )
    resamples = (
        conversion_counts(filter_experiment_users(users))
        .select("test_group", "users", posexplode(success_counts))
        .toDF("test_group", "users", "replicate", "converted_users")
    )
    ci_bounds = (
        percentile(metric, quantile).alias(f"{prefix}_{bound}")
        for prefix, metric in {"diff": "observed_diff", "lift_pct": "lift_pct"}.items()
        for bound, quantile in zip(("lower", "upper"), get_interval_quantiles())
    )
    share_meeting_target = avg((col("lift_pct") >= target_pct).cast("int")).alias(
        "share_meeting_target"
    )
    rate_diff = col("observed_diff")
    lift = coalesce("lift_pct", when(rate_diff > 0, math.inf).when(rate_diff == 0, 0.0))
    counts = count("lift_pct").alias("replicates"), count_if(
        col("lift_pct") == math.inf
    ).alias("unbounded_lifts")
    return (
        pivot_arms(resamples, ["replicate"])
        .withColumn("lift_pct", lift)
        .agg(*ci_bounds, share_meeting_target, *counts)
    )


def permute_outcomes(
    users: DataFrame, outcome_col: str, seed: int, replicates: int = REPLICATES
) -> DataFrame:
    """Compute the difference in mean outcome (treatment minus control) under random permutations of the arm labels."""
    return compute_permutation_differences(
        filter_experiment_users(users, outcome_col),
        col("test_group") == TREATMENT,
        outcome_col,
        replicates,
        seed,
    )


def null_histogram(permuted_diffs: DataFrame, bins: int = 50) -> DataFrame:
    """Return a histogram of the null distribution produced by :func:`permute_outcomes`."""
    return histogram(permuted_diffs, "difference", bins, "replicate_count")


def permutation_test(users: DataFrame, outcome_col: str, seed: int) -> DataFrame:
    """Return one row with the arm sizes, the observed difference in mean outcome and its two-sided p-value."""
    treatment_mean, control_mean = (
        avg(_value_for_arm(arm, outcome_col).cast("double")) for arm in ARMS
    )
    return (
        filter_experiment_users(users, outcome_col)
        .agg(
            *(
                count(_value_for_arm(arm, outcome_col)).alias(f"{arm}_users")
                for arm in ARMS
            ),
            (treatment_mean - control_mean).alias("observed_diff"),
        )
        .withColumn(
            "p_value", permutation_p_value(permute_outcomes(users, outcome_col, seed))
        )
    )


def summarize_test_results(
    intervals: DataFrame, permuted_diffs: DataFrame
) -> DataFrame:
    """Build a single summary row from one bootstrap interval per arm and the permuted conversion differences."""
    ci_bounds = {
        f"{arm}_{bound}": F.max(_value_for_arm(arm, f"ci_{bound}"))
        for arm in ARMS
        for bound in ("lower", "upper")
    }
    return pivot_arms(intervals, **ci_bounds).select(
        *(f"{arm}_{metric}" for metric in ("users", "rate") for arm in ARMS),
        *ci_bounds,
        "observed_diff",
        "lift_pct",
        permutation_p_value(permuted_diffs).alias("p_value"),
    )


def chi_square_test(users: DataFrame) -> DataFrame:
    """Return one row with Pearson's chi-square test of arm against conversion, without continuity correction."""
    count_cols = [
        f"{arm}_{metric}" for arm in ARMS for metric in ("users", "converted")
    ]
    ad_users, ad_converted, psa_users, psa_converted = (
        col(name).cast("double") for name in count_cols
    )
    total = ad_users + psa_users
    converted = ad_converted + psa_converted
    statistic = try_divide(
        total * (ad_converted * psa_users - psa_converted * ad_users) ** 2,
        ad_users * psa_users * converted * (total - converted),
    )
    p_value = chi_square_tail(col("chi_square"))
    return (
        pivot_arms(conversion_counts(filter_experiment_users(users)))
        .select(*count_cols, statistic.alias("chi_square"))
        .withColumn(
            "p_value", when(p_value < MIN_REPORTED_P_VALUE, 0.0).otherwise(p_value)
        )
    )
