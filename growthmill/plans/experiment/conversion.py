"""Conversion rates per arm, overall and by segment. Users are not deduplicated, so every exported row is counted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from growthmill.functions.numbers import null_to_zero, percent, power_of_two_floor
from growthmill.functions.text import position_in
from growthmill.operators.resampling import with_rate_interval

TREATMENT, CONTROL = ARMS = ("ad", "psa")
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Number of bootstrap replicates for the confidence interval of a segment's conversion rate.
BAND_REPLICATES = 1_000


def filter_experiment_users(
    users: DataFrame, outcome_col: str = "converted"
) -> DataFrame:
    """Return rows that belong to one of the two arms and have a non-null outcome."""
    return users.filter(col("test_group").isin(*ARMS) & col(outcome_col).isNotNull())


def conversion_counts(
    users: DataFrame, group_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute ``users``, ``converted_users`` and ``rate`` per arm and segment. Supports streaming DataFrames."""
    return (
        users.groupBy("test_group", *group_cols)
        .agg(count("*").alias("users"), count_if("converted").alias("converted_users"))
        .withColumn("rate", col("converted_users") / col("users"))
    )


def pivot_arms(
    counts: DataFrame, group_cols: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Pivot ``conversion_counts`` to one row per segment with per-arm metrics, lift and any ``extra_aggs``."""

    def sum_for_arm(arm: str, column: str) -> Column:
        return null_to_zero(F.sum(when(col("test_group") == arm, col(column))))

    rate_diff = col(f"{TREATMENT}_rate") - col(f"{CONTROL}_rate")
    return (
        counts.groupBy(*group_cols)
        .agg(
            *(sum_for_arm(arm, "users").alias(f"{arm}_users") for arm in ARMS),
            *(
                sum_for_arm(arm, "converted_users").alias(f"{arm}_converted")
                for arm in ARMS
            ),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
        .withColumns(
            {
                f"{arm}_rate": try_divide(f"{arm}_converted", f"{arm}_users")
                for arm in ARMS
            }
        )
        .withColumns(
            {
                "observed_diff": rate_diff,
                "lift_pct": percent(rate_diff, col(f"{CONTROL}_rate")),
            }
        )
    )


def conversion_summary(users: DataFrame) -> DataFrame:
    """Return the size, share and conversion rate for each raw arm label, so unexpected labels stay visible."""
    arm_stats = (
        users.filter(col("test_group").isNotNull())
        .groupBy("test_group")
        .agg(
            count("*").alias("total_users"),
            count_if("converted").alias("converted_users"),
            percent(count_if("converted"), count("converted")).alias(
                "conversion_rate_pct"
            ),
        )
    )
    share = percent(col("total_users"), users.agg(count("test_group")).scalar())
    return arm_stats.select(
        "test_group",
        "total_users",
        share.alias("share_pct"),
        "converted_users",
        "conversion_rate_pct",
    )


def _conversion_rates_with_ci(
    users: DataFrame, segment_col: str, seed: int
) -> DataFrame:
    counts = conversion_counts(
        users.dropna(subset=["test_group", "converted", segment_col]), [segment_col]
    )
    rates = with_rate_interval(
        counts,
        ["test_group", segment_col],
        "users",
        "converted_users",
        BAND_REPLICATES,
        seed,
    )
    return rates.drop("converted_users")


def conversion_by_day(users: DataFrame, seed: int) -> DataFrame:
    """Return conversion rates with 95% confidence intervals per arm and peak exposure weekday, Monday first."""
    rates = _conversion_rates_with_ci(
        users.filter(col("most_ads_day").isin(*WEEKDAYS)), "most_ads_day", seed
    )
    day_number = position_in(col("most_ads_day"), WEEKDAYS).alias("day_number")
    return rates.select(*rates.columns[:2], day_number, *rates.columns[2:]).orderBy(
        "day_number", "test_group"
    )


def conversion_by_hour(users: DataFrame, seed: int) -> DataFrame:
    """Return conversion rates with 95% confidence intervals per arm and peak exposure hour."""
    return _conversion_rates_with_ci(users, "most_ads_hour", seed)


def exposure_response(users: DataFrame) -> DataFrame:
    """Return conversion rates per arm and power-of-two exposure bucket, to show saturation and outliers."""
    valid_users = filter_experiment_users(users).filter(col("total_ads") >= 0)
    buckets = conversion_counts(
        valid_users, [power_of_two_floor(col("total_ads")).alias("ads_from")]
    )
    window = Window.partitionBy("test_group")
    return buckets.withColumn(
        "cumulative_share",
        F.sum("users").over(window.orderBy("ads_from")) / F.sum("users").over(window),
    )


def segment_lift(users: DataFrame) -> DataFrame:
    """Compute treatment lift over control overall, per weekday and per hour, in a single pass over ``users``."""
    segment_cols = [
        lit("all").alias("all"),
        col("most_ads_day").alias("day"),
        col("hour_text").alias("hour"),
    ]
    counts = (
        conversion_counts(
            filter_experiment_users(users), ["most_ads_day", "most_ads_hour"]
        )
        .withColumn("hour_text", col("most_ads_hour").cast("string"))
        .unpivot(
            ["test_group", "users", "converted_users"],
            segment_cols,
            "segment_kind",
            "segment",
        )
        .filter(col("segment").isNotNull())
    )
    pivoted = pivot_arms(counts, ["segment_kind", "segment"])
    return pivoted.drop("observed_diff", *(f"{arm}_converted" for arm in ARMS))
