"""Experiment queries over a data directory containing ``ab_users``. Deterministic for a given input and seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthmill.plans import DEFAULT_SEED
from growthmill.plans.experiment import conversion, decision, inference, report
from growthmill.sources.csv_files import export_table
from growthmill.sources.tables import read_table
from growthmill.workspace import materialize, create_scratch_folder


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ab_users")


def ab_test_report(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run the experiment report on a CSV export of the users and return its summary metrics."""
    return report.run(
        spark,
        export_table(spark, data_dir, "ab_users"),
        create_scratch_folder(spark, "experiment"),
        seed,
    )


def ab_campaign_decision(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the campaign's p-value, incremental conversions and impressions per incremental conversion."""
    return decision.run(spark, data_dir, create_scratch_folder(spark, "decision"), seed)


def ab_conversion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, share and conversion rate of each arm."""
    return conversion.conversion_summary(_users(spark, data_dir))


def ab_conversion_by_day(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return conversion rates per arm and weekday, with 95% confidence intervals."""
    return conversion.conversion_by_day(_users(spark, data_dir), seed)


def ab_conversion_by_hour(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return conversion rates per arm and hour, with 95% confidence intervals."""
    return conversion.conversion_by_hour(_users(spark, data_dir), seed)


def ab_exposure_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion rates per arm and power-of-two exposure bucket."""
    return conversion.exposure_response(_users(spark, data_dir))


def ab_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with both arms' conversion rates, their difference and the lift over control."""
    return conversion.pivot_arms(
        conversion.conversion_counts(
            conversion.filter_experiment_users(_users(spark, data_dir))
        )
    )


def ab_lift_interval(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return confidence intervals for the difference and lift, and the share of replicates meeting the 10% target."""
    return inference.lift_interval(_users(spark, data_dir), seed)


def ab_segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lift over control, overall and for each weekday and hour."""
    return conversion.segment_lift(_users(spark, data_dir))


def ab_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between arm and conversion."""
    return inference.chi_square_test(_users(spark, data_dir))


def bootstrap_ci(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the 95% bootstrap confidence interval for each arm's conversion rate."""
    return inference.bootstrap_intervals(_users(spark, data_dir), seed)


def bootstrap_stability(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each arm's bootstrap interval at increasing replicate counts, to check convergence."""
    intervals = inference.bootstrap_intervals(
        _users(spark, data_dir), seed, inference.STABILITY_REPLICATES
    )
    return intervals.drop("converted_users")


def permutation_test(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run a permutation test for a difference in conversion rate between the arms."""
    return inference.permutation_test(_users(spark, data_dir), "converted", seed)


def permutation_test_exposure(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run a permutation test for a difference in mean ad exposure between the arms."""
    return inference.permutation_test(_users(spark, data_dir), "total_ads", seed)


def permutation_null_histogram(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a histogram of the conversion rate difference under random permutations of the arm labels."""
    permuted_diffs = inference.permute_outcomes(
        _users(spark, data_dir), "converted", seed
    )
    return inference.null_histogram(materialize(permuted_diffs))
