"""Campaign evaluation: statistical significance, incremental conversions and return on investment (ROI)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from growthmill.functions.numbers import null_to_zero
from growthmill.operators.resampling import permutation_p_value
from growthmill.plans import DEFAULT_SEED
from growthmill.plans.experiment import inference
from growthmill.plans.experiment.conversion import (
    TREATMENT,
    pivot_arms,
    filter_experiment_users,
)
from growthmill.sources.reports import ReportFolder
from growthmill.sources.tables import read_table, table_path

SIGNIFICANCE_LEVEL = 0.05
CI_BOUNDS = ("lower", "upper")


def estimate_campaign_effect(users: DataFrame, seed: int) -> DataFrame:
    """Return one row with the treatment's incremental conversions over control and a 95% bootstrap interval.

    ``break_even_adverts`` is the number of impressions per incremental conversion: the campaign is profitable if a
    conversion is worth more than those impressions cost. ``p_value`` is one-sided, since only a higher rate matters.
    """
    has_impressions = (col("test_group") == TREATMENT) & (col("total_ads") > 0)
    per_user_counts = filter_experiment_users(users).withColumns(
        {"users": lit(1), "converted_users": col("converted").cast("int")}
    )
    arm_stats = pivot_arms(
        per_user_counts,
        adverts=null_to_zero(F.sum(when(has_impressions, col("total_ads")))),
    )
    diff_interval = (
        inference.lift_interval(users, seed)
        .select(struct("diff_lower", "diff_upper"))
        .scalar()
    )
    treatment_size = col(f"{TREATMENT}_users")
    incremental_conversions = treatment_size * col("observed_diff")
    return arm_stats.withColumn("interval", diff_interval).select(
        treatment_size,
        "adverts",
        incremental_conversions.alias("attributable_conversions"),
        *(
            (treatment_size * col(f"interval.diff_{bound}")).alias(
                f"attributable_{bound}"
            )
            for bound in CI_BOUNDS
        ),
        _divide_if_positive(
            incremental_conversions, col(f"{TREATMENT}_converted")
        ).alias("attributable_share"),
        _divide_if_positive(col("adverts"), incremental_conversions).alias(
            "break_even_adverts"
        ),
        permutation_p_value(
            inference.permute_outcomes(users, "converted", seed), one_sided=True
        ).alias("p_value"),
    )


def compute_campaign_roi(
    effect: DataFrame, revenue_per_conversion: float, cost_per_advert: float
) -> DataFrame:
    """Compute incremental revenue, ad spend, and ROI with its confidence interval."""
    spend = col("adverts") * float(cost_per_advert)

    def compute_roi(conversions_col: str) -> Column:
        return _divide_if_positive(
            col(conversions_col) * revenue_per_conversion - spend, spend
        )

    return effect.select(
        (col("attributable_conversions") * revenue_per_conversion).alias(
            "additional_revenue"
        ),
        spend.alias("advertising_spend"),
        compute_roi("attributable_conversions").alias("roi"),
        *(
            compute_roi(f"attributable_{bound}").alias(f"roi_{bound}")
            for bound in CI_BOUNDS
        ),
    )


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    seed: int = DEFAULT_SEED,
    revenue_per_conversion: float | None = None,
    cost_per_advert: float | None = None,
) -> DataFrame:
    """Write the campaign effect, the significance result and, if both prices are given, the ROI. Return the effect."""
    prices = revenue_per_conversion, cost_per_advert
    report = ReportFolder(
        spark, output_dir, [table_path(input_dir, "ab_users")], seed=seed, prices=prices
    )
    users = read_table(spark, input_dir, "ab_users")
    effect = report.write(
        "attributable_conversions", lambda: estimate_campaign_effect(users, seed)
    )
    is_significant = (col("p_value") < SIGNIFICANCE_LEVEL).alias("adverts_convert_more")
    report.write(
        "verdict",
        lambda: effect.select(
            "p_value", lit(SIGNIFICANCE_LEVEL).alias("level"), is_significant
        ),
    )
    if None not in prices:
        report.write("economics", lambda: compute_campaign_roi(effect, *prices))
    return effect


def _divide_if_positive(numerator: Column, denominator: Column) -> Column:
    return when(denominator > 0, numerator / denominator)
