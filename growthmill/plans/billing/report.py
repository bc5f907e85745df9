"""Billing report: total revenue, revenue per root category, and categories with no root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthmill.functions.numbers import money_sum, null_to_zero
from growthmill.plans.billing import pricing
from growthmill.plans.billing.categories import CategoryHierarchy
from growthmill.sources.reports import ReportFolder
from growthmill.sources.tables import read_tables, table_path
from growthmill.workspace import run_concurrently

INPUTS = ("job_clicks", "jobs", "price_log", "categories")


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the report and return revenue per root category. Clicks are priced once for all output tables."""
    report = ReportFolder(
        spark, output_dir, [table_path(input_dir, name) for name in INPUTS]
    )
    clicks, jobs, price_log, categories = read_tables(spark, input_dir, *INPUTS)

    def compute_category_revenue() -> DataFrame:
        return pricing.aggregate_revenue(
            pricing.priced_clicks(clicks, jobs, price_log), ["category_id"]
        )

    category_revenue, hierarchy = run_concurrently(
        spark,
        [
            lambda: report.write("revenue_by_category", compute_category_revenue),
            lambda: CategoryHierarchy(categories),
        ],
    )
    results = report.write_all(
        revenue_by_root_category=lambda: hierarchy.revenue_by_root(category_revenue),
        rootless_categories=hierarchy.defects,
        total_revenue=lambda: category_revenue.agg(
            null_to_zero(F.sum("click_count")).alias("click_count"),
            money_sum("total_revenue").alias("total_revenue"),
        ),
    )
    return results["revenue_by_root_category"]
