"""Subscription report job that writes the payment funnel and the per-user summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthmill.plans.subscriptions import funnel, state
from growthmill.sources.reports import ReportFolder
from growthmill.sources.tables import read_table, table_path


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the report and return the user summary."""
    report = ReportFolder(
        spark, output_dir, [table_path(input_dir, "subscription_events")]
    )
    events = read_table(spark, input_dir, "subscription_events")
    results = report.write_all(
        payment_funnel=lambda: funnel.payment_funnel(events),
        user_summary=lambda: state.user_summary(events),
    )
    return results["user_summary"]
