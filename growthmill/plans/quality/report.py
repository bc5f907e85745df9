"""Data quality report that runs every audit on a data directory."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from growthmill.plans.quality import queries
from growthmill.sources.reports import ReportFolder
from growthmill.sources.tables import table_path

INPUTS = (
    "installs",
    "cards",
    "costs",
    "job_clicks",
    "jobs",
    "price_log",
    "categories",
    *queries.RAW_FILES,
)

AUDITS = (
    queries.numeric_summary,
    queries.duplicate_audit,
    queries.primary_key_audit,
    queries.foreign_key_audit,
    queries.unmatched_key_counts,
    queries.column_profile,
    queries.category_domains,
    queries.whitespace_audit,
)


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write one table per audit and return the duplicate counts."""
    report = ReportFolder(
        spark, output_dir, [table_path(input_dir, name) for name in INPUTS]
    )
    results = report.write_all(
        **{
            audit.__name__: functools.partial(audit, spark, input_dir)
            for audit in AUDITS
        }
    )
    return results["duplicate_audit"]
