"""Experiment report: data profile, conversion tables and significance test results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from growthmill.operators import profiling
from growthmill.operators.audits import duplicate_counts
from growthmill.plans import DEFAULT_SEED
from growthmill.plans.experiment import conversion, inference
from growthmill.sources.csv_files import read_csv
from growthmill.sources.reports import ReportFolder
from growthmill.sources.tables import SCHEMAS

PREVIEW_ROWS = 5


def run(
    spark: SparkSession,
    input_csv: str,
    output_dir: str,
    seed: int = DEFAULT_SEED,
    multiline: bool = True,
) -> DataFrame:
    """Write the report for a CSV export of the experiment and return its summary metrics.

    Disable ``multiline`` if no value contains a line break, so a single large file can be split and read in parallel.
    """
    report = ReportFolder(spark, output_dir, [input_csv], seed=seed)
    users = report.write(
        "users", lambda: read_csv(spark, input_csv, SCHEMAS["ab_users"], multiline)
    )
    measures = users.drop("row_index", "user_id")

    analysis_tables = report.write_all(
        permuted_differences=lambda: inference.permute_outcomes(
            users, "converted", seed
        ),
        numeric_summary=lambda: profiling.numeric_summary({"ab_users": measures}),
        bootstrap_stability=lambda: inference.bootstrap_intervals(
            users, seed, inference.STABILITY_REPLICATES
        ),
        conversion_by_day=lambda: conversion.conversion_by_day(users, seed),
        conversion_by_hour=lambda: conversion.conversion_by_hour(users, seed),
        conversion_by_arm=lambda: conversion.conversion_summary(users),
        first_rows=lambda: users.orderBy("row_index").limit(PREVIEW_ROWS),
        column_profile=lambda: profiling.column_profile(users),
        duplicates=lambda: duplicate_counts(users.drop("row_index")),
        category_domains=lambda: profiling.category_domains(measures),
    )
    permuted_diffs = analysis_tables["permuted_differences"]
    intervals = analysis_tables["bootstrap_stability"].filter(
        col("replicates") == inference.REPLICATES
    )
    summary_tables = report.write_all(
        final_figures=lambda: inference.summarize_test_results(
            intervals, permuted_diffs
        ),
        null_histogram=lambda: inference.null_histogram(permuted_diffs),
    )
    return summary_tables["final_figures"]
