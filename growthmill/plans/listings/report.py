"""Listing cleaning job: reads raw CSV and writes cleaned CSV, with data quality checks before and after."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from growthmill.operators.audits import duplicate_counts
from growthmill.operators.cleaning import missing_to_null
from growthmill.operators.profiling import materialize_and_profile
from growthmill.plans import REPORTING_DAY
from growthmill.plans.listings import cleaning
from growthmill.sources.csv_files import read_csv
from growthmill.sources.reports import ReportFolder
from growthmill.sources.tables import SCHEMAS
from growthmill.workspace import run_concurrently


def run(
    spark: SparkSession, input_csv: str, output_dir: str, today: dt.date = REPORTING_DAY
) -> DataFrame:
    """Clean a CSV file or directory of listings, write to ``<output_dir>/cleaned`` and return the cleaned rows.

    Columns that are all null in the input are dropped from the output files. The returned DataFrame keeps a fixed
    schema and lists those columns in ``dropped_columns``.
    """
    report = ReportFolder(spark, output_dir, [input_csv], today=today)
    raw_df, missing_before, whitespace_stats = materialize_and_profile(
        missing_to_null(read_csv(spark, input_csv, SCHEMAS["listings"]))
    )

    def write_input_checks() -> None:
        report.write_all(
            missing_before=lambda: missing_before,
            duplicates_before=lambda: duplicate_counts(raw_df),
            blank_text=lambda: whitespace_stats,
            quarantine=lambda: raw_df.filter(cleaning.has_invalid_timestamp()),
            anomalies=lambda: cleaning.listing_anomalies(raw_df, today),
        )

    (cleaned_df, missing_after, _), all_null_column_stats, _ = run_concurrently(
        spark,
        [
            lambda: materialize_and_profile(cleaning.clean_listings(raw_df)),
            missing_before.filter(col("filled_values") == 0).collect,
            write_input_checks,
        ],
    )
    dropped_cols = sorted(row["column_name"] for row in all_null_column_stats)
    output_df = cleaned_df.drop(*dropped_cols)
    run_concurrently(
        spark,
        [
            lambda: report.write_csv("cleaned", output_df),
            lambda: report.write(
                "missing_after",
                lambda: missing_after.filter(~col("column_name").isin(dropped_cols)),
            ),
            lambda: report.write(
                "duplicates_after", lambda: duplicate_counts(output_df)
            ),
        ],
    )
    return cleaned_df.withColumn("dropped_columns", lit(",".join(dropped_cols)))
