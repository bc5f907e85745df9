"""The LTV report: actuals, the linear forecast, fit metrics and heat map matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthmill.plans.ltv import cohorts, forecast, matrices
from growthmill.sources.csv_files import read_csv
from growthmill.sources.reports import ReportFolder
from growthmill.sources.tables import SCHEMAS
from growthmill.workspace import materialize


def run(
    spark: SparkSession, input_csv: str, output_dir: str, multiline: bool = True
) -> DataFrame:
    """Write the report for a CSV file or folder of billing events, and return actuals and forecasts.

    Disable ``multiline`` if no value contains a line break, so that even a single large file is read in parallel.
    """
    report = ReportFolder(spark, output_dir, [input_csv])

    def compute_actual_ltv() -> DataFrame:
        events = read_csv(spark, input_csv, SCHEMAS["subscription_events"], multiline)
        # The events are scanned several times, so materialize them to parse the CSV only once.
        return cohorts.cohort_ltv(
            materialize(events.select(*cohorts.EVENT_COLUMNS, "event_name"))
        )

    ltv = report.write("cohort_ltv", compute_actual_ltv)
    combined = report.write(
        "actual_and_forecast", lambda: forecast.actual_and_forecast(ltv)
    )
    amounts = matrices.ltv_matrix(combined)
    percentages = matrices.relative_to_first_month(amounts)
    report.write_all(
        fit_quality=lambda: forecast.fit_quality(ltv),
        actual_matrix=lambda: amounts.drop(*matrices.FORECAST_COLUMNS),
        forecast_matrix=lambda: amounts.drop(*matrices.ACTUAL_COLUMNS),
        actual_matrix_percent=lambda: percentages.drop(*matrices.FORECAST_COLUMNS),
        forecast_matrix_percent=lambda: percentages.drop(*matrices.ACTUAL_COLUMNS),
    )
    return combined.orderBy(*cohorts.COHORT_PERIOD_KEY)
