"""LTV queries over a data directory containing ``subscription_events``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from growthmill.functions.dates import start_of_day
from growthmill.plans import REPORTING_DAY
from growthmill.plans.ltv import cohorts, forecast, matrices, report, saturation
from growthmill.plans.ltv.incremental import LtvStore
from growthmill.sources.csv_files import export_table
from growthmill.sources.tables import read_table
from growthmill.workspace import create_scratch_folder

START_OF_YEAR = REPORTING_DAY.replace(month=1, day=1)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscription_events")


def ltv_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the LTV report on a CSV export of the events and return actuals and forecasts."""
    return report.run(
        spark,
        export_table(spark, data_dir, "subscription_events"),
        create_scratch_folder(spark, "ltv"),
    )


def cohort_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events from each buyer's first six months, with cohort and period columns."""
    events = _events(spark, data_dir).select(
        "uuid", "transaction_id", "event_timestamp", "event_name", "revenue_usd"
    )
    return cohorts.assign_cohorts(events, cohorts.get_first_purchases(events))


def cohort_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monthly cohort's revenue and cumulative LTV over its first six months."""
    return cohorts.cohort_ltv(_events(spark, data_dir))


def ltv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's six-month linear forecast without writing the full report."""
    return forecast.linear_forecast(cohort_ltv(spark, data_dir))


def ltv_fit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's linear coefficients and goodness-of-fit metrics."""
    return forecast.fit_quality(cohort_ltv(spark, data_dir))


def ltv_holdout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model on months 0 to 4 and validate it against month 5."""
    return forecast.holdout_validation(cohort_ltv(spark, data_dir))


def ltv_curve_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six-month forecasts from logarithmic and quadratic curves."""
    return forecast.curve_forecast(cohort_ltv(spark, data_dir))


def ltv_pooled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project recent cohorts through month 5 using the average growth of all cohorts."""
    return forecast.pooled_forecast(cohort_ltv(spark, data_dir))


def ltv_saturation_forecast(
    spark: SparkSession, data_dir: str, as_of_date: dt.date = REPORTING_DAY
) -> DataFrame:
    """Forecast the level at which each cohort's LTV saturates."""
    return saturation.saturation_forecast(
        saturation.build_cohort_histories(_events(spark, data_dir), as_of_date)
    )


def ltv_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast LTV as a cohort-by-period matrix."""
    return matrices.ltv_matrix(
        forecast.actual_and_forecast(cohort_ltv(spark, data_dir))
    )


def ltv_percent_of_month0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast LTV as a percentage of the first month, with heat map labels."""
    return matrices.heat_map_cells(ltv_matrix(spark, data_dir))


def cohort_ltv_incremental(
    spark: SparkSession, data_dir: str, cut_off: dt.date = START_OF_YEAR
) -> DataFrame:
    """Load events received before ``cut_off``, merge the rest, and return LTV before and after the merge."""
    events = _events(spark, data_dir)
    is_before_cutoff = col("received_at") < start_of_day(cut_off)
    store = LtvStore(spark, create_scratch_folder(spark, "ltv-store"))
    store.refresh(events.filter(is_before_cutoff), "history")
    store.refresh(events.filter(~is_before_cutoff), "recent")
    before = store.read(before="recent").select(
        *cohorts.COHORT_PERIOD_KEY, col("ltv_actual").alias("ltv_before")
    )
    after = store.read().select(
        *cohorts.COHORT_PERIOD_KEY, col("ltv_actual").alias("ltv_after")
    )
    return before.join(after, cohorts.COHORT_PERIOD_KEY, "full")
