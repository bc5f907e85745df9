"""Reshape LTV for reporting as a cohort-by-period matrix and heat map cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bround, col, concat, lit, posexplode, when

from growthmill.functions.dates import year_month
from growthmill.functions.numbers import percent
from growthmill.operators.reshaping import pivot_sums
from growthmill.plans.ltv.cohorts import OBSERVED_PERIODS
from growthmill.plans.ltv.forecast import FORECAST_HORIZON

PERIOD_COLUMNS = [f"p{period}" for period in range(OBSERVED_PERIODS + FORECAST_HORIZON)]
ACTUAL_COLUMNS = PERIOD_COLUMNS[:OBSERVED_PERIODS]
FORECAST_COLUMNS = PERIOD_COLUMNS[OBSERVED_PERIODS:]


def ltv_matrix(combined: DataFrame) -> DataFrame:
    """Pivot ``actual_and_forecast``: actuals in the observed periods, forecasts after them, and 0 where missing."""
    is_observed = col("period_index") < OBSERVED_PERIODS
    ltv_value = when(is_observed, col("ltv_actual").cast("double")).otherwise(
        col("ltv_pred_linear")
    )
    return pivot_sums(
        combined,
        ["cohort_month"],
        "period_index",
        dict(enumerate(PERIOD_COLUMNS)),
        ltv_value,
    )


def relative_to_first_month(matrix: DataFrame) -> DataFrame:
    """Convert values to percentages of each cohort's first month, or null if that month's revenue is zero."""
    return matrix.withColumns(
        {name: percent(col(name), col(PERIOD_COLUMNS[0])) for name in PERIOD_COLUMNS}
    )


def heat_map_cells(matrix: DataFrame) -> DataFrame:
    """Return one row per cell of the relative matrix, labelled with its rounded percentage (blank for zero)."""
    # Round to six decimal places first so floating-point error cannot affect half-even rounding.
    rounded_pct = bround(F.round("pct", 6)).cast("bigint")
    return (
        relative_to_first_month(matrix)
        .select(
            "cohort_month",
            posexplode(array(*PERIOD_COLUMNS)).alias("period_index", "pct"),
        )
        .select(
            year_month(col("cohort_month")).alias("cohort"),
            "period_index",
            when(col("period_index") < OBSERVED_PERIODS, "actual")
            .otherwise("forecast")
            .alias("kind"),
            "pct",
            when(rounded_pct == 0, "")
            .otherwise(concat(rounded_pct.cast("string"), lit("%")))
            .alias("label"),
        )
    )
