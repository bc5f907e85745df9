"""Forecast LTV from actuals and evaluate forecast quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    explode,
    first,
    lag,
    lit,
    log1p,
    max_by,
    product,
    regr_intercept,
    regr_slope,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from growthmill.functions.numbers import percent
from growthmill.operators.regression import fit_line, fit_parabola, evaluate_polynomial
from growthmill.operators.reshaping import union_by_name
from growthmill.plans.ltv.cohorts import COHORT_PERIOD_KEY, OBSERVED_PERIODS

FORECAST_HORIZON = 6


def _period_col() -> Column:
    return col("period_index")


def _ltv_col() -> Column:
    return col("ltv_actual").cast("double")


def _build_forecast_periods(
    ltv: DataFrame, horizon: int, **models: Column
) -> DataFrame:
    """Return a row for each of the ``horizon`` periods after each cohort's last actual, with its fitted models."""
    if horizon < 1:
        raise ValueError("The horizon must be at least one period.")
    last_period = F.max("period_index")
    fitted = ltv.groupBy("cohort_month").agg(
        sequence(last_period + 1, last_period + horizon).alias("ahead"),
        *(model.alias(name) for name, model in models.items()),
    )
    return fitted.withColumn("period_index", explode("ahead"))


def linear_forecast(ltv: DataFrame, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Extrapolate each cohort's least-squares line. A cohort with a single period gets no forecast."""
    future_periods = _build_forecast_periods(
        ltv, horizon, line=fit_line(_period_col(), _ltv_col())
    ).dropna(subset="line")
    return future_periods.select(
        *COHORT_PERIOD_KEY,
        evaluate_polynomial(col("line"), _period_col()).alias("ltv_pred_linear"),
    )


def actual_and_forecast(ltv: DataFrame, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Union actual LTV with its linear forecast; each row holds either an actual or a forecast value."""
    return union_by_name(
        [ltv.select(*COHORT_PERIOD_KEY, "ltv_actual"), linear_forecast(ltv, horizon)]
    )


def curve_forecast(ltv: DataFrame, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Forecast LTV with two curves: ``log`` is ``a + b*ln(1 + p)`` and ``quadratic`` is ``a + b*p + c*p**2``."""
    future_periods = _build_forecast_periods(
        ltv,
        horizon,
        log=fit_line(log1p(_period_col()), _ltv_col()),
        quadratic=fit_parabola(_period_col(), _ltv_col()),
    )
    predictions = [
        evaluate_polynomial(col("log"), log1p(_period_col())).alias("log"),
        evaluate_polynomial(col("quadratic"), _period_col()).alias("quadratic"),
    ]
    return (
        future_periods.unpivot(COHORT_PERIOD_KEY, predictions, "model", "ltv_predicted")
        .dropna(subset="ltv_predicted")
        .select("cohort_month", "model", "period_index", "ltv_predicted")
    )


def pooled_forecast(ltv: DataFrame, periods: int = OBSERVED_PERIODS) -> DataFrame:
    """Project recent cohorts using the mean month-over-month growth of all cohorts, even from a single period."""
    cohort_window = Window.partitionBy("cohort_month").orderBy("period_index")
    prev_ltv = when(
        lag("period_index").over(cohort_window) == _period_col() - 1,
        lag(_ltv_col()).over(cohort_window),
    )
    avg_growth = (
        ltv.withColumn("growth", when(prev_ltv > 0, try_divide(_ltv_col(), prev_ltv)))
        .groupBy("period_index")
        .agg(avg("growth").alias("growth"))
    )
    has_no_gaps = bool_and(col("growth").isNotNull()).over(cohort_window)
    return (
        _build_forecast_periods(
            ltv, periods, last_value=max_by(_ltv_col(), "period_index")
        )
        .filter(_period_col() < periods)
        .join(avg_growth, "period_index", "left")
        .withColumn(
            "ltv_predicted",
            when(
                has_no_gaps, col("last_value") * product("growth").over(cohort_window)
            ),
        )
        .select(*COHORT_PERIOD_KEY, "growth", "ltv_predicted")
    )


def fit_quality(ltv: DataFrame) -> DataFrame:
    """Return each cohort's linear fit with its in-sample R-squared (1 for a constant series) and RMSE."""
    cohort_window = Window.partitionBy("cohort_month")
    slope = col("slope")
    intercept = col("intercept")
    # Use the residuals directly: the sum-of-squares shortcut suffers catastrophic cancellation for a close fit.
    mse = avg((_ltv_col() - intercept - slope * _period_col()) ** 2)
    r2 = when(F.min(_ltv_col()) == F.max(_ltv_col()), 1.0).otherwise(
        1 - try_divide(mse, var_pop(_ltv_col()))
    )
    metrics = {
        "slope": first(slope),
        "intercept": first(intercept),
        "r2": r2,
        "rmse": sqrt(mse),
    }
    return (
        ltv.withColumn(
            "slope", regr_slope(_ltv_col(), _period_col()).over(cohort_window)
        )
        .withColumn(
            "intercept", regr_intercept(_ltv_col(), _period_col()).over(cohort_window)
        )
        .groupBy("cohort_month")
        .agg(
            count("*").cast("int").alias("points"),
            *(F.round(x, 4).alias(name) for name, x in metrics.items()),
        )
        .filter(col("points") >= 2)
    )


def holdout_validation(
    ltv: DataFrame, holdout_period: int = OBSERVED_PERIODS - 1
) -> DataFrame:
    """Fit a line per cohort on the periods before ``holdout_period`` and compare its prediction with actual LTV."""
    training_period = when(_period_col() < holdout_period, _period_col())
    return (
        ltv.groupBy("cohort_month")
        .agg(
            count(training_period).cast("int").alias("train_points"),
            F.max(when(_period_col() == holdout_period, col("ltv_actual"))).alias(
                "ltv_actual"
            ),
            evaluate_polynomial(
                fit_line(training_period, _ltv_col()), lit(holdout_period)
            ).alias("ltv_predicted"),
        )
        .dropna()
        .withColumn("predicted_pct", percent(col("ltv_predicted"), col("ltv_actual")))
    )
