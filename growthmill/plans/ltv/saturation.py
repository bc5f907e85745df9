"""Forecast the level at which a cohort's LTV saturates.

The fit uses a cohort's full history, not just its first six months, because plateaus appear late. Every cohort uses
the same model and pooled prior. The prior fully determines a new cohort's curve and has less influence each month.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    greatest,
    lit,
    median,
    pandas_udf,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)

from growthmill.functions.dates import start_of_day, months_since
from growthmill.functions.numbers import percent
from growthmill.plans.ltv.cohorts import cohort_ltv
from growthmill.plans.ltv.forecast import FORECAST_HORIZON
from growthmill.plans.ltv.growth_curve import (
    FittedCurve,
    CurvePrior,
    estimate_prior,
    fit_curve,
)
from growthmill.workspace import materialize

# A cohort has plateaued once it reaches this fraction of its total growth.
PLATEAU_SHARE = 0.9

# Maximum relative standard error, based on the cohort's own history, for a ceiling to be flagged ``is_settled``.
MAX_CEILING_ERROR_PCT = 10.0


def build_cohort_histories(events: DataFrame, as_of_date: dt.date) -> DataFrame:
    """Build each cohort's ``history``: its month-end LTV for every month before that of ``as_of_date``.

    Events after ``as_of_date`` are ignored, and months without events are forward-filled. The current month's cohort
    has no complete month yet, so its only entry is its revenue to date.
    """
    cohorts = (
        cohort_ltv(
            events.where(
                col("event_timestamp") < start_of_day(as_of_date + dt.timedelta(1))
            ),
            periods=None,
        )
        .groupBy("cohort_month")
        .agg(collect_list(struct("period_index", "ltv_actual")).alias("cells"))
    )
    last_period = greatest(
        months_since(lit(as_of_date), col("cohort_month")) - 1, lit(0)
    )
    history = transform(
        sequence(lit(0), last_period),
        lambda period: array_max(
            F.filter("cells", lambda x: x["period_index"] <= period)
        )["ltv_actual"],
    )
    return cohorts.select(
        "cohort_month", history.cast("array<double>").alias("history")
    )


def estimate_pooled_prior(histories: DataFrame) -> CurvePrior:
    """Estimate a prior from the median across cohorts of each period's revenue relative to the first month."""
    history = col("history")
    period = col("period")
    period_ltv = histories.where(history[0] > 0).select(
        history, posexplode(history).alias("period", "ltv")
    )
    median_increment = median((col("ltv") - history[period - 1]) / history[0])
    # Safe to collect: one row per month of the oldest cohort's history.
    increments = [
        value
        for _, value in sorted(
            period_ltv.where(period > 0).groupBy(period).agg(median_increment).collect()
        )
    ]
    return estimate_prior(np.cumsum([1.0, *increments]))


def saturation_forecast(
    histories: DataFrame, horizon: int = FORECAST_HORIZON
) -> DataFrame:
    """Return one row per cohort with its fitted curve parameters and saturation forecast.

    ``ltv_ceiling`` is the curve's asymptote, and ``reached_pct`` is the percentage of it earned so far.
    ``ceiling_error_pct`` is its relative standard error based on the cohort's own history; if ``is_settled`` is false,
    the ceiling relies on the pooled prior. ``plateau_period`` is the period in which growth is 90% complete, and
    ``ltv_predicted`` is the forecast ``horizon`` months after the history ends.
    """
    histories = materialize(histories)
    prior = estimate_pooled_prior(histories)

    @pandas_udf(", ".join(f"{name} double" for name in FittedCurve._fields))
    def fit_curve_udf(series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([fit_curve(values, prior) for values in series])

    num_points = size("history")
    latest_ltv = element_at("history", -1)
    growth, half_period, steepness, rmse, std_error = (
        col("fit")[name].alias(name) for name in FittedCurve._fields
    )
    ceiling = col("history")[0] + growth
    plateau_period = ceil(
        half_period * (PLATEAU_SHARE / (1 - PLATEAU_SHARE)) ** (1 / steepness)
    )
    error_pct = percent(std_error, F.abs(ceiling))
    return histories.withColumn("fit", fit_curve_udf("history")).select(
        "cohort_month",
        num_points.alias("points"),
        latest_ltv.alias("ltv_latest"),
        F.round(ceiling, 2).alias("ltv_ceiling"),
        error_pct.alias("ceiling_error_pct"),
        coalesce(error_pct <= MAX_CEILING_ERROR_PCT, lit(False)).alias("is_settled"),
        percent(latest_ltv, ceiling).alias("reached_pct"),
        when(growth == 0, 0)
        .otherwise(plateau_period)
        .try_cast("int")
        .alias("plateau_period"),
        (
            ceiling
            - growth / (1 + ((num_points - 1 + horizon) / half_period) ** steepness)
        ).alias("ltv_predicted"),
        half_period,
        steepness,
        rmse,
    )
