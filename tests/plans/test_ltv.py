"""Tests for lifetime value (LTV): a hand-computed report, the saturation fit and the incremental refresh."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, size

from growthmill.plans import REPORTING_DAY
from growthmill.plans.ltv import (
    cohorts,
    forecast,
    matrices,
    queries,
    report,
    saturation,
)
from growthmill.plans.ltv.incremental import LtvStore
from growthmill.sources.csv_files import export_table
from growthmill.sources.tables import read_table
from tests.support import assert_rows, make_df, sample_data_dir, write_tables

LTV_SCHEMA = "cohort_month date, period_index int, ltv_actual decimal(22,2)"
HISTORY_SCHEMA = "cohort_month date, history array<double>"


def test_report_for_single_customer(spark, tmp_path, stopped_while_writing):
    payments = {"2025-01-31": 10, "2025-02-01": 10, "2025-03-01": 40}
    events = [
        ("u", "one", 1, day, "purchase", amount, 30, day)
        for day, amount in payments.items()
    ]
    export_path = export_table(
        spark,
        write_tables(tmp_path / "in", subscription_events=events),
        "subscription_events",
    )
    with stopped_while_writing("fit_quality"):
        report.run(spark, export_path, f"{tmp_path}/out")
    combined_df = report.run(spark, export_path, f"{tmp_path}/out").drop("cohort_month")

    expected_forecast = [(period, None, 5.0 + 25 * period) for period in range(3, 9)]
    assert_rows(
        combined_df,
        [(0, 10, None), (1, 20, None), (2, 60, None), *expected_forecast],
        ordered=True,
    )
    for name, row in {
        "fit_quality": (3, 25.0, 5.0, round(25 / 28, 4), round(math.sqrt(50), 4)),
        "actual_matrix": (10.0, 20.0, 60.0, 0.0, 0.0, 0.0),
        "forecast_matrix": (155.0, 180.0, 205.0, 0.0, 0.0, 0.0),
        "actual_matrix_percent": (100.0, 200.0, 600.0, 0.0, 0.0, 0.0),
        "forecast_matrix_percent": (1550.0, 1800.0, 2050.0, 0.0, 0.0, 0.0),
    }.items():
        assert_rows(
            spark.read.parquet(f"{tmp_path}/out/{name}"), [("2025-01-01", *row)]
        )


def test_heat_map_labels_round_half_to_even(spark):
    ltv_df = make_df(
        spark,
        LTV_SCHEMA,
        [("2025-01-01", period, ltv) for period, ltv in enumerate([200, 225, 227, 1])],
    )
    cells_df = matrices.heat_map_cells(
        matrices.ltv_matrix(forecast.actual_and_forecast(ltv_df))
    )
    assert [row["label"] for row in cells_df.orderBy("period_index").take(5)] == [
        "100%",
        "112%",
        "114%",
        "",
        "",
    ]


def test_forecast_horizon_must_be_positive(spark):
    with pytest.raises(ValueError, match="horizon"):
        forecast.linear_forecast(make_df(spark, LTV_SCHEMA, []), horizon=0)


@pytest.mark.parametrize(
    ("half_period", "steepness", "months"),
    [
        (2.0, 1.2, 10),
        (6.0, 3.5, 10),
        (8.0, 1.0, 10),
        (0.3, 1.0, 12),
        (40.0, 2.0, 60),
        (3.0, 0.6, 24),
        (5.0, 9.0, 12),
    ],
)
def test_saturation_fit_recovers_known_curve_parameters(
    spark, half_period, steepness, months
):
    period_powers = np.arange(months + 6.0) ** steepness
    curve = 1_000 + 4_000 * period_powers / (period_powers + half_period**steepness)
    histories_df = make_df(
        spark, HISTORY_SCHEMA, [("2025-01-01", curve[:months].tolist())]
    )
    df = saturation.saturation_forecast(histories_df).select(
        "ltv_ceiling", "ltv_predicted", "half_period", "steepness"
    )
    assert tuple(df.first()) == pytest.approx(
        (5_000, curve[-1], half_period, steepness), rel=0.01
    )


def test_recent_cohorts_use_mature_cohort_curve_and_are_not_settled(spark):
    history = [100 + 200 * period / (period + 2) for period in range(12)]
    cohort_histories = [
        ("2024-01-01", history),
        ("2024-11-01", history[:3]),
        ("2025-01-01", [50.0]),
    ]
    fits = sorted(
        saturation.saturation_forecast(
            make_df(spark, HISTORY_SCHEMA, cohort_histories)
        ).collect()
    )
    assert [row["ltv_ceiling"] for row in fits] == pytest.approx(
        [300, 300, 150], rel=0.01
    )
    assert [row["is_settled"] for row in fits] == [True, False, False]


def test_forecast_covers_all_cohorts_and_ignores_future_dated_events(spark):
    events_df = read_table(spark, sample_data_dir("sf0.01"), "subscription_events")
    future_events = [
        (user, "p", 1, "2027-01-01", "purchase", 5, 30, "2025-01-01")
        for user in (None, "someone")
    ]
    baseline, with_future_events = (
        saturation.saturation_forecast(
            saturation.build_cohort_histories(df, REPORTING_DAY)
        ).collect()
        for df in (
            events_df,
            events_df.union(make_df(spark, "subscription_events", future_events)),
        )
    )
    assert_rows(with_future_events, baseline)
    assert_rows(
        cohorts.cohort_ltv(events_df).select("cohort_month").distinct(),
        [row[:1] for row in baseline],
    )
    assert str(max(baseline)["cohort_month"]) == "2025-02-01" and all(
        row["ltv_ceiling"] > 0 for row in baseline
    )


@pytest.mark.parametrize("months", [3, 4, 5])
def test_six_month_forecast_from_short_history_is_within_20_percent(spark, months):
    events_df = read_table(spark, sample_data_dir("sf0.1"), "subscription_events")
    histories = dict(
        saturation.build_cohort_histories(events_df, REPORTING_DAY).collect()
    )
    held_out = {
        cohort: history[months + 5]
        for cohort, history in histories.items()
        if months + 6 <= len(history) < 15
    }
    training = [
        (cohort, history[:months] if cohort in held_out else history)
        for cohort, history in histories.items()
    ]
    forecasts_df = saturation.saturation_forecast(
        make_df(spark, HISTORY_SCHEMA, training)
    )
    predicted_df = forecasts_df.filter(col("cohort_month").isin(*held_out))
    assert len(held_out) >= 4
    assert dict(
        predicted_df.select("cohort_month", "ltv_predicted").collect()
    ) == pytest.approx(held_out, rel=0.2)


def test_saturation_fit_outperforms_linear_fit_on_held_out_months(spark):
    events_df = read_table(spark, sample_data_dir("sf0.1"), "subscription_events")
    histories_df = saturation.build_cohort_histories(events_df, REPORTING_DAY)
    mature_df = histories_df.filter(size("history") >= 13)
    training_df = mature_df.withColumn(
        "history", F.slice("history", 1, size("history") - 6)
    )
    predicted = dict(
        saturation.saturation_forecast(training_df)
        .select("cohort_month", "ltv_predicted")
        .collect()
    )
    saturation_errors, linear_errors = [], []
    for cohort, history in mature_df.collect():
        linear_fit = np.polyfit(range(len(history) - 6), history[:-6], 1)
        saturation_errors.append(abs(predicted[cohort] / history[-1] - 1))
        linear_errors.append(
            abs(np.polyval(linear_fit, len(history) - 1) / history[-1] - 1)
        )
    assert len(saturation_errors) >= 5
    assert np.median(saturation_errors) < min(0.2, np.median(linear_errors))


def test_saturation_forward_fills_inactive_months_and_handles_zero_revenue_cohort(
    spark, awkward_data
):
    df = saturation.build_cohort_histories(
        read_table(spark, awkward_data, "subscription_events"), REPORTING_DAY
    )
    january_history = [20.0, 10.0, 22.5, 22.5, 22.5, 22.0, *[25.0] * 7]
    later_cohorts = [
        ("2024-05-01", [0.0] * 9),
        ("2024-09-01", [2.0] * 5),
        ("2024-10-01", [6.0, 7.0, 23.0, 23.0]),
    ]
    assert_rows(
        df.filter("cohort_month < '2025-02-01'"),
        [("2024-01-01", january_history), *later_cohorts],
    )
    fits = {
        str(row["cohort_month"]): row
        for row in queries.ltv_saturation_forecast(spark, awkward_data).collect()
    }
    assert (fits["2024-05-01"]["ltv_ceiling"], fits["2024-05-01"]["reached_pct"]) == (
        0.0,
        None,
    )
    assert fits["2024-09-01"]["ltv_ceiling"] == pytest.approx(2.0)


def test_out_of_order_refreshes_match_full_recompute(
    spark, awkward_data, tmp_path, stopped_while_writing
):
    events_df = read_table(spark, sample_data_dir("sf0.001"), "subscription_events")
    events_df = events_df.union(read_table(spark, awkward_data, "subscription_events"))
    first_df, second_df, third_df = (
        events_df.filter(pmod(F.hash("received_at"), lit(3)) == i) for i in range(3)
    )
    store = LtvStore(spark, str(tmp_path))
    store.refresh(first_df, "first")
    with stopped_while_writing("/ltv/", "second"):
        store.refresh(second_df, "second")
    with pytest.raises(RuntimeError, match="Finish the stopped refresh 'second'"):
        store.refresh(third_df, "third")
    for batch_df, batch_id in [
        (second_df, "second"),
        (third_df, "third"),
        (second_df, "second"),
    ]:
        store.refresh(batch_df, batch_id)
    columns = [*cohorts.COHORT_PERIOD_KEY, "period_revenue", "ltv_actual"]
    assert_rows(
        store.read().select(columns),
        cohorts.cohort_ltv(events_df).select(columns).collect(),
    )
