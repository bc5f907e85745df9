"""Tests that compare experiment inference with exact distributions and independent reference calculations."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from growthmill.plans.experiment import conversion, decision, inference, queries, report
from growthmill.plans.experiment.ingest import read_export
from growthmill.sources.csv_files import export_table
from growthmill.sources.tables import read_table
from tests.support import (
    assert_rows,
    make_df,
    list_output_tables,
    run_sql,
    sample_data_dir,
    write_tables,
)

VALID_TRIAL_FILTER = "test_group IN ('ad', 'psa') AND converted IS NOT NULL"


@pytest.fixture(params=["sample", "awkward"])
def data(request, awkward_data):
    return sample_data_dir("sf0.01") if request.param == "sample" else awkward_data


def arm_counts(data_dir):
    counts_sql = (
        f"SELECT count(*), count_if(converted) FROM ab_users WHERE {VALID_TRIAL_FILTER}"
    )
    return run_sql(data_dir, f"{counts_sql} GROUP BY test_group ORDER BY test_group")


def binomial_percentile(trials, rate, quantile):
    draws = np.random.default_rng(0).binomial(trials, rate, 200_000)
    return np.quantile(draws, quantile, method="inverted_cdf") / trials


def assert_interval(trials, rate, lower, upper, tails):
    assert (
        binomial_percentile(trials, rate, tails[0])
        <= lower
        <= binomial_percentile(trials, rate, tails[1])
    )
    assert (
        binomial_percentile(trials, rate, 1 - tails[1])
        <= upper
        <= binomial_percentile(trials, rate, 1 - tails[0])
    )


def exact_null_distribution(data_dir):
    """Return the probability of each possible conversion rate difference when group labels are permuted."""
    (n_ad, ad_conv), (n_psa, psa_conv) = arm_counts(data_dir)
    conv = ad_conv + psa_conv
    return {
        (conv - k) / n_ad
        - k
        / n_psa: math.comb(n_psa, k)
        * math.comb(n_ad, conv - k)
        / math.comb(n_ad + n_psa, conv)
        for k in range(conv + 1)
    }


def test_report_matches_reference_statistics(
    spark, data, tmp_path, stopped_while_writing
):
    export_path = export_table(spark, data, "ab_users")
    with stopped_while_writing("null_histogram"):
        report.run(spark, export_path, str(tmp_path), seed=3)
    (summary,) = report.run(spark, export_path, str(tmp_path), seed=3).collect()

    for arm, (users, conversions) in zip(conversion.ARMS, arm_counts(data)):
        assert (summary[f"{arm}_users"], summary[f"{arm}_rate"]) == (
            users,
            conversions / users,
        )
        assert_interval(
            users,
            conversions / users,
            summary[f"{arm}_lower"],
            summary[f"{arm}_upper"],
            (0.01, 0.04),
        )
    observed_diff = summary["ad_rate"] - summary["psa_rate"]
    exact_p = sum(
        p
        for x, p in exact_null_distribution(data).items()
        if abs(x) >= abs(observed_diff) - 1e-12
    )
    assert (summary["observed_diff"], summary["p_value"]) == (
        observed_diff,
        pytest.approx(exact_p, abs=0.03),
    )
    assert (
        summary["p_value"]
        == queries.permutation_test(spark, data, seed=3).first()["p_value"]
    )
    assert (
        summary["ad_lower"]
        == queries.bootstrap_ci(spark, data, seed=3)
        .orderBy("test_group")
        .first()["ci_lower"]
    )
    assert (
        len(list_output_tables(tmp_path)) == 13
        and spark.read.parquet(f"{tmp_path}/first_rows").count() == 5
    )


@pytest.mark.parametrize("segment", ["most_ads_day", "most_ads_hour"])
def test_segment_conversion_rates_and_confidence_intervals(spark, data, segment):
    outcomes = defaultdict(list)
    for row in run_sql(data, f"SELECT test_group, {segment}, converted FROM ab_users"):
        if None not in row and (
            segment == "most_ads_hour" or row[1] in conversion.WEEKDAYS
        ):
            outcomes[row[:2]].append(row[2])
    compute_rates = (
        conversion.conversion_by_day
        if segment == "most_ads_day"
        else conversion.conversion_by_hour
    )
    users_df = read_table(spark, data, "ab_users")
    actual = compute_rates(users_df, seed=1).collect()
    expected = [
        (*key, len(values), np.mean(values)) for key, values in outcomes.items()
    ]
    assert_rows([(*row[:2], row["users"], row["rate"]) for row in actual], expected)
    for row in actual:
        assert_interval(*row[-4:], tails=(0.005, 0.06))
    assert_rows(compute_rates(users_df.repartition(3), seed=1), actual)


def test_weekdays_are_sorted_from_monday(spark):
    days_df = queries.ab_conversion_by_day(spark, sample_data_dir("sf0.01")).filter(
        "test_group = 'ad'"
    )
    assert_rows(
        days_df.select("day_number", "most_ads_day"),
        enumerate(conversion.WEEKDAYS, start=1),
        ordered=True,
    )


def test_bootstrap_intervals_converge_with_more_replicates(spark, data):
    actual = queries.bootstrap_stability(spark, data).collect()
    assert sorted(row["replicates"] for row in actual) == sorted(
        [100, 500, 1_000, 5_000, 10_000] * 2
    )
    for _, replicates, users, rate, lower, upper in actual:
        expected = [
            binomial_percentile(users, rate, quantile) for quantile in (0.025, 0.975)
        ]
        tolerance = 12 * math.sqrt(rate * (1 - rate) / users / replicates) + 1 / users
        assert [lower, upper] == pytest.approx(expected, abs=tolerance)


def test_lift_interval_matches_row_level_bootstrap(spark):
    data_dir = sample_data_dir("sf0.01")
    rng = np.random.default_rng(0)
    ad_rates, psa_rates = (
        rng.choice(np.arange(n) < conv, (5_000, n)).mean(axis=1)
        for n, conv in arm_counts(data_dir)
    )
    lifts = 100 * (ad_rates - psa_rates)[psa_rates > 0] / psa_rates[psa_rates > 0]
    (actual,) = queries.ab_lift_interval(spark, data_dir).collect()
    for name, values in {"diff": ad_rates - psa_rates, "lift_pct": lifts}.items():
        cdf_at_bounds = [
            (values < actual[f"{name}_{bound}"]).mean() for bound in ("lower", "upper")
        ]
        assert cdf_at_bounds == pytest.approx([0.025, 0.975], abs=0.012)
    assert actual["share_meeting_target"] == pytest.approx(
        (lifts >= 10).mean(), abs=0.03
    )


def test_lift_interval_includes_resamples_with_zero_control_conversions(spark):
    rows = [("ad", i < 20) for i in range(100)] + [("psa", i < 1) for i in range(50)]
    users_df = make_df(spark, "test_group string, converted boolean", rows)
    actual = inference.lift_interval(users_df, seed=0).first()
    assert (actual["replicates"], actual["lift_pct_upper"]) == (5_000, math.inf)
    assert actual["unbounded_lifts"] / 5_000 == pytest.approx(0.98**50, abs=0.03)
    assert actual["share_meeting_target"] > 0.999


def test_campaign_decision_matches_exact_distributions(spark, data, tmp_path):
    (n_ad, ad_conv), (n_psa, psa_conv) = arm_counts(data)
    actual = decision.run(
        spark, data, str(tmp_path), revenue_per_conversion=40.0, cost_per_advert=0.01
    ).first()
    adverts_sql = f"SELECT sum(greatest(total_ads, 0)) FROM ab_users WHERE {VALID_TRIAL_FILTER} AND test_group = 'ad'"
    ((adverts,),) = run_sql(data, adverts_sql)
    uplift = ad_conv - n_ad * psa_conv / n_psa
    assert (*actual[:3], *actual[5:7]) == pytest.approx(
        (n_ad, adverts, uplift, uplift / ad_conv, adverts / uplift)
    )

    rng = np.random.default_rng(0)
    draws = (
        rng.binomial(n_ad, ad_conv / n_ad, 200_000)
        - n_ad * rng.binomial(n_psa, psa_conv / n_psa, 200_000) / n_psa
    )
    for bound, quantiles in {"lower": (0.01, 0.04), "upper": (0.96, 0.99)}.items():
        low, high = np.quantile(draws, quantiles)
        assert low - 1e-9 <= actual[f"attributable_{bound}"] <= high + 1e-9
    exact_p = sum(
        p
        for diff, p in exact_null_distribution(data).items()
        if diff >= uplift / n_ad - 1e-12
    )
    assert actual["p_value"] == pytest.approx(exact_p, abs=0.03)
    assert spark.read.parquet(f"{tmp_path}/verdict").first()[
        "adverts_convert_more"
    ] == (exact_p < 0.05)
    revenue, spend = 40 * uplift, 0.01 * adverts
    economics = spark.read.parquet(f"{tmp_path}/economics").first()
    assert economics[:3] == pytest.approx((revenue, spend, revenue / spend - 1))


def test_campaign_decision_is_null_without_control_group(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        ab_users=[
            (0, 0, "ad", True, 5, None, None),
            (1, 1, "ad", False, -2, None, None),
        ],
    )
    assert_rows(queries.ab_campaign_decision(spark, data_dir), [(2, 5, *[None] * 6)])


def test_null_histogram_matches_exact_distribution(spark, data):
    pmf = exact_null_distribution(data)
    bins = queries.permutation_null_histogram(spark, data).collect()
    assert [row["bin"] for row in bins] == list(range(1, 51))
    empirical_cdf = np.cumsum([row["replicate_count"] for row in bins]) / 5_000
    assert empirical_cdf[-1] == 1
    for row, cdf_value in zip(bins, empirical_cdf):
        lower, upper = (
            sum(p for x, p in pmf.items() if x < row["bin_hi"] + eps)
            for eps in (-1e-9, 1e-9)
        )
        assert lower - 0.03 <= cdf_value <= upper + 0.03


def test_exposure_test_matches_row_level_permutation(spark, data):
    exposures_sql = "SELECT total_ads FROM ab_users WHERE total_ads IS NOT NULL"
    ad, psa = (
        np.ravel(run_sql(data, f"{exposures_sql} AND test_group = '{arm}'"))
        for arm in conversion.ARMS
    )
    pooled = np.concatenate([ad, psa])
    rng = np.random.default_rng(0)
    sums = np.array(
        [rng.choice(pooled, len(psa), replace=False).sum() for _ in range(10_000)]
    )
    null_mean = pooled.mean() * len(psa)
    (actual,) = queries.permutation_test_exposure(spark, data).collect()
    assert actual[:3] == (len(ad), len(psa), pytest.approx(ad.mean() - psa.mean()))
    assert actual["p_value"] == pytest.approx(
        (abs(sums - null_mean) >= abs(psa.sum() - null_mean)).mean(), abs=0.03
    )


def test_chi_square_matches_contingency_table_calculation(spark, data):
    observed = np.array(
        [(conversions, users - conversions) for users, conversions in arm_counts(data)]
    )
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    statistic = ((observed - expected) ** 2 / expected).sum()
    p_value = math.erfc(math.sqrt(statistic / 2))
    assert_rows(
        queries.ab_chi_square(spark, data),
        [(*sum(arm_counts(data), ()), statistic, p_value)],
    )


def test_missing_arm_nulls_only_dependent_metrics(spark):
    users_df = make_df(
        spark,
        "test_group string, converted boolean",
        [("ad", True), ("ad", True), ("psa", None)],
    )
    permuted = inference.permute_outcomes(users_df, "converted", seed=1)
    summary_df = inference.summarize_test_results(
        inference.bootstrap_intervals(users_df, seed=1), permuted
    )
    assert_rows(summary_df, [(2, 0, 1.0, None, 1.0, 1.0, *[None] * 5)])


def test_zero_conversions_give_degenerate_null_distribution(spark):
    users_df = make_df(
        spark,
        "test_group string, converted boolean",
        [("ad", False), ("ad", False), ("psa", False)],
    )
    assert_rows(
        inference.permutation_test(users_df, "converted", seed=1), [(2, 1, 0.0, 1.0)]
    )
    assert_rows(inference.chi_square_test(users_df), [(2, 0, 1, 0, None, None)])
    histogram_df = inference.null_histogram(
        inference.permute_outcomes(users_df, "converted", seed=1)
    )
    assert_rows(histogram_df.filter("replicate_count > 0"), [(26, 0.0, 0.02, 5_000)])


def write_export_csv(
    tmp_path,
    *lines,
    header=",user id,test group,converted,total ads,most ads day,most ads hour",
):
    (tmp_path / "export.csv").write_text("\n".join([header, *lines, ""]))
    return str(tmp_path / "export.csv")


def test_read_export_keeps_numeric_labels_as_strings_and_casts_empty_columns(
    spark, tmp_path
):
    users_df = read_export(spark, write_export_csv(tmp_path, "0,5,007,True,,Monday,3"))
    assert [dtype for _, dtype in users_df.dtypes] == [
        "string",
        "boolean",
        "int",
        "string",
        "int",
    ]
    assert_rows(users_df, [("007", True, None, "Monday", 3)])


def test_read_export_rejects_invalid_types_and_missing_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="unexpected types.*total_ads"):
        read_export(spark, write_export_csv(tmp_path, "0,5,ad,True,many,Monday,3"))
    with pytest.raises(ValueError, match="lacks the columns"):
        read_export(spark, write_export_csv(tmp_path, "0,ad", header=",test group"))
