"""Tests for the acquisition metrics, using hand-computed expectations, and for the acquisition report."""

from __future__ import annotations

import datetime as dt

import pytest

from growthmill.plans import REPORTING_DAY
from growthmill.plans.acquisition import attribution, queries, report, sql
from tests.operators.test_components import reference_components
from tests.support import (
    assert_matches_sql,
    assert_rows,
    list_output_tables,
    run_sql,
    sample_data_dir,
    write_tables,
)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("acquisition"),
        installs=[
            *[(1, "a", "2025-01-01", "search", "ios")] * 3,
            (2, "a", "2025-01-03", "social", "ios"),
            (3, "b", "2025-01-01", "word of mouth", None),
            (4, "c", "2025-01-03", "search", "android"),
            (4, "d", "2025-01-03", "search", "android"),
            (5, "e", "2025-01-03", "search", "android"),
        ],
        cards=[
            *[("a", "2025-01-08", 100)] * 2,
            ("b", "2025-01-02", 50),
            ("e", "2025-01-02", 200),
        ],
        costs=[
            ("2025-01-01", "search", "ios", 4),
            ("2025-01-02", "social", "ios", 1),
            ("2025-01-03", "search", "ios", 1),
        ],
    )


def test_conversion_includes_duplicate_and_pre_install_cards(spark, data):
    expected = [("2025-01-01", 3, 3, 100), ("2025-01-03", 1, 1, 100)]
    assert_rows(queries.conversion_daily(spark, data), expected, ordered=True)
    assert_rows(queries.conversion_overall(spark, data), [(3, 2, "66.7")])


def test_cac_sorts_cohort_without_cards_last(spark, data):
    expected = [
        ("2025-01-03", 1, 1, 1),
        ("2025-01-01", 4, 2, 2),
        ("2025-01-02", 1, 0, None),
    ]
    assert_rows(queries.cac_by_cohort(spark, data), expected, ordered=True)


def test_roi_excludes_pre_install_cards_and_appends_total_row(spark, data):
    expected = [
        ("search", 5, 1, "-0.8"),
        ("social", 1, 0, -1),
        ("word of mouth", 0, "0.5", None),
        ("total", 6, "1.5", "-0.75"),
    ]
    assert_rows(queries.roi_by_source(spark, data), expected, ordered=True)


@pytest.mark.parametrize(("day", "cards"), [(12, 3), (13, 1)])
def test_ten_day_lookback_includes_both_endpoints(spark, data, day, cards):
    assert_rows(
        queries.recent_activations(spark, data, dt.date(2025, 1, day)), [(cards,)]
    )


def test_clean_installs_registers_view_and_is_idempotent(spark, awkward_data):
    cleaned_df = queries.clean_installs(spark, awkward_data)
    assert_rows(
        attribution.clean_installs(spark.table("installs_clean")), cleaned_df.collect()
    )


def test_identity_clusters_match_reference_connected_components(spark, awkward_data):
    for data_dir in (sample_data_dir("sf0.01"), awkward_data):
        edges = run_sql(
            data_dir,
            "SELECT a.user_id, b.user_id FROM installs a JOIN installs b USING (install_id)",
        )
        assert_rows(
            queries.install_identity_clusters(spark, data_dir),
            reference_components(edges),
        )


def test_approx_distinct_installers_are_close_to_exact_counts(spark, awkward_data):
    for data_dir in (sample_data_dir("sf0.01"), awkward_data):
        installs_sql = "SELECT traffic_source, installed_date, user_id FROM installs WHERE user_id IS NOT NULL"
        installs = run_sql(data_dir, installs_sql)
        estimates = queries.approx_distinct_installers(spark, data_dir).collect()
        assert_rows([row[:2] for row in estimates], {row[:2] for row in installs})
        for source, day, row_count, daily_users, cumulative_users in estimates:
            installs_to_date = [
                (date, user)
                for src, date, user in installs
                if src == source and date <= day
            ]
            daily_user_ids = [user for date, user in installs_to_date if date == day]
            assert row_count == len(daily_user_ids)
            assert daily_users == pytest.approx(
                len(set(daily_user_ids)), rel=0.02, abs=1
            )
            assert cumulative_users == pytest.approx(
                len({user for _, user in installs_to_date}), rel=0.02, abs=1
            )


def test_report_writes_each_table_once_after_interruption(
    spark, awkward_data, tmp_path, stopped_while_writing
):
    with stopped_while_writing("conversion_by_os"):
        report.run(spark, awkward_data, str(tmp_path), REPORTING_DAY)
    roi_df = report.run(spark, awkward_data, str(tmp_path), REPORTING_DAY)

    assert roi_df.collect()[-1]["traffic_source"] == "total"
    assert_matches_sql(spark.table("installs_clean"), awkward_data, sql.CLEAN_INSTALLS)
    assert_matches_sql(spark.table("cards_clean"), awkward_data, sql.CLEAN_CARDS)
    expected_duplicates = [
        ("installs", 19, 2, 3),
        ("cards", 12, 1, 1),
        ("costs", 7, 1, 1),
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/duplicates"), expected_duplicates)
    intermediate_tables = {
        "installs_clean",
        "cards_clean",
        "first_installs",
        "conversion_detail",
    }
    metric_tables = (
        list_output_tables(tmp_path)
        - intermediate_tables
        - {"duplicates", "install_id_conflicts"}
    )
    assert len(metric_tables) == 11
    for name in metric_tables:
        output_df = spark.read.parquet(f"{tmp_path}/{name}").drop("is_total")
        assert_matches_sql(output_df, awkward_data, getattr(sql, name.upper()))
