"""Tests for click billing, using hand-computed expectations, and for the billing report and price merge."""

from __future__ import annotations

import pytest

from growthmill.plans.billing import queries, report, sql
from growthmill.plans.billing.price_merge import JobPrices
from growthmill.sources.tables import read_tables
from tests.support import assert_matches_sql, assert_rows, write_tables


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("billing"),
        jobs=[(1, 9, 3), (2, 5, 4)],
        price_log=[(1, "2025-01-01 10:00", 2), (1, "2025-01-01 12:00", None)],
        job_clicks=[
            (job, f"2025-01-01 {hour:02}:00")
            for job, hour in [(1, 9), (1, 10), (1, 10), (1, 13), (2, 9), (7, 9)]
        ],
        categories=[
            (1, "top", None, None),
            (2, "middle", 1, "top"),
            (3, "leaf", 2, "middle"),
            (4, "lost", 99, None),
        ],
    )


def test_null_logged_price_falls_back_to_job_price_not_previous_price(spark, data):
    assert_rows(queries.click_revenue(spark, data), [(5, 9 + 2 + 2 + 9 + 5)])
    assert_rows(queries.click_revenue_ranked(spark, data), [(4, 9 + 2 + 9 + 5)])


def test_report_lists_categories_excluded_from_rollup(
    spark, data, tmp_path, stopped_while_writing
):
    with stopped_while_writing("total_revenue"):
        report.run(spark, data, str(tmp_path))
    assert_rows(report.run(spark, data, str(tmp_path)), [(1, "top", 22)])
    assert_rows(spark.read.parquet(f"{tmp_path}/total_revenue"), [(5, 27)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rootless_categories"),
        [(4, "missing_parent", 99)],
    )


def test_price_merge_is_atomic_and_idempotent(
    spark, awkward_data, tmp_path, stopped_while_writing
):
    jobs_df, price_log_df = read_tables(spark, awkward_data, "jobs", "price_log")
    prices = JobPrices(spark, str(tmp_path))
    prices.initialise(jobs_df)
    with stopped_while_writing("monday"):
        prices.merge(price_log_df, "monday")
    assert_rows(prices.read().drop("merge_action"), jobs_df.collect())

    prices.merge(price_log_df, "monday")
    merged_df = prices.read()
    assert_matches_sql(merged_df, awkward_data, sql.JOBS_AFTER_PRICE_MERGE)
    prices.merge(price_log_df, "tuesday")
    assert_rows(prices.read(), [(*row[:3], "unchanged") for row in merged_df.collect()])
