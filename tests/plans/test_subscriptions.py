"""Tests for the payment funnel and user summary, using hand-computed expectations, and for delivery loading."""

from __future__ import annotations

import numpy as np
import pytest

from growthmill.plans.subscriptions import loading, queries, report, sql
from growthmill.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    run_sql,
    sample_data_dir,
    write_tables,
)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    events = [
        ("one", 3, "2025-02-07", "purchase", 10, 7),
        ("one", 1, "2025-01-01", "trial", None, 7),
        ("two", 4, "2025-02-08", "cancellation", None, None),
        ("one", 2, "2025-01-09", "refund", -10, None),
        ("one", 2, "2025-01-08", "purchase", 10, 30),
    ]
    return write_tables(
        tmp_path_factory.mktemp("events"),
        subscription_events=[("u", *row, row[2]) for row in events],
    )


def test_funnel_is_chronological_and_refunds_do_not_decrement_renewal_number(
    spark, data
):
    funnel_df = queries.payment_funnel(spark, data).select(
        "original_transaction_id", "renewal_number"
    )
    assert_rows(
        funnel_df, [(1, None), (1, 1), (1, None), (1, 2), (4, None)], ordered=True
    )


def test_expiry_uses_max_period_across_events(spark, data):
    expected = [
        ("u", "one", "2025-03-09 00:00:00", None),
        ("u", "two", None, "2025-02-08 00:00:00"),
    ]
    assert_rows(queries.subscription_bounds(spark, data), expected)


def test_report_resumes_and_treats_null_expiry_as_current(
    spark, data, tmp_path, stopped_while_writing
):
    with stopped_while_writing("user_summary"):
        report.run(spark, data, str(tmp_path))
    summary_df = report.run(spark, data, str(tmp_path))
    assert_rows(
        summary_df.select("current_product_id", "total_purchases", "total_revenue_usd"),
        [("two", 2, 10)],
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/payment_funnel"), data, sql.PAYMENT_FUNNEL
    )


def test_revenue_intervals_match_row_level_bootstrap(spark, awkward_data):
    for data_dir in (sample_data_dir("sf0.01"), awkward_data):
        purchase_filter = (
            "event_name = 'purchase' AND product_id NOTNULL AND revenue_usd NOTNULL"
        )
        amounts_sql = "SELECT product_id, list(revenue_usd::DOUBLE ORDER BY revenue_usd) FROM subscription_events"
        amounts = dict(
            run_sql(
                data_dir, f"{amounts_sql} WHERE {purchase_filter} GROUP BY product_id"
            )
        )
        actual = queries.bootstrap_revenue_ci(spark, data_dir).collect()
        assert_rows(
            [row[:3] for row in actual],
            [(product, len(x), np.mean(x)) for product, x in amounts.items()],
        )
        for product, count, _, lower, upper in actual:
            means = (
                np.random.default_rng(0)
                .choice(amounts[product], (10_000, count))
                .mean(axis=1)
            )
            bounds = np.percentile(means, [1, 4, 96, 99]).round(9)
            assert (
                bounds[0] <= round(lower, 9) <= bounds[1]
                and bounds[2] <= round(upper, 9) <= bounds[3]
            )


def test_deliveries_load_exactly_once_in_any_order_or_batching(
    spark, awkward_data, tmp_path, stopped_while_writing
):
    landing_dir = str(tmp_path / "inbox")
    warehouse = loading.EventWarehouse(spark, str(tmp_path / "warehouse"))
    loading.write_deliveries(
        read_table(spark, awkward_data, "subscription_events"), landing_dir
    )
    warehouse.load(landing_dir, ["2025-02"])
    with stopped_while_writing("/ledger/"):
        warehouse.load(landing_dir, ["2024-01", "2024-07"])
    warehouse.load(landing_dir)
    warehouse.load(landing_dir, ["2024-07", "2025-02"])

    assert_matches_sql(
        warehouse.monthly_summary(), awkward_data, sql.MONTHLY_LOAD_SUMMARY
    )
    redelivered_df = warehouse.events.read().filter(
        "transaction_id = 2 AND event_name = 'purchase'"
    )
    assert_rows(redelivered_df.select("received_at"), [("2024-01-31 23:00:00",)])
    assert any(
        "event_month=2024-10-01" in path
        for path in warehouse.events.read().inputFiles()
    )
    expected_reason_counts = [
        ("missing_user", 3),
        ("missing_product", 2),
        ("unknown_event_name", 1),
    ]
    assert_rows(
        warehouse.quarantine.read().groupBy("reason").count(), expected_reason_counts
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_malformed_row_is_quarantined_with_raw_text(spark, tmp_path, multiline):
    # Synthetic data: one valid row and one with a non-numeric amount.
    valid, malformed = (
        f"u,one,1,2025-01-01 00:00:00,purchase,{usd},30,2025-01-01 00:00:00"
        for usd in (5, "five")
    )
    header = "uuid,product_id,transaction_id,event_timestamp,event_name,revenue_usd,period_days,received_at"
    delivery_dir = tmp_path / "inbox" / "delivery=007"
    delivery_dir.mkdir(parents=True)
    (delivery_dir / "events.csv").write_text(f"{header}\n{malformed}\n{valid}\n")
    for _ in range(2):
        summary_df = loading.run(
            spark, f"{tmp_path}/inbox", f"{tmp_path}/out", multiline
        )
        assert_rows(summary_df, [("2025-01-01", 1, 0, 1, 5)])
    (row,) = (
        loading.EventWarehouse(spark, f"{tmp_path}/out").quarantine.read().collect()
    )
    assert (row["delivery"], row["reason"], row["unreadable_text"]) == (
        "007",
        "unreadable_row",
        malformed,
    )
