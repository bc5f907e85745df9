"""Subscription queries on a data directory containing ``subscription_events``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from growthmill.plans import DEFAULT_SEED, REPORTING_DAY
from growthmill.plans.subscriptions import (
    funnel,
    lateness,
    loading,
    recurring,
    refunds,
    report,
    state,
)
from growthmill.sources.tables import read_table
from growthmill.workspace import create_scratch_folder

LAST_FULL_MONTH = REPORTING_DAY.replace(day=1) - dt.timedelta(1)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscription_events")


def subscription_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the subscription report in a scratch directory and return its user summary."""
    return report.run(spark, data_dir, create_scratch_folder(spark, "subscriptions"))


def payment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event with its subscription's original transaction id and, for purchases, the renewal number."""
    return funnel.payment_funnel(_events(spark, data_dir))


def trial_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trial-to-paid conversion rate per product."""
    return state.trial_conversion(_events(spark, data_dir))


def renewal_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subscription retention and revenue per product and renewal number."""
    return funnel.renewal_retention(_events(spark, data_dir))


def bootstrap_revenue_ci(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute each product's mean revenue per purchase, with a 95% bootstrap confidence interval."""
    return funnel.purchase_value_intervals(_events(spark, data_dir), seed)


def subscription_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expiry and latest cancellation of every subscription."""
    return state.subscription_bounds(_events(spark, data_dir))


def active_subscriptions(
    spark: SparkSession, data_dir: str, today: dt.date = REPORTING_DAY
) -> DataFrame:
    """Return each user's current subscription among those not expired as of ``today``."""
    return state.active_subscriptions(_events(spark, data_dir), today)


def user_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's lifecycle milestones, revenue and current subscription, without writing the funnel."""
    return state.user_summary(_events(spark, data_dir))


def recurring_revenue_report(
    spark: SparkSession, data_dir: str, last_month: dt.date = LAST_FULL_MONTH
) -> DataFrame:
    """Run the recurring revenue report in a scratch directory and return the monthly revenue movements."""
    return recurring.run(
        spark, data_dir, create_scratch_folder(spark, "recurring"), last_month
    )


def refund_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each refunded transaction against its purchase."""
    return refunds.reconcile(_events(spark, data_dir))


def billing_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and revenue that each allowed lateness threshold would drop, per arrival date."""
    return lateness.losses_by_allowed_lateness(_events(spark, data_dir))


def subscription_events_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the events as monthly deliveries, load them in two runs, and return the monthly summary."""
    scratch_dir = create_scratch_folder(spark, "event-load")
    landing_dir = f"{scratch_dir}/inbox"
    loading.write_deliveries(_events(spark, data_dir), landing_dir)
    deliveries = loading.list_deliveries(spark, landing_dir)
    warehouse = loading.EventWarehouse(spark, f"{scratch_dir}/warehouse")
    warehouse.load(landing_dir, deliveries[: len(deliveries) // 2])
    warehouse.load(landing_dir)
    return warehouse.monthly_summary()
