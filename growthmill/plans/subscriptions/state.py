"""Current state per subscription and per user. All results are aggregates, so they do not depend on event order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    min_by,
    struct,
    when,
)

from growthmill.functions.dates import add_days, start_of_day
from growthmill.functions.numbers import money_sum, rounded_percent
from growthmill.operators.ranking import first_per_key, nulls_last
from growthmill.plans.subscriptions.events import (
    CANCELLATION,
    PURCHASE,
    REFUND,
    SUBSCRIPTION_KEY,
    TRIAL,
    is_event,
    value_for_events,
)


def subscription_state(events: DataFrame) -> DataFrame:
    """Aggregate lifecycle timestamps and totals per subscription. ``events`` may be a streaming DataFrame.

    The expiration time is the latest trial or purchase timestamp plus the longest trial or purchase period. The two
    may come from different events. Cancellations and refunds do not affect the expiration time.
    """
    time_column = "event_timestamp"
    expiration_time = add_days(
        F.max(value_for_events(time_column, TRIAL, PURCHASE)),
        F.max(value_for_events("period_days", TRIAL, PURCHASE)),
    )
    return events.groupBy(*SUBSCRIPTION_KEY).agg(
        F.min(struct(time_column, "transaction_id"))["transaction_id"].alias(
            "original_transaction_id"
        ),
        count_if(is_event(PURCHASE)).alias("purchases"),
        money_sum(value_for_events("revenue_usd", PURCHASE, REFUND)).alias(
            "net_revenue_usd"
        ),
        expiration_time.alias("expiration_time"),
        F.max(value_for_events(time_column, CANCELLATION)).alias("cancellation_time"),
        F.min(value_for_events(time_column, TRIAL)).alias("trial_started_time"),
        F.min(value_for_events(time_column, PURCHASE)).alias("first_purchase_time"),
        F.max(value_for_events(time_column, PURCHASE)).alias("last_purchase_time"),
        F.max(value_for_events(time_column, REFUND)).alias("refund_time"),
    )


def subscription_bounds(events: DataFrame) -> DataFrame:
    """Return the expiration time and latest cancellation time of each subscription."""
    return subscription_state(events).select(
        *SUBSCRIPTION_KEY, "expiration_time", "cancellation_time"
    )


def active_subscriptions(events: DataFrame, today: dt.date) -> DataFrame:
    """Return each user's latest-expiring subscription, if it expires after the start of ``today``."""
    active = subscription_bounds(events.dropna(subset="uuid")).filter(
        col("expiration_time") > start_of_day(today)
    )
    current_subscriptions = first_per_key(
        active, ["uuid"], [desc("expiration_time"), asc_nulls_last("product_id")]
    )
    return current_subscriptions.withColumnRenamed("product_id", "current_product_id")


def trial_conversion(events: DataFrame) -> DataFrame:
    """Compute trial-to-paid conversion per product. A purchase at or after the trial start counts as a conversion."""
    trials = subscription_state(events.dropna(subset=SUBSCRIPTION_KEY)).filter(
        col("trial_started_time").isNotNull()
    )
    paid_count = count_if(col("last_purchase_time") >= col("trial_started_time"))
    return trials.groupBy("product_id").agg(
        count("*").alias("trials"),
        paid_count.alias("paid"),
        rounded_percent(paid_count, count("*")).alias("conversion_pct"),
    )


def user_summary(events: DataFrame) -> DataFrame:
    """Return each user's lifecycle timestamps, net revenue and current subscription, which may have expired.

    The current subscription is the one with the latest expiration time; a null expiration time ranks first.
    Events with a null user ID are grouped into a single row with no current subscription.
    """
    expiration_sort_key = start_of_day(dt.date(1970, 1, 1)) - col("expiration_time")
    current_subscription = min_by(
        when(
            col("uuid").isNotNull(),
            struct("product_id", "expiration_time", "cancellation_time"),
        ),
        struct(expiration_sort_key, *nulls_last("product_id")),
    )
    return (
        subscription_state(events)
        .groupBy("uuid")
        .agg(
            current_subscription["product_id"].alias("current_product_id"),
            F.min("trial_started_time").alias("trial_started_time"),
            F.min("first_purchase_time").alias("first_purchase_time"),
            F.max("last_purchase_time").alias("last_purchase_time"),
            F.sum("purchases").alias("total_purchases"),
            money_sum("net_revenue_usd").alias("total_revenue_usd"),
            current_subscription["expiration_time"].alias("expiration_time"),
            current_subscription["cancellation_time"].alias("cancellation_time"),
            F.max("refund_time").alias("refund_time"),
        )
    )
