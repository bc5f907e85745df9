"""Reconciliation of refunds against their original purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, when

from growthmill.functions.numbers import money_sum, null_to_zero
from growthmill.plans.subscriptions.events import (
    PURCHASE,
    REFUND,
    is_event,
    value_for_events,
)


def reconcile(events: DataFrame) -> DataFrame:
    """Return purchase and refund counts, timestamps, amounts and a match ``status`` for each refunded transaction.

    Events are matched on transaction ID only, and redelivered events are deduplicated. Refund amounts are negative, so
    a negative ``net_usd`` means refunds exceed payments. Purchases and refunds are aggregated together to avoid a join.
    """
    net_amount = col("net_usd")
    status = (
        when(col("purchases") == 0, "no_purchase")
        .when(col("refunded_at") < col("purchased_at"), "before_purchase")
        .when(col("lacks_amount"), "unknown_amount")
        .when(net_amount < 0, "excess")
        .when(net_amount == 0, "full")
        .otherwise("partial")
    )
    deduplicated = (
        events.filter(is_event(PURCHASE, REFUND)).drop("received_at").distinct()
    )
    transactions = deduplicated.groupBy("transaction_id").agg(
        count_if(is_event(PURCHASE)).alias("purchases"),
        count_if(is_event(REFUND)).alias("refunds"),
        F.min(value_for_events("event_timestamp", PURCHASE)).alias("purchased_at"),
        F.min(value_for_events("event_timestamp", REFUND)).alias("refunded_at"),
        null_to_zero(money_sum(value_for_events("revenue_usd", PURCHASE))).alias(
            "paid_usd"
        ),
        null_to_zero(money_sum(value_for_events("revenue_usd", REFUND))).alias(
            "refunded_usd"
        ),
        null_to_zero(money_sum("revenue_usd")).alias("net_usd"),
        bool_or(col("revenue_usd").isNull()).alias("lacks_amount"),
    )
    return (
        transactions.filter(col("refunds") > 0)
        .withColumn("status", status)
        .drop("lacks_amount")
    )
