"""Payment funnel: each event's position in its subscription, and retention at each renewal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_if,
    posexplode,
    spark_partition_id,
    when,
)

from growthmill.functions.numbers import money_sum, null_to_zero, rounded_percent
from growthmill.operators.ordered import (
    running_first,
    running_sum,
    with_running_aggregates,
)
from growthmill.operators.ranking import nulls_last
from growthmill.operators.resampling import bootstrap_mean_interval
from growthmill.plans.subscriptions.events import PURCHASE, SUBSCRIPTION_KEY, is_event


def with_funnel_position(events: DataFrame) -> DataFrame:
    """Add ``original_transaction_id`` from the subscription's first event, and ``renewal_number`` for purchases.

    Purchases are numbered from 1, including duplicates. Refunds never decrement the number.
    """
    aggregates = {
        "original_transaction_id": running_first(col("transaction_id")),
        "renewal_number": running_sum(when(is_event(PURCHASE), 1)),
    }
    order_by = ["event_timestamp", "transaction_id", *nulls_last("revenue_usd")]
    numbered_events = with_running_aggregates(
        events, SUBSCRIPTION_KEY, order_by, aggregates
    )
    return numbered_events.withColumn(
        "renewal_number", when(is_event(PURCHASE), col("renewal_number"))
    )


def payment_funnel(events: DataFrame) -> DataFrame:
    """Return every event with its funnel position, sorted by user and event time."""
    # The partition id breaks ties, so the sort can spread even a large group of identical events across tasks.
    order_by = [
        asc_nulls_last("uuid"),
        "event_timestamp",
        "transaction_id",
        "renewal_number",
        spark_partition_id(),
    ]
    return (
        with_funnel_position(events)
        .orderBy(*order_by)
        .select(
            *SUBSCRIPTION_KEY,
            "transaction_id",
            "original_transaction_id",
            "revenue_usd",
            "renewal_number",
        )
    )


def renewal_retention(events: DataFrame) -> DataFrame:
    """Compute subscription count, revenue and retention from the previous renewal, per product and renewal number."""
    renewal_number = col("renewal_number")
    is_current = col("ahead") == 0
    purchases = with_funnel_position(
        events.filter(is_event(PURCHASE)).dropna(subset=SUBSCRIPTION_KEY)
    )
    # Each purchase also feeds the next renewal's denominator. A lag would need a window spanning the longest history.
    return (
        purchases.select(
            "product_id",
            "revenue_usd",
            posexplode(array(renewal_number, renewal_number + 1)),
        )
        .toDF("product_id", "amount", "ahead", "renewal_number")
        .groupBy("product_id", "renewal_number")
        .agg(
            count_if(is_current).alias("subscriptions"),
            null_to_zero(money_sum(when(is_current, col("amount")))).alias(
                "revenue_usd"
            ),
            rounded_percent(count_if(is_current), count_if(~is_current)).alias(
                "retained_pct"
            ),
        )
        .filter(col("subscriptions") > 0)
    )


def purchase_value_intervals(events: DataFrame, seed: int) -> DataFrame:
    """Compute the mean purchase amount per product, with a 95% bootstrap confidence interval."""
    purchases = events.filter(is_event(PURCHASE) & col("product_id").isNotNull())
    intervals = bootstrap_mean_interval(
        purchases, ["product_id"], "revenue_usd", seed=seed
    )
    return intervals.withColumnsRenamed(
        {"row_count": "purchases", "mean": "mean_revenue"}
    )
