"""Actual LTV: the cumulative revenue of users grouped by first-purchase month.

LTV is a cohort total, not a per-user average. The LTV table has one row per cohort and month, so it stays small
regardless of event volume, and window functions over it are cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from growthmill.functions.dates import month_start, months_since
from growthmill.functions.numbers import MONEY_TOTAL_TYPE, money_sum, null_to_zero
from growthmill.operators.joins import lookup_join
from growthmill.operators.reshaping import count_rows
from growthmill.plans.subscriptions.events import PURCHASE, is_event

OBSERVED_PERIODS = 6
COHORT_PERIOD_KEY = ["cohort_month", "period_index"]
EVENT_COLUMNS = ["uuid", "event_timestamp", "revenue_usd"]


def get_first_purchases(events: DataFrame) -> DataFrame:
    """Return the first purchase timestamp, across all products, for each non-null ``uuid``."""
    purchases = events.filter(is_event(PURCHASE)).dropna(subset="uuid")
    return purchases.groupBy("uuid").agg(
        F.min("event_timestamp").alias("first_purchase_ts")
    )


def with_cohort_period(
    events: DataFrame, periods: int | None = OBSERVED_PERIODS
) -> DataFrame:
    """Add ``cohort_month`` and ``period_index`` to events that include their user's ``first_purchase_ts``.

    Keep events of any type at or after the first purchase, for ``periods`` calendar months (no limit if ``None``).
    """
    event_ts = col("event_timestamp")
    first_purchase_ts = col("first_purchase_ts")
    cohort_events = events.filter(event_ts >= first_purchase_ts).withColumns(
        {
            "cohort_month": month_start(first_purchase_ts),
            "period_index": months_since(event_ts, first_purchase_ts),
        }
    )
    return (
        cohort_events
        if periods is None
        else cohort_events.filter(col("period_index") < periods)
    )


def assign_cohorts(
    events: DataFrame,
    first_purchases: DataFrame,
    periods: int | None = OBSERVED_PERIODS,
) -> DataFrame:
    """Return buyers' events from their first purchase onward, with cohort and period columns."""
    return with_cohort_period(
        lookup_join(events.dropna(subset="uuid"), first_purchases, ["uuid"]), periods
    )


def with_cumulative_ltv(period_totals: DataFrame) -> DataFrame:
    """Add ``ltv_actual``, the running total of a cohort's ``period_revenue``."""
    cohort_window = Window.partitionBy("cohort_month").orderBy("period_index")
    return period_totals.withColumn(
        "ltv_actual", F.sum("period_revenue").over(cohort_window).cast(MONEY_TOTAL_TYPE)
    )


def cohort_ltv(events: DataFrame, periods: int | None = OBSERVED_PERIODS) -> DataFrame:
    """Compute revenue, total LTV and LTV per buyer for every cohort and period that has events."""
    first_purchases = get_first_purchases(events)
    period_totals = (
        assign_cohorts(events.select(*EVENT_COLUMNS), first_purchases, periods)
        .groupBy(*COHORT_PERIOD_KEY)
        .agg(null_to_zero(money_sum("revenue_usd")).alias("period_revenue"))
    )
    buyer_counts = count_rows(
        first_purchases,
        [month_start(col("first_purchase_ts")).alias("cohort_month")],
        "buyers",
    )
    return (
        with_cumulative_ltv(period_totals)
        .join(buyer_counts, "cohort_month", "left")
        .withColumn("ltv_per_buyer", col("ltv_actual").cast("double") / col("buyers"))
    )
