"""Monthly recurring revenue (MRR): subscription revenue normalized to 30 days, and its month-over-month movements.

MRR is measured at the start of each month. A purchase contributes for the length of its billing period. If purchases
of the same product overlap, only the latest counts, with ties broken by the highest rate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    datediff,
    explode,
    expr,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from growthmill.functions.dates import add_days, month_start
from growthmill.functions.numbers import money_ratio, money_sum, null_to_zero
from growthmill.operators.reshaping import union_by_name
from growthmill.plans.subscriptions.events import PURCHASE, SUBSCRIPTION_KEY, is_event
from growthmill.sources.reports import ReportFolder
from growthmill.sources.tables import read_table, table_path

DAYS_PER_MONTH = 30


def filter_paid_purchases(events: DataFrame) -> DataFrame:
    """Return purchases with positive revenue, a positive billing period and a non-null user ID."""
    is_paid = is_event(PURCHASE) & (col("revenue_usd") > 0) & (col("period_days") > 0)
    return events.filter(is_paid).dropna(subset="uuid")


def compute_user_monthly_mrr(
    purchases: DataFrame, first_month: Column, last_month: Column
) -> DataFrame:
    """Compute ``opening_mrr`` and ``closing_mrr`` per user for each month in the range where either is positive."""
    event_time = col("event_timestamp")
    snapshot_date = col("instant")
    cutoff_date = add_months(last_month, 1)
    # Cap the period just past the cutoff: later dates are not needed, and an extreme period could overflow.
    period_end = add_days(
        event_time, least(col("period_days"), datediff(cutoff_date, event_time) + 1)
    )
    months = sequence(
        month_start(event_time), month_start(period_end), expr("INTERVAL 1 MONTH")
    )
    monthly_rate = money_ratio(col("revenue_usd") * DAYS_PER_MONTH, col("period_days"))
    subscription_rates = (
        purchases.filter(to_date(event_time) <= cutoff_date)
        .withColumn("instant", explode(months))
        .filter(
            (snapshot_date.cast("timestamp_ntz") >= event_time)
            & (snapshot_date.cast("timestamp_ntz") < period_end)
        )
        .groupBy(*SUBSCRIPTION_KEY, snapshot_date)
        .agg(
            F.max(struct(event_time, monthly_rate.alias("rate")))["rate"].alias("rate")
        )
    )
    is_opening = col("report_month") == snapshot_date
    return (
        subscription_rates.withColumn(
            "report_month", explode(array(add_months(snapshot_date, -1), snapshot_date))
        )
        .filter(
            (col("rate") > 0) & col("report_month").between(first_month, last_month)
        )
        .groupBy("uuid", "report_month")
        .agg(
            _sum_amount_if(col("rate"), is_opening).alias("opening_mrr"),
            _sum_amount_if(col("rate"), ~is_opening).alias("closing_mrr"),
        )
    )


def compute_mrr_movements(
    user_mrr: DataFrame, first_month: Column, last_month: Column
) -> DataFrame:
    """Break down the change from opening to closing MRR for each month from ``first_month`` to ``last_month``."""
    opening = col("opening_mrr")
    closing = col("closing_mrr")
    # Each user has one row per month, so the window partition size is bounded by the number of months.
    is_first_month = col("report_month") == F.min("report_month").over(
        Window.partitionBy("uuid")
    )
    months = when(
        first_month <= last_month,
        sequence(first_month, last_month, expr("INTERVAL 1 MONTH")),
    )
    month_spine = user_mrr.sparkSession.range(1, numPartitions=1).select(
        explode(months).alias("report_month")
    )
    is_retained = (opening > 0) & (closing > 0)
    return (
        union_by_name([user_mrr.withColumn("is_first", is_first_month), month_spine])
        .groupBy("report_month")
        .agg(
            _sum_amount_if(opening, opening > 0).alias("opening_mrr"),
            _sum_amount_if(closing, (opening == 0) & col("is_first")).alias("new_mrr"),
            _sum_amount_if(closing, (opening == 0) & ~col("is_first")).alias(
                "reactivated_mrr"
            ),
            _sum_amount_if(closing - opening, is_retained & (closing > opening)).alias(
                "expansion_mrr"
            ),
            _sum_amount_if(opening - closing, is_retained & (closing < opening)).alias(
                "contraction_mrr"
            ),
            _sum_amount_if(opening, closing == 0).alias("churned_mrr"),
            _sum_amount_if(closing, closing > 0).alias("closing_mrr"),
            count_if(closing > 0).alias("subscribers"),
            count_if(closing == 0).alias("churned_users"),
        )
    )


def run(
    spark: SparkSession, input_dir: str, output_dir: str, last_month: dt.date
) -> DataFrame:
    """Write per-user monthly MRR and MRR movements through the month of ``last_month``, and return the movements."""
    report = ReportFolder(
        spark,
        output_dir,
        [table_path(input_dir, "subscription_events")],
        last_month=last_month,
    )
    purchases = filter_paid_purchases(
        read_table(spark, input_dir, "subscription_events")
    )
    (first_month,) = purchases.agg(month_start(F.min("event_timestamp"))).first()
    month_range = lit(first_month).cast("date"), lit(last_month.replace(day=1))
    user_mrr = report.write(
        "user_months", lambda: compute_user_monthly_mrr(purchases, *month_range)
    )
    return report.write(
        "movements", lambda: compute_mrr_movements(user_mrr, *month_range)
    ).orderBy("report_month")


def _sum_amount_if(amount: Column, condition: Column) -> Column:
    return null_to_zero(money_sum(when(condition, amount)))
