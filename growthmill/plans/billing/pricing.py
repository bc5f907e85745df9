"""Click pricing, revenue aggregation and price history.

Each click is priced using its job's latest price change at or before the click; timestamp ties take the highest price.
If there is no such change, or its price is null, fall back to the job's current price, never an older logged price.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    struct,
    to_date,
    when,
)

from growthmill.functions.dates import week_start
from growthmill.functions.numbers import money_sum, null_to_zero
from growthmill.operators.ordered import (
    asof_join,
    running_last,
    with_running_aggregates,
)
from growthmill.operators.reshaping import union_by_name

# Sort order for a job's events with the same timestamp: end of the old price, start of the new price, then clicks.
PRICE_ENDS, PRICE_STARTS, CLICK = range(3)


def price_all_clicks(
    clicks: DataFrame,
    jobs: DataFrame,
    price_log: DataFrame,
    once_per_instant: bool = False,
) -> DataFrame:
    """Price clicks like :func:`priced_clicks`, but keep clicks on unknown jobs with ``known_job`` set to false."""
    lookup_tables = {
        "job": jobs.select(col("id").alias("job_id"), "click_price", "category_id"),
        "logged": price_log.select("job_id", "date_time", "click_price"),
    }
    return asof_join(
        clicks, lookup_tables, ["job_id"], "date_time", once_per_instant
    ).select(
        *clicks.columns,
        "job.category_id",
        coalesce("logged.click_price", "job.click_price").alias("applied_click_price"),
        when(col("logged.click_price").isNotNull(), "log")
        .otherwise("job")
        .alias("price_source"),
        col("logged.date_time").alias("logged_at"),
        col("job").isNotNull().alias("known_job"),
    )


def priced_clicks(
    clicks: DataFrame,
    jobs: DataFrame,
    price_log: DataFrame,
    once_per_instant: bool = False,
) -> DataFrame:
    """Return the billing ledger: every click on a known job, with its category, price and price source.

    With ``once_per_instant``, clicks are deduplicated by job and timestamp.
    """
    ledger = price_all_clicks(
        clicks.filter(col("job_id").isNotNull()), jobs, price_log, once_per_instant
    )
    return ledger.filter("known_job").drop("known_job")


def aggregate_revenue(
    ledger: DataFrame, group_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Aggregate ``click_count`` and ``total_revenue`` per group. Revenue is null if no click has a price."""
    return ledger.groupBy(*group_cols).agg(
        count("*").alias("click_count"),
        money_sum("applied_click_price").alias("total_revenue"),
    )


def daily_job_revenue(ledger: DataFrame) -> DataFrame:
    """Aggregate ``click_count`` and ``revenue`` per job and day, treating null prices as 0."""
    daily_revenue = aggregate_revenue(
        ledger, ["job_id", to_date("date_time").alias("click_date")]
    )
    return daily_revenue.withColumn("revenue", null_to_zero("total_revenue")).drop(
        "total_revenue"
    )


def daily_category_outcomes(all_clicks: DataFrame) -> DataFrame:
    """Aggregate revenue from :func:`price_all_clicks` by day, category and ``unbilled`` reason (null if billed)."""
    unbilled_reason = when(~col("known_job"), "unknown_job").when(
        col("applied_click_price").isNull(), "no_price"
    )
    return aggregate_revenue(
        all_clicks,
        [
            to_date("date_time").alias("click_date"),
            "category_id",
            unbilled_reason.alias("unbilled"),
        ],
    )


def with_price_end_week(price_log: DataFrame) -> DataFrame:
    """Return the price log with an ``ends`` column: the week each price expires, or null if it is still current.

    Every change is emitted with its own week as the end week. The last change per job and week is emitted again with
    the week of the job's next change. This limits the window to one row per week, however often the price changes.
    """
    changes = price_log.withColumn("ends", week_start(col("date_time")))
    weekly_latest = changes.groupBy("job_id", "ends").agg(
        F.max(struct("date_time", "click_price")).alias("last")
    )
    next_change_week = lead("ends").over(Window.partitionBy("job_id").orderBy("ends"))
    return union_by_name(
        [
            changes,
            weekly_latest.select("job_id", "last.*", next_change_week.alias("ends")),
        ]
    )


def price_history(price_log: DataFrame, clicks: DataFrame) -> DataFrame:
    """Convert price changes to ``[valid_from, valid_to)`` intervals, each with its price and click count.

    Every event on a job's timeline is tagged with the start of the interval it belongs to or closes, so a single
    aggregation computes the price, end time and click count.
    """
    event_type = col("role")
    event_time = col("date_time")
    timeline = union_by_name(
        [
            price_log.withColumn("role", explode(lit([PRICE_ENDS, PRICE_STARTS]))),
            clicks.filter(col("job_id").isNotNull()).withColumn("role", lit(CLICK)),
        ]
    )
    running_aggs = {
        "valid_from": running_last(when(event_type == PRICE_STARTS, event_time))
    }
    return (
        with_running_aggregates(
            timeline, ["job_id"], [event_time, event_type], running_aggs
        )
        .dropna(subset="valid_from")
        .groupBy("job_id", "valid_from")
        .agg(
            F.min(when(event_type == PRICE_ENDS, event_time)).alias("valid_to"),
            F.max(when(event_type == PRICE_STARTS, col("click_price"))).alias(
                "click_price"
            ),
            count_if(event_type == CLICK).alias("click_count"),
        )
    )
