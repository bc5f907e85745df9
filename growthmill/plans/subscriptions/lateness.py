"""Analysis of late-arriving billing events, for choosing a watermark based on the data it would drop."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    make_dt_interval,
    to_date,
    when,
)

from growthmill.functions.numbers import money_sum, null_to_zero
from growthmill.operators.ordered import running_max_before, with_running_aggregates

ALLOWED_LATENESS_DAYS = (0, 1, 7, 30, 90)


def with_lateness(events: DataFrame) -> DataFrame:
    """Add ``lateness``: how far an event lags the maximum event time of all previously received events.

    Events with the same ``received_at`` are ordered by event time, so none is late relative to the others.
    """
    event_time = col("event_timestamp")
    df = with_running_aggregates(
        events,
        [],
        ["received_at", event_time],
        {"newest": running_max_before(event_time)},
    )
    return df.withColumn("lateness", greatest("newest", event_time) - event_time).drop(
        "newest"
    )


def losses_by_allowed_lateness(
    events: DataFrame, threshold_days: Sequence[int] = ALLOWED_LATENESS_DAYS
) -> DataFrame:
    """Compute late rows, late revenue and maximum lateness per arrival date and allowed lateness threshold."""
    lateness_df = with_lateness(
        events.select("received_at", "event_timestamp", "revenue_usd")
    )
    is_late = col("lateness") > make_dt_interval("allowance_days")
    return (
        lateness_df.withColumn("allowance_days", explode(lit(list(threshold_days))))
        .groupBy(to_date("received_at").alias("received_date"), "allowance_days")
        .agg(
            count("*").alias("received_rows"),
            count_if(is_late).alias("late_rows"),
            null_to_zero(money_sum(when(is_late, col("revenue_usd")))).alias(
                "late_revenue_usd"
            ),
            F.max("lateness").cast("bigint").alias("max_lateness_seconds"),
        )
    )
