"""Streaming jobs for the click feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from growthmill.functions.dates import hour_start, week_start
from growthmill.functions.numbers import MONEY_TOTAL_TYPE, money_sum
from growthmill.operators.skew import (
    can_broadcast,
    spread_by_keys,
    preaggregate_hot_keys,
)
from growthmill.plans.billing import pricing
from growthmill.sources.stored import AggregateTable, StoredTable
from growthmill.sources.tables import SCHEMAS
from growthmill.streaming.distinct_log import DistinctLog
from growthmill.streaming.live_table import LiveTable
from growthmill.workspace import create_scratch_folder

JOB_DAY = ["job_id", "click_date"]
JOB_HOUR = ["job_id", "click_hour"]


class ClickRevenue(LiveTable):
    """Click counts and revenue per job and day. Late clicks are priced as of event time and update their event date.

    ``jobs`` and ``price_log`` must cover all incoming clicks, as billed clicks are never repriced. The price log is
    partitioned once by expiry week, so each batch can prune the weeks before its earliest click.
    """

    def __init__(
        self, spark: SparkSession, path: str, jobs: DataFrame, price_log: DataFrame
    ) -> None:
        super().__init__(spark, path)
        self.jobs = jobs
        price_table = StoredTable(
            spark,
            create_scratch_folder(spark, "prices"),
            f"{SCHEMAS['price_log']}, ends date",
            ["ends"],
        )
        price_table.replace(pricing.with_price_end_week(price_log), "log")
        self._prices = price_table.read()
        schema = f"job_id bigint, click_date date, click_count bigint, revenue {MONEY_TOTAL_TYPE}"
        self.table = AggregateTable(
            spark, f"{path}/revenue", schema, _sum_daily_totals, sort_by=["click_date"]
        )

    def apply(self, df: DataFrame, batch: str) -> None:
        (first_week,) = df.agg(week_start(F.min("date_time"))).first()
        price_log = self._prices.filter(
            col("ends").isNull() | (col("ends") >= first_week)
        )
        jobs = self.jobs
        clicked_job_ids = df.select("job_id").distinct()
        if not can_broadcast(price_log) and can_broadcast(clicked_job_ids):
            # Filter to the clicked jobs so a small batch does not shuffle the prices of every job.
            jobs = jobs.join(clicked_job_ids.toDF("id"), "id", "left_semi")
            price_log = price_log.join(clicked_job_ids, "job_id", "left_semi")
        self.table.upsert(
            pricing.daily_job_revenue(pricing.priced_clicks(df, jobs, price_log)), batch
        )


def _sum_daily_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*JOB_DAY).agg(
        F.sum("click_count").alias("click_count"), money_sum("revenue").alias("revenue")
    )


class DistinctClicks(LiveTable):
    """Deduplicated job clicks. Each is stored once, regardless of how often or how late it is redelivered."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._log = DistinctLog(
            spark, f"{path}/clicks", SCHEMAS["job_clicks"], "date_time"
        )
        self.table = self._log.table

    def apply(self, df: DataFrame, batch: str) -> None:
        self._log.add(df.filter(col("job_id").isNotNull()), batch)

    def read(self) -> DataFrame:
        return self._log.read()


def hourly_activity(clicks: DataFrame) -> DataFrame:
    """Count clicks and distinct clicked jobs per hour."""
    counts = clicks.select(
        "job_id",
        hour_start(col("date_time")).alias("click_hour"),
        lit(1).alias("click_count"),
    )
    if not can_broadcast(clicks):
        counts = spread_by_keys(
            preaggregate_hot_keys(counts, JOB_HOUR, "click_count"),
            JOB_HOUR,
            clicks.count(),
        )
    return counts.groupBy("click_hour").agg(
        F.sum("click_count").alias("click_count"),
        count_distinct("job_id").alias("job_count"),
    )
