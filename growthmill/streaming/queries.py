"""Queries that run each streaming job by replaying historical data as multiple micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthmill.sources.feeds import replay_table
from growthmill.sources.tables import read_tables
from growthmill.streaming.clicks import ClickRevenue, DistinctClicks, hourly_activity
from growthmill.streaming.experiment import ConversionMonitor
from growthmill.streaming.installs import FirstInstalls, InstallActivations
from growthmill.streaming.subscriptions import SubscriptionStates
from growthmill.workspace import create_scratch_folder


def _replay(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return replay_table(spark, data_dir, table_name).stream()


def stream_click_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks and revenue per job and day, billing clicks as they arrive."""
    job = ClickRevenue(
        spark,
        create_scratch_folder(spark, "stream"),
        *read_tables(spark, data_dir, "jobs", "price_log"),
    )
    return job.catch_up(_replay(spark, data_dir, "job_clicks"))


def stream_click_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly click and distinct job counts after deduplicating redelivered clicks."""
    job = DistinctClicks(spark, create_scratch_folder(spark, "stream"))
    return hourly_activity(job.catch_up(_replay(spark, data_dir, "job_clicks")))


def stream_first_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first install, accounting for late-arriving installs and newly contested IDs."""
    return FirstInstalls(spark, create_scratch_folder(spark, "stream")).catch_up(
        _replay(spark, data_dir, "installs")
    )


def stream_install_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every card activation that occurs within seven days after an install."""
    job = InstallActivations(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(
        _replay(spark, data_dir, "installs"), _replay(spark, data_dir, "cards")
    )


def stream_subscription_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's purchases, revenue, expiry and cancellation, updated incrementally from events."""
    job = SubscriptionStates(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(_replay(spark, data_dir, "subscription_events"))


def stream_ab_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arm's conversion rate and standard error after processing all experiment rows."""
    return ConversionMonitor(spark, create_scratch_folder(spark, "stream")).catch_up(
        _replay(spark, data_dir, "ab_users")
    )
