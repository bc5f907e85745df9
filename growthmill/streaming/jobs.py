"""Registry and runner for starting streaming jobs by name on the feeds in a data directory."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from growthmill.sources.feeds import FILES_PER_BATCH, Feed
from growthmill.sources.tables import read_tables, table_path
from growthmill.streaming.clicks import ClickRevenue, DistinctClicks
from growthmill.streaming.experiment import ConversionMonitor
from growthmill.streaming.installs import FirstInstalls, InstallActivations
from growthmill.streaming.live_table import LiveTable
from growthmill.streaming.subscriptions import SubscriptionStates


class LiveJob(NamedTuple):
    """A live table factory with its streaming inputs (``feeds``) and static inputs (``tables``)."""

    build: Callable[..., LiveTable]
    feeds: tuple[str, ...]
    tables: tuple[str, ...] = ()


LIVE_JOBS = {
    "click-revenue": LiveJob(ClickRevenue, ("job_clicks",), ("jobs", "price_log")),
    "distinct-clicks": LiveJob(DistinctClicks, ("job_clicks",)),
    "first-installs": LiveJob(FirstInstalls, ("installs",)),
    "install-activations": LiveJob(InstallActivations, ("installs", "cards")),
    "subscription-states": LiveJob(SubscriptionStates, ("subscription_events",)),
    "conversion-monitor": LiveJob(ConversionMonitor, ("ab_users",)),
}


def run(
    spark: SparkSession,
    job: str,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Start or resume a streaming job on directories of incoming files, and return its table once it stops."""
    build, feeds, tables = LIVE_JOBS[job]
    live_table = build(spark, output_dir, *read_tables(spark, input_dir, *tables))
    streams = (
        Feed(spark, table_path(input_dir, name), name, files_per_batch).stream()
        for name in feeds
    )
    live_table.start(*streams, every=every).awaitTermination()
    return live_table.read()
