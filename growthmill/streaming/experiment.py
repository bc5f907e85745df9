"""Streaming job that monitors a running A/B experiment."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sqrt

from growthmill.plans.experiment.conversion import (
    ARMS,
    conversion_counts,
    filter_experiment_users,
)
from growthmill.sources.stored import StoredTable
from growthmill.streaming.live_table import LiveTable

CONVERSION_STATS_SCHEMA = "test_group string, users bigint, converted_users bigint, rate double, std_error double"


class ConversionMonitor(LiveTable):
    """Track each arm's conversion rate and standard error. Use ``table.read_batch`` for earlier snapshots."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.table = StoredTable(spark, f"{path}/figures", CONVERSION_STATS_SCHEMA)

    def stream_settings(self) -> Mapping[str, str]:
        """Use as many shuffle partitions as arms: rows are pre-aggregated, and extra state stores would stay empty."""
        return {"spark.sql.shuffle.partitions": str(len(ARMS))}

    def prepare(self, *streams: DataFrame) -> DataFrame:
        rate = col("rate")
        return conversion_counts(filter_experiment_users(*streams)).withColumn(
            "std_error", sqrt(rate * (1 - rate) / col("users"))
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self.table.replace(batch_df, batch_id)
