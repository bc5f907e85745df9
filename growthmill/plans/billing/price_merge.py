"""Upsert the latest prices from the price log into the persisted jobs table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from growthmill.operators.changes import MERGE_ACTION, merge_rows
from growthmill.sources.stored import StoredTable
from growthmill.sources.tables import SCHEMAS


def get_latest_prices(price_log: DataFrame) -> DataFrame:
    """Return each job's latest price, breaking ties by highest price. Omit jobs whose latest price is null."""
    latest_changes = price_log.groupBy("job_id").agg(
        F.max(struct("date_time", "click_price")).alias("last")
    )
    return latest_changes.select(col("job_id").alias("id"), "last.click_price").dropna()


class JobPrices:
    """The persisted jobs table. The ``merge_action`` column records how the latest merge affected each row."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(
            spark, path, f"{SCHEMAS['jobs']}, {MERGE_ACTION} string"
        )

    def initialise(self, jobs: DataFrame) -> None:
        """Write the initial rows. This is a no-op if they have already been written."""
        self._table.replace(jobs.withColumn(MERGE_ACTION, lit(None)), "initial")

    def merge(self, price_log: DataFrame, batch_id: str) -> None:
        """Atomically upsert each job's latest price, so readers never see a partial update."""
        self._table.replace(
            merge_rows(self.read(), get_latest_prices(price_log), ["id"]), batch_id
        )

    def read(self) -> DataFrame:
        """Return the current snapshot of the jobs table."""
        return self._table.read()
