"""Exact deduplication of an unbounded stream."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, to_date

from growthmill.operators.joins import join_null_safe
from growthmill.operators.reshaping import union_by_name
from growthmill.operators.skew import (
    can_broadcast,
    spread_by_keys,
    preaggregate_hot_keys,
)
from growthmill.sources.stored import StoredTable

DAY = "day"


class DistinctLog:
    """A stored table of deduplicated rows, partitioned by day and sorted by ``time_column``.

    Streaming ``dropDuplicates`` would either keep unbounded executor state or miss duplicates that arrive after the
    watermark, so the table itself serves as the deduplication state. Each batch reads only the affected day partitions
    and skips data outside its time range. Larger batches or histories increase the task count, not the task size.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, time_column: str
    ) -> None:
        self.table = StoredTable(
            spark,
            path,
            f"{schema}, {DAY} date",
            partition_by=[DAY],
            sort_by=[time_column],
        )
        self.time = time_column

    def add(self, df: DataFrame, batch: str) -> list[dt.date]:
        """Append previously unseen rows with a non-null event time, and return the dates present in the batch."""
        event_time = col(self.time)
        time_type = df.schema[self.time].dataType
        df = (
            df.filter(event_time.isNotNull())
            .withColumn(DAY, to_date(event_time))
            .select(*self.table.columns)
        )
        # Collect timestamps as strings to avoid conversion to Python's local time zone.
        time_bounds = F.min(event_time).cast("string"), F.max(event_time).cast("string")
        row_count, dates, min_ts, max_ts = df.agg(
            count("*"), collect_set(DAY), *time_bounds
        ).first()
        existing_df = self.table.read(batch, dates).filter(
            event_time.between(lit(min_ts).cast(time_type), lit(max_ts).cast(time_type))
        )
        is_broadcastable = can_broadcast(df)
        if is_broadcastable and not can_broadcast(existing_df):
            # Filter with a semi join so a small batch does not shuffle entire day partitions.
            existing_df = join_null_safe(existing_df, df, df.columns, "left_semi")
        incoming_df = preaggregate_hot_keys(
            df.withColumn("_seen", lit(0)), df.columns, "_seen"
        )
        combined_df = union_by_name(
            [incoming_df, existing_df.withColumn("_seen", lit(1))]
        )
        if not is_broadcastable:
            combined_df = spread_by_keys(
                combined_df, df.columns, row_count + existing_df.count()
            )
        deduplicated_df = combined_df.groupBy(*df.columns).agg(
            F.sum("_seen").alias("_seen")
        )
        self.table.append(deduplicated_df.filter(col("_seen") == 0), batch)
        return dates

    def added_by(self, batch: str) -> DataFrame:
        """Return the rows inserted by a batch."""
        return self.table.read_batch(batch).drop(DAY)

    def read(
        self, dates: Collection[dt.date] | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the stored rows, optionally limited to ``dates`` or to the snapshot ``before`` a batch."""
        return self.table.read(before, dates).drop(DAY)
