"""Incremental ingestion of CSV deliveries of billing events into a table partitioned by event month."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from growthmill.functions.dates import month_start, year_month
from growthmill.functions.numbers import money_sum, null_to_zero
from growthmill.operators.reshaping import union_by_name
from growthmill.plans.subscriptions.events import EVENT_NAMES, is_event
from growthmill.sources import files
from growthmill.sources.csv_files import read_csv, write_csv
from growthmill.sources.stored import KeyedTable, StoredTable
from growthmill.sources.tables import SCHEMAS
from growthmill.workspace import materialize, run_concurrently, scratch_scope

EVENT_SCHEMA = SCHEMAS["subscription_events"]
DELIVERY_PREFIX = "delivery="

# Deduplication key: rows that match on these columns are the same event, whenever and however often it was received.
EVENT_KEY = [
    "event_month",
    "uuid",
    "product_id",
    "transaction_id",
    "event_timestamp",
    "event_name",
    "revenue_usd",
    "period_days",
]


def write_deliveries(events: DataFrame, landing_dir: str) -> None:
    """Write events to ``landing_dir`` as CSV, with one delivery per arrival month."""
    df = events.withColumn("delivery", year_month(col("received_at")))
    write_csv(df.hint("rebalance", "delivery"), landing_dir, partition_by=["delivery"])


def list_deliveries(spark: SparkSession, landing_dir: str) -> list[str]:
    """Return the sorted delivery names. Each delivery is a ``delivery=<name>`` directory of CSV files."""
    names = files.list_names(spark, landing_dir)
    return [
        name.removeprefix(DELIVERY_PREFIX)
        for name in names
        if name.startswith(DELIVERY_PREFIX)
    ]


def rejection_reason() -> Column:
    """Return the reason a row fails validation, or null if it is valid."""
    return (
        when(
            col("unreadable_text").isNotNull() | col("event_timestamp").isNull(),
            "unreadable_row",
        )
        .when(col("uuid").isNull(), "missing_user")
        .when(col("product_id").isNull(), "missing_product")
        .when(~coalesce(is_event(*EVENT_NAMES), lit(False)), "unknown_event_name")
    )


class EventWarehouse:
    """The events table, the quarantine table and a ledger of loaded deliveries."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.events = KeyedTable(
            spark,
            f"{path}/events",
            f"{EVENT_SCHEMA}, event_month date",
            EVENT_KEY,
            partition_by=["event_month"],
        )
        self.quarantine = StoredTable(
            spark,
            f"{path}/quarantine",
            f"{EVENT_SCHEMA}, delivery string, reason string, unreadable_text string",
        )
        self.ledger = StoredTable(
            spark,
            f"{path}/ledger",
            "delivery string, event_month date, accepted_rows bigint, quarantined_rows bigint",
        )

    @scratch_scope()
    def load(
        self,
        landing_dir: str,
        deliveries: Sequence[str] | None = None,
        multiline: bool = True,
    ) -> None:
        """Load the given deliveries, or all in ``landing_dir``, skipping those already loaded.

        A delivery must be complete by the time its directory appears, since it is read only once. Disable
        ``multiline`` if no value contains a line break, so that large files are read in parallel.

        The ledger is written last and the preceding steps are idempotent, so a retry after an interruption may
        batch the deliveries in any way.
        """
        requested = (
            list_deliveries(self.spark, landing_dir)
            if deliveries is None
            else deliveries
        )
        pending = _find_unloaded_deliveries(self.ledger, requested)
        if not pending:
            return
        batch_id = hashlib.sha256("/".join(pending).encode()).hexdigest()[:16]
        batch_df = materialize(self._read(landing_dir, pending, multiline))
        is_valid = col("reason").isNull()

        def merge_events() -> None:
            self.events.accumulate(
                _deduplicate_events(batch_df.filter(is_valid)),
                batch_id,
                _deduplicate_events,
            )

        def quarantine_invalid_rows() -> None:
            is_new = col("delivery").isin(
                _find_unloaded_deliveries(self.quarantine, pending)
            )
            self.quarantine.append(batch_df.filter(~is_valid & is_new), batch_id)

        run_concurrently(self.spark, [merge_events, quarantine_invalid_rows])
        counts = batch_df.groupBy("delivery", "event_month").agg(
            count_if(is_valid).alias("accepted_rows"),
            count_if(~is_valid).alias("quarantined_rows"),
        )
        self.ledger.append(counts, batch_id)

    def monthly_summary(self) -> DataFrame:
        """Return loaded, duplicate and quarantined row counts and the loaded events' revenue per event month."""
        return (
            union_by_name(
                [
                    self.events.read().select("event_month", "uuid", "revenue_usd"),
                    self.ledger.read(),
                ]
            )
            .groupBy("event_month")
            .agg(
                count("uuid").alias("loaded_rows"),
                (F.sum("accepted_rows") - count("uuid")).alias("duplicate_rows"),
                F.sum("quarantined_rows").alias("quarantined_rows"),
                null_to_zero(money_sum("revenue_usd")).alias("revenue_usd"),
            )
        )

    def _read(
        self, landing_dir: str, deliveries: Sequence[str], multiline: bool
    ) -> DataFrame:
        raw_df = read_csv(
            self.spark,
            [f"{landing_dir}/{DELIVERY_PREFIX}{name}" for name in deliveries],
            f"{EVENT_SCHEMA}, unreadable_text string, delivery string",
            multiline,
            basePath=landing_dir,
            mode="PERMISSIVE",
            columnNameOfCorruptRecord="unreadable_text",
        )
        return raw_df.withColumns(
            {
                "event_month": month_start(col("event_timestamp")),
                "reason": rejection_reason(),
            }
        )


def _find_unloaded_deliveries(
    table: StoredTable, deliveries: Sequence[str]
) -> list[str]:
    loaded_df = (
        table.read()
        .filter(col("delivery").isin(list(deliveries)))
        .select("delivery")
        .distinct()
    )
    return sorted(set(deliveries) - {row["delivery"] for row in loaded_df.collect()})


def _deduplicate_events(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*EVENT_KEY).agg(F.min("received_at").alias("received_at"))


def run(
    spark: SparkSession, input_dir: str, output_dir: str, multiline: bool = True
) -> DataFrame:
    """Load all new deliveries from ``input_dir`` and return the monthly summary."""
    warehouse = EventWarehouse(spark, output_dir)
    warehouse.load(input_dir, multiline=multiline)
    return warehouse.monthly_summary()
