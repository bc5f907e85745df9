"""Streaming job for the subscription billing feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from growthmill.functions.numbers import MONEY_TOTAL_TYPE
from growthmill.plans.subscriptions.events import SUBSCRIPTION_KEY
from growthmill.plans.subscriptions.state import subscription_state
from growthmill.sources.stored import KeyedTable
from growthmill.streaming.live_table import LiveTable, get_rocksdb_state_config

STATE_SCHEMA = (
    "uuid string, product_id string, original_transaction_id bigint, purchases bigint, "
    f"net_revenue_usd {MONEY_TOTAL_TYPE}, expiration_time timestamp_ntz, cancellation_time timestamp_ntz"
)


class SubscriptionStates(LiveTable):
    """Maintain each subscription's purchases, revenue, expiry and cancellation.

    A streaming aggregation keeps one fixed-size state entry per subscription and emits those updated by each batch.
    State grows with the number of users, so it is stored on disk in RocksDB rather than on the executor heap.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.table = KeyedTable(
            spark, f"{path}/subscriptions", STATE_SCHEMA, SUBSCRIPTION_KEY
        )

    def stream_settings(self) -> Mapping[str, str]:
        return get_rocksdb_state_config(self.spark)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return subscription_state(*streams).select(*self.table.columns)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self.table.upsert(batch_df, batch_id)
