"""Base class and helpers for streaming jobs that apply micro-batches to stored tables exactly once."""

from __future__ import annotations

import abc
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from growthmill.sources import files
from growthmill.sources.commits import listing_once
from growthmill.sources.stored import AggregateTable, KeyedTable, StoredTable
from growthmill.workspace import scratch_scope

ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_rocksdb_state_config(spark: SparkSession) -> Mapping[str, str]:
    """Return the RocksDB settings not already set on the session, for unbounded state too large for the heap."""
    return {
        key: value
        for key, value in ROCKSDB_STATE_CONFIG.items()
        if spark.conf.get(key, None) is None
    }


class LiveTable(abc.ABC):
    """A stored ``table`` maintained by a streaming query. Its tables and checkpoint are stored under ``path``.

    On restart, Spark replays the incomplete micro-batch with the same ID and rows, and stored tables apply each
    batch idempotently. Every batch writes ``table`` last, so it also records which batches are fully committed.
    """

    table: StoredTable | AggregateTable | KeyedTable
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def stream_settings(self) -> Mapping[str, str]:
        """Return session config overrides that apply only to this stream."""
        return {}

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""
        (stream,) = streams
        return stream

    @abc.abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Apply one micro-batch to the stored tables."""

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.table.read()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query.

        If the trigger interval ``every`` is set (e.g. ``"1 minute"``), run indefinitely. Otherwise, process the
        available data and stop.
        """
        checkpoint = f"{self.path}/checkpoint"
        if self.table.batches() and not files.exists(self.spark, checkpoint):
            # Batch IDs would restart from zero, and new rows would be skipped as replays.
            raise RuntimeError(
                f"{checkpoint} is gone but its tables are not; start afresh under a new path."
            )
        writer = (
            _with_isolated_session(self.prepare(*streams), self.stream_settings())
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(self._apply_once)
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()

    @listing_once()
    def _apply_once(self, batch_df: DataFrame, batch_number: int) -> None:
        batch_id = f"batch-{batch_number}"
        if batch_id in self.table.batches():
            # Spark only saves a batch's aggregation state when its output is consumed, so write to a no-op sink.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            self.apply(batch_df, batch_id)


def _with_isolated_session(stream: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind the stream to a copy of its session with ``settings`` applied, so other queries are unaffected."""
    if not settings:
        return stream
    shared_session = stream.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    isolated_session = shared_session.newSession()
    for key, value in {
        **shared_session.conf.getAll,
        **settings,
    }.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(key, value)
    stream.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{isolated_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        shared_session.catalog.dropGlobalTempView(view_name)
