"""Maintain the latest record per room from scrapes that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from growthmill.functions.numbers import nan_to_null
from growthmill.plans.listings.cleaning import parse_last_modified
from growthmill.sources.commits import listing_once
from growthmill.sources.stored import AggregateTable, StoredTable
from growthmill.sources.tables import SCHEMAS
from growthmill.workspace import run_concurrently

ROOM_SCHEMA = "room_id bigint, last_modified timestamp_ntz, first_seen timestamp_ntz, price double, reviews int"


def _get_latest_per_room(sightings: DataFrame) -> DataFrame:
    """Return each room's latest record and first-seen time. Break ties by highest price, then most reviews."""
    latest = F.max(struct("last_modified", "price", "reviews")).alias("latest")
    rooms = sightings.groupBy("room_id").agg(
        latest, F.min("first_seen").alias("first_seen")
    )
    return rooms.select("room_id", "first_seen", "latest.*")


class ListingSnapshot:
    """The ``rooms`` snapshot table and a ``quarantine`` table for records with missing or invalid timestamps."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.rooms = AggregateTable(
            spark, f"{path}/rooms", ROOM_SCHEMA, _get_latest_per_room
        )
        self.quarantine = StoredTable(spark, f"{path}/quarantine", SCHEMAS["listings"])

    @listing_once()
    def merge(self, scrape: DataFrame, batch: str) -> None:
        """Upsert a scrape. Older records never overwrite newer ones, and replaying a batch is a no-op."""
        valid_rows = scrape.withColumns(
            {
                "last_modified": parse_last_modified(),
                "first_seen": parse_last_modified(),
                "price": nan_to_null(col("price")),
            }
        ).filter(col("last_modified").isNotNull())
        run_concurrently(
            self.spark,
            [
                lambda: self.rooms.upsert(valid_rows, batch),
                lambda: self.quarantine.append(
                    scrape.filter(parse_last_modified().isNull()), batch
                ),
            ],
        )
