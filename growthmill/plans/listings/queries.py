"""Rental listing queries over a data directory containing ``listings``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from growthmill.operators.distributions import (
    QUARTILES,
    approximate_percentiles,
    describe,
    histogram,
)
from growthmill.plans import REPORTING_DAY
from growthmill.plans.listings import cleaning, report
from growthmill.plans.listings.snapshot import ListingSnapshot
from growthmill.sources.csv_files import export_table
from growthmill.sources.feeds import replay_table
from growthmill.sources.tables import read_table
from growthmill.workspace import create_scratch_folder

MARKET_KEYS = ["city", "room_type"]
PRICE_PERCENTILES = {**QUARTILES, "p99": 0.99}


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def clean_listings(
    spark: SparkSession, data_dir: str, today: dt.date = REPORTING_DAY
) -> DataFrame:
    """Run the cleaning job on a CSV export of the listings and return the main columns of the cleaned rows."""
    cleaned_df = report.run(
        spark,
        export_table(spark, data_dir, "listings"),
        create_scratch_folder(spark, "listings"),
        today,
    )
    return cleaned_df.select(
        *("room_id", "room_type", "city", "neighborhood", "listing_name", "price"),
        *("last_modified", "year_modified", "month_modified", "dropped_columns"),
    )


def listing_anomalies(
    spark: SparkSession, data_dir: str, today: dt.date = REPORTING_DAY
) -> DataFrame:
    """Return rows with negative measures, or with a future or invalid modification timestamp."""
    return cleaning.listing_anomalies(_load_listings(spark, data_dir), today)


def listing_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of nightly prices with 50 equal-width bins."""
    return histogram(
        _load_listings(spark, data_dir), "price", count_name="listing_count"
    )


def price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price statistics, quartiles and the 99th percentile per city and room type."""
    price_stats = describe(
        _load_listings(spark, data_dir), MARKET_KEYS, "price", PRICE_PERCENTILES
    )
    return price_stats.withColumnRenamed("value_count", "price_count")


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles and the 99th percentile per city and room type in a single pass."""
    price_stats = approximate_percentiles(
        _load_listings(spark, data_dir), MARKET_KEYS, "price", PRICE_PERCENTILES
    )
    return price_stats.withColumnRenamed("value_count", "price_count")


def listing_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch of scraped listings into a snapshot, in order, and return the current row for each room."""
    snapshot = ListingSnapshot(spark, create_scratch_folder(spark, "rooms"))
    for batch_index, batch_df in enumerate(
        replay_table(spark, data_dir, "listings").batches()
    ):
        snapshot.merge(batch_df, f"scrape-{batch_index}")
    return snapshot.rooms.read()
