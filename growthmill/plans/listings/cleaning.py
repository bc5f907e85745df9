"""Cleaning and anomaly detection for scraped listings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lower, month, year

from growthmill.functions import text
from growthmill.functions.dates import start_of_day, parse_timestamp
from growthmill.operators.cleaning import flag_rule_violations, transform_text_columns

UNKNOWN_NAME = "Unknown name"
NON_NEGATIVE_COLUMNS = (
    "price",
    "bedrooms",
    "reviews",
    "overall_satisfaction",
    "accommodates",
)


def parse_last_modified() -> Column:
    """Parse the raw ``last_modified`` column as a timestamp, returning null if it is missing or unparseable."""
    return parse_timestamp(col("last_modified"))


def has_invalid_timestamp() -> Column:
    """Return whether the raw ``last_modified`` value is non-empty but unparseable. The result is never null."""
    return (
        text.empty_to_null(col("last_modified")).isNotNull()
        & parse_last_modified().isNull()
    )


def clean_listings(listings: DataFrame) -> DataFrame:
    """Parse the timestamp, add year and month columns, lowercase all text, and normalize names to plain ASCII.

    Missing values must already be null. Rows with an invalid timestamp are dropped, for the caller to quarantine.
    Duplicates, negative values and future timestamps are kept.
    """
    valid_df = listings.filter(~has_invalid_timestamp()).withColumn(
        "last_modified", parse_last_modified()
    )
    return transform_text_columns(
        valid_df.fillna({"listing_name": UNKNOWN_NAME}), lower
    ).withColumns(
        {
            "listing_name": text.plain_ascii(col("listing_name")),
            "year_modified": year("last_modified"),
            "month_modified": month("last_modified"),
        }
    )


def listing_anomalies(listings: DataFrame, today: dt.date) -> DataFrame:
    """Return one row per raw row and violated rule.

    The rules flag negative measures, invalid timestamps, and timestamps after the start of ``today``.
    """
    rules = {
        "negative": least(*NON_NEGATIVE_COLUMNS) < 0,
        "unreadable_time": has_invalid_timestamp(),
        "future_time": parse_last_modified() > start_of_day(today),
    }
    return flag_rule_violations(listings, rules).select(
        "room_id", "problem", *NON_NEGATIVE_COLUMNS, "last_modified"
    )
