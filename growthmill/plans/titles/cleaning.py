"""Cleaning steps for the catalogue export. Ordering dependencies between steps are documented where they apply."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, month, struct, when

from growthmill.functions import text
from growthmill.functions.dates import parse_date
from growthmill.operators.cleaning import (
    apply_corrections,
    flag_rule_violations,
    transform_text_columns,
    missing_to_null,
    move_misplaced_values,
)
from growthmill.operators.ordered import forward_fill
from growthmill.workspace import materialize

UNKNOWN = "Unknown"
DEFAULTS = {
    "director": UNKNOWN,
    "cast_list": UNKNOWN,
    "country": UNKNOWN,
    "rating": UNKNOWN,
    "duration": "0 min",
}

# Substring that identifies a duration misplaced in the rating column.
DURATION_MARKER = "min"

EARLIEST_PLAUSIBLE_YEAR = 1900
SHORTEST_PLAUSIBLE_MINUTES = 1
LONGEST_PLAUSIBLE_MINUTES = 250


def forward_fill_dates(titles: DataFrame) -> DataFrame:
    """Forward-fill the raw ``date_added`` strings in ``row_id`` order, recording the source row of each value."""
    date_added = text.empty_to_null(col("date_added"))
    source = when(
        date_added.isNotNull(),
        struct("date_added", col("row_id").alias("source_row_id")),
    )
    filled = forward_fill(
        titles.select("row_id", source.alias("source")), "source", ["row_id"]
    )
    return filled.select("row_id", "source.*")


def repair_titles(titles: DataFrame) -> DataFrame:
    """Fill missing values, strip whitespace, parse dates, and split durations into minutes and seasons.

    Filling runs before stripping and parsing, so whitespace-only strings are not treated as missing and unparseable
    dates are forward-filled too. ``misplaced_duration`` flags rows whose rating column contained the duration.
    """
    filled = forward_fill(
        missing_to_null(titles).fillna(DEFAULTS), "date_added", ["row_id"]
    )
    parsed = transform_text_columns(filled, text.strip).withColumns(
        {
            "date_added": parse_date(col("date_added")),
            "misplaced_duration": text.contains(col("rating"), DURATION_MARKER),
        }
    )
    return move_misplaced_values(
        parsed, "rating", "duration", DURATION_MARKER, UNKNOWN
    ).withColumns(
        {
            "year_added": F.year("date_added"),
            "month_added": month("date_added"),
            "duration_minutes": text.extract_number_before(col("duration"), " min"),
            "duration_seasons": text.extract_number_before(col("duration"), " Season"),
        }
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest non-null ``duration_minutes`` correction for each title."""
    non_null = corrections.filter(col("duration_minutes").isNotNull())
    return non_null.groupBy("show_id").agg(
        max_by("duration_minutes", "correction_id").alias("duration_minutes")
    )


def with_corrections(repaired: DataFrame, corrections: DataFrame) -> DataFrame:
    """Add ``corrected_minutes`` from each title's latest editorial correction, falling back to ``duration_minutes``."""
    titles = repaired.withColumn("corrected_minutes", col("duration_minutes"))
    latest_corrections = get_latest_corrections(corrections).toDF(
        "show_id", "corrected_minutes"
    )
    return apply_corrections(
        titles, materialize(latest_corrections), "show_id", "corrected_minutes"
    )


def title_anomalies(repaired: DataFrame, today: dt.date) -> DataFrame:
    """Return one row per title and rule violation for editorial review, with the year or minutes in ``observed``."""
    year = col("year_added")
    minutes = col("duration_minutes")
    year_rules = {
        "future_year": year > today.year,
        "old_year": year < EARLIEST_PLAUSIBLE_YEAR,
    }
    duration_rules = {
        "too_long": minutes > LONGEST_PLAUSIBLE_MINUTES,
        "too_short": minutes < SHORTEST_PLAUSIBLE_MINUTES,
        "misplaced_duration": col("misplaced_duration"),
    }
    observed = when(col("problem").isin(*year_rules), year).otherwise(minutes)
    violations = flag_rule_violations(repaired, year_rules | duration_rules)
    return violations.select("row_id", "problem", observed.alias("observed"))
