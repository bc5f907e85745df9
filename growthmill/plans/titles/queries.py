"""Catalogue queries over a data directory containing the ``titles`` and ``title_corrections`` tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from growthmill.operators.skew import repartition_small_input
from growthmill.plans import REPORTING_DAY
from growthmill.plans.titles import catalogue, cleaning, report
from growthmill.plans.titles.catalogue import STOP_WORDS
from growthmill.sources.csv_files import export_table, read_csv, write_csv
from growthmill.sources.tables import SCHEMAS, read_table, table_path
from growthmill.workspace import create_scratch_folder


def _load_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "titles")


def clean_titles(
    spark: SparkSession, data_dir: str, today: dt.date = REPORTING_DAY
) -> DataFrame:
    """Run the cleaning job on a CSV export of the titles and return the cleaned rows."""
    export_path = export_table(spark, data_dir, "titles")
    corrections_path = table_path(data_dir, "title_corrections")
    return report.run_cleaning(
        spark,
        export_path,
        corrections_path,
        create_scratch_folder(spark, "titles"),
        today,
    )


def catalogue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job on a CSV export of the cleaned titles and return the type counts and top genres."""
    scratch_dir = create_scratch_folder(spark, "catalogue")
    # Skip editorial corrections: they only affect durations, which this report does not use.
    repaired = cleaning.repair_titles(
        repartition_small_input(_load_titles(spark, data_dir))
    )
    write_csv(repaired.drop("misplaced_duration"), f"{scratch_dir}/cleaned")
    return report.run_exploration(
        spark, f"{scratch_dir}/cleaned", f"{scratch_dir}/report"
    )


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the titles to CSV and read them back as a downstream job would."""
    return read_csv(spark, export_table(spark, data_dir, "titles"), SCHEMAS["titles"])


def title_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw ``date_added`` string, forward-filling missing values."""
    return cleaning.forward_fill_dates(_load_titles(spark, data_dir))


def title_anomalies(
    spark: SparkSession, data_dir: str, today: dt.date = REPORTING_DAY
) -> DataFrame:
    """Find rows with out-of-range dates or durations, or with a duration in the rating column."""
    return cleaning.title_anomalies(
        cleaning.repair_titles(_load_titles(spark, data_dir)), today
    )


def content_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles by type."""
    return catalogue.type_counts(_load_titles(spark, data_dir))


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 genres by title count."""
    return catalogue.top_genres(_load_titles(spark, data_dir))


def top_genres_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 genres by title count, separately for movies and TV shows."""
    return catalogue.top_genres_by_type(_load_titles(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 production countries by title count."""
    return catalogue.top_countries(_load_titles(spark, data_dir))


def top_directors_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 directors by title count, separately for movies and TV shows."""
    return catalogue.top_directors_by_type(_load_titles(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most common audience ratings with their descriptions."""
    return catalogue.rating_distribution(_load_titles(spark, data_dir))


def releases_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies and TV shows per release year, keeping years whose combined count exceeds 10."""
    return catalogue.releases_per_year(_load_titles(spark, data_dir))


def genre_word_frequencies(
    spark: SparkSession, data_dir: str, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Count word occurrences in descriptions for each of the top 10 genres."""
    titles = _load_titles(spark, data_dir)
    return catalogue.genre_word_frequencies(
        titles, catalogue.top_genres(titles), stop_words
    )


def genre_keywords(
    spark: SparkSession, data_dir: str, stop_words: Collection[str] | None = None
) -> DataFrame:
    """Find words that are overrepresented in each genre's descriptions relative to the rest of the catalogue."""
    return catalogue.genre_keywords(_load_titles(spark, data_dir), stop_words)


def approx_top_words(
    spark: SparkSession, data_dir: str, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Return the most frequent words across all descriptions, with approximate counts."""
    return catalogue.dominant_words(_load_titles(spark, data_dir), stop_words)
