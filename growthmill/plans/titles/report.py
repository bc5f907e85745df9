"""Catalogue cleaning and exploration jobs. The exploration job reads the CSV output of the cleaning job."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from growthmill.operators.audits import duplicate_counts
from growthmill.operators.profiling import materialize_and_profile, numeric_summary
from growthmill.plans import REPORTING_DAY
from growthmill.plans.titles import catalogue, cleaning
from growthmill.sources.csv_files import read_csv
from growthmill.sources.reports import ReportFolder
from growthmill.sources.tables import SCHEMAS
from growthmill.workspace import materialize, run_concurrently

CLEANED_SCHEMA = (
    "row_id bigint, show_id string, title_type string, title string, director string, cast_list string, "
    "country string, date_added date, release_year int, rating string, duration string, listed_in string, "
    "description string, year_added int, month_added int, duration_minutes double, duration_seasons double"
)


def run_cleaning(
    spark: SparkSession,
    input_csv: str,
    corrections: str,
    output_dir: str,
    today: dt.date = REPORTING_DAY,
) -> DataFrame:
    """Clean a CSV export of titles into ``<output_dir>/cleaned`` and return the cleaned rows.

    ``corrections`` is the path to the editors' Parquet table. Fails without publishing if untrimmed values remain.
    """
    report = ReportFolder(spark, output_dir, [input_csv, corrections], today=today)
    raw, missing_profile, _ = materialize_and_profile(
        read_csv(spark, input_csv, SCHEMAS["titles"])
    )
    corrections_df = spark.read.schema(SCHEMAS["title_corrections"]).parquet(
        corrections
    )

    (repaired, _, whitespace_profile), *_ = run_concurrently(
        spark,
        [
            lambda: materialize_and_profile(
                cleaning.with_corrections(cleaning.repair_titles(raw), corrections_df)
            ),
            lambda: report.write(
                "duplicates", lambda: duplicate_counts(raw.drop("row_id"))
            ),
            lambda: report.write("missing_values", lambda: missing_profile),
        ],
    )
    cleaned = repaired.withColumn("duration_minutes", col("corrected_minutes")).to(
        StructType.fromDDL(CLEANED_SCHEMA)
    )

    def validate_and_publish() -> None:
        padding_check = report.write("padding_check", lambda: whitespace_profile)
        if not padding_check.filter(col("padded_values") > 0).isEmpty():
            raise RuntimeError(
                f"Padded text survived cleaning; see {report.location('padding_check')}."
            )
        report.write_csv("cleaned", cleaned)

    def write_quality_reports() -> None:
        report.write_all(
            numeric_summary=lambda: numeric_summary({"titles": cleaned.drop("row_id")}),
            anomalies=lambda: cleaning.title_anomalies(repaired, today),
        )

    run_concurrently(spark, [validate_and_publish, write_quality_reports])
    return cleaned


def run_exploration(
    spark: SparkSession,
    input_csv: str,
    output_dir: str,
    stop_words: Collection[str] = catalogue.STOP_WORDS,
) -> DataFrame:
    """Write one report table per chart from the cleaned titles, and return the type counts and top genres."""
    report = ReportFolder(spark, output_dir, [input_csv], stop_words=sorted(stop_words))
    required_columns = [
        "title_type",
        "director",
        "country",
        "release_year",
        "rating",
        "listed_in",
        "description",
    ]
    titles = materialize(
        read_csv(spark, input_csv, CLEANED_SCHEMA).select(*required_columns)
    )
    genres = report.write("top_genres", lambda: catalogue.top_genres(titles))
    tables = report.write_all(
        genre_word_frequencies=lambda: catalogue.genre_word_frequencies(
            titles, genres, stop_words
        ),
        type_counts=lambda: catalogue.type_counts(titles),
        top_genres_by_type=lambda: catalogue.top_genres_by_type(titles),
        top_countries=lambda: catalogue.top_countries(titles),
        top_directors_by_type=lambda: catalogue.top_directors_by_type(titles),
        rating_distribution=lambda: catalogue.rating_distribution(titles),
        releases_per_year=lambda: catalogue.releases_per_year(titles),
    )
    return catalogue.build_overview(
        tables["type_counts"], genres, tables["top_genres_by_type"]
    )
