"""Tests for the catalogue cleaning job, the downstream exploration job and word counts."""

from __future__ import annotations

import shutil

from growthmill.functions.text import english_stop_words
from growthmill.plans import REPORTING_DAY
from growthmill.plans.titles import cleaning, queries, report, sql
from growthmill.sources.csv_files import export_table
from growthmill.sources.tables import table_path
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    list_output_tables,
    run_sql,
    sample_data_dir,
)


def test_forward_fill_propagates_unparseable_dates_and_keeps_leading_nulls(spark):
    dates = [None, "March 5, 2021", None, "junk", None]
    titles_df = make_df(
        spark,
        "titles",
        [{"row_id": row_id, "date_added": date} for row_id, date in enumerate(dates)],
    )
    repaired_df = (
        cleaning.repair_titles(titles_df).orderBy("row_id").select("date_added")
    )
    assert_rows(
        repaired_df, zip([None, "2021-03-05", "2021-03-05", None, None]), ordered=True
    )


def test_repair_moves_misplaced_duration_out_of_rating_column(spark):
    repaired_df = cleaning.repair_titles(
        make_df(spark, "titles", [{"row_id": 1, "rating": "74 min"}])
    )
    durations_df = repaired_df.select(
        "rating", "duration", "duration_minutes", "duration_seasons"
    )
    assert_rows(durations_df, [("Unknown", "74 min", 74.0, None)])


def test_exploration_of_cleaned_files_matches_sql_on_raw_titles(
    spark, awkward_data, tmp_path, stopped_while_writing
):
    export = export_table(spark, awkward_data, "titles")
    corrections = table_path(awkward_data, "title_corrections")

    def run_pipeline():
        report.run_cleaning(
            spark, export, corrections, f"{tmp_path}/cleaning", REPORTING_DAY
        )
        return report.run_exploration(
            spark, f"{tmp_path}/cleaning/cleaned", f"{tmp_path}/charts"
        )

    with stopped_while_writing("top_countries"):
        run_pipeline()
    assert_matches_sql(run_pipeline(), awkward_data, sql.CATALOGUE_OVERVIEW)

    quality_tables = {
        "duplicates",
        "missing_values",
        "padding_check",
        "anomalies",
        "numeric_summary",
    }
    assert list_output_tables(tmp_path / "cleaning") == {"cleaned", *quality_tables}
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/cleaning/anomalies"),
        awkward_data,
        sql.TITLE_ANOMALIES,
    )
    assert len(list_output_tables(tmp_path / "charts")) == 8
    for name in list_output_tables(tmp_path / "charts"):
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/charts/{name}"),
            awkward_data,
            getattr(sql, name.upper()),
        )


def test_word_frequencies_accept_custom_stop_words(spark, awkward_data):
    words_df = queries.genre_word_frequencies(
        spark, awkward_data, stop_words=["CAFÉ"]
    ).filter("genre = 'A'")
    assert_rows(words_df.drop("genre"), [("the", 2), ("x_1", 1), ("²", 1)])


def test_approx_top_words_are_close_to_exact_counts(spark, awkward_data):
    for data_dir in (sample_data_dir("sf0.1"), awkward_data):
        exact_counts = dict(run_sql(data_dir, sql.WORD_FREQUENCIES))
        total, actual = (
            sum(exact_counts.values()),
            queries.approx_top_words(spark, data_dir).collect(),
        )
        assert {word for word, n in exact_counts.items() if n >= 0.002 * total} <= {
            row["word"] for row in actual
        }
        for word, frequency, total_words in actual:
            assert total_words == total and exact_counts[word] >= 0.001 * total
            assert abs(frequency - exact_counts[word]) <= 0.00035 * total


def test_catalogue_report_requires_only_titles_table(spark, awkward_data, tmp_path):
    shutil.copy(table_path(awkward_data, "titles"), tmp_path)
    assert_matches_sql(
        queries.catalogue_report(spark, str(tmp_path)),
        awkward_data,
        sql.CATALOGUE_OVERVIEW,
    )


def test_genre_keywords_match_reference_sql(spark, at_scale, awkward_data, empty_data):
    for session, data_dir in [
        (at_scale, sample_data_dir("sf0.01")),
        (spark, awkward_data),
        (spark, empty_data),
    ]:
        assert_matches_sql(
            queries.genre_keywords(session, data_dir).drop("is_stop_word"),
            data_dir,
            sql.GENRE_KEYNESS,
        )
    assert len(english_stop_words()) >= 150 and {"a", "the", "it", "that", "he"} <= set(
        english_stop_words()
    )
