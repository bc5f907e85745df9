"""Tests for delete, update, merge, ranking, audit and profiling operators on small, hand-checkable inputs."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import asc, col, desc, lit

from growthmill.operators import audits, changes, profiling, ranking
from tests.support import assert_rows, make_df


@pytest.fixture
def table(spark):
    return make_df(
        spark,
        "key int, a string, b string",
        [(1, "x", "y"), (2, "p", "q"), (None, "m", "n")],
    )


def test_delete_and_update_skip_rows_with_null_condition(table):
    assert_rows(
        changes.delete_rows(table, col("key") == 1).select("key"), [(2,), (None,)]
    )
    updated_df = changes.update_rows(
        table, col("key") != 2, {"a": col("b"), "b": col("a"), "key": lit(2)}
    )
    assert_rows(updated_df, [(2, "y", "x"), (2, "p", "q"), (None, "m", "n")])


def test_update_from_lookup_requires_at_most_one_row(spark, table):
    def run_update(*values):
        lookup_df = make_df(spark, "value string", zip(values))
        return changes.update_from_lookup(
            table, col("key") == 1, "a", lookup_df
        ).select("a")

    assert_rows(run_update("new"), zip(["new", "p", "m"]))
    assert_rows(run_update(), zip([None, "p", "m"]))
    with pytest.raises(Exception, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        run_update("one", "two").collect()


def test_merge_reports_change_type_and_can_update_to_null(spark, table):
    source_df = make_df(spark, "key int, a string", [(1, "x"), (2, None), (3, "z")])
    assert_rows(
        changes.merge_rows(table, source_df, ["key"]),
        [
            (1, "x", "y", "unchanged"),
            (2, None, "q", "updated"),
            (3, "z", None, "inserted"),
            (None, "m", "n", "unchanged"),
        ],
    )


def test_ranking_breaks_ties_by_sort_order(spark):
    scores_df = make_df(
        spark,
        "team string, name string, points int",
        [("a", "y", 2), ("a", "x", 2), (None, "z", 1)],
    )
    order_by = [desc("points"), asc("name")]
    assert_rows(
        ranking.top_k(scores_df, order_by, 2).select("name", "place"),
        [("x", 1), ("y", 2)],
        ordered=True,
    )
    assert_rows(
        ranking.first_per_key(scores_df, ["team"], order_by).select("name"),
        [("x",), ("z",)],
    )


def test_three_identical_rows_count_as_one_group_and_two_duplicates(spark):
    df = make_df(
        spark,
        "a string, b double",
        [*[(None, float("nan"))] * 3, ("", 1.0), (" ", 1.0)],
    )
    assert_rows(audits.duplicate_counts(df), [(5, 1, 2)])


def test_conflict_owner_lists_keep_duplicates_and_sort_lexicographically(spark):
    key_owners_df = make_df(
        spark,
        "key int, owner int",
        [(1, 9), (1, 10), (1, 9), (1, None), (2, 5), (2, 5), (2, None)],
    )
    assert_rows(
        audits.summarize_key_conflicts(key_owners_df, "key", "owner"),
        [(1, 2, "10, 9, 9")],
    )
    assert_rows(
        audits.count_conflicts_by_owner(key_owners_df, "key", "owner"),
        [(1, 9, 2), (1, 10, 1)],
    )


def test_profiling_handles_spaces_in_column_names_and_no_applicable_columns(spark):
    string_df = make_df(spark, "`test group` string", [("ad ",)])
    numeric_df = make_df(spark, "`total ads` int", [(3,)])
    assert_rows(profiling.whitespace_profile(string_df), [("test group", 0, 1)])
    assert_rows(
        profiling.category_domains(string_df), [("test group", "ad ", 1, 100.0)]
    )
    assert_rows(profiling.whitespace_profile(numeric_df), [])
    assert_rows(profiling.category_domains(numeric_df), [])
    summary_df = profiling.numeric_summary({"words": string_df, "figures": numeric_df})
    assert_rows(
        summary_df.select("table_name", "column_name", "p50"),
        [("figures", "total ads", 3.0)],
    )
