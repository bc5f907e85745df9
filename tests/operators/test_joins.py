"""Tests comparing salted, null-safe, date-range and null-aware joins with Spark's built-in joins."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from growthmill.operators.joins import (
    join_within_days,
    lookup_join,
    null_aware_anti_join,
)
from growthmill.operators.skew import (
    find_hot_keys,
    can_broadcast,
    repartition_small_input,
)
from tests.support import assert_rows, make_df, largest_partition_share


@pytest.fixture(scope="module")
def facts(at_scale):
    """Return a skewed fact table: 50% duplicates of one row, 20% null keys and the rest spread over many keys."""
    return at_scale.range(40_000, numPartitions=16).selectExpr(
        "int(CASE WHEN id % 10 < 5 THEN 1 WHEN id % 10 > 6 THEN id % 997 END) AS key",
        "if(id % 10 < 5, 0, id % 5) AS fact",
    )


@pytest.fixture(scope="module")
def lookup(at_scale):
    return at_scale.range(-1, 600).selectExpr(
        "nullif(id, -1) AS key", "id * 2 AS looked_up"
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, how, null_safe):
    joined_df = lookup_join(facts, lookup, ["key"], how, null_safe)
    expected_df = facts.join(
        lookup.toDF("other", "looked_up"),
        expr(f"key {'<=>' if null_safe else '='} other"),
        how,
    )
    assert_rows(
        joined_df.groupBy(*joined_df.columns).count(),
        expected_df.groupBy(*joined_df.columns).count().collect(),
    )


def test_salted_join_supports_struct_keys_with_different_nullability(facts, lookup):
    non_nullable_df = facts.selectExpr("struct(coalesce(key, 1) AS key) AS key")
    nullable_df = lookup.selectExpr("struct(key) AS key")
    assert (
        lookup_join(non_nullable_df, nullable_df, ["key"]).count()
        == non_nullable_df.join(nullable_df, "key").count()
    )


def test_hot_key_is_spread_across_partitions(facts, lookup):
    assert largest_partition_share(facts.join(lookup, "key", "left")) >= 0.5
    assert largest_partition_share(lookup_join(facts, lookup, ["key"], "left")) < 0.3


def test_find_hot_keys_returns_only_frequent_keys(facts):
    hot_keys = find_hot_keys(facts, ["key"])
    assert_rows(
        facts.filter(hot_keys.matches(["key"])).select("key").distinct(),
        [(1,), (None,)],
    )
    assert hot_keys.rows == pytest.approx(28_000, rel=0.2)


def test_more_shuffle_partitions_yield_more_hot_keys(spark, monkeypatch):
    monkeypatch.setattr("growthmill.operators.skew.shuffle_width", lambda _: 1_000)
    df = spark.range(3_000_000).selectExpr("id % 1500 AS key")
    assert len(find_hot_keys(df, ["key"]).hashes) == 1_500


def test_detects_hot_keys_when_join_size_is_overestimated(facts, at_scale):
    joined_df = facts.join(at_scale.range(10**6).selectExpr("id AS fact", "id"), "fact")
    assert len(find_hot_keys(joined_df, ["key"]).hashes) == 2


def test_can_broadcast_respects_session_threshold(spark, at_scale):
    assert can_broadcast(spark.range(1_000))
    assert not can_broadcast(spark.range(10**10))
    assert not can_broadcast(at_scale.range(1_000))


def test_repartition_small_input_skips_tiny_and_huge_inputs(spark):
    tiny_df, medium_df, huge_df = (
        spark.range(num_rows, numPartitions=1) for num_rows in (10, 10**6, 10**12)
    )
    assert (
        repartition_small_input(tiny_df) is tiny_df
        and repartition_small_input(huge_df) is huge_df
    )
    assert repartition_small_input(medium_df).rdd.getNumPartitions() == min(
        30, spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("days", [0, 7])
def test_join_within_days_matches_range_join(at_scale, days):
    starts_df = at_scale.range(60).selectExpr(
        "nullif(id % 3, 2) AS key", "date_add(DATE'1969-12-10', int(id)) AS start"
    )
    events_df = at_scale.range(90).selectExpr(
        "nullif(id % 3, 2) AS key", "date_add(DATE'1969-12-01', int(id / 2)) AS day"
    )
    expected_df = starts_df.join(events_df, "key").filter(
        f"datediff(day, start) BETWEEN 0 AND {days}"
    )
    assert_rows(
        join_within_days(starts_df, events_df, ["key"], "start", "day", days),
        expected_df.collect(),
    )


@pytest.mark.parametrize(
    ("listed", "kept"), [([], [1, 2, 2, None]), ([1, 1], [2, 2]), ([1, None], [])]
)
def test_null_aware_anti_join_follows_not_in_semantics(spark, listed, kept):
    df = make_df(spark, "key int", [(1,), (2,), (2,), (None,)])
    assert_rows(
        null_aware_anti_join(df, make_df(spark, "key int", zip(listed)), "key"),
        zip(kept),
    )
