"""Results must not change when executors lose all shuffle output and cached data partway through a read."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql.functions import col, lit

from growthmill.operators.components import connected_components
from growthmill.operators.hierarchy import trace_ancestry
from growthmill.operators.joins import lookup_join
from growthmill.operators.ordered import running_sum, with_running_aggregates
from growthmill.operators.resampling import compute_permutation_differences
from tests.support import assert_rows


def skewed_rows(spark):
    """Return an already shuffled DataFrame in which half the rows are duplicates of a single row."""
    return (
        spark.range(16_000)
        .repartition("id")
        .selectExpr("if(id % 2 = 0, 0, id) AS key", "id % 2 * id % 7 AS value")
    )


def salted_join(spark):
    return lookup_join(
        skewed_rows(spark),
        spark.range(9_000).selectExpr("id AS key", "-id AS found"),
        ["key"],
        "left",
    )


def numbered_copies(spark):
    return with_running_aggregates(
        skewed_rows(spark), ["key"], ["value"], {"number": running_sum(lit(1))}
    )


def resamples(spark):
    return compute_permutation_differences(
        skewed_rows(spark), col("key") % 3 == 1, "value", replicates=600
    )


def subtree_totals(spark):
    nodes = spark.range(100).selectExpr(
        "id", "if(id > 0, id DIV 10, NULL) AS parent", "1 AS amount"
    )
    return trace_ancestry(nodes).subtree_sums(nodes)


def components(spark):
    return connected_components(spark.range(100).selectExpr("id", "id % 10 AS other"))


def simulate_executor_loss(spark):
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.env().mapOutputTracker().removeOutputsOnExecutor(
        jvm_context.env().executorId()
    )
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize(
    "build", [salted_join, numbered_copies, resamples, subtree_totals, components]
)
def test_partitions_are_consistent_across_executor_loss(at_scale, build):
    result = build(at_scale)
    expected = result.collect()
    # The iterator computes one partition at a time, so later partitions read recomputed shuffle output.
    row_iterator = result.toLocalIterator()
    rows_before_loss = list(itertools.islice(row_iterator, len(expected) // 3))
    simulate_executor_loss(at_scale)
    assert_rows([*rows_before_loss, *row_iterator], expected)
