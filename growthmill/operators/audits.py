"""Data quality checks for keys, referential integrity and coverage. They report violations without rejecting writes.

Rows are pre-aggregated or salted before joins, so repeated values do not cause task skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    repeat,
    sequence,
    sort_array,
    struct,
    when,
)

from growthmill.functions.numbers import null_to_zero
from growthmill.operators.joins import lookup_join
from growthmill.operators.reshaping import count_rows, union_with_label, value_counts
from growthmill.operators.skew import SLICE, find_hot_keys, plan_slices


def duplicate_counts(df: DataFrame) -> DataFrame:
    """Return one row with ``total_rows``, ``duplicate_groups`` (distinct rows that repeat) and ``surplus_rows``."""
    copies = col("_copies")
    return count_rows(df, df.columns, "_copies").agg(
        null_to_zero(F.sum(copies)).alias("total_rows"),
        count_if(copies > 1).alias("duplicate_groups"),
        null_to_zero(F.sum(copies - 1)).alias("surplus_rows"),
    )


def has_multiple_values(column: str) -> Column:
    """Check whether a group has multiple distinct non-null values, without the extra shuffle of a distinct count."""
    return F.min(column) != F.max(column)


def find_conflicting_keys(df: DataFrame, key: str, owner: str) -> DataFrame:
    """Return the values of ``key`` that map to more than one non-null ``owner``."""
    return (
        df.groupBy(key)
        .agg(has_multiple_values(owner).alias("_contested"))
        .filter("_contested")
        .select(key)
    )


def summarize_key_conflicts(
    df: DataFrame, key: str, owner: str, separator: str = ", "
) -> DataFrame:
    """Return each conflicting key with its ``owner_count`` and ``owners``: every row's owner, sorted and concatenated.

    For a hot key, the string is built from ordered slices across many tasks, but the result is still a single value
    subject to Spark's 2 GB limit. :func:`count_conflicts_by_owner` returns the same data as rows, with no size limit.
    """
    key_owners = df.select(key, col(owner).cast("string")).dropna()
    conflict_counts = count_conflicts_by_owner(key_owners, key, owner)
    if hot_keys := find_hot_keys(key_owners, [key]):
        sliced_df = plan_slices(key_owners, [key], [col(owner)], hot_keys).assign(
            conflict_counts
        )
    else:
        sliced_df = conflict_counts.withColumn(SLICE, lit(0))

    def concat_sorted(order_by: str, text: Column) -> Column:
        return array_join(
            sort_array(collect_list(struct(order_by, text.alias("text"))))["text"],
            separator,
        )

    repeats = repeat(concat(lit(separator), owner), (col("row_count") - 1).cast("int"))
    return (
        sliced_df.groupBy(key, SLICE)
        .agg(
            count("*").alias("owner_count"),
            concat_sorted(owner, concat(owner, repeats)).alias("owners"),
        )
        .groupBy(key)
        .agg(
            F.sum("owner_count").alias("owner_count"),
            concat_sorted(SLICE, col("owners")).alias("owners"),
        )
    )


def count_conflicts_by_owner(df: DataFrame, key: str, owner: str) -> DataFrame:
    """Return the ``row_count`` for each conflicting key and owner."""
    key_owners = df.select(key, owner).dropna()
    return count_rows(
        lookup_join(
            key_owners,
            find_conflicting_keys(key_owners, key, owner),
            [key],
            "left_semi",
        ),
        [key, owner],
    )


def find_primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the null or duplicate values of ``keys``, with ``row_count`` and ``problem``."""
    has_null = array_contains(array(*(col(key).isNull() for key in keys)), True)
    problem = when(has_null, "null").when(col("row_count") > 1, "repeated")
    return (
        count_rows(df, keys)
        .withColumn("problem", problem)
        .filter(col("problem").isNotNull())
    )


def find_dangling_references(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null ``foreign_key`` value that has no parent row, as ``missing_id`` with its ``row_count``."""
    key_counts = value_counts(child, foreign_key).withColumnRenamed(
        foreign_key, "missing_id"
    )
    return key_counts.join(
        parent.select(col(parent_key).alias("missing_id")).distinct(),
        "missing_id",
        "left_anti",
    )


def unmatched_counts(
    df: DataFrame, column: str, exclusions: DataFrame, exclusion_column: str
) -> DataFrame:
    """Count the rows not matched by an exclusion list, under regular and null-aware anti join semantics.

    Returns one row: ``unmatched_rows`` for an anti join and ``certainly_unmatched_rows`` for ``NOT IN``.
    """
    value = col("value")
    is_excluded = col("listed")
    input_values = df.select(col(column).alias("value"), lit(False).alias("listed"))
    counts_by_value = (
        input_values.union(exclusions.select(exclusion_column, lit(True)))
        .groupBy(value)
        .agg(count_if(~is_excluded).alias("rows"), bool_or(is_excluded).alias("listed"))
    )

    def count_rows_where(condition: Column) -> Column:
        return null_to_zero(F.sum(when(condition, col("rows"))))

    not_in_count = (
        when(count_if(is_excluded) == 0, count_rows_where(~is_excluded))
        .when(bool_or(is_excluded & value.isNull()), 0)
        .otherwise(count_rows_where(~is_excluded & value.isNotNull()))
    )
    anti_join_count = count_rows_where(~is_excluded | value.isNull())
    return counts_by_value.agg(
        anti_join_count.alias("unmatched_rows"),
        not_in_count.alias("certainly_unmatched_rows"),
    )


def find_missing_days(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the missing dates between each feed's first and last date. Each feed must be a single date column."""
    days = (
        union_with_label({name: feed.toDF("day") for name, feed in feeds.items()})
        .dropna()
        .distinct()
    )
    # After ``distinct`` a feed has at most one row per calendar day, so its window partition is small.
    next_date = lead("day").over(Window.partitionBy("table_name").orderBy("day"))
    missing_dates = sequence(date_add("day", 1), date_sub("following", 1))
    return (
        days.withColumn("following", next_date)
        .filter(datediff("following", "day") > 1)
        .select("table_name", explode(missing_dates).alias("missing_date"))
        .orderBy("table_name", "missing_date")
    )
