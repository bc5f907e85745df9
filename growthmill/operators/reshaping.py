"""Unions, value counts and long-to-wide pivots."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from growthmill.functions.numbers import null_to_zero


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union DataFrames like :func:`union_by_name`, adding a first column that identifies each row's source."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def pack_keys(keys: Sequence[str]) -> Column:
    """Pack the keys into a ``group`` struct for use as a null-safe join key. A constant field allows empty ``keys``."""
    return struct(lit(0), *keys).alias("group")


def unpack_keys(keys: Sequence[str]) -> list[Column]:
    """Extract the key columns from the struct built by :func:`pack_keys`."""
    return [col("group")[key].alias(key) for key in keys]


def count_rows(
    df: DataFrame, keys: Sequence[Column | str], count_name: str = "row_count"
) -> DataFrame:
    """Count the rows for each combination of keys, including null keys."""
    return df.groupBy(*keys).agg(count("*").alias(count_name))


def value_counts(
    df: DataFrame, column: str, count_name: str = "row_count"
) -> DataFrame:
    """Count the rows for each non-null value of a column."""
    return count_rows(df.filter(col(column).isNotNull()), [column], count_name)


def pivot_sums(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    output_names: Mapping[object, str],
    value: Column,
) -> DataFrame:
    """Pivot to one row per key and one column per entry in ``output_names``, holding the sum of ``value`` or 0.

    Fixed pivot values give a stable schema and a single aggregation, with no extra pass to find distinct values.
    """
    sums = (
        null_to_zero(F.sum(when(col(pivot_col) == category, value))).alias(name)
        for category, name in output_names.items()
    )
    return df.groupBy(*keys).agg(*sums)


def crosstab(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    output_names: Mapping[object, str],
) -> DataFrame:
    """Cross-tabulate row counts, filling missing combinations with zero."""
    return pivot_sums(df, keys, pivot_col, output_names, lit(1))
