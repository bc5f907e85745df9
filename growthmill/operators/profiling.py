"""Data profiling. Each profile covers all columns in one scan and returns one row per column."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    from_json,
    inline,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from growthmill.functions import text
from growthmill.functions.numbers import nan_to_null, percent, rounded_percent
from growthmill.operators.distributions import describe
from growthmill.operators.reshaping import count_rows, union_with_label
from growthmill.workspace import materialize_and_measure

Measure = Callable[[StructField], list[Column]]


def columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of the columns of a given type, such as ``StringType`` or ``NumericType``."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def value_or_null(field: StructField) -> Column:
    """Return the column with empty strings and NaN converted to null, as a CSV file would represent them."""
    if isinstance(field.dataType, StringType):
        return text.empty_to_null(col(field.name))
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return nan_to_null(col(field.name))
    return col(field.name)


def _empty_text_df(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with one string column, used to derive a profile's schema when no columns apply."""
    return df.select(lit("").alias("text")).limit(0)


def aggregate_per_column(df: DataFrame, measure: Measure) -> DataFrame:
    """Return one row per column, with ``column_name`` and the named aggregates that ``measure`` builds for it."""
    return df.agg(_build_measure_array(df, measure).alias("profile")).select(
        inline("profile")
    )


def column_profile(df: DataFrame, only_missing: bool = False) -> DataFrame:
    """Return each column's type and its populated and missing counts. ``only_missing`` omits complete columns."""
    profile_df = _with_missing_stats(aggregate_per_column(df, _completeness_measures))
    return profile_df.filter(col("missing_values") > 0) if only_missing else profile_df


def whitespace_profile(df: DataFrame) -> DataFrame:
    """Count the blank and whitespace-padded values in each string column."""
    columns = columns_of_type(df, StringType)
    return (
        aggregate_per_column(df.select(*columns), _whitespace_measures)
        if columns
        else aggregate_per_column(_empty_text_df(df), _whitespace_measures).limit(0)
    )


class ProfiledTable(NamedTuple):
    """A materialized table with its :func:`column_profile` and :func:`whitespace_profile`."""

    rows: DataFrame
    columns: DataFrame
    whitespace: DataFrame


def materialize_and_profile(df: DataFrame) -> ProfiledTable:
    """Materialize a table and collect both profiles during the write, with no extra scan. Requires a string column."""
    aggregates = {
        "filling": _build_measure_array(df, _completeness_measures),
        "spacing": _build_measure_array(
            df.select(*columns_of_type(df, StringType)), _whitespace_measures
        ),
    }
    materialized_df, metrics = materialize_and_measure(
        df, **{name: to_json(agg) for name, agg in aggregates.items()}
    )

    def parse_profile(name: str) -> DataFrame:
        schema = df.agg(aggregates[name]).schema[0].dataType
        return df.sparkSession.range(1, numPartitions=1).select(
            inline(from_json(lit(metrics[name]), schema))
        )

    return ProfiledTable(
        materialized_df,
        _with_missing_stats(parse_profile("filling")),
        parse_profile("spacing"),
    )


def _build_measure_array(df: DataFrame, measure: Measure) -> Column:
    return array(
        *(
            struct(lit(field.name).alias("column_name"), *measure(field))
            for field in df.schema
        )
    )


def _completeness_measures(field: StructField) -> list[Column]:
    return [
        lit(field.dataType.simpleString()).alias("data_type"),
        count("*").alias("total_rows"),
        count(value_or_null(field)).alias("filled_values"),
    ]


def _with_missing_stats(completeness_df: DataFrame) -> DataFrame:
    total_rows = col("total_rows")
    missing_count = total_rows - col("filled_values")
    return completeness_df.withColumns(
        {
            "missing_values": missing_count,
            "missing_pct": rounded_percent(
                missing_count, total_rows, places=2, half_even=True
            ),
        }
    )


def _whitespace_measures(field: StructField) -> list[Column]:
    return [
        count_if(text.is_blank(col(field.name))).alias("blank_values"),
        count_if(text.is_padded(col(field.name))).alias("padded_values"),
    ]


def category_domains(df: DataFrame) -> DataFrame:
    """Return each string column's distinct values, including null, with their count and share of non-null values."""
    value = col("category_value")
    columns = columns_of_type(df, StringType)
    unpivoted_df = (df.select(*columns) if columns else _empty_text_df(df)).unpivot(
        [], None, "column_name", "category_value"
    )
    counts_df = count_rows(unpivoted_df, ["column_name", "category_value"])
    non_null_count = when(value.isNotNull(), col("row_count"))
    column_totals_df = broadcast(
        counts_df.groupBy("column_name").agg(F.sum(non_null_count).alias("filled"))
    )
    return counts_df.join(column_totals_df, "column_name").select(
        *counts_df.columns, percent(non_null_count, col("filled")).alias("share_pct")
    )


def numeric_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the exact count, mean, stddev, min, max and quartiles of every numeric column in ``tables``."""

    def unpivot_numeric(df: DataFrame) -> DataFrame:
        columns = columns_of_type(df, NumericType)
        numeric_df = df.select(*(col(name).cast("double") for name in columns))
        # An all-null row does not affect the statistics, but keeps an empty table's columns in the output.
        null_row_df = df.sparkSession.range(1, numPartitions=1).select(
            *(lit(None).alias(name) for name in columns)
        )
        return numeric_df.union(null_row_df).unpivot(
            [], columns, "column_name", "number"
        )

    unpivoted_df = union_with_label(
        {
            name: unpivot_numeric(df)
            for name, df in tables.items()
            if columns_of_type(df, NumericType)
        }
    )
    return describe(unpivoted_df, ["table_name", "column_name"], "number")
