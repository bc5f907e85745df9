"""Reusable transformations for data cleaning jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when
from pyspark.sql.types import StringType

from growthmill.functions import text
from growthmill.operators.changes import update_rows
from growthmill.operators.joins import lookup_join
from growthmill.operators.profiling import columns_of_type, value_or_null


def missing_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings and NaN with null."""
    return df.select(*(value_or_null(field).alias(field.name) for field in df.schema))


def transform_text_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``transform`` to every string column."""
    return df.withColumns(
        {name: transform(col(name)) for name in columns_of_type(df, StringType)}
    )


def find_all_null_columns(df: DataFrame) -> list[str]:
    """Return the sorted names of the columns that are null in every row."""
    non_null_counts = df.agg(*(F.count(name) for name in df.columns)).first()
    return sorted(
        name for name, count in zip(df.columns, non_null_counts) if count == 0
    )


def move_misplaced_values(
    df: DataFrame, source: str, target: str, marker: str, placeholder: str
) -> DataFrame:
    """Move values containing ``marker`` from column ``source`` to ``target``, leaving ``placeholder`` in ``source``."""
    return update_rows(
        df,
        text.contains(col(source), marker),
        {target: col(source), source: lit(placeholder)},
    )


def apply_corrections(
    df: DataFrame, corrections: DataFrame, key: str, column: str
) -> DataFrame:
    """Override a column with the non-null values from ``corrections``, which must have at most one row per key."""
    overrides = corrections.select(key, col(column).alias("_corrected"))
    joined = lookup_join(df, overrides, [key], "left")
    return joined.withColumn(column, coalesce("_corrected", column)).drop("_corrected")


def flag_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row per input row and rule whose condition is true, with the rule name in the ``problem`` column."""
    violations = array(*(when(condition, name) for name, condition in rules.items()))
    return df.withColumn("problem", explode(violations)).filter(
        col("problem").isNotNull()
    )
