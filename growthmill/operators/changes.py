"""Inserts, updates, deletes and merges implemented as table rewrites, with SQL semantics for null conditions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

MERGE_ACTION = "merge_action"


def update_rows(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update the rows where ``condition`` is true. All assignments are evaluated against the original values."""
    return df.withColumns(
        {
            name: when(condition, value.cast(df.schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in assignments.items()
        }
    )


def update_from_lookup(
    df: DataFrame, condition: Column, column: str, lookup: DataFrame
) -> DataFrame:
    """Update a column from the scalar subquery ``lookup``. An empty lookup gives null; multiple rows raise an error."""
    return update_rows(df, condition, {column: lookup.scalar()})


def delete_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Delete the rows where ``condition`` is true, keeping those where it is null."""
    return df.filter(~coalesce(condition, lit(False)))


def merge_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``source`` into ``target``. Both must have one row per non-null key.

    The source may have a subset of the target's columns; the others are preserved, or null in inserted rows. The
    added ``merge_action`` column marks each row as ``inserted``, ``updated`` or ``unchanged``.
    """
    update_columns = [name for name in source.columns if name not in keys]
    source_row = col("_offered")
    joined = target.withColumn("_stored", lit(True)).join(
        source.select(*keys, struct(*update_columns).alias("_offered")),
        list(keys),
        "full",
    )
    action = (
        when(col("_stored").isNull(), "inserted")
        .when(source_row != struct(*update_columns), "updated")
        .otherwise("unchanged")
    )
    merged = update_rows(
        joined.withColumn(MERGE_ACTION, action),
        source_row.isNotNull(),
        {name: source_row[name] for name in update_columns},
    )
    return merged.select(*target.drop(MERGE_ACTION).columns, MERGE_ACTION)
