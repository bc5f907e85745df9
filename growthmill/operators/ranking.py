"""Top-k rows of a table or of each group.

Spark keeps only the top rows of each input partition before shuffling, so even very large groups are cheap.
End the sort order with a tie-breaker column; otherwise the choice among tied rows is nondeterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

RANK_COLUMN = "place"


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows in sort order, ranked from 1 in the ``place`` column."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn(RANK_COLUMN, row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1 in the ``place`` column."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(RANK_COLUMN, rank).filter(col(RANK_COLUMN) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order."""
    return top_k_per_group(df, keys, order_by, 1).drop(RANK_COLUMN)


def nulls_last(column: str) -> list[Column]:
    """Return sort fields that put nulls last where only ascending order is available, such as inside a struct."""
    return [col(column).isNull().alias(f"_no_{column}"), col(column)]
