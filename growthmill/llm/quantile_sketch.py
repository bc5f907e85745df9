"""Mergeable quantile sketches for non-negative values, represented as DataFrames.

A sketch is a histogram with geometrically growing bucket bounds (Masson et al., "DDSketch", 2019). Its quantile
estimates are accurate to within ``RELATIVE_ERROR``, it has a few hundred rows regardless of input size, and sketches
are merged by summing their counts. Unlike sampling-based sketches, it does not depend on row order, so reruns are
deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, log, when

RELATIVE_ERROR = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Values up to about 1e-9 fall into the lowest bucket, which represents zero.
ZERO_BUCKET = math.floor(math.log(1e-9, BUCKET_GROWTH_FACTOR))


def build_sketches(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Build one sketch per key, as rows of ``bucket`` and ``count``. Null values are ignored."""
    bucket = greatest(
        ceil(log(value_column) / math.log(BUCKET_GROWTH_FACTOR)), lit(ZERO_BUCKET)
    )
    return (
        df.filter(col(value_column).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``. The result is identical to a sketch built from the combined values."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the value ``count`` per key and one quantile column for each entry in ``probabilities``.

    Each quantile estimates the smallest value whose cumulative fraction is at least the given probability.
    """
    key_window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(key_window.orderBy("bucket")) / F.sum(
        "count"
    ).over(key_window)

    def estimate_quantile(probability: float) -> Column:
        bucket = F.min(when(col("reached") >= probability, col("bucket")))
        return when(
            bucket > ZERO_BUCKET,
            F.pow(lit(BUCKET_GROWTH_FACTOR), bucket) * (1 - RELATIVE_ERROR),
        ).otherwise(0.0)

    quantile_columns = (
        estimate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    )
    return (
        sketches.withColumn("reached", cumulative_fraction)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *quantile_columns)
    )
