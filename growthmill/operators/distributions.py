"""Exact percentiles and histograms that scale to columns of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    least,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from growthmill.functions.numbers import finite, null_to_zero
from growthmill.operators.joins import lookup_join
from growthmill.operators.ordered import running_sum, with_running_aggregates
from growthmill.operators.reshaping import count_rows, pack_keys, unpack_keys
from growthmill.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact ``percentiles`` of each group's finite values.

    Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This instead counts each
    value, ranks by cumulative count (computed in slices for large groups) and interpolates at the target ranks.
    """
    value = col("value")
    frequency = col("rows")
    value_count = col("value_count")
    values_df = df.select(pack_keys(keys), finite(col(column)).alias("value"))
    counts_df = materialize(
        values_df.groupBy("group", "value").agg(count(value).alias("rows"))
    )
    group_stats_df = counts_df.groupBy("group").agg(
        F.sum(frequency).alias("value_count"),
        try_divide(F.sum(value * frequency), F.sum(frequency)).alias("mean_value"),
    )
    ranked_df = with_running_aggregates(
        counts_df, ["group"], ["value"], {"through": running_sum(frequency)}
    )

    def value_at_rank(rank: Column) -> Column:
        return F.min(when(col("through") > rank, value))

    def interpolate_percentile(quantile: float) -> Column:
        rank = (value_count - 1) * quantile
        lower = value_at_rank(floor(rank))
        upper = value_at_rank(ceil(rank))
        return lower + (upper - lower) * (rank - floor(rank))

    sum_squared_deviations = F.sum(frequency * (value - col("mean_value")) ** 2)
    summary_df = (
        lookup_join(ranked_df, group_stats_df, ["group"], sample_from=counts_df)
        .groupBy("group", "value_count", "mean_value")
        .agg(
            sqrt(try_divide(sum_squared_deviations, value_count - 1)).alias("std_dev"),
            F.min(value).alias("min_value"),
            *(
                interpolate_percentile(quantile).alias(name)
                for name, quantile in percentiles.items()
            ),
            F.max(value).alias("max_value"),
        )
    )
    return summary_df.select(*unpack_keys(keys), *summary_df.columns[1:])


def approximate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Mapping[str, float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute each group's exact ``value_count`` and its percentiles to within ``rank_error``, in one pass."""
    values_df = df.select(*keys, finite(col(column)).alias("_value")).filter(
        col("_value").isNotNull()
    )
    estimates = percentile_approx(
        "_value", list(percentiles.values()), int(1 / rank_error)
    )
    return values_df.groupBy(*keys).agg(
        count("*").alias("value_count"),
        *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
    )


def histogram(
    df: DataFrame, column: str, bins: int = 50, count_name: str = "row_count"
) -> DataFrame:
    """Count finite values in equal-width bins from the minimum to the maximum. The last bin includes the maximum.

    Empty bins are included. A constant column gets a range of width one; one with no finite values returns no rows.
    """
    value, bin_number = col("value"), col("bin")
    values_df = df.select(finite(col(column)).alias("value")).filter(value.isNotNull())
    value_count, low, high = values_df.agg(
        count("*"), null_to_zero(F.min(value)), null_to_zero(F.max(value))
    ).first()
    if low == high:
        low, high = low - 0.5, high + 0.5
    bin_expr = least(
        floor(try_divide(bins * (value - low), lit(high - low))) + 1, lit(bins)
    )
    counts_df = count_rows(values_df, [bin_expr.alias("bin")], count_name)
    all_bins_df = df.sparkSession.range(
        1, bins + 1 if value_count else 1, numPartitions=1
    ).toDF("bin")
    return (
        all_bins_df.join(counts_df, "bin", "left")
        .select(
            bin_number.cast("int"),
            (low + (bin_number - 1) * (high - low) / bins).alias("bin_lo"),
            (low + bin_number * (high - low) / bins).alias("bin_hi"),
            null_to_zero(count_name).alias(count_name),
        )
        .orderBy("bin")
    )
