"""Bootstrap intervals and permutation tests that scan the input once, regardless of the number of resamples.

A resample is fully described by how often it draws each distinct value. The input is therefore reduced to a
frequency table, and the counts are drawn directly from their exact distribution: multinomial for the bootstrap,
multivariate hypergeometric for a permutation. Large frequency tables are split into blocks. The sample size is
allocated across blocks and then drawn within each, so a task only needs one block at a time.

Generators are seeded from the caller's seed and the group, block and replicate numbers. Results therefore do not
depend on row order, partitioning or task retries.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pandas_udf,
    percentile,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from growthmill.functions.numbers import finite, null_to_zero
from growthmill.operators.reshaping import pack_keys, unpack_keys
from growthmill.workspace import materialize_and_measure, shuffle_width

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPLICATES = 5_000
CONFIDENCE_LEVEL = 0.95

VALUES_PER_BLOCK = 1_000
REPLICATES_PER_CHUNK = 250
DRAWS_PER_TASK = 250_000

# Sum as decimals so that results do not depend on the order of addition and ties compare equal.
EXACT_DECIMAL_TYPE = "decimal(38,9)"

SamplerFn = Callable[[np.random.Generator, np.ndarray, np.ndarray], np.ndarray]


def draw_with_replacement(
    generator: np.random.Generator, counts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Sample with replacement and return the per-category counts for each sample size."""
    return generator.multinomial(sizes, counts / counts.sum())


def draw_without_replacement(
    generator: np.random.Generator, counts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Sample without replacement and return the per-category counts for each sample size.

    NumPy's hypergeometric samplers are limited to a billion rows. This uses repeated Bernoulli sampling instead,
    adding or removing rows until the sample has the target size. Rows are treated symmetrically throughout, so
    every subset of that size is equally likely.
    """
    sampled = np.zeros((len(sizes), len(counts)), dtype=np.int64)
    while len(pending := np.flatnonzero(deltas := sizes - sampled.sum(axis=1))):
        delta = deltas[pending, None]
        pool = np.where(delta > 0, counts - sampled[pending], sampled[pending])
        sampled[pending] += np.sign(delta) * generator.binomial(
            pool, np.abs(delta) / pool.sum(axis=1, keepdims=True)
        )
    return sampled


def _create_rng(*seeds: int) -> np.random.Generator:
    return np.random.default_rng([int(seed) % 2**64 for seed in seeds])


def get_interval_quantiles(level: float = CONFIDENCE_LEVEL) -> list[float]:
    """Return the lower and upper quantiles of an equal-tailed confidence interval."""
    return [(1 - level) / 2, (1 + level) / 2]


def bootstrap_success_counts(
    keys: Sequence[str],
    trials_col: str,
    successes_col: str,
    replicates: Column | int,
    seed: int,
) -> Column:
    """Return an array of success counts, one per bootstrap resample, for each row identified by ``keys``.

    With a binary outcome, the trial and success counts are sufficient and the resampled successes are binomial.
    """

    @pandas_udf("array<bigint>")
    def resample(groups: pd.DataFrame) -> pd.Series:
        def resample_group(
            seed: int, trials: int, successes: int, replicates: int
        ) -> np.ndarray:
            return _create_rng(seed).binomial(
                trials, successes / max(trials, 1), replicates
            )

        return pd.Series(
            [resample_group(*group) for group in groups.itertuples(index=False)]
        )

    return resample(
        struct(xxhash64(lit(seed), *keys), trials_col, successes_col, lit(replicates))
    )


def with_rate_interval(
    counts_df: DataFrame,
    keys: Sequence[str],
    trials_col: str,
    successes_col: str,
    replicates: Column | int = REPLICATES,
    seed: int = 0,
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Add ``ci_lower`` and ``ci_upper``, the percentile-bootstrap interval of each row's success rate."""
    draws = col("_draws")

    def rate_at_quantile(quantile: float) -> Column:
        rank = (size(draws) - 1) * quantile
        lower = draws[floor(rank)]
        upper = draws[ceil(rank)]
        return try_divide(lower + (upper - lower) * (rank - floor(rank)), trials_col)

    ci_lower, ci_upper = map(rate_at_quantile, get_interval_quantiles(level))
    sorted_draws = sort_array(
        bootstrap_success_counts(keys, trials_col, successes_col, replicates, seed)
    )
    return (
        counts_df.withColumn("_draws", sorted_draws)
        .withColumns({"ci_lower": ci_lower, "ci_upper": ci_upper})
        .drop("_draws")
    )


def bootstrap_mean_interval(
    df: DataFrame,
    keys: Sequence[str],
    outcome_col: str,
    replicates: int = REPLICATES,
    seed: int = 0,
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Compute the ``row_count``, ``mean`` and percentile-bootstrap interval of each group's finite outcomes."""
    frequency, value = col("rows"), col("value")
    counts_df, metrics = materialize_and_measure(
        _count_values_by_group(df, keys, outcome_col, lit(True)), values=count("*")
    )
    observed_df = counts_df.groupBy("group").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(value.cast(EXACT_DECIMAL_TYPE) * frequency).cast("double").alias("total"),
        F.min(value).alias("smallest"),
        F.max(value).alias("largest"),
    )
    sums_df = _compute_resampled_sums(
        counts_df, metrics["values"], draw_with_replacement, replicates, seed
    )
    bounds_df = sums_df.groupBy("group").agg(
        percentile("total", get_interval_quantiles(level)).alias("bounds")
    )

    def to_clamped_mean(total: Column) -> Column:
        # Floating-point division can put the mean just outside the range of the values.
        return least(greatest(total / col("row_count"), "smallest"), "largest")

    return observed_df.join(bounds_df, "group").select(
        *unpack_keys(keys),
        "row_count",
        to_clamped_mean(col("total")).alias("mean"),
        to_clamped_mean(col("bounds")[0]).alias("ci_lower"),
        to_clamped_mean(col("bounds")[1]).alias("ci_upper"),
    )


def compute_permutation_differences(
    df: DataFrame,
    is_treated: Column,
    outcome_col: str,
    replicates: int = REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Randomly permute the arm assignments, preserving arm sizes. Return no rows if an arm has no finite outcome.

    Each ``replicate`` has its ``difference`` in means, treated minus control. ``as_extreme`` flags differences at
    least as large as the observed one in absolute value, and ``as_high`` those greater than or equal to it.
    """
    frequency = col("rows")
    treated_frequency = col("sampled")
    value = col("value").cast(EXACT_DECIMAL_TYPE)
    counts_df, metrics = materialize_and_measure(
        _count_values_by_group(
            df.where(is_treated.isNotNull()), [], outcome_col, is_treated
        ),
        values=count("*"),
        rows=null_to_zero(F.sum(frequency)),
        treated=null_to_zero(F.sum(treated_frequency)),
        total=F.sum(value * frequency),
        treated_total=F.sum(value * treated_frequency),
    )
    control_count = metrics["rows"] - metrics["treated"]
    if not (metrics["treated"] and control_count):
        counts_df = counts_df.where(lit(False))

    def scaled_difference(treated_total: Column) -> Column:
        """Return the difference in means multiplied by both arm sizes, which avoids division."""
        return (
            treated_total.cast(EXACT_DECIMAL_TYPE) * metrics["rows"]
            - lit(metrics["total"]).cast(EXACT_DECIMAL_TYPE) * metrics["treated"]
        )

    permuted = scaled_difference(col("total"))
    observed = scaled_difference(lit(metrics["treated_total"]))
    return _compute_resampled_sums(
        counts_df, metrics["values"], draw_without_replacement, replicates, seed
    ).select(
        "replicate",
        try_divide(
            permuted.cast("double"), lit(float(metrics["treated"] * control_count))
        ).alias("difference"),
        (F.abs(permuted) >= F.abs(observed)).alias("as_extreme"),
        (permuted >= observed).alias("as_high"),
    )


def permutation_p_value(differences_df: DataFrame, one_sided: bool = False) -> Column:
    """Return the p-value for :func:`compute_permutation_differences`, including ties, as a scalar subquery.

    The test is two-sided by default. With ``one_sided``, it tests whether the treated arm's mean is higher.
    """
    return differences_df.agg(
        avg(col("as_high" if one_sided else "as_extreme").cast("int"))
    ).scalar()


def _count_values_by_group(
    df: DataFrame, keys: Sequence[str], outcome_col: str, in_sample: Column
) -> DataFrame:
    """Count ``rows`` per ``group`` and finite ``value``. ``sampled`` is how many count toward the resample size."""
    return (
        df.select(
            pack_keys(keys),
            finite(col(outcome_col)).alias("value"),
            in_sample.alias("in_sample"),
        )
        .where(col("value").isNotNull())
        .groupBy("group", "value")
        .agg(count("*").alias("rows"), count_if("in_sample").alias("sampled"))
    )


def _compute_resampled_sums(
    counts_df: DataFrame,
    distinct_count: int,
    sampler: SamplerFn,
    replicates: int,
    seed: int,
) -> DataFrame:
    """Compute the ``total`` of the resampled values for each ``group`` and ``replicate``."""
    # Each task samples once across the blocks and once across its block's values, so keep both lists short.
    block_count = 1 + min(
        distinct_count // VALUES_PER_BLOCK, math.isqrt(distinct_count)
    )
    blocks_df = counts_df.groupBy(
        "group", pmod(xxhash64("value"), lit(block_count)).alias("block")
    ).agg(
        sort_array(collect_list(struct("value", "rows"))).alias("entries"),
        F.sum("rows").alias("rows"),
        F.sum("sampled").alias("sampled"),
    )
    block_layout_df = (
        blocks_df.groupBy("group")
        .agg(
            sort_array(collect_list(struct("block", "rows"))).alias("all"),
            F.sum("sampled").alias("drawn"),
        )
        .select(
            "group",
            "drawn",
            col("all.rows").alias("block_rows"),
            posexplode("all.block").alias("at", "block"),
        )
    )

    @pandas_udf("array<double>")
    def compute_block_sums(chunks: pd.DataFrame) -> pd.Series:
        def resample_chunk(chunk: tuple) -> np.ndarray:
            sample_sizes = np.full(
                min(REPLICATES_PER_CHUNK, replicates - chunk.start), chunk.drawn
            )
            # Every block in the group repeats this draw with the same seed, so their allocations are consistent.
            block_sample_sizes = sampler(
                _create_rng(chunk.seed, chunk.start), chunk.block_rows, sample_sizes
            )[:, chunk.at]
            sampled_counts = sampler(
                _create_rng(chunk.seed, chunk.start, 1 + chunk.at),
                chunk.value_rows,
                block_sample_sizes,
            )
            return (sampled_counts * chunk.value).sum(axis=1)

        return pd.Series(
            [resample_chunk(chunk) for chunk in chunks.itertuples(index=False)]
        )

    chunk = struct(
        xxhash64(lit(seed), "group").alias("seed"),
        col("entries.value").alias("value"),
        col("entries.rows").alias("value_rows"),
        *("start", "drawn", "block_rows", "at"),
    )
    # These rows are small but CPU-intensive, so Spark's size-based partitioning would create too few tasks.
    partition_count = min(
        1 + distinct_count * replicates // DRAWS_PER_TASK,
        shuffle_width(counts_df.sparkSession),
    )
    return (
        blocks_df.join(block_layout_df, ["group", "block"])
        .withColumn(
            "start",
            explode(sequence(lit(0), lit(replicates - 1), lit(REPLICATES_PER_CHUNK))),
        )
        .repartition(partition_count, "group", "block", "start")
        .select(
            "group",
            "start",
            posexplode(compute_block_sums(chunk)).alias("offset", "part"),
        )
        .groupBy("group", (col("start") + col("offset")).alias("replicate"))
        .agg(F.sum(col("part").cast(EXACT_DECIMAL_TYPE)).alias("total"))
    )
