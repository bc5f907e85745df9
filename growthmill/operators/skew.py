"""Skew handling: table size estimation, hot key detection, and range partitioning of hot keys into slices.

Sampling only affects partitioning. Every row is processed and results are exact regardless of the sample.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    from_json,
    get,
    lit,
    posexplode,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from growthmill.workspace import materialize, shuffle_width

SLICE = "_slice"

# Partitions per task. Over-partitioning balances the load even though hash placement is random.
PIECES_PER_TASK = 4

# The key sample size is the geometric mean of the table size and this value: 1% of 10 GB, or 0.01% of 100 TB.
KEY_SAMPLE_BYTES = 2**20
MIN_KEY_FRACTION, MAX_KEY_FRACTION = 0.0001, 0.1

# A key is hot if it fills an average partition and appears at least this many times in the sample.
MIN_HOT_KEY_SAMPLES = 50

MIN_SLICE_ROWS = 500
MAX_SLICES = 10_000
SAMPLES_PER_SLICE = 20

# Minimum input that justifies a text-processing task, and the size per core at which file splits suffice.
MIN_BYTES_PER_TASK = 256 * 2**10
SPLITTABLE_BYTES = 32 * 2**20

# Aggregating this many narrow rows takes a few hundred MB when every key is unique.
GROUPED_ROWS_PER_TASK = 1_000_000

EXACT_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. It is based on file sizes and does not trigger a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of the plan's leaf relations. Unlike the output estimate, joins do not inflate it."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def get_shuffle_partition_count(df: DataFrame) -> int:
    """Return the target number of shuffle partitions for the session."""
    return PIECES_PER_TASK * shuffle_width(df.sparkSession)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work. Large inputs are never shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * SPLITTABLE_BYTES
        else df
    )


def spread_by_keys(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Repartition by high-cardinality ``keys`` before aggregating, sizing partitions from the row count ``rows``.

    By default, partial aggregation holds every key of a file split in memory for almost no reduction, then shuffles
    to a fixed number of partitions. This defers aggregation until after the shuffle and scales partitions with rows.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows / GROUPED_ROWS_PER_TASK),
    )
    return df.repartition(num_partitions, *keys)


@dataclass(frozen=True)
class HotKeys:
    """Hashes of a table's hot keys and their estimated total row count.

    ``sample``, if set, holds the materialized key and sort columns of the sampled ``fraction`` of all rows.
    """

    hashes: tuple[int, ...] = ()
    rows: int = 0
    sample: DataFrame | None = None
    fraction: float = 1.0

    def __bool__(self) -> bool:
        return self.rows > 0

    def matches(self, keys: Sequence[Column | str]) -> Column:
        """Return a non-null predicate for rows with a hot key. With no ``keys``, every row matches."""
        return xxhash64(*keys).isin(*self.hashes) if keys else lit(True)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()
) -> HotKeys:
    """Detect hot keys by sampling. With no ``keys``, the whole table is hot if it fills at least two slices.

    A broadcastable table fits in one task, so it is not sampled and has no hot keys. If ``order_by`` gives the
    sort order for slicing, the sample is materialized so that :func:`plan_slices` can avoid another scan.
    """
    if not keys:
        row_count = df.count()
        return HotKeys(rows=row_count if row_count >= 2 * MIN_SLICE_ROWS else 0)
    if can_broadcast(df):
        return HotKeys()
    fraction = min(
        max(
            (KEY_SAMPLE_BYTES / (1 + estimate_input_bytes(df))) ** 0.5, MIN_KEY_FRACTION
        ),
        MAX_KEY_FRACTION,
    )
    sample = df.select(*keys, *_alias_order_columns(order_by)).sample(fraction, seed=0)
    sample = materialize(sample) if order_by else sample
    hashes = sample.select(xxhash64(*keys).alias("hash"))
    frequent_hashes = (
        hashes.rollup("hash").count().filter(col("count") >= MIN_HOT_KEY_SAMPLES)
    )
    # Each hot key fills a partition, so there cannot be more hot keys than partitions.
    counts = dict(
        frequent_hashes.orderBy(desc("count"))
        .limit(1 + get_shuffle_partition_count(df))
        .collect()
    )
    # A hash is never null, so the null entry is the rollup's grand total.
    samples_per_partition = counts.pop(None, 0) / get_shuffle_partition_count(df)
    hot_key_counts = {
        key: count for key, count in counts.items() if count >= samples_per_partition
    }
    return HotKeys(
        tuple(hot_key_counts),
        int(sum(hot_key_counts.values()) / fraction),
        sample if order_by else None,
        fraction,
    )


def preaggregate_hot_keys(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Sum hot keys map-side to avoid a skewed task. ``df`` must contain only ``keys`` and ``value_col``."""
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return df
    is_hot = hot_keys.matches(keys)
    return df.filter(~is_hot).unionByName(
        df.filter(is_hot).groupBy(*keys).agg(F.sum(value_col).alias(value_col))
    )


def _alias_order_columns(order_by: Sequence[Column]) -> list[Column]:
    return [column.alias(f"_order{index}") for index, column in enumerate(order_by)]


@dataclass(frozen=True)
class SlicePlan:
    """Range boundaries that split hot key rows into contiguous slices of roughly equal size.

    ``position`` is a struct of the key and sort columns for hot key rows, and null otherwise. ``cuts`` holds the
    boundaries as JSON in ascending order; ``cuts[i]`` is the inclusive upper bound of slice ``i``.
    ``has_heavy_ties`` is true if the rows tied on a single position would overflow a slice.
    """

    position: Column
    position_type: DataType
    cuts: Sequence[str]
    has_heavy_ties: bool

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``_slice`` column that is non-decreasing in each key's sort order and 0 for keys that are not hot.

        Uses a binary search over the boundaries. One projection per step keeps the search in generated code.
        """
        node, position = col(SLICE), col("_position")
        df = df.withColumns(
            {"_position": self.position.cast(self.position_type), SLICE: lit(0)}
        )
        for height in reversed(range(len(self.cuts).bit_length())):
            midpoints = self._constant(self.cuts[2**height - 1 :: 2 ** (height + 1)])
            df = df.withColumn(
                SLICE, 2 * node + when(position > get(midpoints, node), 1).otherwise(0)
            )
        return df.drop("_position")

    def slices_after_cuts(self, spark: SparkSession, keys: Sequence[str]) -> DataFrame:
        """Return each boundary's key and the ``_slice`` that follows it."""
        cuts = spark.range(1, numPartitions=1).select(
            posexplode(self._constant(self.cuts)).alias("index", "cut")
        )
        return cuts.select(
            *(col("cut")[key].alias(key) for key in keys),
            (col("index") + 1).alias(SLICE),
        )

    def _constant(self, cuts: Sequence[str]) -> Column:
        """Build an array of positions from a single JSON literal, which Spark constant-folds into a typed array."""
        return from_json(
            lit(f"[{','.join(cuts)}]"), ArrayType(self.position_type), EXACT_TIMES
        )


def plan_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], hot_keys: HotKeys
) -> SlicePlan:
    """Compute slice boundaries for ``hot_keys`` from a sample of bounded size."""
    num_slices = min(
        MAX_SLICES, get_shuffle_partition_count(df), hot_keys.rows // MIN_SLICE_ROWS
    )
    sample_size = num_slices * SAMPLES_PER_SLICE
    position = when(
        hot_keys.matches(keys), struct(*keys, *_alias_order_columns(order_by))
    )
    source = df.select(*keys, *_alias_order_columns(order_by))
    hot_row_count = hot_keys.rows
    if hot_keys.sample is not None and hot_keys.sample.columns == source.columns:
        source = hot_keys.sample
        hot_row_count = hot_keys.rows * hot_keys.fraction
    sampled_rows = source.filter(hot_keys.matches(keys)).sample(
        min(1.0, sample_size / hot_row_count), seed=1
    )
    positions = sampled_rows.select(struct("*").alias("position"))
    sample = (
        positions.orderBy("position")
        .limit(2 * sample_size)
        .select(to_json("position", EXACT_TIMES))
    )
    sampled_positions = [position_json for (position_json,) in sample.collect()]
    samples_per_slice = max(1, len(sampled_positions) // max(num_slices, 1))
    return SlicePlan(
        position,
        positions.schema["position"].dataType.toNullable(),
        cuts=list(
            dict.fromkeys(sampled_positions[samples_per_slice::samples_per_slice])
        ),
        has_heavy_ties=max(Counter(sampled_positions).values(), default=0)
        > 2 * samples_per_slice,
    )
