"""Fixed-memory approximate aggregates, for cases where exact results would shuffle every distinct value."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from growthmill.workspace import shuffle_width

# 2**14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14

# A frequent-items sketch that tracks m items has a count error of at most this factor times total / m.
FREQUENT_ITEMS_ERROR = 3.5


def estimate_cumulative_distinct(
    df: DataFrame, keys: Sequence[str], date_col: str, column: str
) -> DataFrame:
    """Compute the exact ``row_count`` and approximate distinct counts ``that_day`` and ``to_date`` per key and day.

    Daily sketches are merged cumulatively, so history is read once rather than once per day. Nulls are ignored.
    """
    daily_df = (
        df.filter(col(column).isNotNull())
        .groupBy(*keys, date_col)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64(column), REGISTER_BITS).alias("sketch"),
        )
    )
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily_df.select(
        *keys,
        date_col,
        "row_count",
        hll_sketch_estimate("sketch").alias("that_day"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "to_date"
        ),
    )


def find_frequent_items(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Return a column's most frequent non-null values, with an estimated ``frequency`` and the exact ``total``.

    Every value with at least ``share`` of the total is returned, and none below ``share - 2 * error``. Frequencies
    are accurate to within ``error * total``. Only sketches are shuffled, and they are merged in two stages.
    """
    max_items_tracked = math.ceil(FREQUENT_ITEMS_ERROR / error)
    max_results = math.ceil(1 / (share - 2 * error))
    merged_df = (
        df.select(col(column).alias("item"))
        .filter(col("item").isNotNull())
        .withColumn(
            "merger", pmod(spark_partition_id(), lit(shuffle_width(df.sparkSession)))
        )
        .groupBy("merger")
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias("sketch"),
        )
        .groupBy(lit(True))
        .agg(
            F.sum("total").alias("total"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        )
    )
    return (
        merged_df.select(
            inline(expr(f"approx_top_k_estimate(sketch, {max_results})")), "total"
        )
        .filter(col("count") >= (share - error) * col("total"))
        .toDF(column, "frequency", "total")
    )
