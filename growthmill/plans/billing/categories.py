"""Revenue rollups over the category hierarchy. Clicks in categories with no path to a root are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from growthmill.functions.numbers import MONEY_TOTAL_TYPE, money_sum, null_to_zero
from growthmill.operators.hierarchy import trace_ancestry
from growthmill.operators.joins import lookup_join


class CategoryHierarchy:
    """Categories with resolved ancestry. The constructor triggers Spark jobs, and the methods reuse the result."""

    def __init__(self, categories: DataFrame) -> None:
        self._ancestry = trace_ancestry(
            categories.select("id", col("parent_category_id").alias("parent"))
        )
        self._rooted = self._ancestry.roots().toDF(
            "category_id", "root_category_id", "depth"
        )
        self._root_names = categories.filter(col("parent_category_id").isNull()).select(
            col("id").alias("root_category_id"),
            col("child_category_name").alias("root_category_name"),
        )

    def roots(self) -> DataFrame:
        """Return the root and depth of each category that has a path to a root."""
        return lookup_join(self._rooted, self._root_names, ["root_category_id"]).select(
            "category_id",
            "root_category_id",
            "root_category_name",
            col("depth").cast("int"),
        )

    def defects(self) -> DataFrame:
        """Return categories with no path to a root, along with the cause: a missing parent or a cycle."""
        return self._ancestry.defects().toDF("category_id", "problem", "cause_id")

    def revenue_by_root(self, category_revenue: DataFrame) -> DataFrame:
        """Roll up per-category ``total_revenue`` to the root categories that have clicks."""
        return (
            category_revenue.join(self._rooted, "category_id")
            .groupBy("root_category_id")
            .agg(money_sum("total_revenue").alias("total_revenue"))
            .join(self._root_names, "root_category_id")
            .select("root_category_id", "root_category_name", "total_revenue")
        )

    def revenue_by_subtree(self, category_revenue: DataFrame) -> DataFrame:
        """Roll up per-category ``total_revenue`` to every level of the hierarchy."""
        amounts = category_revenue.select("category_id", "total_revenue").toDF(
            "id", "amount"
        )
        return self._ancestry.subtree_sums(amounts).select(
            col("id").alias("category_id"),
            col("own").cast(MONEY_TOTAL_TYPE).alias("own_revenue"),
            col("total").cast(MONEY_TOTAL_TYPE).alias("subtree_revenue"),
        )

    def reconcile(self, daily_outcomes: DataFrame) -> DataFrame:
        """Reconcile all ``daily_category_outcomes`` clicks by status: rolled up, or the first exclusion reason."""
        rollup_status = when(col("root_category_id").isNull(), "no_root").otherwise(
            "rolled_up"
        )
        billed_revenue = when(col("unbilled").isNull(), col("total_revenue"))
        return (
            daily_outcomes.join(self._rooted, "category_id", "left")
            .groupBy("click_date", coalesce("unbilled", rollup_status).alias("status"))
            .agg(
                F.sum("click_count").alias("click_count"),
                null_to_zero(money_sum(billed_revenue)).alias("revenue"),
            )
        )
