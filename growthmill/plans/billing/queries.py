"""Billing queries over a data directory containing ``job_clicks``, ``jobs``, ``price_log`` and ``categories``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from growthmill.plans.billing import pricing, report
from growthmill.plans.billing.categories import CategoryHierarchy
from growthmill.plans.billing.price_merge import JobPrices
from growthmill.sources.tables import read_table, read_tables
from growthmill.workspace import materialize, run_concurrently, create_scratch_folder

PRICING_INPUTS = ("job_clicks", "jobs", "price_log")


def _load_category_hierarchy(spark: SparkSession, data_dir: str) -> CategoryHierarchy:
    return CategoryHierarchy(read_table(spark, data_dir, "categories"))


def _load_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.aggregate_revenue(priced_clicks(spark, data_dir), ["category_id"])


def _load_daily_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.daily_category_outcomes(
        pricing.price_all_clicks(*read_tables(spark, data_dir, *PRICING_INPUTS))
    )


def _load_hierarchy_and_summary(
    load_summary: Callable[[SparkSession, str], DataFrame],
    spark: SparkSession,
    data_dir: str,
) -> tuple[CategoryHierarchy, DataFrame]:
    """Aggregate clicks concurrently with the hierarchy traversal, whose many short passes underuse the cluster."""
    tasks = [
        lambda: _load_category_hierarchy(spark, data_dir),
        lambda: materialize(load_summary(spark, data_dir)),
    ]
    return tuple(run_concurrently(spark, tasks))


def click_billing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full billing report in a scratch directory and return revenue per root category."""
    return report.run(spark, data_dir, create_scratch_folder(spark, "billing"))


def priced_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each click on a known job with the price in effect at click time."""
    return pricing.priced_clicks(*read_tables(spark, data_dir, *PRICING_INPUTS))


def click_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue across all clicks."""
    return pricing.aggregate_revenue(priced_clicks(spark, data_dir))


def click_revenue_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue after deduplicating clicks by job and timestamp."""
    ledger = pricing.priced_clicks(
        *read_tables(spark, data_dir, *PRICING_INPUTS), once_per_instant=True
    )
    return pricing.aggregate_revenue(ledger)


def revenue_by_root_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per root category without writing the full report."""
    hierarchy, category_revenue = _load_hierarchy_and_summary(
        _load_category_revenue, spark, data_dir
    )
    return hierarchy.revenue_by_root(category_revenue)


def category_subtree_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return direct and subtree revenue for every category that has a root."""
    hierarchy, category_revenue = _load_hierarchy_and_summary(
        _load_category_revenue, spark, data_dir
    )
    return hierarchy.revenue_by_subtree(category_revenue)


def click_billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily clicks against the category rollup, breaking down excluded clicks by reason."""
    hierarchy, daily_outcomes = _load_hierarchy_and_summary(
        _load_daily_outcomes, spark, data_dir
    )
    return hierarchy.reconcile(daily_outcomes)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval and click count for each logged price."""
    return pricing.price_history(
        *read_tables(spark, data_dir, "price_log", "job_clicks")
    )


def category_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root and depth of every category that has a root."""
    return _load_category_hierarchy(spark, data_dir).roots()


def category_tree_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories with no path to a root, along with the reason."""
    return _load_category_hierarchy(spark, data_dir).defects()


def job_price_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest logged prices into a stored copy of the jobs table and return the result."""
    job_prices = JobPrices(spark, create_scratch_folder(spark, "jobs"))
    job_prices.initialise(read_table(spark, data_dir, "jobs"))
    job_prices.merge(read_table(spark, data_dir, "price_log"), "latest-prices")
    return job_prices.read()
