"""Store queries on a data directory containing the tables that :mod:`growthmill.plans.store.model` reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthmill.plans.store import migration, report, sales
from growthmill.plans.store.model import Store
from growthmill.workspace import create_scratch_folder


def store_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven standard reports to a scratch directory and return revenue per genre."""
    return report.run(spark, data_dir, create_scratch_folder(spark, "sales"))


def store_schema_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a scratch copy of the store's tables and describe the result."""
    return migration.run(spark, data_dir, create_scratch_folder(spark, "migration"))


def store_catalogue_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every album with its artist and tracks."""
    return sales.catalogue_listing(Store(spark, data_dir))


def store_genre_buyers(
    spark: SparkSession, data_dir: str, genre: str = sales.FEATURED_GENRE
) -> DataFrame:
    """Return the customers who bought tracks in ``genre``."""
    return sales.genre_buyers(Store(spark, data_dir), genre)


def store_invoices_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice count per customer, in descending order."""
    return sales.invoices_per_customer(Store(spark, data_dir))


def store_top_customer_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries by customer count."""
    return sales.top_customer_countries(Store(spark, data_dir))


def store_large_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genres with more than 100 tracks."""
    return sales.large_genres(Store(spark, data_dir))


def revenue_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales revenue per genre without writing the other reports."""
    return sales.revenue_by_genre(Store(spark, data_dir))
