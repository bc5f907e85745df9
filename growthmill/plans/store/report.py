"""Sales report that writes the store's seven standard output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthmill.plans.store import sales
from growthmill.plans.store.model import SOURCE_TABLES, Store
from growthmill.sources.reports import ReportFolder
from growthmill.sources.tables import table_path


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    genre: str = sales.FEATURED_GENRE,
) -> DataFrame:
    """Write the report, listing the buyers of ``genre``, and return revenue per genre."""
    report = ReportFolder(
        spark,
        output_dir,
        [table_path(input_dir, name) for name in SOURCE_TABLES],
        genre=genre,
    )
    store = Store(spark, input_dir)
    results = report.write_all(
        catalogue_listing=lambda: sales.catalogue_listing(store),
        revenue_by_genre=lambda: sales.revenue_by_genre(store),
        genre_buyers=lambda: sales.genre_buyers(store, genre),
        invoices_per_customer=lambda: sales.invoices_per_customer(store),
        top_customer_countries=lambda: sales.top_customer_countries(store),
        large_genres=lambda: sales.large_genres(store),
        artists=store.artists,
    )
    return sales.sort_by_revenue_desc(results["revenue_by_genre"])
