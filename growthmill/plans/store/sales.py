"""The store's standard reports. Names are joined after grouping by id, so entities sharing a name are not merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_last

from growthmill.functions.numbers import nan_to_null
from growthmill.operators.joins import lookup_join
from growthmill.operators.ranking import top_k
from growthmill.operators.reshaping import count_rows, union_by_name, value_counts
from growthmill.plans.store.model import Store

FEATURED_GENRE = "PROMO"


def catalogue_listing(store: Store) -> DataFrame:
    """Return every album with its artist and the tracks sold from it, including albums missing either."""
    sold_tracks = store.invoice_lines().select("album_id", "track_id").dropna()
    artists = store.artists().withColumn("known_artist_id", col("artist_id"))
    albums = lookup_join(store.albums(), artists, ["artist_id"], "left")
    track_names = store.tracks().select("track_id", "track_name")
    tracks = lookup_join(
        sold_tracks.distinct(), track_names, ["track_id"], sample_from=sold_tracks
    )

    # An outer join cannot be salted on its nullable side, so albums without tracks are added separately.
    with_tracks = lookup_join(tracks, albums, ["album_id"], sample_from=sold_tracks)
    without_tracks = albums.join(
        tracks.select("album_id").distinct(), "album_id", "left_anti"
    )
    order_by = [
        asc_nulls_last(c)
        for c in ("known_artist_id", "album_name", "track_name", "album_id", "track_id")
    ]
    listing = union_by_name([with_tracks, without_tracks]).orderBy(*order_by)
    return listing.select("album_id", "track_id", "artist", "album_name", "track_name")


def _with_customer_names(counts: DataFrame, store: Store) -> DataFrame:
    return (
        store.customers()
        .select("customer_id", "customer_name")
        .join(counts, "customer_id")
    )


def genre_buyers(store: Store, genre: str = FEATURED_GENRE) -> DataFrame:
    """Return the customers who bought tracks in ``genre``, with their invoice line count for that genre."""
    genre_tracks = store.tracks().filter(col("genre") == genre).select("track_id")
    lines = lookup_join(
        store.invoice_lines().select("invoice_id", "track_id"),
        genre_tracks,
        ["track_id"],
        "left_semi",
    )
    counts = (
        count_rows(lines, ["invoice_id"])
        .join(store.invoices(), "invoice_id")
        .groupBy("customer_id")
        .agg(F.sum("row_count").alias("tracks_count"))
    )
    return _with_customer_names(counts, store)


def invoices_per_customer(store: Store) -> DataFrame:
    """Return the invoice count per customer in descending order, excluding customers with no invoices."""
    counts = value_counts(store.invoices(), "customer_id", "invoices_count")
    return _with_customer_names(counts, store).orderBy(
        desc("invoices_count"), "customer_id"
    )


def top_customer_countries(store: Store, k: int = 5) -> DataFrame:
    """Return the top ``k`` countries by customer count. Unknown countries are ranked as a single null group."""
    counts = (
        count_rows(store.customers(), ["country_id"])
        .join(store.countries(), "country_id", "left")
        .groupBy("country")
        .agg(F.sum("row_count").alias("customers_count"))
    )
    return top_k(counts, [desc("customers_count"), asc_nulls_last("country")], k)


def large_genres(store: Store, threshold: int = 100) -> DataFrame:
    """Return the genres with more than ``threshold`` tracks, including unsold tracks."""
    return value_counts(store.tracks(), "genre", "tracks_count").filter(
        col("tracks_count") > threshold
    )


def revenue_by_genre(store: Store) -> DataFrame:
    """Sum unit price times quantity over each genre's invoiced lines, sorted by revenue descending."""
    lines = (
        store.invoice_lines()
        .select("invoice_id", "track_id", "quantity")
        .filter(col("track_id").isNotNull())
    )
    revenue = (
        lookup_join(
            lines, store.invoices().select("invoice_id"), ["invoice_id"], "left_semi"
        )
        .groupBy("track_id")
        .agg(F.sum(nan_to_null(col("quantity"))).alias("units"))
        .join(store.tracks().filter(col("genre").isNotNull()), "track_id")
        .groupBy("genre")
        .agg(
            F.sum(nan_to_null(col("units") * col("unit_price"))).alias("sales_revenue")
        )
    )
    return sort_by_revenue_desc(revenue)


def sort_by_revenue_desc(revenue: DataFrame) -> DataFrame:
    """Sort genres by descending revenue for display."""
    return revenue.orderBy(desc_nulls_last("sales_revenue"), "genre")
