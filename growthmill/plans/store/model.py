"""The store's domain model, which encapsulates the mapping from the underlying order-processing schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from growthmill.sources.tables import read_table

SOURCE_TABLES = ("nation", "supplier", "part", "customer", "orders", "lineitem")


@dataclass(frozen=True)
class Store:
    """Reads the store's entities from a data directory."""

    spark: SparkSession
    data_dir: str

    def _read(self, table: str, **column_mapping: str) -> DataFrame:
        return (
            read_table(self.spark, self.data_dir, table)
            .select(*column_mapping.values())
            .toDF(*column_mapping)
        )

    def artists(self) -> DataFrame:
        """Return all artists."""
        return self._read(
            "nation", artist_id="n_nationkey", artist="n_name", region_id="n_regionkey"
        )

    def countries(self) -> DataFrame:
        """Return the country lookup table for customers and suppliers."""
        return self._read("nation", country_id="n_nationkey", country="n_name")

    def albums(self) -> DataFrame:
        """Return all albums with their artist id."""
        return self._read(
            "supplier",
            album_id="s_suppkey",
            album_name="s_name",
            artist_id="s_nationkey",
        )

    def suppliers(self) -> DataFrame:
        """Return all suppliers with their country id."""
        return self._read(
            "supplier",
            supplier_id="s_suppkey",
            supplier_name="s_name",
            country_id="s_nationkey",
        )

    def tracks(self) -> DataFrame:
        """Return all tracks with their genre and unit price."""
        return self._read(
            "part",
            track_id="p_partkey",
            track_name="p_name",
            genre="p_type",
            unit_price="p_retailprice",
        )

    def customers(self) -> DataFrame:
        """Return all customers with their segment and country id."""
        return self._read(
            "customer",
            customer_id="c_custkey",
            customer_name="c_name",
            segment="c_mktsegment",
            country_id="c_nationkey",
        )

    def invoices(self) -> DataFrame:
        """Return all invoices with their customer id."""
        return self._read("orders", invoice_id="o_orderkey", customer_id="o_custkey")

    def invoice_lines(self) -> DataFrame:
        """Return all invoice lines, each recording the quantity sold of one track from one album."""
        return self._read(
            "lineitem",
            invoice_id="l_orderkey",
            track_id="l_partkey",
            album_id="l_suppkey",
            quantity="l_quantity",
        )
