"""Row-level inserts, updates and deletes on the store's persisted tables."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from growthmill.functions.numbers import null_to_zero
from growthmill.operators.changes import delete_rows, update_from_lookup, update_rows
from growthmill.operators.joins import lookup_join
from growthmill.operators.ordered import running_sum, with_running_aggregates
from growthmill.operators.reshaping import union_with_label
from growthmill.plans.store.model import Store
from growthmill.sources.stored import StoredTable
from growthmill.workspace import run_concurrently

INITIAL_CHANGE = "initial"


class StoreTables:
    """The persisted supplier, customer, genre and track tables.

    Writes are idempotent: each takes a ``change_id``, and a table applies each id only once. A script of changes
    can therefore be rerun from the start after an interruption.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        open_table = functools.partial(StoredTable, spark)
        self.suppliers = open_table(
            f"{path}/supplier",
            "supplier_id bigint, supplier_name string, country_id bigint",
        )
        self.customers = open_table(
            f"{path}/customer", "customer_id bigint, segment string, country_id bigint"
        )
        self.genres = open_table(f"{path}/genre", "genre_id bigint, genre string")
        self.tracks = open_table(
            f"{path}/track", "track_id bigint, track_name string, genre_id bigint"
        )

    def initialise(self, store: Store) -> None:
        """Run the initial load. Genres are derived from the tracks and assigned ids from 1 in name order."""

        def write_genres_and_tracks() -> None:
            genres = store.tracks().select("genre").dropna().distinct()
            self.genres.replace(
                with_running_aggregates(
                    genres, [], ["genre"], {"genre_id": running_sum(lit(1))}
                ),
                INITIAL_CHANGE,
            )
            tracks = store.tracks().drop("unit_price")
            self.tracks.replace(
                lookup_join(
                    tracks, self.genres.read_batch(INITIAL_CHANGE), ["genre"], "left"
                ),
                INITIAL_CHANGE,
            )

        run_concurrently(
            self.spark,
            [
                write_genres_and_tracks,
                lambda: self.suppliers.replace(store.suppliers(), INITIAL_CHANGE),
                lambda: self.customers.replace(store.customers(), INITIAL_CHANGE),
            ],
        )

    def add_suppliers(self, change_id: str, names: Sequence[str]) -> None:
        """Insert suppliers with the next sequential ids, in the order given."""
        new_suppliers = self._numbered(
            names, self.suppliers.read(), "supplier_id", "supplier_name"
        )
        self.suppliers.append(
            new_suppliers.withColumn("country_id", lit(None)), change_id
        )

    def add_genre(self, change_id: str, name: str) -> None:
        """Insert a genre with the next sequential id, unless the name already exists."""
        genres = self.genres.read()
        existing_genre = genres.filter(col("genre") == name)
        new_genre = self._numbered([name], genres, "genre_id", "genre")
        self.genres.append(
            new_genre.join(existing_genre, "genre", "left_anti"), change_id
        )

    def set_genre(self, change_id: str, track_ids: Sequence[int], genre: str) -> None:
        """Update the ``genre_id`` of the given tracks, looking it up by genre name."""
        genre_lookup = (
            self.genres.read().filter(col("genre") == genre).select("genre_id")
        )
        condition = col("track_id").isin(list(track_ids))
        self.tracks.replace(
            update_from_lookup(self.tracks.read(), condition, "genre_id", genre_lookup),
            change_id,
        )

    def update_customer(
        self, change_id: str, customer_id: int, **values: object
    ) -> None:
        """Update the given columns of one customer in a single write."""
        assignments = {column: lit(value) for column, value in values.items()}
        updated = update_rows(
            self.customers.read(), col("customer_id") == customer_id, assignments
        )
        self.customers.replace(updated, change_id)

    def delete_track(self, change_id: str, track_id: int) -> None:
        """Delete a track by id."""
        self.tracks.replace(
            delete_rows(self.tracks.read(), col("track_id") == track_id), change_id
        )

    def contents(self) -> DataFrame:
        """Union all tables into the columns ``table_name``, ``row_key``, ``label`` and ``ref_id`` (the foreign key)."""
        tables = {
            "supplier": self.suppliers,
            "customer": self.customers,
            "genre": self.genres,
            "track": self.tracks,
        }
        common_columns = ("row_key", "label", "ref_id")
        renamed_dfs = {
            name: table.read().toDF(*common_columns[: len(table.columns)])
            for name, table in tables.items()
        }
        return union_with_label(renamed_dfs)

    def _numbered(
        self,
        names: Sequence[str],
        existing_df: DataFrame,
        id_column: str,
        name_column: str,
    ) -> DataFrame:
        max_id_df = existing_df.agg(null_to_zero(F.max(id_column)).alias("highest"))
        new_rows = max_id_df.select(
            "highest", posexplode(lit(list(names))).alias("offset", name_column)
        )
        return new_rows.withColumn(id_column, col("highest") + col("offset") + 1)
