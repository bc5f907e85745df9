"""Tests for the store report, schema migration and table edits."""

from __future__ import annotations

import pytest

from growthmill.plans.store import migration, queries, report, sql
from growthmill.plans.store.editing import StoreTables
from growthmill.plans.store.model import Store
from growthmill.sources.catalog import Database
from tests.awkward_rows import NATION, ORDERS, PART
from tests.support import assert_matches_sql, assert_rows, list_output_tables


def test_catalogue_listing_is_sorted_by_artist_album_and_track(spark, awkward_data):
    listing_df = queries.store_catalogue_listing(spark, awkward_data).select(
        "album_id", "track_id"
    )
    assert_rows(
        listing_df,
        [(2, 30), (2, 40), (1, 30), (1, 31), (4, None), (3, 33), (3, 32)],
        ordered=True,
    )


def test_report_writes_all_tables_after_interruption(
    spark, awkward_data, tmp_path, stopped_while_writing
):
    with stopped_while_writing("genre_buyers"):
        report.run(spark, awkward_data, str(tmp_path))
    assert_rows(
        report.run(spark, awkward_data, str(tmp_path)),
        [("PROMO", 12.0), ("Folk", None)],
        ordered=True,
    )
    assert len(list_output_tables(tmp_path)) == 7
    assert_rows(spark.read.parquet(f"{tmp_path}/artists"), NATION)
    for name in list_output_tables(tmp_path) - {"artists"}:
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{name}"),
            awkward_data,
            getattr(sql, name.upper()),
        )


def test_migration_is_resumable_and_idempotent(
    spark, awkward_data, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "it's here")
    for method_name in ("rename_table", "drop_table"):
        with monkeypatch.context() as patch, pytest.raises(AttributeError):
            patch.delattr(Database, method_name)
            migration.run(spark, awkward_data, output_dir)
    column_metadata = migration.run(spark, awkward_data, output_dir).collect()

    database = migration.open_database(spark, output_dir)
    catalog_tables = {
        table.name
        for table in spark.catalog.listTables(database.name)
        if not table.isTemporary
    }
    assert catalog_tables == set(migration.FINAL_TABLES)
    columns = {row[:2]: row[2:] for row in column_metadata}
    assert len(columns) == 7 + 6 + 6 + 3
    assert columns["invoice", "discount"] == (
        7,
        "decimal(5,2)",
        len(ORDERS),
        len(ORDERS),
        len(ORDERS),
    )
    assert columns["music_track", "p_name"] == (
        2,
        "string",
        len(PART),
        len(PART) - 1,
        None,
    )
    assert columns["supplier_track", "track_id"] == (3, "int", 0, 0, None)
    assert columns["store_supplier", "phone"] == (5, "varchar(20)", 0, 0, None)
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.sql(
            f"INSERT INTO {database.qualified('store_supplier')} (phone) VALUES (repeat('5', 21))"
        )

    # Simulate a new Spark application, which starts with an empty catalog unless the metastore is persistent.
    for table in migration.FINAL_TABLES:
        database.drop_table(table)
    reopened_db = migration.open_database(spark, output_dir)
    assert_rows(migration.describe_tables(reopened_db), column_metadata)
    assert (
        not reopened_db.has_table("album")
        and "discount" not in spark.read.parquet(f"{output_dir}/invoice").columns
    )
    assert_rows(migration.run(spark, awkward_data, output_dir), column_metadata)


def test_edits_can_be_replayed_after_interruption(
    spark, awkward_data, tmp_path, stopped_while_writing
):
    tables = StoreTables(spark, str(tmp_path))

    def apply_edits():
        tables.initialise(Store(spark, awkward_data))
        tables.add_suppliers("two-suppliers", ["First", "Second"])
        tables.add_genre("known-genre", "Folk")
        tables.add_genre("new-genre", "Blues")
        tables.set_genre("reclassify", [31, 33, 404], "Blues")
        tables.update_customer("move", 2, segment="Z", country_id=None)
        tables.delete_track("withdraw", 32)

    with stopped_while_writing("reclassify"):
        apply_edits()
    apply_edits()
    expected_suppliers = [(4, "Unsold", None), (5, "First", None), (6, "Second", None)]
    assert_rows(tables.suppliers.read().filter("supplier_id > 3"), expected_suppliers)
    assert_rows(
        tables.genres.read(), [(1, "Folk"), (2, "PROMO"), (3, "promo "), (4, "Blues")]
    )
    assert_rows(
        tables.tracks.read().drop("track_name"), [(30, 2), (31, 4), (33, 4), (40, 3)]
    )
    assert_rows(
        tables.customers.read(),
        [(1, "X", 0), (2, "Z", None), (3, "Y", None), (4, "Y", 77)],
    )
