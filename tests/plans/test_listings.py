"""Tests for the listing cleaning job, strict load, snapshot merge and approximate price percentiles."""

from __future__ import annotations

import math

from growthmill.operators.profiling import column_profile, whitespace_profile
from growthmill.plans import REPORTING_DAY
from growthmill.plans.listings import queries, report, sql, strict_load
from growthmill.plans.listings.snapshot import ListingSnapshot
from growthmill.sources.csv_files import export_table, read_csv, write_csv
from growthmill.sources.tables import SCHEMAS
from tests.awkward_rows import LISTINGS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    list_output_tables,
    run_sql,
    sample_data_dir,
)


def test_cleaning_reconciles_row_counts_and_drops_empty_columns(
    spark, awkward_data, tmp_path, stopped_while_writing
):
    export_path = export_table(spark, awkward_data, "listings")
    with stopped_while_writing("/cleaned"):
        report.run(spark, export_path, str(tmp_path), REPORTING_DAY)
    cleaned_df = report.run(spark, export_path, str(tmp_path), REPORTING_DAY)

    output_df = read_csv(spark, f"{tmp_path}/cleaned")
    dropped_columns = ["bathrooms", "bedrooms", "borough", "country", "host_id"]
    assert cleaned_df.first()["dropped_columns"] == ",".join(dropped_columns)
    assert (
        output_df.columns
        == cleaned_df.drop("dropped_columns", *dropped_columns).columns
    )
    expected_names = [
        "caf loft 2",
        "caf loft 2",
        "a b c d",
        None,
        None,
        *["unknown name"] * 3,
    ]
    assert_rows(output_df.select("listing_name"), zip(expected_names))
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == len(LISTINGS) - len(
        expected_names
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/duplicates_after"),
        [(len(expected_names), 1, 1)],
    )
    assert list_output_tables(tmp_path) >= {
        "missing_before",
        "duplicates_before",
        "blank_text",
        "anomalies",
        "missing_after",
    }
    raw_df = read_csv(spark, export_path, SCHEMAS["listings"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/missing_before"),
        column_profile(raw_df).collect(),
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/blank_text"),
        whitespace_profile(raw_df).collect(),
    )


def test_column_profile_can_filter_to_columns_with_missing_values(spark):
    profile_df = column_profile(
        make_df(spark, "full int, holed string", [(1, ""), (2, "x")]), only_missing=True
    )
    assert_rows(profile_df, [("holed", "string", 2, 1, 1, 50)])


def test_delivery_load_is_atomic(spark, tmp_path, stopped_while_writing):
    ts1 = "2025-01-01 08:00:00"
    ts2 = "2025-01-02 08:00:00"
    bad_ts = "2025-01-01"
    attempts = {
        1: [("A", ts1), ("A", bad_ts), (None, ts1), (None, None), ("C", bad_ts)],
        2: [("A", ts1), (None, ts2)],
    }
    for attempt, rows in attempts.items():
        input_df = make_df(
            spark,
            "listings",
            [{"room_id": 1, "city": city, "last_modified": ts} for city, ts in rows],
        )
        write_csv(input_df, f"{tmp_path}/in/attempt={attempt}/rows")
        manifest_df = make_df(
            spark,
            strict_load.MANIFEST_SCHEMA,
            [(attempt, city) for city in ("A", None, "C")],
        )
        write_csv(manifest_df, f"{tmp_path}/in/attempt={attempt}/manifest")
    with stopped_while_writing("/ledger/", "attempt-2"):
        strict_load.run(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    results_df = strict_load.run(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    expected = [
        ("A", 1, 2, 1, False, 0, None),
        (None, 1, 2, 0, True, 2, ts1),
        ("C", 1, 1, 1, False, 0, None),
    ]
    expected += [
        ("A", 2, 1, 0, True, 1, ts1),
        (None, 2, 1, 0, True, 3, ts2),
        ("C", 2, 0, 0, True, 0, None),
    ]
    assert_rows(results_df.drop("missing_columns"), expected)
    warehouse = strict_load.ListingWarehouse(spark, f"{tmp_path}/out")
    assert_rows(
        warehouse.rejections.read().select("city", "last_modified"),
        [("A", bad_ts), ("C", bad_ts)],
    )
    missing_values_df = warehouse.missing_values.read().filter(
        "column_name IN ('room_id', 'last_modified')"
    )
    assert_rows(missing_values_df, [(1, None, "last_modified", 1)])


def test_snapshot_merge_handles_out_of_order_and_replayed_batches(
    spark, awkward_data, tmp_path, stopped_while_writing
):
    snapshot = ListingSnapshot(spark, str(tmp_path))
    scrapes = {
        f"scrape-{start}": make_df(spark, "listings", LISTINGS[start::3])
        for start in (2, 1, 0)
    }
    with stopped_while_writing("/rooms/", "scrape-1"):
        for batch_id, scrape_df in scrapes.items():
            snapshot.merge(scrape_df, batch_id)
    for batch_id, scrape_df in scrapes.items():
        snapshot.merge(scrape_df, batch_id)
    assert_matches_sql(snapshot.rooms.read(), awkward_data, sql.CURRENT_ROOMS)
    assert_rows(snapshot.quarantine.read().groupBy("room_id").count(), [(3, 5), (4, 2)])


def test_approx_percentiles_are_within_rank_error(spark, awkward_data):
    for data_dir in (sample_data_dir("sf0.1"), awkward_data):
        query = "SELECT city, room_type, list(price ORDER BY price) FROM listings WHERE isfinite(price) GROUP BY ALL"
        markets = run_sql(data_dir, query)
        prices = {(city, room_type): values for city, room_type, values in markets}
        actual = queries.approx_price_percentiles(spark, data_dir).collect()
        assert_rows(
            [row[:3] for row in actual],
            [(*market, len(values)) for market, values in prices.items()],
        )
        for row in actual:
            values = prices[row[:2]]
            for name, quantile in queries.PRICE_PERCENTILES.items():
                low, high = (
                    (quantile + rank_error) * (len(values) - 1)
                    for rank_error in (-0.002, 0.002)
                )
                assert values[math.floor(low)] <= row[name] <= values[math.ceil(high)]
