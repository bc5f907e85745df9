"""Batches must not read unrelated history, regardless of its size, and must still process very late-arriving rows."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq

from growthmill.plans.listings.snapshot import ListingSnapshot
from growthmill.plans.ltv import cohorts
from growthmill.plans.ltv.incremental import LtvStore
from growthmill.sources import files
from growthmill.sources.feeds import Feed
from growthmill.streaming.clicks import ClickRevenue, DistinctClicks
from growthmill.streaming.installs import FirstInstalls, InstallActivations
from tests.support import make_arrow_table, assert_rows, make_df


@contextlib.contextmanager
def unreadable(folder: Path, *patterns: str) -> Iterator[None]:
    """Temporarily corrupt the matching Parquet files so that any attempt to read them fails."""
    backups = {
        path: path.read_bytes()
        for pattern in patterns
        for path in folder.glob(f"{pattern}/*.parquet")
    }
    assert all(any(folder.glob(f"{pattern}/*.parquet")) for pattern in patterns)
    for path, content in backups.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in backups.items():
        path.write_bytes(content)


def test_first_installs_read_history_only_on_new_conflict_with_stored_id(
    spark, tmp_path, stopped_while_writing
):
    job = FirstInstalls(spark, f"{tmp_path}/out")
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def run_batch(name, *installs):
        pq.write_table(
            make_arrow_table("installs", [(*row, None, None) for row in installs]),
            feed_dir / f"{name}.parquet",
        )
        job.start(Feed(spark, str(feed_dir), "installs").stream()).awaitTermination()
        return job.read().select("user_id", "install_id")

    run_batch(
        "one",
        (1, "a", "2025-01-01"),
        (2, "a", "2025-01-05"),
        (3, "b", "2025-01-01"),
        (3, None, "2025-01-01"),
    )
    with unreadable(tmp_path, "out/installs/*", "out/first_installs/*"):
        second_result = run_batch(
            "two",
            (6, "e", "2025-01-08"),
            (7, "e", "2025-01-02"),
            (7, "f", "2025-01-02"),
        )
    assert_rows(second_result, [("a", 1), ("b", 3), (None, 3), ("e", 6)])

    conflicting_rows = [(1, "c", "2025-01-09"), (3, "c", "2025-01-09")]
    with stopped_while_writing("/first_installs/"):
        run_batch("three", *conflicting_rows)
    assert_rows(job.read().select("user_id", "install_id"), second_result.collect())
    assert_rows(run_batch("three", *conflicting_rows), [("a", 2), ("e", 6)])
    with unreadable(tmp_path, "out/installs/*", "out/first_installs/*"):
        final_result = run_batch(
            "four",
            (4, "b", "2025-01-07"),
            (5, "a", "2019-01-02"),
            (1, "d", "2024-01-01"),
        )
    assert_rows(final_result, [("a", 5), ("b", 4), ("e", 6)])


def test_distinct_clicks_read_only_day_partitions_in_batch(spark, tmp_path):
    job = DistinctClicks(spark, str(tmp_path))
    history = [(1, f"2025-01-{day} 08:00:00") for day in range(10, 21)]
    job.apply(
        make_df(spark, "job_clicks", [(1, "2019-05-05 00:00:00"), *history]), "history"
    )
    new_rows = [(2, "2025-01-20 08:00:00"), (2, "2019-05-05 00:00:00")]
    with unreadable(tmp_path, "clicks/*/day=2025-01-1*"):
        job.apply(
            make_df(
                spark,
                "job_clicks",
                [*new_rows, history[-1], (1, "2019-05-05 00:00:00")],
            ),
            "small",
        )
    assert_rows(job.table.read_batch("small").drop("day"), new_rows)


def test_activations_read_only_partitions_in_activation_window(spark, tmp_path):
    job = InstallActivations(spark, str(tmp_path))

    def apply_batch(batch_id, installs, cards):
        inputs = make_df(
            spark, "installs", [(1, *row, None, None) for row in installs]
        ), make_df(spark, "cards", cards)
        job.apply(job.prepare(*inputs), batch_id)

    unrelated_rows = [("z", f"2024-06-{day}") for day in range(10, 20)]
    apply_batch(
        "history",
        [("a", "2019-01-01"), *unrelated_rows],
        [("b", "2025-01-08", 5), ("y", "2024-06-10", 5)],
    )
    with unreadable(tmp_path, "installs/*/day=2024*", "cards/*/day=2024*"):
        apply_batch(
            "small",
            [("b", "2025-01-01")],
            [("a", "2019-01-08", 9), ("a", "2019-01-09", 9)],
        )
    assert_rows(
        job.read().select("user_id", "days_to_activation"), [("a", 7), ("b", 7)]
    )


def test_click_revenue_does_not_read_stored_totals_or_expired_prices(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("growthmill.workspace.shared_folder", lambda _: str(tmp_path))
    price_log = [
        *((1, f"2024-{month:02d}-15", month) for month in range(1, 12)),
        (2, "2024-01-01", 7),
        (2, "2024-01-01", 8),
    ]
    jobs_df = make_df(spark, "jobs", [(1, 100, None), (2, 100, None)])
    revenue_job = ClickRevenue(
        spark, f"{tmp_path}/out", jobs_df, make_df(spark, "price_log", price_log)
    )
    revenue_job.apply(
        make_df(spark, "job_clicks", [(1, "2025-01-01"), (1, "2024-03-14")]), "history"
    )
    with unreadable(tmp_path, "out/revenue/*", "*prices*/*/ends=2024*"):
        revenue_job.apply(
            make_df(spark, "job_clicks", [(1, "2025-01-01"), (2, "2025-01-01")]),
            "small",
        )
    revenue_job.apply(
        make_df(spark, "job_clicks", [(1, "2024-03-14"), (1, "2019-01-01")]), "late"
    )
    expected = [
        (1, "2025-01-01", 2, 22),
        (2, "2025-01-01", 1, 8),
        (1, "2024-03-14", 2, 4),
        (1, "2019-01-01", 1, 100),
    ]
    assert_rows(revenue_job.read(), expected)


def test_ltv_refresh_reads_only_month_partitions_of_new_and_reassigned_buyers(
    spark, tmp_path
):
    def make_purchases(*rows):
        return make_df(
            spark,
            "subscription_events",
            [(user, "p", 1, day, "purchase", 10, 30, day) for user, day in rows],
        )

    history = make_purchases(
        ("moved", "2019-03-01"),
        *(("old", f"2023-{month:02d}-01") for month in range(1, 12)),
    )
    batch = make_purchases(
        ("new", "2025-01-05"), ("old", "2025-01-05"), ("moved", "2019-01-01")
    )
    store = LtvStore(spark, str(tmp_path))
    store.refresh(history, "history")
    with unreadable(tmp_path, "events/*/event_month=2023*"):
        store.refresh(batch, "small")
    columns = [*cohorts.COHORT_PERIOD_KEY, "ltv_actual"]
    assert_rows(
        store.read().select(columns),
        cohorts.cohort_ltv(history.union(batch)).select(columns).collect(),
    )


def test_scrape_merge_does_not_read_rooms_and_lists_each_table_once(
    spark, tmp_path, monkeypatch
):
    def make_scrape(*rows):
        return make_df(
            spark,
            "listings",
            [dict(zip(("room_id", "last_modified", "price"), row)) for row in rows],
        )

    snapshot = ListingSnapshot(spark, str(tmp_path))
    listed_paths = []
    list_names = files.list_names
    snapshot.merge(make_scrape((1, "2025-01-01 00:00:00", 50.0)), "history")
    monkeypatch.setattr(
        files,
        "list_names",
        lambda session, path: listed_paths.append(path) or list_names(session, path),
    )
    with unreadable(tmp_path, "rooms/*"):
        snapshot.merge(make_scrape((1, "2019-01-01 00:00:00", 20.0)), "late")
    assert sorted(listed_paths) == [f"{tmp_path}/quarantine", f"{tmp_path}/rooms"]
    assert_rows(
        snapshot.rooms.read(),
        [(1, "2025-01-01 00:00:00", "2019-01-01 00:00:00", 50.0, None)],
    )
