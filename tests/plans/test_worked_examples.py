"""Hand-computed expected results, including row order, so that no query is validated only against its own SQL."""

from __future__ import annotations

import math

import pytest

from growthmill.plans.acquisition import queries as acquisition
from growthmill.plans.billing import queries as billing
from growthmill.plans.experiment import queries as experiment
from growthmill.plans.listings import queries as listings
from growthmill.plans.ltv import queries as ltv
from growthmill.plans.quality import queries as quality
from growthmill.plans.store import queries as store
from growthmill.plans.subscriptions import queries as subscriptions
from growthmill.plans.titles import queries as titles
from tests.support import assert_rows, write_tables


def event(
    user,
    day,
    name="purchase",
    amount=10,
    days=30,
    product="p",
    transaction=1,
    received=None,
):
    return user, product, transaction, day, name, amount, days, received or day


def title_rows(*rows: dict) -> list[dict]:
    return [
        {"row_id": row_id, "show_id": f"s{row_id}", **row}
        for row_id, row in enumerate(rows)
    ]


def test_acquisition_metrics_and_feed_checks(spark, tmp_path):
    jan1, jan3 = "2025-01-01", "2025-01-03"
    data_dir = write_tables(
        tmp_path,
        installs=[
            (1, "a", jan1, "search", "ios"),
            (2, "b", jan1, None, "android"),
            (3, "c", jan1, "search", "ios"),
            (4, "a", jan3, "social", "ios"),
            (5, "d", jan3, "search", "ios"),
            (6, "e", jan3, "search", None),
            *(
                (*claim, "2025-01-02", "search", "ios")
                for claim in zip([7, 7, 9, 9, 9, 9, 8, 8], "yxzyxxxy")
            ),
        ],
        cards=[
            ("a", "2025-01-08", 60),
            ("b", "2025-01-09", 0),
            ("d", "2025-01-05", 61),
            ("q", "2025-01-06", None),
        ],
    )
    daily = [
        (jan1, "search", 2, 0, 0),
        (jan1, None, 1, 0, 0),
        (jan3, "search", 2, 0, 0),
        (jan3, "social", 1, 1, 100),
    ]
    by_day_and_os = [
        (jan1, "android", 1, 0, 0),
        (jan1, "ios", 2, 1, 50),
        (jan3, "ios", 1, 1, 100),
    ]
    for query, expected in {
        acquisition.reinstall_rate_daily: daily,
        acquisition.reinstall_rate_by_source: [
            ("social", 1, 1, 100),
            ("search", 4, 0, 0),
            (None, 1, 0, 0),
        ],
        acquisition.conversion_daily_by_os: by_day_and_os,
        acquisition.conversion_by_os: [("ios", 3, 2, "66.7"), ("android", 1, 0, 0)],
        acquisition.missing_dates: [
            ("cards", "2025-01-07"),
            ("installs", "2025-01-02"),
        ],
        acquisition.install_id_conflicts: [
            (9, 3, "x, x, y, z"),
            (7, 2, "x, y"),
            (8, 2, "x, y"),
        ],
        acquisition.approval_rates: [(4, 2, 50, 1, 25)],
    }.items():
        assert_rows(query(spark, data_dir), expected, ordered=True)
    delays = [("search", 2, 1, 50), ("search", 7, 1, 100), (None, 8, 1, 100)]
    assert_rows(acquisition.activation_delays(spark, data_dir), delays)
    claims_df = acquisition.install_id_claims(spark, data_dir).filter("install_id = 9")
    assert_rows(claims_df, [(9, "x", 2), (9, "y", 1), (9, "z", 1)])
    search_rows = [
        (jan1, "search", 0, 2, 1, "0.6", 0),
        (jan3, "search", 0, 2, 1, "0.61", 0),
    ]
    assert_rows(
        acquisition.acquisition_daily_scorecard(spark, data_dir),
        [*search_rows, (jan1, None, 0, 1, 0, 0, None)],
    )


@pytest.mark.parametrize(
    "query", [acquisition.roi_by_source, acquisition.acquisition_report]
)
def test_grand_total_sorts_after_source_named_total(spark, tmp_path, query):
    data_dir = write_tables(
        tmp_path,
        costs=[("2025-01-01", "total", None, 10), ("2025-01-01", "video", None, -3)],
    )
    assert_rows(
        [row[:2] for row in query(spark, data_dir).collect()],
        [("total", 10), ("video", -3), ("total", 7)],
        True,
    )


def test_price_intervals_and_reconciliation(spark, tmp_path):
    at_8, at_9, at_10 = (f"2025-01-01 {hour:02d}:00:00" for hour in (8, 9, 10))
    data_dir = write_tables(
        tmp_path,
        jobs=[(1, 5, 1), (2, None, 1), (3, 7, 404)],
        categories=[(1, "root", None, None)],
        price_log=[(1, at_9, 2), (1, at_9, 3), (1, at_10, 4)],
        job_clicks=[
            (1, at_8),
            (1, at_9),
            (1, at_10),
            (1, at_10),
            (2, at_10),
            (3, at_10),
            (99, at_10),
        ],
    )
    assert_rows(
        billing.price_history(spark, data_dir),
        [(1, at_9, at_10, 3, 1), (1, at_10, None, 4, 2)],
    )
    outcomes = [
        ("rolled_up", 4, 16),
        ("no_price", 1, 0),
        ("no_root", 1, 7),
        ("unknown_job", 1, 0),
    ]
    assert_rows(
        billing.click_billing_reconciliation(spark, data_dir).drop("click_date"),
        outcomes,
    )


def test_trials_renewals_and_active_subscriptions(spark, tmp_path):
    events = [event(user, "2025-01-01", "trial", None, 7) for user in "abc"]
    events += [
        event("a", "2025-01-08"),
        event("a", "2025-02-07", amount=12),
        event("b", "2024-12-01"),
    ]
    data_dir = write_tables(
        tmp_path, subscription_events=[*events, event("d", "2025-01-21")]
    )
    assert_rows(subscriptions.trial_conversion(spark, data_dir), [("p", 3, 1, "33.3")])
    assert_rows(
        subscriptions.renewal_retention(spark, data_dir),
        [("p", 1, 3, 30, None), ("p", 2, 1, 12, "33.3")],
    )
    assert_rows(
        subscriptions.active_subscriptions(spark, data_dir),
        [("a", "p", "2025-03-09 00:00:00", None)],
    )


def test_recurring_revenue_report_covers_all_mrr_movements(spark, tmp_path):
    events = [
        event("back", "2024-10-01", days=31, amount=31),
        event("back", "2024-12-20", amount=5),
    ]
    events += [
        event("grows", "2024-10-15", days=2**31 - 1, amount=0.01),
        *[event("grows", "2024-10-20")] * 2,
    ]
    events += [event("grows", "2024-11-20", amount=amount) for amount in (20, 30)]
    events += [
        event("grows", "2024-12-20", amount=1, days=80),
        event("late", "2025-02-01", amount=7),
    ]
    assert_rows(
        subscriptions.recurring_revenue_report(
            spark, write_tables(tmp_path, subscription_events=events)
        ),
        [
            ("2024-10-01", 30, 10, 0, 0, 0, 30, 10, 1, 1),
            ("2024-11-01", 10, 0, 0, 20, 0, 0, 30, 1, 0),
            ("2024-12-01", 30, 0, 5, 0, "29.62", 0, "5.38", 2, 0),
            ("2025-01-01", "5.38", 7, 0, 0, 0, 5, "7.38", 2, 1),
        ],
        ordered=True,
    )


def test_refund_reconciliation_covers_all_statuses(spark, tmp_path):
    refunds = {1: -10, 2: -4, 3: -11, 4: None, 5: -10, 6: -10}
    events = [event("u", "2025-01-02", transaction=n) for n in (1, 2, 3, 4, 5, 7)]
    events += [
        event("v", f"2025-01-0{1 + (n != 5)}", "refund", amount, transaction=n)
        for n, amount in refunds.items()
    ]
    events.append(event("v", "2025-01-02", "refund", -10, received="2025-02-01"))
    result_df = subscriptions.refund_reconciliation(
        spark, write_tables(tmp_path, subscription_events=events)
    )
    expected = [
        (1, 0, "full"),
        (2, 6, "partial"),
        (3, -1, "excess"),
        (4, 10, "unknown_amount"),
    ]
    expected += [(5, 0, "before_purchase"), (6, -10, "no_purchase")]
    assert_rows(result_df.select("transaction_id", "net_usd", "status"), expected)


def test_lateness_uses_only_earlier_arrivals_and_ignores_dst(spark, tmp_path):
    arrivals = {
        "2024-03-11": ["2024-03-11", "2024-01-01"],
        "2024-03-12": ["2024-03-10", "2024-03-09 23:59:58.5"],
    }
    events = [
        event("u", day, received=received)
        for received, days in arrivals.items()
        for day in days
    ]
    result_df = subscriptions.billing_feed_lateness(
        spark, write_tables(tmp_path, subscription_events=events)
    )
    late_counts = {0: 2, 1: 1, 7: 0, 30: 0, 90: 0}
    expected = [("2024-03-11", days, 2, 0, 0, 0) for days in late_counts]
    assert_rows(
        result_df,
        expected
        + [
            ("2024-03-12", days, 2, n, 10 * n, 86_401)
            for days, n in late_counts.items()
        ],
    )


def test_holdout_and_pooled_forecasts(spark, tmp_path):
    events = [
        event("a", f"2024-0{month}-01", amount=10 if month < 6 else 30)
        for month in range(1, 7)
    ]
    data_dir = write_tables(
        tmp_path, subscription_events=[*events, event("b", "2024-09-01", amount=3)]
    )
    assert_rows(
        ltv.ltv_holdout_validation(spark, data_dir), [("2024-01-01", 5, 80, 60.0, 75.0)]
    )
    expected = [
        (1, 2.0, 6.0),
        (2, 1.5, 9.0),
        (3, 4 / 3, 12.0),
        (4, 1.25, 15.0),
        (5, 1.6, 24.0),
    ]
    assert_rows(
        ltv.ltv_pooled_forecast(spark, data_dir),
        [("2024-09-01", *row) for row in expected],
    )


def test_conversion_by_arm_exposure_and_segment(spark, tmp_path):
    users = [
        ("ad", True, 2),
        ("ad", True, 3),
        ("ad", True, 4),
        ("ad", False, 0),
        ("psa", True, 1),
        ("psa", False, 1),
    ]
    users += [("AD", True, 1), ("psa", None, 1)]
    rows = [
        (n, n, *user, "Monday" if n else "Friday", 9) for n, user in enumerate(users)
    ]
    data_dir = write_tables(tmp_path, ab_users=rows)
    summary = [
        ("ad", 4, 50.0, 3, 75.0),
        ("psa", 3, 37.5, 1, 50.0),
        ("AD", 1, 12.5, 1, 100.0),
    ]
    assert_rows(experiment.ab_conversion_summary(spark, data_dir), summary)
    buckets = [
        ("ad", 0, 1, 0, 0.0, 0.25),
        ("ad", 2, 2, 2, 1.0, 0.75),
        ("ad", 4, 1, 1, 1.0, 1.0),
    ]
    assert_rows(
        experiment.ab_exposure_response(spark, data_dir),
        [*buckets, ("psa", 1, 2, 1, 0.5, 1.0)],
    )
    lifts = [
        ("all", "all", 50.0),
        ("day", "Friday", None),
        ("day", "Monday", 100 / 3),
        ("hour", "9", 50.0),
    ]
    assert_rows(
        experiment.ab_segment_lift(spark, data_dir).select(
            "segment_kind", "segment", "lift_pct"
        ),
        lifts,
    )


def test_audits_and_anomalies(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        jobs=[(1, 5, 404), (2, 5, None)],
        job_clicks=[(job_id, "2025-01-01") for job_id in (1, 9, 9, None)],
        installs=[
            (1, "a", "2025-01-01", None, None),
            (2, None, "2025-01-01", None, None),
        ],
        cards=[("a", None, 1), ("a", None, 2), ("b", None, 3)],
        listings=[
            {"room_id": 1, "price": -1.0, "last_modified": "2025-02-20 00:00:01"},
            {"room_id": 2, "price": math.nan, "last_modified": "2025-02-30 00:00:00"},
            {"room_id": 3, "price": 0.0, "last_modified": "2025-02-20 00:00:00"},
        ],
        titles=title_rows(
            {"date_added": "1899-12-31", "duration": "250 min"},
            {"date_added": "May 1, 2026", "rating": "251 min"},
        ),
    )
    price_profile_df = quality.column_profile(spark, data_dir).filter(
        "column_name = 'price'"
    )
    assert_rows(price_profile_df, [("listings", "price", "double", 3, 2, 1, "33.33")])
    key_violations = [
        ("cards", "a", None, 2, "repeated"),
        ("installs", "2", None, 1, "null"),
    ]
    assert_rows(quality.primary_key_audit(spark, data_dir), key_violations)
    orphaned_keys = [("job_clicks", "job_id", 9, 2), ("jobs", "category_id", 404, 1)]
    assert_rows(quality.foreign_key_audit(spark, data_dir), orphaned_keys)
    assert_rows(
        quality.unmatched_key_counts(spark, data_dir),
        [("cards", 1, 0), ("job_clicks", 3, 2), ("jobs", 2, 2)],
    )
    anomalies_df = listings.listing_anomalies(spark, data_dir).select(
        "room_id", "problem"
    )
    assert_rows(
        anomalies_df, [(1, "negative"), (1, "future_time"), (2, "unreadable_time")]
    )
    title_anomalies = [
        (0, "old_year", 1899.0),
        (1, "future_year", 2026.0),
        (1, "too_long", 251.0),
    ]
    assert_rows(
        titles.title_anomalies(spark, data_dir),
        [*title_anomalies, (1, "misplaced_duration", 251.0)],
    )


def test_catalogue_top_n_queries_break_ties_at_cutoff(spark, tmp_path):
    names = ", ".join("LKJIHGFEDCBA")
    ratings = ["R", "R", "TV-MA", "Unknown", "90 min", *"mnopqrstuvwxyz"]
    movie = {
        "title_type": "Movie",
        "listed_in": names,
        "country": names,
        "director": names,
    }
    show = {
        "title_type": " TV Show ",
        "listed_in": "L",
        "country": "L, Unknown",
        "director": "L",
        "release_year": 2001,
    }
    releases = [
        {"title_type": "Movie", "release_year": year}
        for year in [2001] * 10 + [2000] * 11 + [1999] * 10
    ]
    data_dir = write_tables(
        tmp_path,
        titles=title_rows(
            movie, show, *releases, *({"rating": code} for code in ratings)
        ),
    )

    overall = [
        ("L", 2, 1),
        *((name, 1, rank) for rank, name in enumerate("ABCDEFGHI", 2)),
    ]
    by_type = [
        ("TV Show", "L", 1, 1),
        *(("Movie", name, 1, rank) for rank, name in enumerate("ABCDEFGHIJ", 1)),
    ]
    known_ratings = [("R", 2, "Restricted"), ("TV-MA", 1, "Mature Audience Only")]
    for query, expected in {
        titles.content_type_counts: [("Movie", 32), ("TV Show", 1)],
        titles.top_genres: overall,
        titles.top_countries: overall,
        titles.top_genres_by_type: by_type[:6],
        titles.top_directors_by_type: by_type,
        titles.rating_distribution: [
            *known_ratings,
            *((code, 1, "No explanation") for code in "mnopqrstuvwxy"),
        ],
    }.items():
        assert_rows(query(spark, data_dir), expected)
    assert_rows(
        titles.releases_per_year(spark, data_dir),
        [(2000, 11, 0), (2001, 10, 1)],
        ordered=True,
    )


def test_genre_keywords_scores_keyness_and_flags_stop_words(spark, tmp_path):
    rows = title_rows(
        {"listed_in": " War, War", "description": "Tank, he! " * 9},
        {"description": "love " * 18},
    )
    keyness = 2 * (
        9 * math.log(9 / 4.5) + 9 * math.log(9 / 13.5) + 18 * math.log(18 / 13.5)
    )
    result_df = titles.genre_keywords(spark, write_tables(tmp_path, titles=rows))
    assert_rows(
        result_df,
        [("War", "tank", 9, 0, keyness, False), ("War", "he", 9, 0, keyness, True)],
    )


def test_store_counts_at_boundary_values(spark, tmp_path):
    line_items = [(1, 0), (1, 0), (3, 7), (0, 7), (2, 200)]
    data_dir = write_tables(
        tmp_path,
        part=[
            {"p_partkey": key, "p_type": "PROMO" if key <= 100 else "Folk"}
            for key in range(201)
        ],
        nation=[(key, name, 0) for key, name in enumerate("FEDCBA")],
        customer=[
            {"c_custkey": key, "c_name": "Sam", "c_nationkey": key % 6}
            for key in range(7)
        ],
        orders=[
            {"o_orderkey": key, "o_custkey": customer}
            for key, customer in enumerate([2, 5, 1, 5])
        ],
        lineitem=[
            {"l_orderkey": order, "l_partkey": part} for order, part in line_items
        ],
    )
    assert_rows(store.store_large_genres(spark, data_dir), [("PROMO", 101)])
    assert_rows(
        store.store_genre_buyers(spark, data_dir), [(5, "Sam", 3), (2, "Sam", 1)]
    )
    assert_rows(
        store.store_invoices_per_customer(spark, data_dir),
        [(5, "Sam", 2), (1, "Sam", 1), (2, "Sam", 1)],
        True,
    )
    countries = [("F", 2, 1), ("A", 1, 2), ("B", 1, 3), ("C", 1, 4), ("D", 1, 5)]
    assert_rows(store.store_top_customer_countries(spark, data_dir), countries)
