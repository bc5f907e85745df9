"""Tests for the physical plan properties that determine whether a query scales to large tables."""

from __future__ import annotations

import re

import pytest

from growthmill.plans.acquisition import queries as acquisition
from growthmill.plans.billing import queries as billing
from growthmill.plans.store import queries as store
from growthmill.plans.subscriptions import queries as subscriptions
from growthmill.plans.titles import queries as titles
from tests.support import physical_plan, sample_data_dir


def get_query_plan(spark, query) -> str:
    return physical_plan(query(spark, sample_data_dir("sf0.01")))


def test_clicks_are_shuffled_once_and_joined_only_to_bounded_carry_forward_table(
    at_scale,
):
    plan = get_query_plan(at_scale, billing.priced_clicks)
    assert plan.count("job_clicks.parquet") == 1 and "SortMergeJoin" not in plan
    assert re.search(r"hashpartitioning\(job_id#\d+L, _slice#", plan)


def test_forward_fill_is_partitioned_by_slice(at_scale):
    assert "hashpartitioning(_slice#" in get_query_plan(
        at_scale, titles.title_forward_fill
    )


def test_top_n_limit_is_applied_before_shuffle(at_scale):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_query_plan(at_scale, titles.top_directors_by_type),
    )


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (
            acquisition.recent_activations,
            "GreaterThanOrEqual(activated_card_date,2025-02-10)",
        ),
        (store.store_genre_buyers, "EqualTo(p_type,PROMO)"),
        (subscriptions.renewal_retention, "EqualTo(event_name,purchase)"),
    ],
)
def test_filters_are_pushed_down_to_scan(at_scale, query, pushed):
    assert pushed in get_query_plan(at_scale, query)


@pytest.mark.parametrize(
    ("query", "unused"),
    [
        (titles.title_anomalies, "description"),
        (titles.top_countries, "director"),
        (store.revenue_by_genre, "l_suppkey"),
        (subscriptions.subscription_bounds, "revenue_usd"),
    ],
)
def test_unused_columns_are_pruned(at_scale, query, unused):
    assert unused not in " ".join(
        re.findall("ReadSchema: .*", get_query_plan(at_scale, query))
    )
