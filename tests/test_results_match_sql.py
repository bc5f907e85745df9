"""Compare each query with its reference SQL on sample, edge-case, empty and heavily skewed data."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from growthmill.sources.tables import SCHEMAS, table_path
from tests.statements import JOBS, QUERIES
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    physical_plan,
    sample_data_dir,
)

STATEMENTS = JOBS | QUERIES

# Plans must not use Cartesian products, nested loop joins or row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# Queries with a join or window that has to split hot keys.
SKEW_SENSITIVE_QUERIES = {
    "first_touch_attribution",
    "install_id_conflicts",
    "click_revenue_ranked",
    "click_billing_reconciliation",
    "price_history",
    "payment_funnel",
    "renewal_retention",
    "billing_feed_lateness",
    "cohort_ltv",
    "title_anomalies",
    "store_catalogue_listing",
    "store_genre_buyers",
    "revenue_by_genre",
}

# Column overrides that assign hot keys to a second copy of each table's rows.
HOT_KEY_EXPRESSIONS = {
    "installs": (
        "if(hash(user_id) % 4 = 0, -install_id, 0) AS install_id, if(hash(user_id) % 4 = 0, 'x', user_id) AS user_id"
    ),
    "cards": "'x' AS user_id",
    "job_clicks": "1001 AS job_id",
    "price_log": "1001 AS job_id",
    "subscription_events": "'x' AS uuid, 'plus.monthly' AS product_id",
    "lineitem": "7 AS l_orderkey, 7 AS l_suppkey, if(l_linenumber < 4, 7, l_partkey) AS l_partkey",
}

CASES = [
    *((query, dataset) for query in STATEMENTS for dataset in ("sample", "awkward")),
    *((query, "empty") for query in QUERIES),
    *(
        (query, "skewed")
        for query in QUERIES
        if query.__name__ in SKEW_SENSITIVE_QUERIES
    ),
]


@pytest.fixture(scope="module")
def skewed_data(tmp_path_factory) -> str:
    """Write a skewed copy of the sample data and return its directory.

    In each large table, a third of the rows share a hot key and another third are duplicates of a single row.
    """
    data_dir = str(tmp_path_factory.mktemp("skewed"))
    conn = connect_duckdb(sample_data_dir("sf0.01"))
    for name in SCHEMAS:
        select_sql = f"SELECT * FROM {name}"
        if name in HOT_KEY_EXPRESSIONS:
            hot_key_sql = f"SELECT * REPLACE ({HOT_KEY_EXPRESSIONS[name]}) FROM {name}"
            select_sql += f" UNION ALL {hot_key_sql} UNION ALL SELECT one.* FROM ({hot_key_sql} LIMIT 1 OFFSET 100) AS one, {name}"
        conn.execute(f"COPY ({select_sql}) TO '{table_path(data_dir, name)}'")
    return data_dir


@pytest.fixture(scope="module")
def comparisons(
    request, spark, at_scale, awkward_data, empty_data, skewed_data
) -> dict[tuple, Future]:
    """Run the selected cases concurrently, since a single query on tables this small leaves most cores idle."""
    data_dirs = {
        "sample": sample_data_dir("sf0.001"),
        "awkward": awkward_data,
        "empty": empty_data,
        "skewed": skewed_data,
    }

    def compare(query, data):
        result = query(at_scale if data == "skewed" else spark, data_dirs[data])
        plan = physical_plan(result)
        assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
        assert_matches_sql(result, data_dirs[data], STATEMENTS[query])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["data"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "data"), CASES)
def test_result_matches_sql(comparisons, query, data):
    comparisons[query, data].result()
