"""Input tables and their declared schemas.

A data folder holds one Parquet file or folder per table, named ``<table>.parquet``. Explicit schemas avoid reading
file footers for schema inference and make a changed column type fail loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "installs": "install_id bigint, user_id string, installed_date date, traffic_source string, os string",
    "cards": "user_id string, activated_card_date date, credit_limit_amount decimal(12,2)",
    "costs": "cost_date date, traffic_source string, os string, cost_amount decimal(12,2)",
    "job_clicks": "job_id bigint, date_time timestamp_ntz",
    "jobs": "id bigint, click_price decimal(12,2), category_id bigint",
    "price_log": "job_id bigint, date_time timestamp_ntz, click_price decimal(12,2)",
    "categories": "id bigint, child_category_name string, parent_category_id bigint, parent_category_name string",
    "subscription_events": (
        "uuid string, product_id string, transaction_id bigint, event_timestamp timestamp_ntz, event_name string, "
        "revenue_usd decimal(12,2), period_days int, received_at timestamp_ntz"
    ),
    "ab_users": (
        "row_index bigint, user_id bigint, test_group string, converted boolean, total_ads int, "
        "most_ads_day string, most_ads_hour int"
    ),
    "listings": (
        "room_id bigint, host_id bigint, room_type string, country string, city string, borough string, "
        "neighborhood string, reviews int, overall_satisfaction double, accommodates int, bedrooms double, "
        "bathrooms double, price double, minstay int, listing_name string, last_modified string"
    ),
    "titles": (
        "row_id bigint, show_id string, title_type string, title string, director string, cast_list string, "
        "country string, date_added string, release_year int, rating string, duration string, listed_in string, "
        "description string"
    ),
    "title_corrections": "correction_id bigint, show_id string, duration_minutes double",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz, "
        "o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string, "
        "l_shipdate timestamp_ntz"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]
