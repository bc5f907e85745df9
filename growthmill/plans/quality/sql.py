"""DuckDB SQL versions of the data quality checks, with one SELECT per table or column."""

from growthmill.plans.sql_fragments import WHITESPACE_PATTERN, union_all
from growthmill.sources.tables import SCHEMAS

_RAW_COLUMNS = [
    (table, *column.split())
    for table in ("listings", "titles", "ab_users")
    for column in SCHEMAS[table].split(", ")
]

DUPLICATE_COUNTS = union_all(
    f"""SELECT '{table}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS total_rows,
               count(*) FILTER (copies > 1) AS duplicate_groups, total_rows - count(*) AS surplus_rows
        FROM (
            SELECT COLUMNS(lambda c: c NOT IN ('row_id', 'row_index')), count(*) AS copies FROM {table} GROUP BY ALL
        )"""
    for table in ("installs", "cards", "costs", "listings", "titles", "ab_users")
)

COLUMN_PROFILE = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type, count(*) AS total_rows,
               count(*) FILTER ({f"NOT isnan({column})" if data_type == "double" else f"{column}::VARCHAR <> ''"})
                   AS filled_values,
               total_rows - filled_values AS missing_values,
               (round_even(10000 * missing_values / nullif(total_rows, 0), 0) / 100)::DECIMAL(5,2) AS missing_pct
        FROM {table}"""
    for table, column, data_type in _RAW_COLUMNS
)

NUMERIC_SUMMARY = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(x) AS value_count, avg(x) AS mean_value,
               stddev_samp(x) AS std_dev, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
               quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
        FROM (SELECT {column}::DOUBLE AS x FROM {table}) WHERE isfinite(x)"""
    for table, column, data_type in _RAW_COLUMNS
    if data_type in ("int", "double")
)

CATEGORY_DOMAINS = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS category_value, count(*) AS row_count,
               100 * nullif(count({column}), 0) / sum(count({column})) OVER () AS share_pct
        FROM {table} GROUP BY {column}"""
    for table, column, _ in _RAW_COLUMNS
    if column in ("test_group", "most_ads_day", "title_type", "rating")
)

WHITESPACE_COUNTS = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
               count(*) FILTER (regexp_full_match({column}, '{WHITESPACE_PATTERN}*')) AS blank_values,
               count(*) FILTER (regexp_matches({column}, '^{WHITESPACE_PATTERN}|{WHITESPACE_PATTERN}$')) AS padded_values
        FROM {table}"""
    for table, column, data_type in _RAW_COLUMNS
    if data_type == "string" and table != "ab_users"
)

KEY_VIOLATIONS = union_all(
    f"""SELECT '{table}' AS table_name, parts[1] AS key_1, parts[2] AS key_2, count(*) AS row_count,
               if(list_count(parts) < len(parts), 'null', 'repeated') AS problem
        FROM (SELECT [{", ".join(f"{key}::VARCHAR" for key in keys)}] AS parts FROM {table})
        GROUP BY parts HAVING row_count > 1 OR problem = 'null'"""
    for table, *keys in [
        ("jobs", "id"),
        ("ab_users", "user_id"),
        ("listings", "room_id"),
        ("cards", "user_id"),
        ("installs", "install_id", "user_id"),
    ]
)

ORPHANED_FOREIGN_KEYS = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id, count(*) AS row_count
        FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent}) GROUP BY {column}"""
    for table, column, parent in [
        ("job_clicks", "job_id", "jobs"),
        ("price_log", "job_id", "jobs"),
        ("jobs", "category_id", "categories"),
        ("categories", "parent_category_id", "categories"),
    ]
)

UNMATCHED_KEY_COUNTS = union_all(
    f"""SELECT '{table}' AS table_name, count(*) FILTER (listed IS NOT TRUE) AS unmatched_rows,
               count(*) FILTER (listed IS FALSE) AS certainly_unmatched_rows
        FROM (SELECT {column} IN ({subquery}) AS listed FROM {table})"""
    for table, column, subquery in [
        ("cards", "user_id", "SELECT user_id FROM installs"),
        ("job_clicks", "job_id", "SELECT id FROM jobs"),
        ("jobs", "id", "SELECT job_id FROM price_log"),
    ]
)

JOBS_NEVER_REPRICED = (
    "SELECT * FROM jobs WHERE id NOT IN (SELECT job_id FROM price_log)"
)
