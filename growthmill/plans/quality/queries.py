"""Data quality checks on a data directory. The constants define the tables and columns each check covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from growthmill.operators import audits, profiling
from growthmill.operators.joins import null_aware_anti_join
from growthmill.operators.reshaping import union_with_label
from growthmill.sources.tables import read_table

RAW_FILES = ("listings", "titles", "ab_users")

# Columns that only record a row's position in its file, and identifier columns that are not measures.
ROW_POSITION_COLUMNS = ("row_id", "row_index")
ID_COLUMNS = (*ROW_POSITION_COLUMNS, "user_id", "room_id", "host_id")

CATEGORICAL_COLUMNS = {
    "ab_users": ("test_group", "most_ads_day"),
    "titles": ("title_type", "rating"),
}

PRIMARY_KEYS = {
    "jobs": ("id",),
    "ab_users": ("user_id",),
    "listings": ("room_id",),
    "cards": ("user_id",),
    "installs": ("install_id", "user_id"),
}

# Child table -> (foreign key, parent table, parent key).
FOREIGN_KEYS = {
    "job_clicks": ("job_id", "jobs", "id"),
    "price_log": ("job_id", "jobs", "id"),
    "jobs": ("category_id", "categories", "id"),
    "categories": ("parent_category_id", "categories", "id"),
}

# Left table -> (left join key, right table, right join key).
ANTI_JOIN_KEYS = {
    "cards": ("user_id", "installs", "user_id"),
    "job_clicks": ("job_id", "jobs", "id"),
    "jobs": ("id", "price_log", "job_id"),
}


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates in each raw table, as duplicate groups and as surplus rows."""
    tables = ("installs", "cards", "costs", *RAW_FILES)
    return union_with_label(
        {
            name: audits.duplicate_counts(
                read_table(spark, data_dir, name).drop(*ROW_POSITION_COLUMNS)
            )
            for name in tables
        }
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the populated and missing value counts for every column of the raw files."""
    return union_with_label(
        {
            name: profiling.column_profile(read_table(spark, data_dir, name))
            for name in RAW_FILES
        }
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every numeric measure in the raw files."""
    return profiling.numeric_summary(
        {
            name: read_table(spark, data_dir, name).drop(*ID_COLUMNS)
            for name in RAW_FILES
        }
    )


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value frequencies for the categorical columns, to expose variants and values in the wrong column."""
    return union_with_label(
        {
            name: profiling.category_domains(
                read_table(spark, data_dir, name).select(*columns)
            )
            for name, columns in CATEGORICAL_COLUMNS.items()
        }
    )


def whitespace_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank and whitespace-padded values in every string column of the listings and titles."""
    return union_with_label(
        {
            name: profiling.whitespace_profile(read_table(spark, data_dir, name))
            for name in ("listings", "titles")
        }
    )


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null or duplicate primary keys, cast to strings in ``key_1`` and ``key_2``."""

    def find_violations(name: str, keys: tuple[str, ...]) -> DataFrame:
        key_columns = (
            col(key).cast("string").alias(f"key_{i}")
            for i, key in enumerate(keys, start=1)
        )
        return audits.find_primary_key_violations(
            read_table(spark, data_dir, name), keys
        ).select(*key_columns, "row_count", "problem")

    violations = union_with_label(
        {name: find_violations(name, keys) for name, keys in PRIMARY_KEYS.items()}
    )
    return violations.select("table_name", "key_1", "key_2", "row_count", "problem")


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key values that have no matching row in the parent table."""

    def find_orphaned_keys(
        child_table: str, foreign_key: str, parent_table: str, parent_key: str
    ) -> DataFrame:
        child_df = read_table(spark, data_dir, child_table)
        parent_df = read_table(spark, data_dir, parent_table)
        orphaned_keys = audits.find_dangling_references(
            child_df, foreign_key, parent_df, parent_key
        )
        return orphaned_keys.select(lit(foreign_key).alias("column_name"), "*")

    return union_with_label(
        {
            name: find_orphaned_keys(name, *reference)
            for name, reference in FOREIGN_KEYS.items()
        }
    )


def unmatched_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's unmatched rows under standard and null-aware anti join semantics."""

    def count_unmatched(
        left_table: str, left_key: str, right_table: str, right_key: str
    ) -> DataFrame:
        left_df = read_table(spark, data_dir, left_table)
        right_df = read_table(spark, data_dir, right_table)
        return audits.unmatched_counts(left_df, left_key, right_df, right_key)

    return union_with_label(
        {
            name: count_unmatched(name, *join_spec)
            for name, join_spec in ANTI_JOIN_KEYS.items()
        }
    )


def jobs_never_repriced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs with no logged price (``NOT IN`` semantics), whose clicks are all billed at the current price."""
    repriced_ids = read_table(spark, data_dir, "price_log").select(
        col("job_id").alias("id")
    )
    return null_aware_anti_join(read_table(spark, data_dir, "jobs"), repriced_ids, "id")
