"""Ingestion of experiment CSV exports, with schema inference and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructType

from growthmill.operators.cleaning import find_all_null_columns
from growthmill.sources.csv_files import read_csv

# Columns required for analysis. Excludes the export's unnamed index column and the user ID.
MEASURES_SCHEMA = "test_group string, converted boolean, total_ads int, most_ads_day string, most_ads_hour int"


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export with schema inference, replacing spaces in column names with underscores.

    Raises ``ValueError`` if a required column is missing or has an unexpected type. All-null columns are accepted,
    since their type cannot be inferred, as are string columns whose values only look numeric.
    """
    inferred_df = read_csv(spark, path)
    column_names = [name.strip().replace(" ", "_") for name in inferred_df.columns]
    inferred_df, expected_schema = inferred_df.toDF(*column_names), StructType.fromDDL(
        MEASURES_SCHEMA
    )
    if missing_cols := [
        name for name in expected_schema.names if name not in column_names
    ]:
        raise ValueError(f"The export at {path} lacks the columns {missing_cols}.")

    mismatched_fields = [
        field
        for field in expected_schema
        if inferred_df.schema[field.name].dataType != field.dataType
    ]
    if not mismatched_fields:
        return inferred_df.select(*expected_schema.names)
    all_null_cols = find_all_null_columns(
        inferred_df.select(*(field.name for field in mismatched_fields))
    )
    if invalid_cols := [
        field.name
        for field in mismatched_fields
        if field.name not in all_null_cols and field.dataType != StringType()
    ]:
        raise ValueError(
            f"The export at {path} has columns of unexpected types: {inferred_df.select(*invalid_cols).dtypes}"
        )
    # Re-read as strings: casting back from an inferred numeric type would turn a label such as 007 into 7.
    raw_df = read_csv(spark, path, inferSchema=False).toDF(*column_names)
    return raw_df.select(
        *(col(field.name).cast(field.dataType) for field in expected_schema)
    )
