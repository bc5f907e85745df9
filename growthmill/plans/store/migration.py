"""Schema migration that adds suppliers and invoice discounts."""

from __future__ import annotations

import functools
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructField

from growthmill.operators.profiling import aggregate_per_column
from growthmill.operators.reshaping import union_with_label
from growthmill.sources.catalog import Database, get_declared_type
from growthmill.sources.reports import ReportFolder
from growthmill.sources.tables import read_table, table_path

# Pre-migration table -> the source table it is loaded from.
STARTING_TABLES = {"invoice": "orders", "track": "part", "album": "supplier"}

NEW_TABLES = {
    "store_supplier": (
        "supplier_id int, supplier_name varchar(100), contact_name varchar(100), contact_email varchar(100), "
        "phone varchar(20), country varchar(50)"
    ),
    "supplier_track": "supplier_track_id int, supplier_id int, track_id int",
}

DISCOUNT = "discount"

FINAL_TABLES = ("invoice", "music_track", *NEW_TABLES)


def open_database(spark: SparkSession, path: str) -> Database:
    """Open the database at ``path`` as last migrated. Its name is derived from the path so that reruns find it."""
    return Database(
        spark, f"store_{hashlib.sha256(path.encode()).hexdigest()[:12]}", path
    )


def migrate(database: Database) -> None:
    """Migrate the database to the target schema from its initial or any partially migrated state."""
    for table, schema in NEW_TABLES.items():
        database.create_table(table, schema)
    database.add_column("invoice", DISCOUNT, "decimal(5,2)", default_sql="0.00")
    database.rename_table("track", "music_track")
    database.drop_table("album")
    database.save_definitions("suppliers-and-discounts")


def describe_tables(database: Database) -> DataFrame:
    """Read back the migrated tables and describe each column, with row and non-null counts to check for data loss."""

    def describe_table(df: DataFrame) -> DataFrame:
        def build_column_stats(field: StructField) -> list[Column]:
            default_count = (
                count_if(col(DISCOUNT) == 0)
                if field.name == DISCOUNT
                else lit(None).cast("bigint")
            )
            return [
                lit(df.columns.index(field.name) + 1).alias("column_position"),
                lit(get_declared_type(field)).alias("data_type"),
                count("*").alias("row_count"),
                count(field.name).alias("non_null"),
                default_count.alias("default_rows"),
            ]

        return aggregate_per_column(df, build_column_stats)

    return union_with_label(
        {name: describe_table(database.read(name)) for name in FINAL_TABLES}
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the initial tables to ``output_dir``, migrate them, and describe the result."""
    folder = ReportFolder(
        spark,
        output_dir,
        [table_path(input_dir, name) for name in STARTING_TABLES.values()],
    )
    initial_tables = folder.write_all(
        **{
            table: functools.partial(read_table, spark, input_dir, source)
            for table, source in STARTING_TABLES.items()
        }
    )
    database = open_database(spark, output_dir)
    # The rename runs after all initial tables are registered, and must not be undone by registering them again.
    if not database.has_table("music_track"):
        for table, df in initial_tables.items():
            database.create_table(table, df.schema.toDDL())
    migrate(database)
    return describe_tables(database)
