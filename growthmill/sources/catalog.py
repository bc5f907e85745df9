"""Schema migrations for catalog tables. Each operation is idempotent, so a migration can be rerun.

Tables are external: the catalog holds their definitions, and dropping or renaming one never touches its files.
The catalog may not persist across applications, so the definitions can also be saved alongside the data.
"""

from __future__ import annotations

import json
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from growthmill.sources import files
from growthmill.sources.stored import StoredTable

DEFINITIONS_SCHEMA = "table_name string, folder string, columns string"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def get_declared_type(field: StructField) -> str:
    """Return a column's declared type, preserving ``varchar(n)``, which DataFrame schemas report as ``string``."""
    return field.metadata.get(
        "__CHAR_VARCHAR_TYPE_STRING", field.dataType.simpleString()
    )


def _build_column_ddl(field: StructField) -> str:
    default = field.metadata.get("CURRENT_DEFAULT")
    return f"{_quote_identifier(field.name)} {get_declared_type(field)}" + (
        f" DEFAULT {default}" if default else ""
    )


class Database:
    """A catalog database whose Parquet tables are stored under one root folder.

    If none of the tables from the last saved definitions exist in the catalog, they are registered again.
    """

    def __init__(self, spark: SparkSession, name: str, path: str) -> None:
        self.spark = spark
        self.name = name
        fs, hadoop_path = files.resolve_hadoop_path(spark, path)
        self.path = fs.makeQualified(hadoop_path).toString()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} LOCATION {_quote_string_literal(self.path)}"
        )
        self._definitions = StoredTable(
            spark, f"{self.path}/table_definitions", DEFINITIONS_SCHEMA
        )
        saved_definitions = self._definitions.read().collect()
        if not any(self.has_table(table) for table, _, _ in saved_definitions):
            for table, folder, columns in saved_definitions:
                self.create_table(table, columns, folder)

    def save_definitions(self, version: str) -> None:
        """Save all table definitions as ``version``, unless that version already exists."""
        tables_df = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.name)}"
        ).filter("NOT isTemporary")
        tables = [row["tableName"] for row in tables_df.collect()]
        definitions = {
            "table_name": tables,
            "folder": [self._folder_of(table) for table in tables],
            "columns": [
                ", ".join(map(_build_column_ddl, self.read(table).schema))
                for table in tables
            ],
        }
        self._definitions.replace(
            self.spark.createDataFrame(pa.table(definitions), DEFINITIONS_SCHEMA),
            version,
        )

    def _folder_of(self, table: str) -> str:
        (metadata_json,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(table)} AS JSON"
        ).first()
        return unquote(json.loads(metadata_json)["location"].rpartition("/")[2])

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def has_table(self, table: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        """Read the table using its current definition."""
        return self.spark.table(self.qualified(table))

    def create_table(self, table: str, columns: str, folder: str | None = None) -> None:
        """Create an external table if it does not exist.

        ``columns`` is a DDL string such as ``id int, name varchar(100)``. ``folder`` defaults to the table name.
        """
        path = f"{self.path}/{folder or table}"
        fs, hadoop_path = files.resolve_hadoop_path(self.spark, path)
        fs.mkdirs(hadoop_path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({columns}) "
            f"USING parquet LOCATION {_quote_string_literal(path)}"
        )

    def add_column(
        self, table: str, column: str, data_type: str, default_sql: str
    ) -> None:
        """Append a column if it is missing. Existing rows return the default without any files being rewritten."""
        if column not in self.read(table).columns:
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} ADD COLUMN {_quote_identifier(column)} {data_type} DEFAULT {default_sql}"
            )

    def rename_table(self, table: str, new_name: str) -> None:
        """Rename a table, preserving its data."""
        if self.has_table(table) or not self.has_table(new_name):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} RENAME TO {self.qualified(new_name)}"
            )

    def drop_table(self, table: str) -> None:
        """Drop a table from the catalog if it exists."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
