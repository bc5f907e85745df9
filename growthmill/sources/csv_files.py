"""Read and write CSV in the dialect used by spreadsheets and pandas, without corrupting values.

Spark's defaults escape quotes with backslashes, trim whitespace and truncate timestamps to milliseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from growthmill.operators.skew import repartition_small_input
from growthmill.sources import files
from growthmill.sources.tables import read_table
from growthmill.workspace import create_scratch_folder

# Embedded quotes are doubled. Without charToEscapeQuoteEscaping, NUL would be treated as an escape and dropped.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
ROWS_PER_FILE = 250_000

WRITTEN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Atomically write a new folder of CSV files with headers. Nulls and empty strings both become empty fields."""
    writer = df.write.partitionBy(*partition_by).options(
        **DIALECT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue="",
        timestampNTZFormat=WRITTEN_TIME_FORMAT,
        maxRecordsPerFile=ROWS_PER_FILE,
    )
    files.publish(df.sparkSession, path, writer.csv)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: str | StructType | None = None,
    multiline: bool = True,
    **options: object,
) -> DataFrame:
    """Read CSV files with headers, treating empty fields as null.

    With a ``schema``, a mismatched header or a malformed row fails the job instead of shifting or losing values.
    Without one, the schema is inferred, which costs an extra pass. Disable ``multiline`` for files with no embedded
    newlines so that Spark can split them. ``options`` override the dialect.
    """
    defaults = {**DIALECT, "multiLine": multiline, "mode": "FAILFAST"}
    if schema is None:
        return spark.read.options(**{**defaults, "inferSchema": True, **options}).csv(
            path
        )
    return (
        spark.read.schema(schema)
        .options(**{**defaults, "enforceSchema": False, **options})
        .csv(path)
    )


def export_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Export an input table to a scratch folder for jobs that read CSV, and return its path."""
    path = f"{create_scratch_folder(spark, 'export')}/{name}"
    write_csv(repartition_small_input(read_table(spark, data_dir, name)), path)
    return path
