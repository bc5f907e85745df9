"""Shared test helpers for building small tables and comparing results."""

from __future__ import annotations

import datetime as dt
import functools
import math
import os
from collections import Counter
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from growthmill.sources.tables import SCHEMAS, table_path


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or (possibly partial) dicts. Dates, timestamps and decimals may be strings."""
    fields = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))

    def coerce(value: object, data_type: pa.DataType) -> object:
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_temporal(data_type):
            return (
                dt.date if pa.types.is_date(data_type) else dt.datetime
            ).fromisoformat(value)
        return value

    records = (
        row if isinstance(row, dict) else dict(zip(fields.names, row, strict=True))
        for row in rows
    )
    return pa.Table.from_pylist(
        [{f.name: coerce(row.get(f.name), f.type) for f in fields} for row in records],
        fields,
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Build a DataFrame. ``schema`` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(SCHEMAS.get(schema, schema))
    )


def write_tables(folder: Path, **tables: Iterable[Sequence | dict]) -> str:
    """Write every input table to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), table_path(str(folder), name)
        )
    return str(folder)


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    partition_ids = df.withColumn("_partition", spark_partition_id()).toArrow()[
        "_partition"
    ]
    sizes = Counter(partition_ids.to_pylist()).values()
    return max(sizes) / sum(sizes)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def list_output_tables(folder: Path | str) -> set[str]:
    """Return the table names in a job's output folder."""
    return {name for name in os.listdir(folder) if name[0] not in "_."}


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [
        (value is None, 0 if value is None else value)
        for value in row
        if not isinstance(value, float)
    ]
    return repr(non_float_keys), [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def _normalize_row(row: Sequence) -> tuple:
    """Convert dates, timestamps and fractional decimals to strings so that expected rows are easy to write."""

    def normalize_value(value: object) -> object:
        if isinstance(value, dt.date):
            return str(value)
        if isinstance(value, Decimal):
            return int(value) if value == int(value) else str(value.normalize())
        return value

    return tuple(map(normalize_value, row))


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    ordered: bool = False,
) -> None:
    """Assert that the rows match, including duplicates, ignoring order unless ``ordered`` is set.

    Floats are compared with a tolerance of 1e-9. Expected dates, timestamps and fractional decimals may be strings.
    """
    actual = [
        _normalize_row(row)
        for row in (actual.collect() if isinstance(actual, DataFrame) else actual)
    ]
    expected = [_normalize_row(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a new connection to an in-process DuckDB database with a view for each table in ``data_dir``."""
    return _open_database(data_dir).cursor()


@functools.cache
def _open_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return connection


def run_sql(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return its rows."""
    return connect_duckdb(data_dir).execute(statement).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that a DataFrame's column names, column types and rows match the result of a DuckDB statement."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(statement)
    duckdb_to_spark_types = {
        "varchar": "string",
        "integer": "int",
        "timestamp": "timestamp_ntz",
    }
    types = [
        duckdb_to_spark_types.get(str(data_type).lower(), str(data_type).lower())
        for data_type in expected.types
    ]
    assert df.dtypes == list(
        zip(expected.columns, types)
    ), f"{df.dtypes} != {list(zip(expected.columns, types))}"
    assert_rows(df, expected.fetchall())
