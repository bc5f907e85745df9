"""All-or-nothing ingestion of each city's CSV delivery of listings.

The input directory has one ``attempt=<number>`` folder per batch of deliveries, which must be complete when it appears.
In it, ``rows`` holds the CSV files for all cities, and the ``manifest`` CSV lists each delivery's ``attempt`` and
``city``, so empty deliveries are tracked too. One invalid timestamp rejects a city's delivery; the city may resubmit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    transform,
)

from growthmill.functions.dates import parse_timestamp
from growthmill.functions.numbers import null_to_zero
from growthmill.operators.cleaning import missing_to_null
from growthmill.operators.joins import join_null_safe, lookup_join
from growthmill.operators.reshaping import union_by_name
from growthmill.plans.listings.cleaning import has_invalid_timestamp
from growthmill.sources import files
from growthmill.sources.commits import listing_once
from growthmill.sources.csv_files import read_csv
from growthmill.sources.stored import StoredTable
from growthmill.sources.tables import SCHEMAS
from growthmill.workspace import materialize, run_concurrently, scratch_scope

ATTEMPT_PREFIX = "attempt="
MANIFEST_SCHEMA = "attempt int, city string"
DELIVERED_SCHEMA = f"{SCHEMAS['listings']}, attempt int"
DELIVERY_KEY = ["city", "attempt"]


class ListingWarehouse:
    """Tables for accepted ``listings``, invalid rows (``rejections``), ``missing_values`` counts and a ``ledger``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        parsed_schema = DELIVERED_SCHEMA.replace(
            "last_modified string", "last_modified timestamp_ntz"
        )
        self.listings = StoredTable(spark, f"{path}/listings", parsed_schema)
        self.rejections = StoredTable(spark, f"{path}/rejections", DELIVERED_SCHEMA)
        self.missing_values = StoredTable(
            spark,
            f"{path}/missing_values",
            f"{MANIFEST_SCHEMA}, column_name string, missing_values bigint",
        )
        metrics_schema = "delivered_rows bigint, unreadable_rows bigint, accepted boolean, missing_columns string"
        self.ledger = StoredTable(
            spark, f"{path}/ledger", f"{MANIFEST_SCHEMA}, {metrics_schema}"
        )

    @listing_once()
    @scratch_scope()
    def load(self, folder: str, attempt: int) -> None:
        """Load an attempt folder unless already loaded. The ledger is written last, so failed loads can be retried."""
        batch = f"attempt-{attempt}"
        if batch in self.ledger.batches():
            return
        raw_rows = read_csv(
            self.spark, f"{folder}/rows", SCHEMAS["listings"], recursiveFileLookup=True
        )
        rows = materialize(missing_to_null(raw_rows))
        checks = materialize(
            _validate_deliveries(
                rows, read_csv(self.spark, f"{folder}/manifest", MANIFEST_SCHEMA)
            )
        )
        accepted = lookup_join(
            rows,
            checks.filter("accepted").select("city"),
            ["city"],
            "left_semi",
            null_safe=True,
        )

        def append_batch(table: StoredTable, df: DataFrame) -> None:
            table.append(df.withColumn("attempt", lit(attempt)), batch)

        parsed = accepted.withColumn(
            "last_modified", parse_timestamp(col("last_modified"), strict=True)
        )
        run_concurrently(
            self.spark,
            [
                lambda: append_batch(self.listings, parsed),
                lambda: append_batch(
                    self.rejections, rows.filter(has_invalid_timestamp())
                ),
                lambda: append_batch(
                    self.missing_values, checks.select("city", inline("missing"))
                ),
            ],
        )
        missing_labels = transform(
            "missing", lambda x: concat_ws("=", x["column_name"], x["missing_values"])
        )
        append_batch(
            self.ledger,
            checks.withColumn("missing_columns", array_join(missing_labels, ",")),
        )

    def outcomes(self) -> DataFrame:
        """Return the ledger with each city's stored row count and latest timestamp as of each delivery."""
        load_stats = (
            self.listings.read()
            .groupBy(*DELIVERY_KEY)
            .agg(count("*"), F.max("last_modified"))
        )
        city_window = Window.partitionBy("city").orderBy("attempt")
        return join_null_safe(
            self.ledger.read(),
            load_stats.toDF(*DELIVERY_KEY, "rows", "latest"),
            DELIVERY_KEY,
            "left",
        ).select(
            *DELIVERY_KEY,
            "delivered_rows",
            "unreadable_rows",
            "accepted",
            null_to_zero(F.sum("rows").over(city_window)).alias("stored_rows"),
            F.max("latest").over(city_window).alias("latest_modified"),
            "missing_columns",
        )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load all new attempts from ``input_dir`` and return the outcome of every delivery to date."""
    warehouse = ListingWarehouse(spark, output_dir)
    folders = (
        name
        for name in files.list_names(spark, input_dir)
        if name.startswith(ATTEMPT_PREFIX)
    )
    for attempt, name in sorted(
        (int(name.removeprefix(ATTEMPT_PREFIX)), name) for name in folders
    ):
        warehouse.load(f"{input_dir}/{name}", attempt)
    return warehouse.outcomes()


def _validate_deliveries(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return each city's row counts, ``accepted`` flag and non-zero null counts by column (``missing``)."""
    row_count = count("is_row")
    invalid_count = count_if(has_invalid_timestamp())
    null_counts = (
        struct(
            lit(name).alias("column_name"),
            (row_count - count(name)).alias("missing_values"),
        )
        for name in sorted(rows.columns)
    )
    tagged_rows = rows.withColumns({"sender": col("city"), "is_row": lit(True)})
    checks = (
        union_by_name([tagged_rows, manifest.select("city").toDF("sender")])
        .groupBy("sender")
        .agg(
            row_count.alias("delivered_rows"),
            invalid_count.alias("unreadable_rows"),
            (invalid_count == 0).alias("accepted"),
            F.filter(array(*null_counts), lambda x: x["missing_values"] > 0).alias(
                "missing"
            ),
        )
    )
    return checks.withColumnRenamed("sender", "city")
