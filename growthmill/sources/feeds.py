"""Landing folders for incoming Parquet files, read as a stream or in batches."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from growthmill.sources.tables import SCHEMAS, read_table, table_path
from growthmill.workspace import create_scratch_folder

FILES_PER_BATCH = 1_000
REPLAY_BATCHES = 3

# By default, Spark silently skips files modified more than a week before the newest file it has read.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Feed:
    """A file source with the schema of one input table. ``files_per_batch`` limits the batch size."""

    spark: SparkSession
    path: str
    table: str
    files_per_batch: int = FILES_PER_BATCH

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over existing and newly arriving files."""
        reader = self.spark.readStream.schema(SCHEMAS[self.table])
        return reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
        ).parquet(self.path)

    def batches(self) -> Iterator[DataFrame]:
        """Yield one DataFrame per batch of existing files, in file name order."""
        reader = self.spark.read.schema(SCHEMAS[self.table])
        file_paths = sorted(
            unquote(uri) for uri in reader.parquet(self.path).inputFiles()
        )
        for start in range(0, len(file_paths), self.files_per_batch):
            yield reader.parquet(*file_paths[start : start + self.files_per_batch])


def replay_table(
    spark: SparkSession, data_dir: str, name: str, num_batches: int = REPLAY_BATCHES
) -> Feed:
    """Replay an input table as a multi-batch feed to backfill a streaming job.

    A table with at least ``num_batches`` files is read in place; otherwise it is first copied into smaller files.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    if len(df.inputFiles()) < num_batches:
        path = f"{create_scratch_folder(spark, 'feed')}/{name}"
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    return Feed(spark, path, name, max(1, len(df.inputFiles()) // num_batches))
