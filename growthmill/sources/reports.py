"""Output folders for batch jobs: one table per result, resumable after an interruption."""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from growthmill.sources import files
from growthmill.sources.csv_files import write_csv
from growthmill.workspace import run_concurrently, scratch_scope

RUN_MARKER = "_run-"
DAY_LABEL = "-today="

TableBuilder = Callable[[], DataFrame]


def get_run_date(spark: SparkSession, path: str) -> dt.date | None:
    """Return the ``today`` setting from the folder's run marker, if any, so the job can resume on a later day."""
    markers = (
        name
        for name in files.list_names(spark, path)
        if name.startswith(RUN_MARKER) and DAY_LABEL in name
    )
    return next(
        (dt.date.fromisoformat(marker.partition(DAY_LABEL)[2]) for marker in markers),
        None,
    )


class ReportFolder:
    """Stores a job's results for one snapshot of its inputs.

    Each table is written atomically and never overwritten, so a rerun computes only the missing tables and creates
    no duplicates. To avoid serving stale results, the folder records a fingerprint of its ``input_paths`` and
    ``settings`` and rejects runs that do not match. It must be empty on the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        input_paths: Iterable[str],
        **settings: object,
    ) -> None:
        self.spark = spark
        self.path = path
        signature = [
            files.get_path_signature(spark, input_path) for input_path in input_paths
        ], sorted(settings.items())
        marker = RUN_MARKER + hashlib.sha256(repr(signature).encode()).hexdigest()[:16]
        if "today" in settings:
            marker += f"{DAY_LABEL}{settings['today']}"
        contents = files.list_names(spark, path)
        if contents and marker not in contents:
            raise ValueError(
                f"{path} holds files from other inputs or settings; choose a new output folder."
            )
        files.touch(spark, f"{path}/{marker}")

    def location(self, name: str) -> str:
        """Return the output path of the named result."""
        return f"{self.path}/{name}"

    def write(self, name: str, builder: TableBuilder) -> DataFrame:
        """Write the result of ``builder`` as Parquet unless the output already exists, then read it back."""
        path = self.location(name)
        if files.exists(self.spark, path):
            return self.spark.read.parquet(path)
        with scratch_scope():
            df = builder()
            files.publish(self.spark, path, df.write.parquet)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame as CSV unless the output already exists."""
        if not files.exists(self.spark, self.location(name)):
            write_csv(df, self.location(name))

    def write_all(self, **builders: TableBuilder) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        tasks = (
            functools.partial(self.write, name, builder)
            for name, builder in builders.items()
        )
        return dict(zip(builders, run_concurrently(self.spark, tasks)))
