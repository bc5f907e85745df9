"""Storage layout for stored tables: one folder of Parquet files per commit.

Each folder is named ``commit=<number>.<first>.<batch>`` and covers all commits from ``first`` to its own
``number``. An append has ``first == number``, a full overwrite has ``first == 0``, and a compaction, which has no
batch name, falls in between. Folders are published atomically and are immutable. Concurrent writers are not supported.
"""

from __future__ import annotations

import contextlib
import contextvars
import datetime as dt
import itertools
import math
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from growthmill.sources import files

COMMIT_COLUMN = "commit"
BATCH_NAME_PATTERN = re.compile(r"[\w-]+")
FOLDER_NAME_PATTERN = re.compile(
    rf"{COMMIT_COLUMN}=(\d+)\.(\d+)(?:\.({BATCH_NAME_PATTERN.pattern}))?"
)

# Number of commits in the same size tier that are compacted into one. This limits the folders that readers open,
# and a row is rewritten only once each time the number of batches grows by this factor.
MERGE_FACTOR = 16


class Commit(NamedTuple):
    """Metadata for one commit folder."""

    path: str
    number: int
    first: int
    batch: str | None


_commit_listing_cache: contextvars.ContextVar[dict[str, list[Commit]]] = (
    contextvars.ContextVar("listed commits")
)


@contextlib.contextmanager
def listing_once() -> Iterator[None]:
    """Cache each table's commit listing within a block or call. Intended for the writer, which sees every change."""
    token = _commit_listing_cache.set({})
    try:
        yield
    finally:
        _commit_listing_cache.reset(token)


def commit_number() -> Column:
    """Return a column expression for the commit number of each scanned row."""
    return substring_index(COMMIT_COLUMN, ".", 1).cast("bigint")


class CommitFolders:
    """Reads, writes and compacts the commits under a table path."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str],
        merge_factor: int,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self.merge_factor = merge_factor
        self.sort_by = list(sort_by)

    def batches(self) -> list[str]:
        """Return the committed batch names, oldest first."""
        return [commit.batch for commit in self._all() if commit.batch]

    def of_batch(self, batch: str) -> list[Commit]:
        """Return a list containing the batch's commit, or an empty list if there is none."""
        return [commit for commit in self._all() if commit.batch == batch]

    def live(self, before: str | None = None) -> list[Commit]:
        """Return the non-superseded commits, oldest first, optionally as of just before the batch ``before``."""
        live_commits: list[Commit] = []
        for commit in itertools.takewhile(
            lambda commit: before is None or commit.batch != before, self._all()
        ):
            live_commits = [
                *(older for older in live_commits if older.number < commit.first),
                commit,
            ]
        return live_commits

    def scan(
        self, commits: Sequence[Commit], dates: Collection[dt.date] | None = None
    ) -> DataFrame:
        """Read the given commits, appending a ``commit`` column.

        For a date-partitioned table, ``dates`` selects partitions without listing files in the pruned ones.
        """
        schema, paths = StructType(
            [*self.schema, StructField(COMMIT_COLUMN, StringType())]
        ), [commit.path for commit in commits]
        if dates is not None:
            partitions = {f"{self.partition_by[0]}={date}" for date in dates}
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in files.list_names(self.spark, path)
                if name in partitions
            ]
        if not paths:
            return self.spark.createDataFrame(
                to_arrow_schema(schema).empty_table(), schema
            )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .to(schema)
        )

    def commit(self, df: DataFrame, batch: str, replace: bool = False) -> None:
        """Publish a batch unless it is already committed."""
        if not BATCH_NAME_PATTERN.fullmatch(batch):
            raise ValueError(
                f"A batch name may hold only letters, digits, '_' and '-': {batch!r}"
            )
        commits = self._all()
        if all(commit.batch != batch for commit in commits):
            self._publish(df, len(commits), 0 if replace else len(commits), f".{batch}")

    def merge_small_commits(
        self, merge_fn: Callable[[Sequence[Commit]], DataFrame]
    ) -> None:
        """Compact the latest ``merge_factor`` commits while they share a size tier, measured in commits covered."""
        while len(latest := self.live()[-self.merge_factor :]) == self.merge_factor:
            if (
                len(
                    {
                        int(
                            math.log(
                                1 + commit.number - commit.first, self.merge_factor
                            )
                        )
                        for commit in latest
                    }
                )
                > 1
            ):
                return
            self._publish(merge_fn(latest), latest[-1].number + 1, latest[0].first)

    def _all(self) -> list[Commit]:
        cache = _commit_listing_cache.get({})
        if self.path not in cache:
            cache[self.path] = self._parse(files.list_names(self.spark, self.path))
        return cache[self.path]

    def _parse(self, folder_names: Sequence[str]) -> list[Commit]:
        matches = filter(None, map(FOLDER_NAME_PATTERN.fullmatch, folder_names))
        return [
            Commit(f"{self.path}/{match[0]}", int(match[1]), int(match[2]), match[3])
            for match in matches
        ]

    def _publish(
        self, df: DataFrame, number: int, first: int, suffix: str = ""
    ) -> None:
        df = df.to(self.schema)
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        folder_name = f"{COMMIT_COLUMN}={number:010d}.{first:010d}{suffix}"
        files.publish(
            self.spark,
            f"{self.path}/{folder_name}",
            df.write.partitionBy(*self.partition_by).parquet,
        )
        _commit_listing_cache.get({}).get(self.path, []).extend(
            self._parse([folder_name])
        )
