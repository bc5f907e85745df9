"""Parquet tables with exactly-once batch updates.

Plain Parquet has no transactions, so each change is published atomically as one folder named after its batch.
A failure leaves the table in either its old or its new state, and replaying a batch is a no-op.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit, max_by

from growthmill.operators.joins import join_null_safe
from growthmill.sources.commits import (
    COMMIT_COLUMN,
    MERGE_FACTOR,
    Commit,
    CommitFolders,
    commit_number,
)
from growthmill.workspace import materialize_and_measure, scratch_scope

DELETED_COLUMN = "_deleted"


class StoredTable:
    """A table supporting batch appends and overwrites. Filters on ``sort_by`` columns benefit from data skipping."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        merge_factor: int = MERGE_FACTOR,
        sort_by: Sequence[str] = (),
    ) -> None:
        self._folders = CommitFolders(
            spark, path, schema, partition_by, merge_factor, sort_by
        )
        self.columns = self._folders.schema.names

    def batches(self) -> list[str]:
        """Return the committed batch names, oldest first."""
        return self._folders.batches()

    def read(
        self, before: str | None = None, dates: Collection[dt.date] | None = None
    ) -> DataFrame:
        """Read the current table or its snapshot ``before`` a batch, optionally only the partitions for ``dates``.

        A job that updates several tables reads their snapshots from before its batch, so a replay computes the
        same changes regardless of where the first attempt failed.
        """
        return self._folders.scan(self._folders.live(before), dates).drop(COMMIT_COLUMN)

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows written by a batch."""
        return self._folders.scan(self._folders.of_batch(batch)).drop(COMMIT_COLUMN)

    def append(self, df: DataFrame, batch: str) -> None:
        """Append ``df`` unless the batch is already committed."""
        self._folders.commit(df, batch)
        self._folders.merge_small_commits(self._folders.scan)

    def replace(self, df: DataFrame, batch: str) -> None:
        """Overwrite the table unless the batch is already committed. ``df`` may be derived from this table."""
        self._folders.commit(df, batch, replace=True)


class AggregateTable:
    """A table with one row per key, holding mergeable aggregates such as sum, min or max.

    An upsert writes the batch's partial aggregates without reading existing rows. ``combine`` reduces rows with the
    table's schema to one per key. It is applied on read, and its result is persisted during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        merge_factor: int = MERGE_FACTOR,
        sort_by: Sequence[str] = (),
    ) -> None:
        self._folders = CommitFolders(spark, path, schema, (), merge_factor, sort_by)
        self._combine = combine
        self.columns = self._folders.schema.names

    def batches(self) -> list[str]:
        """Return the committed batch names, oldest first."""
        return self._folders.batches()

    def read(self) -> DataFrame:
        """Read the current aggregates, one row per key."""
        return self._combined(self._folders.live())

    def upsert(self, df: DataFrame, batch: str) -> None:
        """Merge ``df`` into the stored aggregates by key, unless the batch is already committed."""
        self._folders.commit(self._combine(df), batch)
        self._folders.merge_small_commits(self._combined)

    def _combined(self, commits: Sequence[Commit]) -> DataFrame:
        return self._combine(self._folders.scan(commits).drop(COMMIT_COLUMN)).to(
            self._folders.schema
        )


class KeyedTable:
    """A merge-on-read table with one row per key, using null-safe key matching.

    An upsert writes only the changed rows, and reads return the latest version of each key.
    ``partition_by`` must be a subset of ``keys``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        merge_factor: int = MERGE_FACTOR,
    ) -> None:
        self._folders = CommitFolders(
            spark,
            path,
            f"{schema}, {DELETED_COLUMN} boolean",
            partition_by,
            merge_factor,
        )
        self.columns = self._folders.schema.names[:-1]
        self.keys = list(keys)

    def batches(self) -> list[str]:
        """Return the committed batch names, oldest first."""
        return self._folders.batches()

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table or its snapshot ``before`` a batch."""
        commits = self._folders.live(before)
        df = self._newest(commits[:1])
        delta_commits = commits[1:]
        if delta_commits:
            # The oldest commit is usually the largest. The anti join avoids shuffling it when the deltas are small.
            changed_keys_df = self._folders.scan(delta_commits).select(*self.keys)
            df = join_null_safe(df, changed_keys_df, self.keys, "left_anti").union(
                self._newest(delta_commits)
            )
        return _drop_tombstones(df)

    def read_keys(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Read the rows matching the keys in ``keys_df``, which must be unique."""
        return _drop_tombstones(self._newest(self._folders.live(before), keys_df))

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows inserted or updated by a batch."""
        return _drop_tombstones(self._newest(self._folders.of_batch(batch)))

    def upsert(
        self, df: DataFrame, batch: str, delete_where: Column | None = None
    ) -> None:
        """Insert or update one row per key. Rows matching ``delete_where`` delete their key instead."""
        is_deleted = (
            lit(False) if delete_where is None else coalesce(delete_where, lit(False))
        )
        self._folders.commit(df.withColumn(DELETED_COLUMN, is_deleted), batch)
        self._folders.merge_small_commits(self._newest)

    @scratch_scope()
    def accumulate(
        self, df: DataFrame, batch: str, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge ``df`` (one row per key) into the matching stored rows, reading only the affected partitions.

        ``combine`` receives the union of existing and new rows and reduces it to one row per key.
        """
        committed_batches = self.batches()
        if batch in committed_batches:
            return
        if committed_batches:
            partition_aggs = {
                name: collect_set(name) for name in self._folders.partition_by
            }
            df, affected_partitions = materialize_and_measure(df, **partition_aggs)
            existing_df = self.read_keys(df)
            for name, values in affected_partitions.items():
                existing_df = existing_df.filter(
                    col(name).isin(list(values)) | col(name).isNull()
                )
            df = combine(df.unionByName(existing_df))
        self.upsert(df, batch)

    def _newest(
        self, commits: Sequence[Commit], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest version of each key in the given commits, including tombstones."""
        df = self._folders.scan(commits)
        if keys_df is not None:
            df = join_null_safe(df, keys_df.select(*self.keys), self.keys, "left_semi")
        if len(commits) > 1:
            value_columns = [
                name
                for name in [*self.columns, DELETED_COLUMN]
                if name not in self.keys
            ]
            df = df.groupBy(*self.keys).agg(
                *(max_by(name, commit_number()).alias(name) for name in value_columns)
            )
        return df.select(*self.columns, DELETED_COLUMN)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)
