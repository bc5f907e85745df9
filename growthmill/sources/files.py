"""File system helpers that work on any Hadoop-compatible storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM: fetching names individually would take three Py4J calls per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in listing.split("\n") if path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def get_path_signature(spark: SparkSession, path: str) -> list[tuple[int, int, int]]:
    """Return the file count, size and modification time of each glob match, for detecting input changes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    matches = fs.globStatus(hadoop_path)
    if not matches:
        raise FileNotFoundError(f"No input at {path}")
    summaries = (
        (fs.getContentSummary(match.getPath()), match.getModificationTime())
        for match in matches
    )
    return [
        (summary.getFileCount(), summary.getLength(), mtime)
        for summary, mtime in summaries
    ]


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Atomically publish a new folder at ``path``.

    ``write`` populates a hidden staging folder next to ``path``, which is then renamed. A failure leaves at most the
    staging folder, which readers ignore. Nothing is overwritten or deleted. Requires storage with atomic folder
    renames, such as HDFS.
    """
    fs, target_path = resolve_hadoop_path(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(f"{path} exists already, and is never overwritten.")
    staging_path = (
        f"{target_path.getParent().toString() or '.'}/_staging-{uuid.uuid4().hex}"
    )
    write(staging_path)
    if not fs.rename(resolve_hadoop_path(spark, staging_path)[1], target_path):
        raise OSError(f"Could not publish {path}; its rows are in {staging_path}")
