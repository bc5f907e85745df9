"""Utilities for managing scratch space on shared storage and running independent Spark actions concurrently.

Intermediate results are materialized as tables under ``spark.checkpoint.dir``. Unlike cached blocks, they survive
executor loss. Unlike RDD checkpoints, they are compressed, support column pruning, and give the optimizer accurate
size statistics.
"""

from __future__ import annotations

import contextlib
import contextvars
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from growthmill.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
CONCURRENT_ACTIONS = 6

FRUGAL_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}

T = TypeVar("T")

_scoped_scratch_folders: contextvars.ContextVar[list[tuple[Any, Any]]] = (
    contextvars.ContextVar("scratch folders")
)


@functools.cache
def _create_local_temp_folder() -> str:
    return "file://" + tempfile.mkdtemp(prefix="growthmill-")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        return _create_local_temp_folder()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage, deleted when the enclosing scratch scope or application exits."""
    path = f"{shared_folder(spark)}/growthmill-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _scoped_scratch_folders.get([]).append((fs, hadoop_path))
    return path


@contextlib.contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in a block or call on exit, so long-running jobs do not accumulate them."""
    created_dirs: list[tuple[Any, Any]] = []
    token = _scoped_scratch_folders.set(created_dirs)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for fs, hadoop_path in created_dirs:
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage.

    ``compression`` overrides the session's Parquet codec.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_measure(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return global ``aggregates`` observed during the write."""
    if not aggregates:
        return materialize(df), {}
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


@contextlib.contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce disk and memory usage for a sequence of materialized steps over wide rows.

    Shuffle files are deleted when each action finishes rather than at a later garbage collection. Arrow batches sent
    to Python are kept small because several copies are held off-heap. These settings do not affect results or plans.
    """
    previous_settings = {key: spark.conf.get(key, None) for key in FRUGAL_SETTINGS}
    for key, value in FRUGAL_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_width(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so that small stages do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [
            pool.submit(contextvars.copy_context().run, action)
            for action in thread_targets
        ]
        return [future.result() for future in futures]
