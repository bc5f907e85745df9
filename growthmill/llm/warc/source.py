"""The ``warc`` data source: reads uncompressed or gzip-compressed archives as one row per record.

Large compressed files are split into byte ranges, which are packed with small files into similarly sized partitions.
Filters on header columns are pushed down, so the blocks of non-matching records are skipped. Python data sources do not
support column pruning; to skip every block, pass a schema without ``http_status``, ``http_content_type`` and
``payload``.
"""

from __future__ import annotations

import contextlib
import io
import itertools
import math
import operator
import os
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from growthmill.llm.warc.records import read_records, parse_http_message
from growthmill.llm.warc.splits import SEARCH_BYTES, open_split
from growthmill.sources import files

SUFFIXES = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")
PARTITION_BYTES = 128 * 2**20
READ_BUFFER_BYTES = 2**20
BATCH_BYTES, BATCH_ROWS = 8 * 2**20, 10_000

# Lower bound on the target range size when splitting files only to increase parallelism.
MIN_RANGE_BYTES = 16 * 2**20

# Other string columns map to the header of the same name, with underscores replaced by hyphens.
COLUMN_TO_HEADER = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
BLOCK_COLUMNS = {
    "http_status": "int",
    "http_content_type": "string",
    "payload": "binary",
}
COLUMNS = {
    "file": "string",
    **dict.fromkeys(COLUMN_TO_HEADER, "string"),
    "content_type": "string",
    "content_length": "bigint",
    "headers": "map<string,string>",
    **BLOCK_COLUMNS,
}

COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | str = "true",
) -> DataFrame:
    """Read the records matching ``where`` from an archive, or from all archives under a directory.

    Enables filter pushdown on the session and pushes down the predicates in ``where`` on header columns. Filters
    applied to the returned DataFrame are not pushed down, so it is safe to reuse across queries.

    ``payload`` is the body for HTTP records and the entire block otherwise. Missing headers are null, records are
    not deduplicated, and payloads are never truncated. Hidden files are skipped, a directory without archives
    yields no rows, and a corrupt archive fails the read.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    options = {
        "partitionBytes": spark._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes(),
        "minPartitions": spark.sparkContext.defaultParallelism,
        "pushFilters": True,
    }
    with _use_active_session(spark):
        spark.dataSource.register(WarcDataSource)
        records = spark.read.load(
            resolve_uri(spark, path), WarcDataSource.name(), _schema(columns), **options
        )
    # The second filter is a pushdown barrier: Spark does not push filters past one it considers non-deterministic.
    return records.where(where).where(spark_partition_id() >= 0)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path to a fully qualified URI as Spark would, so that executors do not mistake it for a local path."""
    filesystem, hadoop_path = files.resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI or local path to a filesystem and a path within it."""
    return (
        fs.FileSystem.from_uri(location)
        if ":/" in location
        else (fs.LocalFileSystem(), os.path.abspath(location))
    )


class WarcDataSource(api.DataSource):
    """WARC data source with options ``path``, ``pushFilters`` and, for planning, ``partitionBytes``/``minPartitions``.

    Spark 4.1 caches one reader per loaded DataFrame, so filters pushed down for one query would leak into the next.
    Pushdown is therefore opt-in; :func:`read_warc` ensures that the pushed filters never change.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _schema(COLUMNS)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)


class FileRange(NamedTuple):
    """The byte range ``[start, end)`` of a file."""

    path: str
    start: int
    end: int


@dataclass
class WarcPartition(api.InputPartition):
    """The file ranges read by one task."""

    ranges: list[FileRange]


class WarcReader(api.DataSourceReader):
    """Plans input partitions and reads their WARC records."""

    def __init__(self, schema: StructType, options: Mapping[str, str]) -> None:
        if any(
            field.name not in COLUMNS and field.dataType != StringType()
            for field in schema
        ):
            raise ValueError("A column that names a header must be a string.")
        self._schema = schema
        self._location = options["path"]
        self._partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        self._min_partitions = int(options.get("minPartitions", 1))
        self._takes_filters = options.get("pushFilters", "false").lower() == "true"
        self._filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        """Push down supported filters on header columns and return the rest for Spark to evaluate."""
        if not self._takes_filters:
            return filters
        self._filters = [
            condition for condition in filters if _get_filter_header_column(condition)
        ]
        return [
            condition
            for condition in filters
            if not _get_filter_header_column(condition)
        ]

    def partitions(self) -> Sequence[WarcPartition]:
        """Bin-pack file ranges into partitions, largest first, using only file names and sizes."""
        archives = _list_archives(self._location)
        target_bytes = min(
            self._partition_bytes,
            sum(info.size for info in archives) / self._min_partitions,
        )
        max_range_bytes = min(self._partition_bytes, max(target_bytes, MIN_RANGE_BYTES))
        ranges = (
            file_range
            for info in archives
            for file_range in _split_into_ranges(info, max_range_bytes)
        )
        partitions, current_bytes = [WarcPartition([])], 0
        for file_range in sorted(ranges, key=lambda r: (r.start - r.end, r)):
            if (
                current_bytes
                and current_bytes + file_range.end - file_range.start > target_bytes
            ):
                partitions.append(WarcPartition([]))
                current_bytes = 0
            partitions[-1].ranges.append(file_range)
            current_bytes += file_range.end - file_range.start
        return partitions

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        """Yield a partition's matching records as Arrow batches of bounded size."""
        filesystem, _ = resolve_filesystem(self._location)
        schema = to_arrow_schema(self._schema)
        rows = []
        payload_bytes = 0
        for file_range in partition.ranges:
            for row in self._rows(filesystem, *file_range):
                rows.append(row)
                payload_bytes += len(row.get("payload", b""))
                if payload_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, payload_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(
        self, filesystem: fs.FileSystem, path: str, start: int, end: int
    ) -> Iterator[dict[str, Any]]:
        header_columns = [
            name for name in self._schema.names if name not in BLOCK_COLUMNS
        ]
        header_by_column = {
            name: COLUMN_TO_HEADER.get(name, name.lower().replace("_", "-"))
            for name in header_columns
        }
        needs_block = len(header_columns) < len(self._schema)
        with filesystem.open_input_file(path) as file:
            archive = io.BufferedReader(
                open_split(io.BufferedReader(file, SEARCH_BYTES), start, end),
                READ_BUFFER_BYTES,
            )
            try:
                for headers, read_block in read_records(archive):
                    row = {
                        name: headers.get(header)
                        for name, header in header_by_column.items()
                    }
                    row |= {
                        "file": path,
                        "headers": headers,
                        "content_length": int(headers["content-length"]),
                    }
                    if all(
                        _evaluate_filter(condition, row) for condition in self._filters
                    ):
                        yield (
                            row | _parse_block_columns(headers, read_block())
                            if needs_block
                            else row
                        )
            except (ValueError, EOFError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error


@contextlib.contextmanager
def _use_active_session(spark: SparkSession) -> Iterator[None]:
    """Temporarily make ``spark`` the thread's active session, which is where Spark looks up Python data sources."""
    session_class = spark._jvm.org.apache.spark.sql.classic.SparkSession
    previous_session = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        yield
    finally:
        session_class.setActiveSession(
            previous_session.get() if previous_session.isDefined() else None
        )


def _schema(columns: Iterable[str]) -> str:
    return ", ".join(f"`{name}` {COLUMNS.get(name, 'string')}" for name in columns)


def _list_archives(location: str) -> list[fs.FileInfo]:
    filesystem, path = resolve_filesystem(location)
    if (info := filesystem.get_file_info(path)).is_file:
        return [info]

    def is_archive(info: fs.FileInfo) -> bool:
        is_hidden = any(
            part.startswith((".", "_"))
            for part in info.path.removeprefix(path).split("/")
        )
        return info.is_file and info.path.endswith(SUFFIXES) and not is_hidden

    return list(
        filter(
            is_archive, filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        )
    )


def _split_into_ranges(archive: fs.FileInfo, max_range_bytes: float) -> list[FileRange]:
    """Split a compressed file into evenly sized byte ranges.

    Uncompressed files are not splittable: a real record is indistinguishable from one embedded in a payload.
    """
    num_ranges = (
        max(1, math.ceil(archive.size / max_range_bytes))
        if archive.path.endswith(".gz")
        else 1
    )
    boundaries = (archive.size * i // num_ranges for i in range(num_ranges + 1))
    return [
        FileRange(archive.path, start, end)
        for start, end in itertools.pairwise(boundaries)
    ]


def _parse_block_columns(headers: Mapping[str, str], block: bytes) -> dict[str, Any]:
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return {"payload": block}
    status, http_headers, payload = parse_http_message(block)
    return {
        "http_status": status,
        "http_content_type": http_headers.get("content-type"),
        "payload": payload,
    }


def _get_filter_header_column(condition: api.Filter) -> str | None:
    """Return the header column a filter references, or ``None`` if :func:`_evaluate_filter` does not support it."""
    if isinstance(condition, api.Not):
        return _get_filter_header_column(condition.child)
    if isinstance(
        condition, (*COMPARISONS, api.In, api.IsNull, api.IsNotNull, api.EqualNullSafe)
    ):
        name, *nested = condition.attribute
        return None if nested or name in (*BLOCK_COLUMNS, "headers") else name
    return None


def _evaluate_filter(condition: api.Filter, row: Mapping[str, Any]) -> bool | None:
    """Evaluate a filter against a row using SQL three-valued logic, where ``None`` means unknown."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(condition, api.IsNull)
    if isinstance(condition, api.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    if isinstance(condition, api.In):
        return value in condition.value or (None if None in condition.value else False)
    return COMPARISONS[type(condition)](value, condition.value)
