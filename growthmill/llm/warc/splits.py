"""Find split points in a compressed archive, so that multiple tasks can read one large file in parallel.

Crawlers compress each record as a separate gzip member. A task reads from the first *split point* in its byte range up
to the first split point after that range. Split points depend only on the file's contents, so each record is read
exactly once.

A payload may itself be an archive, and so look like a sequence of records. A DEFLATE stored block holds at most 64 KB,
so a split point is a record's member that starts a sequence of valid members extending beyond that length or to the end
of the file. If a crafted payload still passes this check, the preceding split ends mid-record and the read fails.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from growthmill.llm.warc.records import GZIP_MAGIC, GzipMember, starts_with_record

DEFLATE_MEMBER_PREFIX = GZIP_MAGIC + b"\x08"
MAX_COPIED_BYTES = 2**16
SEARCH_BYTES = 2**18


def open_split(archive: BinaryIO, start: int, end: int) -> io.RawIOBase:
    """Return a file-like view of the byte range ``[start, end)``, aligned to split points.

    A file without split points (e.g. uncompressed, or a single gzip member) is assigned entirely to its first range.
    """
    file_size = archive.seek(0, io.SEEK_END)
    split_start = (
        next(_find_split_points(archive, start, end, file_size), None) if start else 0
    )
    if split_start is None:
        return _ByteRangeReader(archive, 0, 0)
    return _ByteRangeReader(
        archive,
        split_start,
        next(_find_split_points(archive, end, file_size, file_size), file_size),
    )


def _find_split_points(
    archive: BinaryIO, start: int, end: int, file_size: int
) -> Iterator[int]:
    archive.seek(0)
    if start >= end or archive.read(len(GZIP_MAGIC)) != GZIP_MAGIC:
        return
    for chunk_start in range(start, end, SEARCH_BYTES):
        archive.seek(chunk_start)
        chunk = archive.read(
            min(SEARCH_BYTES, end - chunk_start) + len(DEFLATE_MEMBER_PREFIX) - 1
        )
        match_offset = -1
        while (
            match_offset := chunk.find(DEFLATE_MEMBER_PREFIX, match_offset + 1)
        ) >= 0:
            if _is_split_point(archive, chunk_start + match_offset, file_size):
                yield chunk_start + match_offset


def _is_split_point(archive: BinaryIO, candidate: int, file_size: int) -> bool:
    try:
        archive.seek(candidate)
        if not starts_with_record(io.BufferedReader(GzipMember(archive))):
            return False
        position = archive.seek(candidate)
        while position < file_size and position - candidate <= MAX_COPIED_BYTES:
            position = GzipMember(archive).skip()
    except (EOFError, zlib.error):
        return False
    return True


class _ByteRangeReader(io.RawIOBase):
    """A seekable, read-only view of the byte range ``[start, end)`` of a file."""

    def __init__(self, archive: BinaryIO, start: int, end: int) -> None:
        self._archive = archive
        self._start = start
        self._size = end - start
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self._size:
            return 0
        self._archive.seek(self._start + self._position)
        bytes_read = self._archive.readinto(
            memoryview(buffer)[: self._size - self._position]
        )
        self._position += bytes_read
        return bytes_read
