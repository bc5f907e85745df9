"""Read and write individual WARC records. Headers are parsed first, and content blocks are read lazily."""

from __future__ import annotations

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

VERSION = b"WARC/1.1"
LINE_END = b"\r\n"
BLANK_LINE = 2 * LINE_END
MAX_LINE_BYTES = 2**24

# Some crawlers store a gzip member's compressed and uncompressed lengths in the "sl" extra field of its header.
# Standard gzip readers ignore the field; it lets us skip a member without decompressing it.
GZIP_MAGIC = b"\x1f\x8b"
MEMBER_START = GZIP_MAGIC + b"\x08\x04"
SKIP_FIELD = b"\x0c\x00sl\x08\x00"
MEMBER_HEADER, MEMBER_TRAILER = "<4s6x6sII", "<II"
MEMBER_HEADER_BYTES = struct.calcsize(MEMBER_HEADER)

# Large enough for the headers of a typical record.
HEADER_BYTES = 1024

Record = tuple[dict[str, str], Callable[[], bytes]]


def encode_record(headers: Mapping[str, str | None], block: bytes, level: int) -> bytes:
    """Encode a record as a standalone gzip member, omitting headers whose value is ``None``."""
    fields = (
        f"{name}: {value}".encode()
        for name, value in headers.items()
        if value is not None
    )
    raw = (
        LINE_END.join(
            [VERSION, *fields, b"Content-Length: %d" % len(block), b"", block]
        )
        + BLANK_LINE
    )
    compressed = zlib.compress(raw, level, -zlib.MAX_WBITS) + struct.pack(
        MEMBER_TRAILER, zlib.crc32(raw), len(raw)
    )
    return (
        struct.pack(
            MEMBER_HEADER,
            MEMBER_START,
            SKIP_FIELD,
            MEMBER_HEADER_BYTES + len(compressed),
            len(raw),
        )
        + compressed
    )


def read_records(archive: io.BufferedReader) -> Iterator[Record]:
    """Yield ``(headers, read_block)`` for each record, with lowercase header names.

    Call ``read_block`` before advancing to the next record. Unread blocks are skipped by seeking if the file is
    uncompressed or its members store their length, and by streaming decompression otherwise. A corrupt or truncated
    archive raises an error rather than silently returning partial results.
    """
    size = archive.seek(0, io.SEEK_END)
    position = archive.seek(0)
    while position < size:
        member_header = archive.read(MEMBER_HEADER_BYTES).ljust(MEMBER_HEADER_BYTES)
        prefix, extra_field, compressed_size, _ = struct.unpack(
            MEMBER_HEADER, member_header
        )
        if (prefix, extra_field) != (MEMBER_START, SKIP_FIELD):
            archive.seek(position)
            yield from _parse_records(
                gzip.GzipFile(fileobj=archive, mode="rb")
                if prefix[:2] == GZIP_MAGIC
                else archive
            )
            return
        if not MEMBER_HEADER_BYTES < compressed_size <= size - position:
            raise EOFError("The archive ends inside a record.")
        archive.seek(position)
        member = io.BufferedReader(GzipMember(archive), HEADER_BYTES)
        headers, read_block = next(_parse_records(member))
        yield headers, lambda: _verify_checksum(read_block(), member)
        position = archive.seek(position + compressed_size)


def starts_with_record(stream: BinaryIO) -> bool:
    """Return whether an uncompressed stream starts with a WARC version line and headers including Content-Length."""
    return stream.readline(HEADER_BYTES).startswith(
        b"WARC/"
    ) and "content-length" in _read_fields(stream)


def parse_http_message(block: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Parse an HTTP message into its status (``None`` for a request), headers and payload.

    Chunked transfer encoding is decoded. Content encoding, such as gzip, is left intact.
    """
    message = io.BytesIO(block)
    first_line = message.readline().split()
    status = (
        int(first_line[1])
        if len(first_line) > 1 and first_line[1].isdigit() and len(first_line[1]) == 3
        else None
    )
    headers = _read_fields(message)
    body = message.read()
    return (
        status,
        headers,
        (
            _decode_chunked_body(body)
            if "chunked" in headers.get("transfer-encoding", "").lower()
            else body
        ),
    )


def _parse_records(stream: BinaryIO) -> Iterator[Record]:
    while line := stream.readline(MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record but found {line[:40]!r}.")
        headers = _read_fields(stream)
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("A WARC record has no valid Content-Length.")
        length = int(headers["content-length"])
        end = stream.tell() + length
        yield headers, lambda: stream.read(length)
        stream.seek(end)
        if not stream.readline(len(LINE_END)).isspace():
            raise EOFError("A WARC record does not end where its Content-Length says.")


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to a blank line, joining folded lines with a space and repeated fields with a comma."""
    fields: dict[str, str] = {}
    name = None
    while (
        line := stream.readline(MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name is not None:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body. Return other bodies unchanged, since some crawlers dechunk but keep the header."""
    stream, chunks = io.BytesIO(body), []
    try:
        while size := int(stream.readline().partition(b";")[0], 16):
            chunks.append(stream.read(size))
            stream.readline()
    except (ValueError, OverflowError):
        return body
    return b"".join(chunks)


def _verify_checksum(block: bytes, member: BinaryIO) -> bytes:
    """Read the gzip member to its end to trigger checksum verification, then return ``block``."""
    if not member.read().isspace():
        raise EOFError("A WARC record does not end where its Content-Length says.")
    return block


class GzipMember(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at the archive's current offset."""

    def __init__(self, archive: BinaryIO) -> None:
        self._archive, self._position = archive, 0
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._archive.read(
                len(buffer)
            )
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if not compressed and not decompressed:
                raise EOFError("The archive ends inside a record.")
        buffer[: len(decompressed)] = decompressed
        self._position += len(decompressed)
        return len(decompressed)

    def skip(self) -> int:
        """Verify the rest of the member, seek the archive to the member's end and return that offset."""
        while self.read(io.DEFAULT_BUFFER_SIZE):
            pass
        return self._archive.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
