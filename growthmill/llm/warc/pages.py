"""Write web pages to WARC archives with payload deduplication, and list the pages in those archives."""

from __future__ import annotations

import datetime as dt
import itertools
import string
import urllib.parse
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count,
    length,
    lpad,
    sha1,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from growthmill.llm.arrays import let
from growthmill.llm.corpus import null_to_empty
from growthmill.llm.warc.records import encode_record
from growthmill.llm.warc.source import resolve_uri, resolve_filesystem, read_warc
from growthmill.operators.joins import lookup_join
from growthmill.sources import files
from growthmill.workspace import materialize

ARCHIVE_BYTES = 128 * 2**20
WRITE_BUFFER_BYTES = 2**20
COMPRESSION_LEVEL = 4

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
UNKNOWN_URI = "about:blank"


def write_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to archives in the new directory ``path``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest id is a ``response``
    and the rest are ``revisit`` records that refer to it. Ids are stored in the ``Page-ID`` header. The directory is
    published atomically, and files from failed or duplicate task attempts stay hidden.

    Null HTML becomes an empty payload, and long pages are not truncated. A null URL becomes ``about:blank``, and
    invalid URI characters are percent-encoded. Null ids sort first. Duplicate rows each get a record, and those with
    the response's id and URL are also responses. Other columns are ignored; empty input produces an empty directory.
    """
    records = _with_originals(pages, min_revisit_bytes)
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_archives(staging_path: str) -> None:
        uri = resolve_uri(pages.sparkSession, staging_path)
        fs, root = resolve_filesystem(uri)
        fs.create_dir(root)
        written = records.mapInArrow(
            lambda batches: _write_partition(batches, uri, date, archive_bytes),
            "name string",
        )
        # Collects one row per file, from successful task attempts only.
        for (name,) in written.collect():
            fs.move(f"{root}/_{name}", f"{root}/{name}")

    files.publish(pages.sparkSession, path, write_archives)


def list_pages(spark: SparkSession, path: str) -> DataFrame:
    """List each archived page's ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` page id.

    Size and digest are computed from the stored payload. A revisit takes them from the response it refers to, or gets
    nulls if that response is missing. Only the headers of revisit records are read.
    """
    page_id = col("page_id").cast("bigint")
    records = read_warc(
        spark,
        path,
        ["record_type", "record_id", "page_id", "payload"],
        "record_type = 'response'",
    )
    responses = materialize(
        records.select(
            page_id,
            length("payload").cast("bigint").alias("payload_bytes"),
            base32_sha1(col("payload")).alias("payload_digest"),
            "record_type",
            "record_id",
        )
    )
    headers = read_warc(
        spark, path, ["record_type", "refers_to", "page_id"], "record_type = 'revisit'"
    )
    revisits = materialize(
        headers.select(page_id, "record_type", col("refers_to").alias("record_id"))
    )
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved = lookup_join(revisits, originals, ["record_id"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("record_id")


def base32_sha1(payload: Column) -> Column:
    """Return the Base32 SHA-1 digest used in web archives. Every ten hex digits convert to eight Base32 digits."""

    def hex_to_base32(digest: Column) -> Column:
        return concat(
            *(
                lpad(conv(substring(digest, pos, 10), 16, 32), 8, "0")
                for pos in (1, 11, 21, 31)
            )
        )

    conv_alphabet = string.digits + string.ascii_uppercase[:22]
    base32_alphabet = string.ascii_uppercase + "234567"
    return translate(let(sha1(payload), hex_to_base32), conv_alphabet, base32_alphabet)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its ``payload``, ``digest`` and, for revisits, the id and URL of its ``original``."""
    payload = null_to_empty("html").cast("binary")
    page = struct(col("page_id").cast("bigint").alias("page_id"), "url")
    # SHA-1 is vulnerable to collision attacks, so deduplicate on SHA-256.
    keyed = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("key"),
    )
    keys = materialize(
        keyed.filter(length("payload") >= min_revisit_bytes).drop("payload")
    )
    groups = keys.groupBy("key").agg(
        F.max("page").alias("original"), count("*").alias("copies")
    )
    originals = materialize(groups.filter("copies > 1").drop("copies"))
    return lookup_join(keyed, originals, ["key"], "left", sample_from=keys).select(
        "page",
        when(col("original") != col("page"), col("original")).alias("original"),
        "payload",
        base32_sha1(col("payload")).alias("digest"),
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch], uri: str, date: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition to hidden files of about ``target_bytes`` each, and yield their names."""
    fs, root = resolve_filesystem(uri)
    records = (
        _encode_page_record(date=date, **row)
        for batch in batches
        for row in batch.to_pylist()
    )
    for first_record in records:
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        with fs.open_output_stream(
            f"{root}/_{name}", compression=None, buffer_size=WRITE_BUFFER_BYTES
        ) as archive:
            for record in itertools.chain([first_record], records):
                archive.write(record)
                if archive.tell() >= target_bytes:
                    break
        yield pa.record_batch({"name": [name]})


def _encode_page_record(
    page: dict, original: dict | None, payload: bytes, digest: str, date: str
) -> bytes:
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    return encode_record(
        headers,
        HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload),
        COMPRESSION_LEVEL,
    )


def _record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic record id, so a revisit can reference its response before that response is written."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], digest, date))).urn}>"


def _target_uri(page: dict) -> str:
    return urllib.parse.quote(page["url"] or UNKNOWN_URI, safe=string.punctuation)
