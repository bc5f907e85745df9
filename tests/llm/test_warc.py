"""Tests for WARC round trips, third-party archives, filter pushdown and corrupt files. All pages are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.datasource import EqualTo
from pyspark.sql.types import StructType

from growthmill.llm import queries
from growthmill.llm.corpus import SCHEMAS
from growthmill.llm.warc.pages import list_pages, write_pages
from growthmill.llm.warc.records import encode_record
from growthmill.llm.warc.source import WarcReader, read_warc
from tests.llm.support import SAMPLE, random_text, sample_rows, with_clashing_columns
from tests.support import assert_rows, make_df, physical_plan, sample_data_dir

CHUNKED = b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nno\r\n1\r\n!\r\n0\r\n\r\n"
EXTERNAL_RECORDS = [
    b"WARC/1.0\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (headers, len(block), block)
    for headers, block in [
        (
            b"WARC-Type: warcinfo\r\nX-Note: folded\r\n line\r\nX-Note: again\r\n",
            b"software: test",
        ),
        (
            b"warc-type:response\r\nWARC-Target-URI: http://a.test/\r\nContent-Type: application/http\r\n",
            CHUNKED,
        ),
        (
            b"WARC-Type: resource\r\nWARC-Target-URI: ftp://b.test/x\r\n",
            b"\r\n\r\nWARC/1.0\r\n",
        ),
    ]
]


def expected_listing(rows: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    results = []
    for page_id, payload in payloads:
        original_id = max(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = page_id != original_id and len(payload) >= min_revisit_bytes
        results.append(
            (
                page_id,
                len(payload),
                digest,
                *(("revisit", original_id) if is_revisit else ("response", None)),
            )
        )
    return results


def read_directly(path: Path, schema: str, *filters, **options) -> list[tuple]:
    reader = WarcReader(
        StructType.fromDDL(schema),
        {"path": str(path), "pushFilters": "true", **options},
    )
    assert list(reader.pushFilters(list(filters))) == []
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_edge_case_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, min_revisit_bytes
):
    rows = [
        (1, None, None),
        (2, "http://a.test/\r\nWARC-Type: x", ""),
        (3, "é", "<p>é😀</p>"),
        (9, "", "<p>é😀</p>"),
    ]
    rows += [
        (None, "u", "<p>é😀</p>"),
        (4, "u", "twice"),
        (4, "u", "twice"),
        (0, "u", "twice"),
    ]
    rows += [(5, "u", "\r\n\r\nWARC/1.1\r\n\x00"), (6, "u", random_text(0, 400_000))]
    pages_df = with_clashing_columns(make_df(spark, SCHEMAS["pages"], rows))
    write_pages(pages_df, f"{tmp_path}/é 1%", min_revisit_bytes)
    assert_rows(
        list_pages(spark, f"{tmp_path}/é 1%"), expected_listing(rows, min_revisit_bytes)
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("é 1%/*.warc.gz")
    )
    assert decompressed.count("<p>é😀</p>".encode()) == 1 and decompressed.count(
        b"\r\nWARC-Type: "
    ) == len(rows)


def test_deduplicates_skewed_payloads_and_bounds_archive_size(at_scale, tmp_path):
    rows = [
        (page_id, "u", "same" if page_id % 100 else f"own {page_id}")
        for page_id in range(8_000)
    ]
    write_pages(
        make_df(at_scale, SCHEMAS["pages"], rows),
        f"{tmp_path}/out",
        archive_bytes=50_000,
    )
    assert max(path.stat().st_size for path in tmp_path.glob("out/*")) < 51_000
    assert_rows(
        list_pages(at_scale, f"{tmp_path}/out").groupBy("refers_to").count(),
        [(None, 81), (7_999, 7_919)],
    )


def test_write_pages_accepts_empty_input_and_rejects_existing_directory(
    spark, tmp_path
):
    write_pages(make_df(spark, SCHEMAS["pages"], []), f"{tmp_path}/out")
    assert list_pages(spark, f"{tmp_path}/out").collect() == []
    with pytest.raises(FileExistsError):
        write_pages(make_df(spark, SCHEMAS["pages"], []), f"{tmp_path}/out")


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(EXTERNAL_RECORDS))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(EXTERNAL_RECORDS)))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_RECORDS))
    )
    (tmp_path / "_unfinished.warc").write_bytes(b"not an archive")
    records_df = read_warc(spark, str(tmp_path)).selectExpr(
        "record_type", "headers['x-note']", "http_status", "payload"
    )
    expected = [
        ("warcinfo", "folded line, again", None, b"software: test"),
        ("response", None, 404, b"no!"),
        ("resource", None, None, b"\r\n\r\nWARC/1.0\r\n"),
    ]
    assert_rows(records_df, expected * 3)


def test_filter_pushdown_matches_spark_filtering(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(EXTERNAL_RECORDS))
    columns = ["record_type", "target_uri", "content_length", "x_note", "http_status"]
    in_memory_df = spark.createDataFrame(
        read_warc(spark, str(tmp_path), columns).toArrow()
    )
    pushed_filters = [
        "record_type IN ('response', 'resource') AND content_length < 20",
        "NOT target_uri LIKE 'http%'",
        "target_uri NOT IN ('x', 'y', NULL)",
        "x_note IS NULL AND target_uri LIKE '%a.test%'",
        "NOT x_note <=> 'other'",
    ]
    for condition in [
        *pushed_filters,
        "http_status = 404",
        "record_type = 'warcinfo' OR content_length > 50",
    ]:
        records_df = read_warc(spark, str(tmp_path), columns, condition)
        assert_rows(records_df, in_memory_df.filter(condition).collect())
        post_scan_filters = " ".join(
            re.findall("Condition : .*", physical_plan(records_df))
        )
        assert any(name in post_scan_filters for name in columns) == (
            condition not in pushed_filters
        )


def test_filters_do_not_leak_between_queries(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(EXTERNAL_RECORDS))
    for records_df in (
        read_warc(spark, str(tmp_path)),
        spark.read.format("warc").load(str(tmp_path)),
    ):
        responses_df, resources_df = (
            records_df.filter(f"record_type = '{kind}'")
            for kind in ("response", "resource")
        )
        assert_rows(
            responses_df.union(resources_df).select("record_type"),
            [("response",), ("resource",)],
        )
        assert records_df.count() == 3


def test_read_warc_works_across_sessions(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(EXTERNAL_RECORDS))
    for session in (spark, spark.newSession()):
        assert (
            read_warc(session, str(tmp_path), where="record_type = 'response'").count()
            == 1
        )


def test_pruned_or_filtered_payloads_are_not_decompressed(spark, tmp_path):
    # Corrupt the first record's payload so that decompressing it fails.
    corrupt_record = bytearray(
        encode_record({"WARC-Type": "resource"}, random.Random(0).randbytes(50_000), 1)
    )
    corrupt_record[-100] ^= 0xFF
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + encode_record({"WARC-Type": "metadata"}, b"fine", 1)
    )
    assert read_directly(tmp_path, "record_type string") == [
        ("resource",),
        ("metadata",),
    ]
    schema = "record_type string, payload binary"
    assert read_directly(tmp_path, schema, EqualTo(("record_type",), "metadata")) == [
        ("metadata", b"fine")
    ]
    with pytest.raises(ValueError, match="damaged"):
        read_directly(tmp_path, schema)


@pytest.mark.parametrize(
    "whole",
    [
        EXTERNAL_RECORDS[0],
        gzip.compress(EXTERNAL_RECORDS[0]),
        encode_record({}, b"x", 1),
    ],
)
def test_truncated_archive_raises(spark, tmp_path, whole):
    (tmp_path / "a.warc").write_bytes(whole[:-10])
    with pytest.raises(ValueError, match="damaged"):
        read_directly(tmp_path, "record_type string")


def test_files_are_packed_into_partitions_by_size(spark, tmp_path):
    for size in (250, 60, 40, 30, 20, 10):
        (tmp_path / f"{size}.warc").write_bytes(b"\n" * size)
    reader = WarcReader(
        StructType.fromDDL("file string"),
        {"path": str(tmp_path), "partitionBytes": "100"},
    )
    file_sizes = [
        [int(Path(split.path).stem) for split in partition.ranges]
        for partition in reader.partitions()
    ]
    assert file_sizes == [[250], [60, 40], [30, 20, 10]]


def compress_in_blocks(data: bytes) -> bytes:
    return b"".join(
        gzip.compress(data[offset : offset + 9_000])
        for offset in range(0, len(data), 9_000)
    )


LAYOUTS = {
    "members with lengths": b"".join,
    "members": lambda members: b"".join(
        gzip.compress(gzip.decompress(member)) for member in members
    ),
    "stored members": lambda members: b"".join(
        gzip.compress(gzip.decompress(member), 0) for member in members
    ),
    "one member": lambda members: gzip.compress(gzip.decompress(b"".join(members))),
    "members that ignore records": lambda members: compress_in_blocks(
        gzip.decompress(b"".join(members))
    ),
    "not compressed after all": lambda members: gzip.decompress(b"".join(members)),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_file_splits_read_each_record_once_with_nested_archives(
    spark, tmp_path, layout
):
    rng = random.Random(0)

    def make_nested_archive(num_records: int) -> bytes:
        return b"".join(
            encode_record({"Page-ID": "quoted"}, rng.randbytes(4_000), 1)
            for _ in range(num_records)
        )

    blocks = [rng.randbytes(rng.choice([0, 10, 3_000, 20_000])) for _ in range(40)]
    blocks[5], blocks[20], blocks[21], blocks[-1] = map(
        make_nested_archive, (1, 60, 10, 3)
    )
    members = [
        encode_record({"Page-ID": str(index)}, block, 1)
        for index, block in enumerate(blocks)
    ]
    (tmp_path / "a.warc.gz").write_bytes(LAYOUTS[layout](members))
    for partition_bytes in (2_999, 30_000, 200_000):
        actual = read_directly(
            tmp_path, "page_id string, payload binary", partitionBytes=partition_bytes
        )
        assert sorted(actual) == sorted(
            (str(index), block) for index, block in enumerate(blocks)
        )


def test_large_file_is_split_evenly_across_partitions(spark, tmp_path):
    rng = random.Random(0)
    session = spark.newSession()
    members = (
        encode_record({"Page-ID": str(index)}, rng.randbytes(900), 1)
        for index in range(1_000)
    )
    file_size = (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    session.conf.set("spark.sql.files.maxPartitionBytes", file_size // 4 + 1)
    records = (
        read_warc(session, str(tmp_path), ["page_id"])
        .selectExpr("page_id", "spark_partition_id()")
        .collect()
    )
    assert sorted(int(page_id) for page_id, _ in records) == list(range(1_000))
    assert list(
        Counter(partition_id for _, partition_id in records).values()
    ) == pytest.approx([250] * 4, abs=2)


def test_corrupt_member_after_split_boundary_raises(spark, tmp_path):
    members = [encode_record({}, random.Random(0).randbytes(900), 0) for _ in range(9)]
    # Corrupt the first gzip member of the second byte range.
    members[5] = bytes(4) + members[5][4:]
    file_size = (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    with pytest.raises(ValueError, match="damaged"):
        read_directly(tmp_path, "record_type string", partitionBytes=file_size // 2 + 1)


def test_archived_pages_query_lists_all_sample_pages(spark):
    assert_rows(
        queries.archived_pages(spark, sample_data_dir(SAMPLE)),
        expected_listing(sample_rows("pages")),
    )
