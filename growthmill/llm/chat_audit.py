"""Parse formatted conversations into counts and digests to verify that formatting is lossless."""

from __future__ import annotations

import hashlib
import itertools
import operator
from collections.abc import Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from growthmill.llm.chat import ChatTemplate, extract_masked_texts, parse_turns

COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
DIGEST_COLUMNS = {"turns_sha256": "turns_text", "loss_sha256": "loss_text"}


def audit_formatting(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of the turns and trained text parsed from ``segments``.

    These match the source rows' counts and digests if and only if formatting was lossless. Single-segment
    conversations are hashed in Spark. Spark cannot hash incrementally, so longer conversations are streamed through
    Python one segment at a time and are never fully loaded into memory.
    """
    parsed = _parse_segments(segments, template)
    digests = (
        sha2(text_col, 256).alias(name) for name, text_col in DIGEST_COLUMNS.items()
    )
    single_segment = parsed.where("is_whole").select(
        "conv_id", *COUNT_COLUMNS, *digests
    )
    schema = to_arrow_schema(single_segment.schema.toNullable())

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_segments in itertools.groupby(
            rows, operator.itemgetter("conv_id")
        ):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_aggregate_segments(conv_segments)}], schema
            )

    sorted_segments = (
        parsed.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    audits = single_segment.union(
        sorted_segments.mapInArrow(audit_partition, single_segment.schema.toNullable())
    )
    return audits.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def _parse_segments(segments: DataFrame, template: ChatTemplate) -> DataFrame:
    formatted = col("formatted")
    parsed = segments.select(
        "conv_id",
        "segment",
        "is_whole",
        length(formatted).cast("bigint").alias("formatted_chars"),
        parse_turns(formatted, template, col("open_role")).alias("turns"),
        array_join(
            extract_masked_texts(formatted, col("loss_mask"), template), ""
        ).alias("loss_text"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return parsed.withColumns(
        {
            "n_turns": size("turns").cast("bigint"),
            "loss_chars": length("loss_text").cast("bigint"),
            "turns_text": array_join(lines, ""),
        }
    ).drop("turns")


def _aggregate_segments(segments: Iterable[dict[str, Any]]) -> dict[str, Any]:
    counts = dict.fromkeys(COUNT_COLUMNS, 0)
    hashers = {name: hashlib.sha256() for name in DIGEST_COLUMNS}
    for segment in segments:
        for name in COUNT_COLUMNS:
            counts[name] += segment[name]
        for name, text_col in DIGEST_COLUMNS.items():
            hashers[name].update(segment[text_col].encode())
    return counts | {name: hasher.hexdigest() for name, hasher in hashers.items()}
