"""Pack documents into training sequences, ordered by a space-filling curve.

Documents are range-partitioned and sorted by the Hilbert index of their projected word vectors, so documents in the
same sequence tend to be related. Their tokens are concatenated in that order and split every ``sequence_length``
tokens. Only the final sequence needs padding, and the layout does not depend on how the input is partitioned. The
texts are shuffled once and tokenized once.
"""

from __future__ import annotations

import bisect
import itertools
import json
import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    from_json,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
)

from growthmill.llm.arrays import let
from growthmill.llm.corpus import null_to_empty
from growthmill.llm.hilbert import MAX_DIMENSIONS, compute_hilbert_keys
from growthmill.llm.tokenizing import ID_TYPE, Encoder, build_byte_ranks
from growthmill.llm.words import offsets, slice_text_batches
from growthmill.workspace import frugally, materialize, shuffle_width

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048

# Larger batches contain more repeated words, and each distinct word is encoded only once.
ENCODING_BATCH_BYTES = 4 * 2**20

SAMPLES_PER_PARTITION = 50

ENCODED_SCHEMA = "doc_id bigint, curve_key bigint, tokens_before bigint, doc_tokens bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 1,
    dimensions: int = 6,
    special_tokens_as_text: bool = False,
) -> DataFrame:
    """Pack documents (``doc_id``, ``text``) into sequences, and return one row per document segment in a sequence.

    A segment holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, as little-endian uint32
    ``ids``. It is placed at ``offset`` in ``sequence_id``. Every document ends with ``end_id``. ``tokenizer_file`` is
    read on the driver, by default from the ``TOKENIZER_DIR`` directory. With ``special_tokens_as_text``, special token
    strings inside a text are encoded as ordinary text.

    A null or empty text encodes to just ``end_id``, and a long one spans as many sequences as it needs. Ties on the
    curve key are broken by ``doc_id`` (nulls first), then by text. Duplicate rows are each packed, other columns are
    ignored, and empty input returns no rows.
    """
    if sequence_length < 1 or not 2 <= dimensions <= MAX_DIMENSIONS:
        raise ValueError(
            f"Sequences need at least one token, and the curve 2 to {MAX_DIMENSIONS} dimensions."
        )
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    with frugally(docs.sparkSession):
        encoded = _tokenize_documents(
            _range_partition_by_curve(docs, dimensions),
            path.read_text("utf-8"),
            end_id,
            special_tokens_as_text,
        )
        encoded = materialize(
            encoded.withColumn("stretch", spark_partition_id()), compression="zstd"
        )

    # This collects only one row per shuffle partition.
    token_counts = dict(encoded.groupBy("stretch").sum("doc_tokens").collect())
    start_offsets = itertools.accumulate(
        (token_counts.get(i, 0) for i in range(max(token_counts, default=0))), initial=0
    )
    partition_offset = from_json(lit(json.dumps(list(start_offsets))), "array<bigint>")[
        col("stretch")
    ]
    return _split_at_sequence_boundaries(
        encoded.withColumn("begin", partition_offset + col("tokens_before")),
        sequence_length,
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate segments into ``input_ids`` per ``sequence_id``, with the segments' ``doc_ids`` and ``offsets``.

    ``n_tokens`` is the token count before padding. A short sequence is padded unless its length is a power of two.
    """
    sorted_segments = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    grouped = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_segments.alias("pieces")
    )

    @arrow_udf("array<int>")
    def concat_and_pad(sequences: pa.Array) -> pa.Array:
        rows = [
            np.frombuffer(b"".join(parts), ID_TYPE) for parts in sequences.to_pylist()
        ]
        pad_lengths = [
            0 if len(ids).bit_count() == 1 else sequence_length - len(ids)
            for ids in rows
        ]
        padded = [
            np.pad(ids, (0, n_pad), constant_values=pad_id).astype(np.int32)
            for ids, n_pad in zip(rows, pad_lengths)
        ]
        return pa.array(padded, pa.list_(pa.int32()))

    def get_segment_field(field: str) -> Column:
        return col("pieces")[field]

    return grouped.select(
        "sequence_id",
        concat_and_pad(get_segment_field("ids")).alias("input_ids"),
        "n_tokens",
        get_segment_field("doc_id").alias("doc_ids"),
        get_segment_field("offset").alias("offsets"),
    )


def _range_partition_by_curve(docs: DataFrame, dimensions: int) -> DataFrame:
    """Range-partition documents by curve key, and sort within each partition.

    ``repartitionByRange`` would compute every key twice, once just for sampling. Sampling the texts first avoids that.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"),
        make_valid_utf8(null_to_empty("text")).alias("text"),
    )
    n_partitions = shuffle_width(docs.sparkSession)
    fraction = min(1.0, n_partitions * SAMPLES_PER_PARTITION / max(docs.count(), 1))
    sample = sorted(
        _collect_sort_keys(
            _assign_curve_partitions(texts.sample(fraction, seed=0), dimensions, [])
            .drop("text")
            .toArrow()
        )
    )
    boundaries = [
        sample[len(sample) * i // n_partitions]
        for i in range(1, n_partitions)
        if sample
    ]
    partitioned = (
        _assign_curve_partitions(texts, dimensions, boundaries)
        .repartitionById(n_partitions, "stretch")
        .drop("stretch")
    )
    return partitioned.sortWithinPartitions("curve_key", "doc_id", "text")


def _assign_curve_partitions(
    texts: DataFrame, dimensions: int, boundaries: Sequence[tuple]
) -> DataFrame:
    def assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            keyed = batch.append_column(
                "curve_key", pa.array(compute_hilbert_keys(batch["text"], dimensions))
            )
            partition_ids = [
                bisect.bisect(boundaries, sort_key)
                for sort_key in _collect_sort_keys(keyed)
            ]
            yield keyed.append_column("stretch", pa.array(partition_ids, pa.int32()))

    return texts.mapInArrow(
        assign_partitions, "doc_id bigint, text string, curve_key bigint, stretch int"
    )


def _collect_sort_keys(keyed: pa.Table | pa.RecordBatch) -> list[tuple]:
    """Return each row's sort key. It includes the id so that partition boundaries can fall between duplicate texts."""
    doc_ids = keyed["doc_id"]
    return list(
        zip(
            *(
                column.to_pylist()
                for column in (
                    keyed["curve_key"],
                    doc_ids.is_valid(),
                    doc_ids.fill_null(0),
                )
            )
        )
    )


def _tokenize_documents(
    sorted_docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    special_tokens_as_text: bool,
) -> DataFrame:
    """Tokenize each document and compute its token offset within its partition."""
    vocabulary_bc = sorted_docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, build_byte_ranks(tokenizer_json))
    )
    end_bytes = np.array([end_id], ID_TYPE).tobytes()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*vocabulary_bc.value, special_tokens_as_text)
        token_offset = 0
        end_token, separator = pa.array([end_bytes, b""], pa.large_binary())
        for batch in slice_text_batches(batches, ENCODING_BATCH_BYTES):
            ids = pc.binary_join_element_wise(
                encoder.encode(batch["text"]), end_token, separator
            )
            token_counts = pc.binary_length(ids).to_numpy() // ID_TYPE.itemsize
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "curve_key": batch["curve_key"],
                    "tokens_before": token_offset + offsets(token_counts)[:-1],
                    "doc_tokens": token_counts,
                    "ids": ids.cast(pa.binary()),
                }
            )
            token_offset += token_counts.sum()

    return sorted_docs.mapInArrow(encode_batches, ENCODED_SCHEMA)


def _split_at_sequence_boundaries(
    encoded: DataFrame, sequence_length: int
) -> DataFrame:
    """Split documents into segments at sequence boundaries, using their global token offsets in ``begin``."""
    doc_start = col("begin")
    doc_end = col("begin") + col("doc_tokens")

    def build_segment(ids: Column, sequence_start: Column) -> Column:
        segment_start = greatest(doc_start, sequence_start)
        offset_in_doc = segment_start - doc_start
        length = least(doc_end, sequence_start + sequence_length) - segment_start
        return struct(
            offset_in_doc.alias("start"),
            length.alias("length"),
            (sequence_start / sequence_length).cast("bigint").alias("sequence_id"),
            (segment_start - sequence_start).alias("offset"),
            substring(
                ids, offset_in_doc * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize
            ).alias("ids"),
        )

    sequence_starts = sequence(
        doc_start - doc_start % sequence_length, doc_end - 1, lit(sequence_length)
    )
    segments = let(
        col("ids"),
        lambda ids: transform(sequence_starts, lambda start: build_segment(ids, start)),
    )
    return encoded.select("doc_id", "doc_tokens", "curve_key", inline(segments))
