"""Test sequence packing: exact token IDs, contiguous layout and co-location of related documents."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from growthmill.llm import packing, queries
from growthmill.llm.hilbert import compute_hilbert_keys, hilbert_index
from growthmill.llm.packing import (
    DEFAULT_VOCABULARY,
    assemble_sequences,
    pack_documents,
)
from growthmill.llm.tokenizing import Encoder, build_byte_ranks
from tests.llm.support import (
    SAMPLE,
    make_documents,
    random_words,
    random_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import largest_partition_share, sample_data_dir

VOCABULARIES = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_DEFINITION = (VOCABULARIES / DEFAULT_VOCABULARY).read_text()
RANKS = build_byte_ranks(TOKENIZER_DEFINITION)
TOKENIZER = Tokenizer.from_str(TOKENIZER_DEFINITION)
ENCODER = Encoder(TOKENIZER_DEFINITION, RANKS)
FRAGMENTS = [*" \n\t\xa0\u2003\x85'é…😀<", "  ", "'s", "the", "42", "<|endoftext|>"]


def encode_text(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def stream(pieces, sequence_length: int) -> list[tuple]:
    """Return (doc_id, token IDs) for each document in packing order, asserting that the sequences have no gaps."""
    position, packed_docs = 0, []
    for piece in sorted(
        pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    ):
        token_ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert divmod(position, sequence_length) == (piece.sequence_id, piece.offset)
        assert 0 < len(token_ids) == piece.length <= sequence_length - piece.offset
        position += piece.length
        if piece.start == 0:
            packed_docs.append((piece.doc_id, []))
        assert (piece.doc_id, piece.start) == (
            packed_docs[-1][0],
            len(packed_docs[-1][1]),
        )
        packed_docs[-1][1].extend(token_ids)
    return packed_docs


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    encoded = ENCODER.encode(pa.array(["skipped", *texts])[1:]).to_pylist()
    assert [np.frombuffer(token_ids, "<u4").tolist() for token_ids in encoded] == [
        encode_text(text)[:-1] for text in texts
    ]


def test_encodes_very_long_whitespace_run():
    text = "a" + " " * 1_100_000 + "b"
    assert (
        np.frombuffer(ENCODER.encode(pa.array([text]))[0].as_py(), "<u4").tolist()
        == encode_text(text)[:-1]
    )


def test_vocabulary_without_byte_ranks_falls_back_to_full_text_encoding():
    definition = (VOCABULARIES / "word_bpe_49k.json").read_text()
    text = "Two  Words, twice: two words"
    assert RANKS and build_byte_ranks(definition) is None
    (encoded,) = Encoder(definition, None).encode(pa.array([text])).to_pylist()
    expected = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoded, "<u4").tolist() == expected


def test_special_tokens_can_be_encoded_as_plain_text():
    encoder = Encoder(TOKENIZER_DEFINITION, RANKS, special_tokens_as_text=True)
    (encoded,) = encoder.encode(pa.array(["a <|endoftext|> b"])).to_pylist()
    assert (
        TOKENIZER.decode(
            np.frombuffer(encoded, "<u4").tolist(), skip_special_tokens=True
        )
        == "a <|endoftext|> b"
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    indices = hilbert_index(cells, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1) == 1).all()


def test_hilbert_keys_are_independent_of_batching():
    texts = [random_text(seed) for seed in range(20)] + ["", None]
    unbatched_keys = [
        compute_hilbert_keys(pa.array([text], pa.string()), 6)[0] for text in texts
    ]
    assert compute_hilbert_keys(pa.array(texts), 6).tolist() == unbatched_keys


def test_same_topic_documents_are_packed_together(spark):
    rng = random.Random(0)
    topics = [random_words(topic, 40) for topic in range(8)]
    docs = make_documents(
        spark, [" ".join(rng.choices(topics[i % 8], k=120)) for i in range(240)]
    )
    topic_order = [doc_id % 8 for doc_id, _ in stream(pack_documents(docs), 2048)]
    assert (
        np.mean(
            [
                previous == current
                for previous, current in itertools.pairwise(topic_order)
            ]
        )
        > 0.7
    )


def test_edge_case_rows_are_packed_without_token_loss(at_scale):
    rows = [
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (3, "other"),
        (None, "no id"),
        (4, random_text(1, 50_000)),
    ]
    rows += [(5, "x" * 20_000), (6, " " * 5_000)]
    pieces = pack_documents(
        with_clashing_columns(make_documents(at_scale, rows)), sequence_length=100
    )
    assert sorted(stream(pieces, 100), key=repr) == sorted(
        ((doc_id, encode_text(text)) for doc_id, text in rows), key=repr
    )


def test_layout_is_independent_of_partitioning(spark, at_scale):
    texts = [random_text(seed % 50) for seed in range(80)]
    baseline_df = pack_documents(make_documents(spark, texts), sequence_length=64)
    repartitioned_df = pack_documents(
        make_documents(at_scale, texts).repartition(5), sequence_length=64
    )
    assert sorted(baseline_df.collect()) == sorted(repartitioned_df.collect())


def test_duplicate_texts_do_not_skew_partitions(at_scale):
    assert (
        largest_partition_share(
            packing._range_partition_by_curve(
                make_documents(at_scale, ["a copy"] * 2_000), 6
            )
        )
        < 0.25
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(("words", "padding"), [(10, 5), (11, 0), (15, 0)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, words, padding):
    text = " ".join(["word"] * words)
    sequences = sorted(
        assemble_sequences(
            pack_documents(make_documents(spark, [text]), sequence_length=8), 8
        ).collect()
    )
    assert [token_id for row in sequences for token_id in row.input_ids] == encode_text(
        text
    ) + [0] * padding
    assert [(row.n_tokens, row.doc_ids, row.offsets) for row in sequences] == [
        (8, [0], [0]),
        (words - 7, [0], [0]),
    ]


def test_query_matches_tokenizer_on_sample_data(spark):
    expected = {
        doc_id: encode_text(text) for doc_id, text, *_ in sample_rows("documents")
    }
    token_counts = defaultdict(int)
    for piece in sorted(
        queries.packed_pieces(spark, sample_data_dir(SAMPLE)).collect()
    ):
        token_ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start : piece.start + piece.length], "<u4")
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }
