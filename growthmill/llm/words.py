"""Tokenize and hash batches of text within a task, vectorized with NumPy."""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = string.whitespace.encode()
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
SPACE = ord(" ")

# Texts are processed in slices of about this size to bound task memory and improve CPU cache locality.
SLICE_BYTES = 2**20

# The increment and multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB


class TokenizedTexts(NamedTuple):
    """A batch of texts tokenized into words.

    ``data`` holds the texts' bytes, with A-Z lowercased and separators replaced by spaces; text ``t`` begins at
    ``text_starts[t]``. Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` has words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class ValueCounts(NamedTuple):
    """Sorted distinct ``values`` and their ``counts`` per text; text ``t`` spans ``bounds[t]:bounds[t + 1]``."""

    values: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``slice_bytes`` bytes of ``text``, not counting each slice's last row."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // slice_bytes
        slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in itertools.pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array | pa.ChunkedArray, separators: bytes) -> TokenizedTexts:
    """Tokenize texts on the ASCII ``separators``, which include the space. Null texts produce no words."""
    raw = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    table = (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separators, b" " * len(separators)))
    )
    # Pad the buffer so that an eight-byte read from the start of any word stays in bounds.
    data = np.frombuffer(b" ".join([b"", *raw, b" " * 8]).translate(table), np.uint8)
    text_starts = 1 + offsets(np.array([len(text) + 1 for text in raw], np.int64))
    in_word = data != SPACE
    transitions = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = transitions[::2] + 1
    ends = transitions[1::2] + 1
    return TokenizedTexts(
        data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
    )


def hash_words(words: TokenizedTexts) -> np.ndarray:
    """Compute a 64-bit hash of each word, processing the entire word in eight-byte chunks."""
    lengths = words.ends - words.starts
    hashes = mix64(
        read_leading_bytes(words.data, words.starts, lengths)
    ) + lengths.astype(np.uint64)
    long_word_ids = np.flatnonzero(lengths > 8)
    bounds = offsets((lengths[long_word_ids] - 1) // 8)
    word_ids = long_word_ids[group_indices(bounds)]
    chunk_offsets = 8 * (1 + positions_in_group(bounds))
    tail_hashes = mix64(
        read_leading_bytes(
            words.data,
            words.starts[word_ids] + chunk_offsets,
            lengths[word_ids] - chunk_offsets,
        )
    )
    hashes[long_word_ids] += sum_by_group(
        mix64(tail_hashes + chunk_offsets.astype(np.uint64)), bounds
    )
    return mix64(hashes)


def read_leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes at each offset in ``starts``, packed into a 64-bit integer."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return uint64_view[starts] << (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)


def hash_shingles(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and per-text bounds of ``width``-word shingles. A shorter non-empty text is one shingle."""
    sizes = np.diff(bounds)
    remaining = np.repeat(bounds[1:], sizes) - np.arange(len(hashes))
    combined = np.zeros_like(hashes)
    for shift, factor in enumerate(mix64(np.arange(width, dtype=np.uint64)) | 1):
        shifted = hashes[shift:]
        combined[: len(shifted)] += (
            shifted * factor * (remaining[: len(shifted)] > shift)
        )
    is_shingle_start = remaining >= width
    is_shingle_start[bounds[:-1][sizes > 0]] = True
    return mix64(combined[is_shingle_start]), offsets(
        np.maximum(sizes - width + 1, sizes > 0)
    )


def count_values(values: np.ndarray, bounds: np.ndarray) -> ValueCounts:
    """Count the occurrences of each distinct value per text."""
    values = values.copy()
    for start, end in itertools.pairwise(bounds.tolist()):
        values[start:end].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[bounds] = True
    run_starts = np.flatnonzero(is_run_start)
    return ValueCounts(
        values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, bounds),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(GOLDEN)
    for shift, factor in ((30, MIX_1), (27, MIX_2)):
        values ^= values >> shift
        values *= np.uint64(factor)
    return values ^ (values >> 31)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to cumulative offsets, starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_group(bounds: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its group."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def sum_by_group(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each group independently of the others. Empty groups sum to zero."""
    is_nonempty = np.diff(bounds) > 0
    result = np.zeros((len(is_nonempty), *values.shape[1:]), values.dtype)
    result[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty])
    return result
