"""Compute Hilbert curve sort keys, so that texts with similar words tend to sort close together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from growthmill.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    hash_words,
    split_words,
    sum_by_group,
    count_values,
)

KEY_BITS = 62

# Each byte of a word's hash is its coefficient in one projection dimension, so there are at most eight dimensions.
MAX_DIMENSIONS = 8
BYTE_MEAN, BYTE_DEVIATION = 127.5, 73.9

# With this slope the logistic function is within 0.01 of the standard normal CDF.
LOGISTIC_SLOPE = 1.702


def compute_hilbert_keys(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Return each text's Hilbert index. A text without words maps to the centre of the space."""
    bits = KEY_BITS // dimensions
    uniform_coords = (
        1 + np.tanh(LOGISTIC_SLOPE / 2 * project_texts(texts, dimensions))
    ) / 2
    return hilbert_index(
        np.minimum((uniform_coords * 2**bits).astype(np.int64), 2**bits - 1), bits
    )


def project_texts(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Randomly project each text's hashed word vector. For random hashes, coordinates are roughly standard normal.

    Each word is weighted by the square root of its relative frequency in the text, which gives every vector unit
    length and keeps the most frequent words from dominating.
    """
    words = split_words(texts, ASCII_NON_ALPHANUMERIC)
    bags = count_values(hash_words(words), words.bounds)
    hash_bytes = bags.values.astype("<u8").view(np.uint8).reshape(-1, MAX_DIMENSIONS)
    weights = np.sqrt(bags.counts)
    columns = [
        sum_by_group((hash_bytes[:, axis] - BYTE_MEAN) * weights, bags.bounds)
        for axis in range(dimensions)
    ]
    return (
        np.array(columns)
        / BYTE_DEVIATION
        / np.sqrt(np.maximum(np.diff(words.bounds), 1))
    ).T


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, which must be below ``2**bits``.

    Uses the algorithm from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = coords.T.copy()
    for level in reversed(range(1, bits)):
        low_mask = 2**level - 1
        for axis in axes:
            is_set = (axis >> level) & 1 == 1
            swap_bits = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_bits)
            axis ^= swap_bits
    # The interleaved bits are the Gray code of the index.
    index = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index
