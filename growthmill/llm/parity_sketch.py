"""Parity sketches of shingle sets, and task-local verification of candidate pairs.

A set's sketch is a bit vector in which each shingle flips the bit indexed by its hash. Shared shingles cancel out, so
the Hamming distance between two sketches is at most the size of the sets' symmetric difference. The sketch is used
in two forms:

* Split into blocks, as join keys. Sets that differ in at most ``d`` shingles differ in at most ``d`` blocks, so any
  ``d + 1`` blocks of one include a block of the other. The vector is ``2**64`` bits wide to avoid collisions between
  unrelated blocks in a large corpus, and each block is identified by an XOR digest of its few set bits.
* XOR-folded to a few bits per shingle, to prune candidate pairs with a popcount.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from growthmill.llm.words import (
    WHITESPACE,
    hash_shingles,
    hash_words,
    mix64,
    split_words,
    count_values,
)

# Ratio between the upper bounds of consecutive size bands. With narrower bands, more sets fall into two of them.
BAND_GROWTH = 1.5

# A sketch has more blocks than the pigeonhole principle requires, so each set can skip its most frequent ones.
BLOCK_SURPLUS, SPARE_BLOCKS = 1.2, 16

FOLDED_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold, in ``percent``, over shingles of ``shingle_words`` consecutive words.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than ``shingle_words`` has
    one shingle, and a text without words matches nothing. Shingles are compared by their 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity must be 1 to 100 percent."
            )

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        words = split_words(texts, WHITESPACE)
        bags = count_values(
            *hash_shingles(hash_words(words), words.bounds, self.shingle_words)
        )
        return [
            bags.values[start:end]
            for start, end in itertools.pairwise(bags.bounds.tolist())
        ]

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two non-empty sets meets the threshold."""
        n_shared = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        return 100 * n_shared >= self.percent * (len(left) + len(right) - n_shared)

    def allows(self, distance: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Return whether sets with sizes summing to ``total_size`` can differ in ``distance`` shingles and match."""
        return (100 + self.percent) * distance <= (100 - self.percent) * total_size

    def max_distance(self, size: int) -> int:
        """Return the maximum number of shingles in which a set of this size can differ from a similar set."""
        return size * (100 - self.percent) // self.percent

    def bands(self, size: int) -> Iterator[int]:
        """Yield the upper bounds of the size bands a set joins in. A pair is matched in the band of its smaller set."""
        lower, upper = 0, 1
        while lower < size:
            if 100 * upper >= self.percent * size:
                yield upper
            lower = upper
            upper = math.ceil(upper * BAND_GROWTH)

    def block_count(self, band: int) -> int:
        """Return the number of blocks per sketch in a size band."""
        return int(BLOCK_SURPLUS * self.max_distance(band)) + SPARE_BLOCKS

    def block_keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return one join key per sketch block, hashed from the band, the block's index and its bits."""
        n_blocks = self.block_count(band)
        keys = mix64(np.arange(band << 32, (band << 32) + n_blocks, dtype=np.uint64))
        np.bitwise_xor.at(
            keys, ((shingles >> 32) * n_blocks >> 32).view(np.int64), mix64(shingles)
        )
        return keys.view(np.int64)


def fold_sketches(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the sets' sketches XOR-folded to a common width, as one row of 64-bit words per set."""
    width = 1 + FOLDED_BITS_PER_SHINGLE * sum(map(len, shingle_sets)) // (
        64 * len(shingle_sets)
    )
    sketches = np.zeros((len(shingle_sets), width), np.uint64)
    for sketch, shingles in zip(sketches, shingle_sets):
        np.bitwise_xor.at(
            sketch,
            ((shingles >> 6) % width).view(np.int64),
            np.uint64(1) << (shingles & 63),
        )
    return sketches


def hamming_distances(sketches: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Return the number of bits in which each of ``sketches`` differs from ``sketch``."""
    return np.bitwise_count(sketches ^ sketch).sum(axis=-1, dtype=np.int64)


def find_verified_pairs(
    shingle_sets: Sequence[np.ndarray],
    n_queries: int,
    groups: np.ndarray | None,
    similarity: Similarity,
) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of similar sets.

    The first ``n_queries`` sets are compared with the remaining sets, or with each other if none remain. If ``groups``
    gives each set's known group, only pairs that merge two groups are checked and returned.
    """
    sketches = fold_sketches(shingle_sets)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    labels = np.arange(len(shingle_sets)) if groups is None else groups.copy()
    for i in range(n_queries):
        start = i + 1 if n_queries == len(shingle_sets) else n_queries
        candidates = start + np.flatnonzero(labels[start:] != labels[i])
        can_match = similarity.allows(
            hamming_distances(sketches[candidates], sketches[i]),
            sizes[candidates] + sizes[i],
        )
        for j in candidates[can_match].tolist():
            if labels[j] != labels[i] and similarity.holds(
                shingle_sets[i], shingle_sets[j]
            ):
                yield i, j
                if groups is not None:
                    labels[labels == labels[j]] = labels[i]
