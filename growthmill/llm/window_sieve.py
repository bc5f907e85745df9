"""A Bloom filter over word windows (n-grams) for prefiltering texts. It has false positives but no false negatives."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from growthmill.llm.words import (
    TokenizedTexts,
    hash_shingles,
    hash_words,
    mix64,
    group_indices,
)

# One filter byte per text byte gives a few false positives per million windows. The rate rises once this cap is hit.
MAX_BLOOM_FILTER_BYTES = 128 * 2**20
NUM_PROBES = 8


class WindowBloomFilter(NamedTuple):
    """A Bloom filter of windows of ``window_words`` words.

    A shorter text is added as a single window. ``widths`` tracks the lengths of the windows stored in ``bits``.
    """

    bits: np.ndarray
    window_words: int
    widths: set[int]

    @classmethod
    def sized_for(cls, text_bytes: int, window_words: int) -> WindowBloomFilter:
        """Create an empty filter sized for ``text_bytes`` bytes of text."""
        return cls(
            np.zeros(min(text_bytes, MAX_BLOOM_FILTER_BYTES), np.uint8),
            window_words,
            set(),
        )

    def add(self, words: TokenizedTexts) -> None:
        """Add every window of the given texts to the filter."""
        self.widths.update(
            set(np.minimum(np.diff(words.bounds), self.window_words).tolist()) - {0}
        )
        window_hashes, _ = hash_shingles(
            hash_words(words), words.bounds, self.window_words
        )
        for _ in range(NUM_PROBES):
            np.bitwise_or.at(self.bits, *self._cells(window_hashes))
            window_hashes = mix64(window_hashes)

    def suspects(self, words: TokenizedTexts) -> np.ndarray:
        """Return a boolean mask of the texts that might contain a window in the filter."""
        word_hashes = hash_words(words)
        is_candidate = np.zeros(len(words.bounds) - 1, bool)
        for width in self.widths:
            window_hashes, bounds = hash_shingles(word_hashes, words.bounds, width)
            text_indices = group_indices(bounds)
            for _ in range(NUM_PROBES):
                byte_indices, bit_masks = self._cells(window_hashes)
                is_set = self.bits[byte_indices] & bit_masks != 0
                window_hashes = mix64(window_hashes[is_set])
                text_indices = text_indices[is_set]
            is_candidate[text_indices] = True
        return is_candidate

    def _cells(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return ((hashes >> 3) % len(self.bits)).view(np.int64), np.uint8(1) << (
            hashes & 7
        ).astype(np.uint8)
