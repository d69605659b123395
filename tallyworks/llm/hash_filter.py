"""A Bloom filter over 64-bit hashes, built with Spark and small enough to broadcast."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BYTES = 32 << 20

_HASHES_PER_WORD = 2
# Offsets of the three 6-bit hash fields that select bits within a word. The word itself is selected
# by the hash modulo the number of words.
_SHIFTS = (40, 46, 52)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def combine_hashes(*columns: np.ndarray) -> np.ndarray:
    """Combine columns of unsigned hashes into one signed hash per row. Column order matters."""
    combined = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        combined = (combined ^ column) * _ODD_MULTIPLIER
        combined ^= combined >> 32
    return combined.view(np.int64)


class BloomFilter:
    """A blocked Bloom filter: no false negatives, and few false positives below its size limit."""

    def __init__(self, words: np.ndarray) -> None:
        self._words = words

    @classmethod
    def of(cls, hashes: DataFrame, max_bytes: int = MAX_BYTES) -> BloomFilter:
        """Build a filter from a DataFrame's ``hash`` column. The input is read twice."""
        num_words = min(hashes.count() // _HASHES_PER_WORD + 1, max_bytes // 8)
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _SHIFTS
        )
        word_masks = (
            hashes.groupBy(F.pmod("hash", F.lit(num_words)))
            .agg(F.bit_or(F.expr(mask)))
            .toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
        return cls(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each signed hash might be in the filter."""
        masks = np.bitwise_or.reduce([1 << (hashes >> shift & 63) for shift in _SHIFTS])
        return self._words[hashes % len(self._words)] & masks == masks
