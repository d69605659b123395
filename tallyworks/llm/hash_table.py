"""A compact hash table from short byte strings to integers, with vectorized inserts and lookups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyworks.llm.arrays import to_bytes

KEY_BYTES = 23
MISSING = -1

_KEY_MASKS = np.tri(KEY_BYTES + 1, k=-1, dtype=np.uint8) * np.uint8(0xFF)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShortKeyTable:
    """An open-addressing hash table backed by two arrays, with a load factor of at most 0.5.

    Each 28-byte slot stores the value, the full key and its length, so hash collisions never cause
    false matches. Keys longer than 23 bytes are skipped on insert and always miss on lookup.
    """

    def __init__(self, capacity: int) -> None:
        self.room = capacity
        self._bits = (2 * capacity - 1).bit_length()
        self._keys = np.zeros((1 << self._bits, (KEY_BYTES + 1) // 8), np.uint64)
        self._values = np.full(1 << self._bits, MISSING, np.int32)

    def add(self, keys: pa.Array, values: np.ndarray) -> None:
        """Insert keys up to the remaining capacity. Keys must be distinct and not yet present."""
        indices, packed, slots = (part[: self.room] for part in self._prepared(keys))
        self.room -= len(indices)
        pending = np.arange(len(indices))
        while len(pending):
            _, first_per_slot = np.unique(slots, return_index=True)
            to_insert = first_per_slot[self._values[slots[first_per_slot]] == MISSING]
            self._keys[slots[to_insert]] = packed[pending[to_insert]]
            self._values[slots[to_insert]] = values[indices[pending[to_insert]]]
            pending = np.delete(pending, to_insert)
            slots = self._next(np.delete(slots, to_insert))

    def lookup(self, keys: pa.Array) -> np.ndarray:
        """Return the value for each key, or ``MISSING`` if it is absent."""
        results = np.full(len(keys), MISSING, np.int64)
        indices, packed, slots = self._prepared(keys)
        while len(indices):
            values = self._values[slots]
            hit = (self._keys.take(slots, axis=0) == packed).all(axis=1)
            results[indices[hit]] = values[hit]
            reprobe = ~hit & (values != MISSING)
            indices = indices[reprobe]
            packed = packed[reprobe]
            slots = self._next(slots[reprobe])
        return results

    def _prepared(self, keys: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return indices, packed 64-bit words and initial slots for keys within the size limit."""
        data, offsets = to_bytes(keys)
        indices = np.flatnonzero(np.diff(offsets) <= KEY_BYTES)
        lengths = np.diff(offsets)[indices]
        padded = np.concatenate([data, np.zeros(KEY_BYTES + 1, np.uint8)])
        packed = (
            sliding_window_view(padded, KEY_BYTES + 1)[offsets[indices]]
            & _KEY_MASKS[lengths]
        )
        packed[:, -1] = lengths
        packed = packed.view(np.uint64)
        hashes = np.zeros(len(indices), np.uint64)
        for word in packed.T:
            hashes = (hashes ^ (hashes >> 32) ^ word) * _ODD_MULTIPLIER
        return indices, packed, (hashes >> (64 - self._bits)).astype(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) % len(self._values)
