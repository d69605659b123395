"""Helpers for ragged arrays, stored as a flat values array plus row offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets: zero followed by their cumulative sum."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def places(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's row index and its position within that row, given the row lengths."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return row_indices, np.arange(len(row_indices)) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first entry and every entry that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, treating nulls as empty."""
    filled = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64)[filled.offset :][: len(filled) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element holds the raw bytes of one row."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace into a flat word array and row offsets; nulls yield no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), counts_to_offsets(
        words.value_lengths().fill_null(0).to_numpy()
    )
