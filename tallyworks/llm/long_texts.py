"""Chunking of very long texts, so that per-byte and per-word arrays never span a whole text."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from tallyworks.llm.arrays import from_bytes, counts_to_offsets, to_bytes

PART_BYTES = 1 << 20
WHITESPACE_BOUNDARY_PATTERN = re.compile(rb"(?=\s)")


def build_overlap_pattern(num_words: int) -> re.Pattern[bytes]:
    """Build a regex matching an overlap of ``num_words`` words, with another word on each side."""
    return re.compile(rb"(?<=\S)\s++(?:\S++\s++){%d}(?=\S)" % num_words)


def chunk_texts(
    texts: pa.Array,
    boundary_pattern: re.Pattern[bytes] = WHITESPACE_BOUNDARY_PATTERN,
    part_bytes: int = PART_BYTES,
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks and return the chunks with each text's offsets into them.

    A chunk ends with the first ``boundary_pattern`` match at least ``part_bytes`` from its start,
    and the next chunk begins with the same match. A short text, or one with no match, is a single
    chunk; a null becomes one empty chunk. If all matches are zero-width, no text is copied.
    """
    data, text_offsets = to_bytes(texts)
    boundary_spans = []
    for row_idx in np.flatnonzero(np.diff(text_offsets) > part_bytes):
        start = text_offsets[row_idx]
        while match := boundary_pattern.search(
            data, start + part_bytes, text_offsets[row_idx + 1]
        ):
            boundary_spans.append(match.span())
            start = match.start()
    starts, ends = np.array(boundary_spans, np.int64).reshape(-1, 2).T
    overlap_offsets = counts_to_offsets(ends - starts)
    prior_splits = np.searchsorted(starts, text_offsets)
    if overlap_offsets[-1]:
        data = np.concatenate(
            [data[a:b] for a, b in zip([0, *starts], [*ends, None], strict=True)]
        )
    chunks = from_bytes(
        data,
        np.sort(
            np.append(
                text_offsets + overlap_offsets[prior_splits],
                ends + overlap_offsets[:-1],
            )
        ),
    )
    return chunks.view(pa.large_string()), np.arange(len(text_offsets)) + prior_splits
