"""Substring deduplication using fixed-block anchors.

A *window* is a fixed number of consecutive words in a document. Each document is split into
non-overlapping *blocks* of half a window, so every window contains a complete block.

1. Blocks are indexed by rolling hash, and the block-length n-grams at all remaining positions
   probe the index. A match marks both sides as *anchors*, so every occurrence of a duplicate
   window contains an anchor.
2. Each anchor is extended to all windows that contain it. These candidates are grouped by hash,
   which avoids comparing the occurrences of a passage pairwise.
3. Confirmed windows that overlap are merged into maximal duplicate spans.

Texts are shuffled once into fixed-size document partitions, which all three steps read. Hashes are
shuffled to the same number of buckets, in packets that record only the source partition (``home``):
four bytes per word in the first step. Matching hashes are sent back, and the source partition looks
up their positions by value. A false-positive anchor only costs a failed extension. Windows are
considered equal if they have the same 64-bit hash and bucket; buckets have a fixed size, so the
collision rate does not grow with the corpus.

A hash is sent at most twice per chunk of a partition, which prevents bucket skew from frequent
passages. Whether a hash is a duplicate is decided only in its bucket, so task retries produce the
same result regardless of row order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyworks.llm.arrays import run_start_mask, counts_to_offsets, split_words
from tallyworks.llm.long_texts import chunk_texts
from tallyworks.llm.packets import FAN_OUT, Packets, group_by_target
from tallyworks.llm.workers import slices

WINDOW_WORDS = 35
BUCKET_TEXT_BYTES = 8 << 20
PIECE_WORDS = 1 << 20

_HASH_BASE = 0x9E3779B97F4A7C15
_ROW_BYTES = 32
_COPIES_PER_CHUNK = 1 << 16
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "spans array<struct<start: bigint, length: bigint>>, text string, copies bigint"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    bucket_text_bytes: int = BUCKET_TEXT_BYTES,
    piece_words: int = PIECE_WORDS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    All occurrences are removed, including those within a single document. Each output row has
    ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (in words, zero-based) and ``text``
    (the remaining words joined by single spaces). Words are split on ASCII whitespace and compared
    exactly.

    Null and empty texts have no words, and nothing is removed from a text shorter than a window.
    Each row is a separate document regardless of its id, so identical rows count as duplicates of
    each other. Other columns are ignored; empty input yields an empty result.

    A task holds about ``bucket_text_bytes`` of text at a time. Very long texts are processed in
    full, in overlapping chunks of ``piece_words``: only a hash and a few flags per word stay in
    memory for the whole text. With more than ``fan_out`` buckets, hashes are shuffled in multiple
    stages. None of these three settings affects the result.
    """
    if min(window, bucket_text_bytes, piece_words) < 1:
        raise ValueError("window, bucket_text_bytes and piece_words must be positive")
    block_size = (window + 1) // 2
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    total_bytes, max_duplicate_bytes = _measure_text_bytes(texts)
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(total_bytes // bucket_text_bytes + 1, num_cores)
    block_exchange = _HashExchange(num_partitions, np.uint32, fan_out)
    window_exchange = _HashExchange(num_partitions, np.uint64, fan_out)

    def index_and_probe(partition):
        words = _HashedWords(partition["text"], piece_words)
        packets = []
        for chunk in words.pieces(block_size):
            hashes = chunk.hashes(chunk.starts, block_size)
            packets += block_exchange.send(
                partition, hashes, hashes, chunk.positions % block_size == 0
            )
        return pa.concat_tables(packets)

    def extend_anchors(partition, anchors):
        words = _HashedWords(partition["text"], piece_words)
        packets = []
        is_anchor = block_exchange.mark(words, block_size, anchors)
        for chunk in words.pieces(window):
            anchors_before = counts_to_offsets(is_anchor[chunk.extent])
            starts = chunk.starts[
                anchors_before[chunk.starts + window - block_size + 1]
                > anchors_before[chunk.starts]
            ]
            hashes = chunk.hashes(starts, window)
            routing_keys = hashes + chunk.hashes(starts, block_size)
            packets += window_exchange.send(
                partition, hashes, routing_keys, np.ones(len(starts), bool)
            )
        return pa.concat_tables(packets)

    def remove_spans(partition, duplicate_windows):
        words = _HashedWords(partition["text"], piece_words)
        is_removed = _window_coverage_mask(
            window_exchange.mark(words, window, duplicate_windows), window
        )
        word_counts = np.diff(words.offsets)
        copies = partition["copies"].to_numpy()
        is_removed |= np.repeat((copies > 1) & (word_counts >= window), word_counts)
        return pa.table(
            {
                "doc_id": partition["doc_id"],
                **words.without(is_removed),
                "copies": copies,
            }
        )

    # Duplicate rows hash to the same partition, so pre-aggregate them if they would overfill it.
    should_aggregate = max_duplicate_bytes > bucket_text_bytes
    counted_texts = (
        texts.groupBy("doc_id", "text").count()
        if should_aggregate
        else texts.selectExpr("*", "1L")
    )
    partition_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_partitions)).cast(
        "int"
    )
    partitions = group_by_target(
        counted_texts.toDF("doc_id", "text", "copies").withColumn(
            "place", partition_id
        ),
        num_partitions,
    )

    anchors = block_exchange.hits(
        partitions.applyInArrow(index_and_probe, block_exchange.schema)
    )
    duplicate_windows = window_exchange.hits(
        partitions.cogroup(anchors).applyInArrow(extend_anchors, window_exchange.schema)
    )
    results = partitions.cogroup(duplicate_windows).applyInArrow(
        remove_spans, _RESULT_SCHEMA
    )
    return (_explode_copies(results) if should_aggregate else results).drop("copies")


def _measure_text_bytes(texts: DataFrame) -> tuple[int, int]:
    """Return the total bytes of all rows and the maximum bytes added by any one row's duplicates."""
    row_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint") + _ROW_BYTES
    by_row_hash = texts.groupBy(F.xxhash64("doc_id", "text"))
    group_sizes = by_row_hash.agg(
        F.sum(row_bytes).alias("together"), F.max(row_bytes).alias("one")
    )
    total_bytes, max_duplicate_bytes = group_sizes.selectExpr(
        "sum(together)", "max(together - one)"
    ).first()
    return total_bytes or 0, max_duplicate_bytes or 0


def _explode_copies(results: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times, spreading large counts across tasks to avoid skew."""
    chunk_starts = F.expr(f"explode(sequence(0L, copies - 1, {_COPIES_PER_CHUNK}L))")
    chunks = results.withColumn("first", chunk_starts).repartition(
        F.xxhash64("doc_id", "text", "first")
    )
    copy_numbers = F.expr(
        f"explode(sequence(1L, least(copies - first, {_COPIES_PER_CHUNK}L)))"
    )
    return chunks.withColumn("copy", copy_numbers).drop("first", "copy")


def _window_coverage_mask(is_start: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the words covered by any window whose start is flagged in ``is_start``."""
    is_covered, covered_width = is_start.copy(), 1
    while step := min(covered_width, window - covered_width):
        is_covered[step:] |= is_covered[:-step].copy()
        covered_width += step
    return is_covered


class _HashedWords:
    """The words of a partition's documents, stored as a flat array of hashes."""

    def __init__(self, texts: pa.ChunkedArray, piece_words: int) -> None:
        self._piece_words = piece_words
        self._parts, self._first_parts = chunk_texts(texts.combine_chunks())
        hashes, word_counts = [], []
        for words, offsets in self._split():
            encoded = words.cast(pa.large_binary()).dictionary_encode()
            vocab_hashes = map(
                xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)
            )
            hashes.append(
                np.fromiter(vocab_hashes, np.uint64)[encoded.indices.to_numpy()]
            )
            word_counts.append(np.diff(offsets))
        self._hashes = np.concatenate(hashes)
        self.offsets = counts_to_offsets(np.concatenate(word_counts))[self._first_parts]

    def __len__(self) -> int:
        return len(self._hashes)

    def pieces(self, length: int) -> Iterator[_WordChunk]:
        """Yield one or more overlapping chunks; each span of ``length`` words fits in exactly one."""
        for start in range(0, max(len(self), 1), self._piece_words):
            end = min(start + self._piece_words + length - 1, len(self))
            yield _WordChunk(self._hashes, self.offsets, slice(start, end), length)

    def without(self, is_removed: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        """Return each document's word count, removed count, maximal removed spans and cleaned text."""
        continues_span = np.zeros(len(self) + 1, bool)
        continues_span[1:-1] = is_removed[1:] & is_removed[:-1]
        continues_span[self.offsets] = False
        starts = np.flatnonzero(is_removed & ~continues_span[:-1])
        lengths = np.flatnonzero(is_removed & ~continues_span[1:]) - starts + 1
        span_offsets = np.searchsorted(starts, self.offsets)
        positions = starts - np.repeat(self.offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays([positions, lengths], ["start", "length"])
        return {
            "n_words": np.diff(self.offsets),
            "n_removed": np.diff(counts_to_offsets(lengths)[span_offsets]),
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
            "text": self._kept_texts(is_removed).cast(pa.string()),
        }

    def _split(self) -> Iterator[tuple[pa.Array, np.ndarray]]:
        return (
            split_words(self._parts[batch_slice]) for batch_slice in slices(self._parts)
        )

    def _kept_texts(self, is_removed: np.ndarray) -> pa.Array:
        cleaned = []
        for words, offsets in self._split():
            cleaned.append(_join_kept_values(words, offsets, ~is_removed[: len(words)]))
            is_removed = is_removed[len(words) :]
        cleaned = pa.concat_arrays(cleaned)
        return _join_kept_values(
            cleaned, self._first_parts, pc.binary_length(cleaned).to_numpy() > 0
        )


def _join_kept_values(
    values: pa.Array, offsets: np.ndarray, keep_mask: np.ndarray
) -> pa.Array:
    """Filter each row's values by ``keep_mask`` and join them with single spaces."""
    rows = pa.ListArray.from_arrays(
        counts_to_offsets(keep_mask)[offsets], values.filter(keep_mask)
    )
    return pc.binary_join(rows, pa.scalar(" ", values.type))


class _WordChunk:
    """The slice of a partition's words given by ``extent``.

    ``starts`` holds the chunk-relative offsets of all spans of ``length`` words that do not cross a
    document boundary. ``positions`` holds the same offsets relative to the start of each document.
    """

    def __init__(
        self, hashes: np.ndarray, offsets: np.ndarray, extent: slice, length: int
    ) -> None:
        self.extent = extent
        word_idx = np.arange(extent.start, extent.stop)
        bounds = offsets.clip(extent.start, extent.stop)
        self.starts = np.flatnonzero(
            np.repeat(bounds[1:], np.diff(bounds)) - word_idx >= length
        )
        self.positions = (word_idx - np.repeat(offsets[:-1], np.diff(bounds)))[
            self.starts
        ]
        powers, self._inverse_powers = (
            np.full(len(word_idx), base, np.uint64).cumprod()
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )
        self._sums = np.zeros(len(word_idx) + 1, np.uint64)
        np.cumsum(hashes[extent] * powers, out=self._sums[1:])

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Compute the polynomial hash, modulo 2**64, of the ``length`` words at each start."""
        return (
            self._sums[starts + length] - self._sums[starts]
        ) * self._inverse_powers[starts]


class _HashExchange:
    """Shuffles equal hashes to the same bucket and returns matches to their source partitions."""

    def __init__(self, places: int, key_type: type, fan_out: int) -> None:
        self._out = Packets(
            places, {"key": key_type, "home": np.int32, "indexed": bool}, fan_out
        )
        self._back = Packets(places, {"key": key_type}, fan_out)
        self._key_type, self.schema = key_type, self._out.schema

    def send(
        self,
        partition: pa.Table,
        hashes: np.ndarray,
        routing_keys: np.ndarray,
        index_mask: np.ndarray,
    ) -> Iterator[pa.Table]:
        """Yield packets bucketed by ``routing_keys``. Hashes outside ``index_mask`` only probe.

        Each hash is indexed at most once, and its other occurrences are collapsed into one probe.
        """
        order = np.argsort(hashes)
        partition_id = partition["place"][0].as_py()
        run_starts = np.flatnonzero(run_start_mask(hashes[order]))
        is_indexed = np.logical_or.reduceat(index_mask[order], run_starts)
        is_probe = np.diff(run_starts, append=len(order)) > is_indexed
        for indexed, mask in ((True, is_indexed), (False, is_probe)):
            hash_idx = order[run_starts[mask]]
            keys = hashes[hash_idx].astype(self._key_type)
            bucket_ids = (routing_keys[hash_idx] >> 32) * self._out.places >> 32
            yield self._out.pack(
                partition_id,
                target=bucket_ids,
                key=keys,
                home=partition_id,
                indexed=indexed,
            )

    def hits(self, packets: DataFrame) -> GroupedData:
        """Return packets of matching hashes, grouped by source partition."""
        buckets = self._out.deliver(packets)
        return self._back.deliver(
            buckets.applyInArrow(lambda t: self._match(t), self._back.schema)
        )

    def mark(self, words: _HashedWords, length: int, matches: pa.Table) -> np.ndarray:
        """Return a mask of the words that start a ``length``-word span with a hash in ``matches``."""
        keys = pa.array(self._back.unpack(matches, "key"))
        is_match = np.zeros(len(words), bool)
        for chunk in words.pieces(length):
            chunk_keys = pa.array(
                chunk.hashes(chunk.starts, length).astype(self._key_type)
            )
            is_match[chunk.extent][chunk.starts] = pc.is_in(chunk_keys, keys).to_numpy(
                False
            )
        return is_match

    def _match(self, bucket: pa.Table) -> pa.Table:
        keys, source_ids, is_indexed = (
            self._out.unpack(bucket, name) for name in self._out.fields
        )
        index_positions = pc.index_in(pa.array(keys), pa.array(keys[is_indexed]))
        candidate_idx = np.flatnonzero(index_positions.is_valid().to_numpy(False))
        index_positions = index_positions.drop_null().to_numpy()
        match_idx = candidate_idx[np.bincount(index_positions)[index_positions] > 1]
        return self._back.pack(
            bucket["place"][0].as_py(),
            target=source_ids[match_idx],
            key=keys[match_idx],
        )
