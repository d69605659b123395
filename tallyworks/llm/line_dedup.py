"""Sort-based deduplication of lines that appear in many documents.

A line's *key* is the line with ASCII whitespace trimmed and A-Z lowercased, represented by a
128-bit hash. Occurrences are range-partitioned and sorted by hash, document and position, so a
key's first occurrence sorts first and a hot key can span multiple partitions. Each task streams
through its partition. The result is one small bitmap per document; text is never part of the sort.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.arrays import run_start_mask, places
from tallyworks.llm.documents import DOCUMENT_KEY_TYPE, document_key, unique_column_name
from tallyworks.llm.workers import map_slices
from tallyworks.session import materialize

MIN_DOCUMENTS = 10

_SORT_COLUMNS = ("high", "low", "document", "position")
_OCCURRENCE_SCHEMA = (
    f"high bigint, low bigint, document {DOCUMENT_KEY_TYPE}, position int"
)


def build_keep_bitmaps(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False
) -> DataFrame:
    """Return a ``document`` key and a ``keep_bitmap`` for each document with lines to drop.

    If a key appears in at least ``min_documents`` documents, all its lines are dropped. With
    ``keep_first``, its first occurrence in the document with the lowest id is kept. Lines with an
    empty key are always kept. The bitmap has one bit per line and is run-length encoded as the
    ascending positions where the bit flips: [2, 5] keeps two lines, drops three and keeps the rest.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be positive")
    texts = docs.select(
        document_key(docs).alias("document"), F.col("text").cast("string")
    )
    # Range partitioning needs a separate sampling pass; materialize to avoid rereading the texts.
    occurrences = materialize(map_slices(texts, _hash_lines, _OCCURRENCE_SCHEMA))
    sorted_occurrences = occurrences.repartitionByRange(
        *_SORT_COLUMNS
    ).sortWithinPartitions(*_SORT_COLUMNS)
    scan_partition = partial(
        _scan_sorted_partition, min_documents=min_documents, keep_first=keep_first
    )
    candidates = materialize(
        sorted_occurrences.mapInArrow(
            scan_partition, f"{_OCCURRENCE_SCHEMA}, settled boolean"
        )
    )

    key_window = Window.partitionBy("high", "low")
    is_first = F.row_number().over(key_window.orderBy("document", "position")) == 1
    is_common = F.size(F.collect_set("document").over(key_window)) >= min_documents
    boundary_lines = (
        candidates.filter("NOT settled").repartition("high", "low").distinct()
    )
    boundary_lines = boundary_lines.withColumn(
        "settled", is_common & ~(is_first & F.lit(keep_first))
    )
    dropped_lines = candidates.unionByName(boundary_lines).filter("settled")

    positions = dropped_lines.groupBy("document").agg(
        F.collect_set("position").alias("at")
    )
    next_positions = F.transform("at", lambda position: position + 1)
    flips = F.sort_array(
        F.concat(
            F.array_except("at", next_positions), F.array_except(next_positions, "at")
        )
    )
    return positions.select("document", flips.alias("keep_bitmap"))


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, dropped: str | None = None
) -> DataFrame:
    """Filter the lines of ``text`` by bitmap; ``dropped`` names a column counting removed lines."""
    key_col = unique_column_name(docs, "document")
    bitmap_col = unique_column_name(docs, "keep_bitmap")
    bitmaps = bitmaps.select(
        F.col("document").alias(key_col), F.col("keep_bitmap").alias(bitmap_col)
    )
    # A partition's bitmaps are much smaller than its texts, which a sort-merge join would sort.
    joined = docs.join(
        bitmaps.hint("shuffle_hash"), document_key(docs) == F.col(key_col), "left"
    )
    flips = F.col(bitmap_col)
    updated_columns = {
        "text": F.when(flips.isNull(), F.col("text")).otherwise(_filter_lines(flips))
    }
    if dropped:
        # The alternating sum of the flip positions is the total length of the dropped runs.
        dropped_count = F.aggregate(flips, F.lit(0), lambda acc, flip: flip - acc)
        updated_columns[dropped] = F.coalesce(dropped_count, F.lit(0)).cast("bigint")
    return joined.withColumns(updated_columns).drop(key_col, bitmap_col)


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    keep_first: bool = False,
    dropped: str | None = None,
) -> DataFrame:
    """Return every row of ``docs`` with the lines flagged by ``build_keep_bitmaps`` removed.

    Lines are split on line feeds. Null and empty texts are unchanged, and a text whose lines are
    all dropped becomes empty. Rows with the same id and text count as one document, and each gets
    a result; a null or reused id with different text counts as a separate document. Other columns
    are preserved, and empty input produces an empty result.
    """
    return apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_documents, keep_first), dropped
    )


def _hash_lines(batch: pa.RecordBatch) -> Iterator[list]:
    lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten())).cast(
        pa.large_binary()
    )
    row_idx, position = places(lines.value_lengths().to_numpy())
    is_non_empty = pc.binary_length(keys).to_numpy() > 0
    digests = b"".join(
        map(xxhash.xxh3_128_digest, keys.filter(is_non_empty).to_numpy(False))
    )
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    yield [
        high,
        low,
        batch["document"].take(row_idx[is_non_empty]),
        position[is_non_empty],
    ]


def _scan_sorted_partition(
    batches: Iterator[pa.RecordBatch], min_documents: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Stream a sorted partition and yield the lines to drop, with ``settled`` set to true.

    The partition's first and last keys may continue in adjacent partitions. Their *leading rows*,
    the lines in their first ``min_documents`` documents, are yielded with ``settled`` set to false
    so they can be resolved across partitions. Any later line is dropped regardless of what other
    partitions contain. Only the current key's leading rows are carried over between batches.
    """
    carryover, first_key = None, None
    for batch in batches:
        rows = batch if carryover is None else pa.concat_batches([carryover, batch])
        high = rows["high"].to_numpy()
        low = rows["low"].to_numpy()
        digest = rows["document"].field("digest").to_numpy()
        first_key = first_key or (high[0], low[0])

        is_first = run_start_mask(high, low)
        is_distinct = run_start_mask(high, low, digest, rows["position"].to_numpy())
        key_idx = np.cumsum(is_first) - 1
        running_doc_count = np.cumsum(run_start_mask(high, low, digest))
        doc_rank = running_doc_count - running_doc_count[is_first][key_idx] + 1
        is_common = (
            np.maximum.reduceat(doc_rank, np.flatnonzero(is_first)) >= min_documents
        )[key_idx]

        is_leading = doc_rank <= min_documents
        is_pending = is_leading & (key_idx == key_idx[-1])
        is_unresolved = is_leading & (high == first_key[0]) & (low == first_key[1])
        should_emit = (
            is_distinct
            & ~is_pending
            & (is_unresolved | is_common & ~(is_first & keep_first))
        )
        carryover = rows.filter(is_pending & is_distinct)
        yield rows.append_column("settled", pa.array(~is_unresolved)).filter(
            should_emit
        )
    if carryover is not None:
        yield carryover.append_column(
            "settled", pa.array(np.zeros(len(carryover), bool))
        )


def _filter_lines(flips: Column) -> Column:
    def select_kept_lines(lines: Column) -> Column:
        def slice_run(run_idx: Column) -> Column:
            start = F.coalesce(F.get(flips, 2 * run_idx - 1), F.lit(0))
            end = F.coalesce(F.get(flips, 2 * run_idx), F.size(lines))
            return F.slice(lines, start + 1, end - start)

        return F.flatten(
            F.transform(F.sequence(F.lit(0), F.shiftright(F.size(flips), 1)), slice_run)
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per run.
    return F.array_join(
        F.transform(F.array(F.split("text", "\n")), select_kept_lines)[0], "\n"
    )
