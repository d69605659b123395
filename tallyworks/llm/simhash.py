"""Near-duplicate detection with SimHash.

Similar texts get 64-bit fingerprints with a small Hamming distance. Fingerprints are deduplicated,
a Gray-order index finds edges between nearby ones, and documents are grouped by connected component.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyworks.llm.arrays import places, split_words, to_bytes
from tallyworks.llm.components import connected_components
from tallyworks.llm.documents import document_key, unique_column_name, salted_left_join
from tallyworks.llm.gray_index import PAGE_SIZE, find_spanning_edges
from tallyworks.llm.long_texts import PART_BYTES, chunk_texts, build_overlap_pattern
from tallyworks.llm.workers import apply_text_udf, slices
from tallyworks.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (minimum connected id).

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words``
    consecutive words, or all words of a shorter text. A fingerprint bit is set if it is set in the
    XXH64 hash of more than half of the shingles, including duplicates; a tie gives 0. Fingerprints
    are connected if their Hamming distance is at most ``max_distance``.

    Null and blank texts have fingerprint 0, which is matched like any other. Duplicate rows each
    produce an output row. ``component_id`` is null only if all ids in the component are null. Other
    columns are ignored; empty input yields an empty result. Very long texts are hashed in
    overlapping chunks, which does not change their fingerprints.
    """
    members = _assign_components(docs, shingle_words, max_distance, page_size)
    component_ids = members.groupBy("root").agg(
        F.min("document.doc_id").alias("component_id")
    )
    labeled = salted_left_join(members, component_ids, "root", spread_by="document")
    return labeled.select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Keep the minimum-id row of each ``find_near_duplicates`` component, unchanged.

    Only one row is kept even if it has exact duplicates. Text hashes break ties on equal or null ids.
    """
    members = _assign_components(docs, shingle_words, max_distance, page_size)
    sort_key = F.struct(F.col("document.doc_id").isNull(), "document", "count")
    doc_counts = members.groupBy("root", "document").count()
    representatives = doc_counts.groupBy("root").agg(F.min(sort_key).alias("first"))
    representatives = materialize(
        representatives.select("first.document", "first.count")
    )

    key_col = unique_column_name(docs, "document")
    keyed_docs = docs.withColumn(key_col, document_key(docs))

    def semi_join_docs(selected: DataFrame) -> DataFrame:
        # Use a shuffle hash join; a sort-merge join would have to sort the texts.
        keys = selected.select("document").hint("shuffle_hash")
        # Join on individual fields so no later step relies on the partitioning and Spark can split it.
        join_condition = [
            keyed_docs[key_col][f].eqNullSafe(keys["document"][f])
            for f in ("doc_id", "digest")
        ]
        return keyed_docs.join(keys, join_condition, "left_semi")

    deduplicated = semi_join_docs(representatives.filter("count = 1"))
    duplicate_keys = representatives.filter("count > 1")
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.union(
            semi_join_docs(duplicate_keys).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)


def fingerprints(
    texts: pa.Array, shingle_words: int, part_bytes: int = PART_BYTES
) -> np.ndarray:
    """Compute each text's SimHash fingerprint as a signed 64-bit integer."""
    chunks, offsets = chunk_texts(
        texts, build_overlap_pattern(shingle_words - 1), part_bytes
    )
    net_votes = np.vstack(
        [
            _count_bit_votes(chunks[batch_slice], shingle_words)
            for batch_slice in slices(chunks)
        ]
    )
    majority = np.add.reduceat(net_votes, offsets[:-1]) > 0
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _count_bit_votes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Sum votes per text and bit: +1 for each shingle hash with the bit set, otherwise -1."""
    words, offsets = split_words(pc.ascii_lower(texts))
    empty, space = (pa.scalar(text, words.type) for text in ("", " "))
    word_bytes, byte_offsets = to_bytes(
        pc.binary_join_element_wise(words, empty, space)
    )
    widths = np.minimum(np.diff(offsets), shingle_words)
    shingle_counts = np.diff(offsets) - widths + (widths > 0)
    text_idx, positions = places(shingle_counts)
    first_words = offsets[text_idx] + positions
    content = word_bytes.tobytes()
    spans = zip(
        memoryview(byte_offsets[first_words]),
        memoryview(byte_offsets[first_words + widths[text_idx]] - 1),
    )
    hashes = np.fromiter(
        (xxh64_intdigest(content[start:end], HASH_SEED) for start, end in spans), "<u8"
    )

    # A per-text histogram of each byte is far cheaper than counting all 64 bits individually.
    votes = [
        np.bincount(text_idx * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return 2 * np.hstack(votes) - shingle_counts[:, None]


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, page_size: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and component ``root``.

    ``root`` is the minimum fingerprint in the row's connected component.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be positive, and max_distance not negative"
        )
    fingerprint = apply_text_udf(
        partial(fingerprints, shingle_words=shingle_words), "bigint", "text"
    )
    hashed_docs = docs.select(
        document_key(docs).alias("document"), fingerprint.alias("fingerprint")
    )
    hashed_docs = materialize(hashed_docs)
    roots = connected_components(
        find_spanning_edges(hashed_docs, max_distance, page_size)
    )
    members = salted_left_join(
        hashed_docs, roots.toDF("fingerprint", "root"), "fingerprint", "document"
    )
    return materialize(members.withColumn("root", F.coalesce("root", "fingerprint")))
