"""Sequence packing by power-of-two decomposition.

A document of 5,000 tokens is split into chunks of 2048, 2048, 512, 256, 128 and 8 tokens: as many
maximum-length chunks as fit, then one for each set bit of the remainder. Each chunk is its own
sequence, and sequences of equal length form a bucket from which batches are sampled. This needs no
padding or truncation, and no sequence crosses a document boundary.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.arrays import from_bytes, counts_to_offsets
from tallyworks.llm.tokenizer import Tokenizer
from tallyworks.llm.workers import map_slices, broadcast_value
from tallyworks.operators.frames import global_window
from tallyworks.operators.lookups import join_lookup
from tallyworks.session import materialize

MAX_LENGTH = 2048

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
)


def decompose_documents(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the token ids into chunks, longest first.

    Each chunk has ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``
    and ``token_ids`` (little-endian uint32). A null or empty text yields one chunk containing
    ``end_id``, and long texts are never truncated. Rows are processed independently, including
    duplicates and rows with null ids. Other columns are ignored; empty input yields no chunks.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    chunk_sizes = max_length >> np.arange(max_length.bit_length())
    get_tokenizer = broadcast_value(docs.sparkSession, tokenizer)

    def chunk_batch(batch):
        ids, offsets = get_tokenizer().encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        chunk_counts = doc_lengths[:, None] // chunk_sizes
        chunk_counts[:, 1:] &= 1
        lengths = np.repeat(
            np.tile(chunk_sizes, len(doc_lengths)), chunk_counts.ravel()
        )
        doc_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts.sum(axis=1))
        bounds = counts_to_offsets(lengths)
        starts = bounds[:-1] - counts_to_offsets(doc_lengths)[doc_idx]
        token_ids = from_bytes(ids.astype("<u4", copy=False), bounds)
        yield [
            batch["doc_id"].take(doc_idx),
            starts,
            lengths,
            doc_lengths[doc_idx],
            token_ids,
        ]

    return map_slices(
        docs.selectExpr("bigint(doc_id)", "string(text)"), chunk_batch, _CHUNK_SCHEMA
    )


def bucket_sequences(chunks: DataFrame) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, which is always 0.

    Ids are consecutive from 0, with buckets in descending order of length, so an id range within a
    bucket is a batch. Each task sorts its chunks into buckets locally; only counts are shuffled,
    not tokens. Within a bucket, ids follow input partition order, so input that is
    range-partitioned by a unique ``doc_id`` gets the same ids on any cluster. Existing
    ``sequence_id`` and ``offset`` columns are replaced; all others are preserved regardless of name.
    """
    sorted_chunks = chunks.sortWithinPartitions(
        F.desc("length"), "doc_id", "start", "doc_tokens"
    )
    bucketed = materialize(
        sorted_chunks.drop("sequence_id", "offset")
        .select("length", F.struct("*").alias("piece"))
        .withColumns(
            {"_task": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    partition_counts = materialize(
        bucketed.groupBy("length", "_task").agg(
            F.count("*").alias("rows"), F.min("_row").alias("first_row")
        )
    )
    bucket_offset = F.sum("rows").over(
        global_window().orderBy(F.desc("length"))
    ) - F.col("rows")
    bucket_counts = partition_counts.groupBy("length").agg(F.sum("rows").alias("rows"))
    partition_offset = F.sum("rows").over(
        Window.partitionBy("length").orderBy("_task")
    ) - F.col("rows")
    id_offsets = partition_counts.join(
        F.broadcast(bucket_counts.select("length", bucket_offset.alias("longer"))),
        "length",
    )
    id_offsets = id_offsets.select(
        "length",
        "_task",
        (F.col("longer") + partition_offset - F.col("first_row")).alias("_shift"),
    )
    return join_lookup(bucketed, materialize(id_offsets), ["length", "_task"]).select(
        "piece.*",
        (F.col("_row") + F.col("_shift")).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences to a new Parquet directory, partitioned by ``length``."""
    sequences.write.partitionBy("length").parquet(path)
