"""Vector best-fit packing of whole documents into training sequences under three constraints.

A chunk of n tokens consumes n tokens, one document and n * n of the attention budget, since its
tokens attend only to each other. Chunks are placed longest first. A heuristic selects among the
sequences with enough residual capacity in every dimension; a new sequence is opened only if there
is none (Panigrahy, Talwar, Uyeda and Wieder, 2011).

Chunks of equal length are interchangeable, as are sequences with the same chunk lengths. Placement
is therefore planned once per such *pattern*, from a histogram of chunk lengths, and Spark then
assigns every chunk to its slot. The result matches packing the whole corpus chunk by chunk, with
no loss at partition boundaries. Each length adds at most two patterns, so the plan size depends on
the token limit rather than the corpus size.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import from_bytes, counts_to_offsets, places
from tallyworks.llm.tokenizer import Tokenizer
from tallyworks.llm.workers import map_slices, broadcast_value
from tallyworks.operators.frames import number_rows
from tallyworks.session import materialize

MAX_TOKENS = 1024
RESIDUAL_NORM = "residual norm"
DOT_PRODUCT = "dot product"

_CHUNK_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Per-sequence limits and the heuristic that selects a sequence for each chunk.

    The document and attention limits default to the maximum that ``max_tokens`` allows. Demands
    and residuals are normalized by capacity and weighted by ``weights``, in the order tokens,
    documents, attention. ``RESIDUAL_NORM`` selects the sequence with the smallest residual norm
    after placement. ``DOT_PRODUCT`` selects the one whose residual has the largest dot product
    with the chunk's demand.
    """

    max_tokens: int = MAX_TOKENS
    max_documents: int | None = None
    max_attention: int | None = None
    choice: str = RESIDUAL_NORM
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)

    def __post_init__(self) -> None:
        if self.choice not in (RESIDUAL_NORM, DOT_PRODUCT):
            raise ValueError(f"there is no choice by {self.choice}")
        if self.capacities.min() < 1 or min(self.weights) < 0:
            raise ValueError("limits must be positive, and weights not negative")

    @property
    def capacities(self) -> np.ndarray:
        """The token, document and attention capacities of an empty sequence."""
        documents = (
            self.max_tokens if self.max_documents is None else self.max_documents
        )
        attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return np.array([self.max_tokens, documents, attention])

    @property
    def longest_piece(self) -> int:
        """The maximum chunk length, in tokens, that satisfies all limits."""
        return _max_fitting_length(self.capacities)

    def misfit(self, residuals: np.ndarray, demand: np.ndarray) -> np.ndarray:
        """Return a chunk's placement cost for each row of residual capacities; lower is better."""
        if self.choice == DOT_PRODUCT:
            return (
                -(residuals / self.capacities * (demand / self.capacities))
                @ self.weights
            )
        return np.square((residuals - demand) / self.capacities) @ self.weights


class PackingPattern(NamedTuple):
    """A layout shared by ``count`` sequences, as ordered (chunk length, chunk count) runs."""

    runs: tuple[tuple[int, int], ...]
    count: int


def chunk_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split only documents too long for one sequence.

    In a split document, the first chunk holds the remainder and the rest have the maximum length.
    Each chunk has ``doc_id``, ``piece`` (chunk index), ``start`` (token offset in the document),
    ``length`` and ``token_ids`` (little-endian uint32). A null or empty text yields one chunk
    containing ``eos_id``; there is no limit on chunks per document. Rows are chunked independently,
    including duplicates and null IDs. Other columns are ignored, and empty input yields no chunks.
    """
    get_tokenizer = broadcast_value(docs.sparkSession, tokenizer)
    max_length = config.longest_piece

    def chunk_batch(batch):
        ids, offsets = get_tokenizer().encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        doc_lengths = np.diff(offsets) + 1
        doc_idx, chunk_idx = places(-(-doc_lengths // max_length))
        ends = (doc_lengths[doc_idx] - 1) % max_length + 1 + chunk_idx * max_length
        lengths = np.minimum(ends, max_length)
        token_ids = from_bytes(
            ids.astype("<u4", copy=False), counts_to_offsets(lengths)
        )
        yield [
            batch["doc_id"].take(doc_idx),
            chunk_idx,
            ends - lengths,
            lengths,
            token_ids,
        ]

    return map_slices(
        docs.selectExpr("bigint(doc_id)", "string(text)"), chunk_batch, _CHUNK_SCHEMA
    )


def pack_best_fit(
    chunks: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` (consecutive from 0) and an ``offset`` in that sequence.

    Chunks of equal ``length`` are assigned in ``doc_id`` and ``piece`` order, so with unique IDs
    the result is the same on any cluster. Duplicate rows and null IDs each get their own slot.
    A chunk that cannot fit in any sequence raises an error. Existing ``sequence_id`` and ``offset``
    columns are replaced and all others are preserved. Empty input yields no rows.
    """
    chunks = chunks.drop("sequence_id", "offset")
    row_id = F.monotonically_increasing_id().alias("serial")
    rows = materialize(chunks.select(F.struct("*").alias("row"), row_id))
    clamped_length = F.least(
        F.greatest("row.length", F.lit(0)), F.lit(config.max_tokens + 1)
    )
    length_counts = dict(rows.groupBy(clamped_length).count().collect())
    get_slots = broadcast_value(
        chunks.sparkSession, _build_slot_table(plan_sequences(length_counts, config))
    )

    def assign_slots(row_numbers):
        rank = row_numbers.to_numpy() - 1
        run = np.searchsorted(get_slots()[:, 0], rank, "right") - 1
        first_rank, length, first_sequence, per_sequence, first_offset = get_slots()[
            run
        ].T
        sequence_idx, slot_idx = np.divmod(rank - first_rank, per_sequence)
        fields = [first_sequence + sequence_idx, first_offset + slot_idx * length]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    # The "serial" tiebreaker lets the sort spread heavily duplicated rows across partitions.
    ranked = number_rows(
        rows, [F.desc("row.length"), "row.doc_id", "row.piece", "serial"]
    )
    placement = F.arrow_udf(
        assign_slots, "struct<sequence_id: bigint, offset: bigint>"
    )("sort_no")
    return ranked.select("row", placement.alias("place")).select("row.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate chunks into one row per sequence with ``token_ids``, ``doc_ids`` and ``lengths``."""
    chunk = F.struct("offset", "length", "doc_id", "token_ids")
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(chunk)).alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def plan_sequences(
    length_counts: Mapping[int, int], config: PackingConfig
) -> list[PackingPattern]:
    """Build a packing plan from a histogram of chunk lengths. Ties go to the first pattern."""
    if not all(1 <= length <= config.longest_piece for length in length_counts):
        raise ValueError(
            f"every piece must have from 1 to {config.longest_piece} tokens"
        )
    patterns: list[PackingPattern] = []
    residuals = np.empty((2 * len(length_counts), 3), np.int64)
    max_lengths = np.empty(2 * len(length_counts), np.int32)
    for length, remaining in sorted(length_counts.items(), reverse=True):
        demand = np.array([length, 1, length**2])
        while remaining:
            candidates = np.flatnonzero(max_lengths[: len(patterns)] >= length)
            if len(candidates):
                idx = candidates[config.misfit(residuals[candidates], demand).argmin()]
                (runs, available), residual = patterns[idx], residuals[idx]
            else:
                idx = None
                runs = ()
                available = remaining
                residual = config.capacities
            # Placing a chunk shrinks a sequence's residual. RESIDUAL_NORM keeps selecting that
            # sequence while chunks fit; DOT_PRODUCT prefers the pattern's other sequences first.
            is_round_robin = config.choice == DOT_PRODUCT and idx is not None
            per_sequence = (
                1 if is_round_robin else min(int((residual // demand).min()), remaining)
            )
            num_sequences = min(available, remaining // per_sequence)
            remaining -= num_sequences * per_sequence
            if idx is not None and num_sequences < available:
                patterns[idx], idx = (
                    PackingPattern(runs, available - num_sequences),
                    None,
                )
            idx = len(patterns) if idx is None else idx
            if runs and runs[-1][0] == length:
                runs = (*runs[:-1], (length, runs[-1][1] + per_sequence))
            else:
                runs = (*runs, (length, per_sequence))
            patterns[idx : idx + 1], residuals[idx] = [
                PackingPattern(runs, num_sequences)
            ], residual - per_sequence * demand
            max_lengths[idx] = _max_fitting_length(residuals[idx])
    return patterns


def _max_fitting_length(residual: np.ndarray) -> int:
    """Return the maximum chunk length that fits all three residual capacities."""
    tokens, documents, attention = residual.tolist()
    return min(tokens, isqrt(attention)) if documents else 0


def _build_slot_table(patterns: list[PackingPattern]) -> np.ndarray:
    """Build a lookup table with one row per run of each pattern, longest chunks first.

    Columns: rank of the first chunk, chunk length, first sequence ID, chunks per sequence, offset.
    """
    runs, first_sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in pattern.runs:
            runs.append(
                (
                    per_sequence * pattern.count,
                    length,
                    first_sequence,
                    per_sequence,
                    offset,
                )
            )
            offset += length * per_sequence
        first_sequence += pattern.count
    slots = np.array(sorted(runs, key=lambda run: -run[1]), np.int64).reshape(-1, 5)
    slots[:, 0] = counts_to_offsets(slots[:, 0])[:-1]
    return slots
