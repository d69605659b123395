"""Test that histogram-based packing matches chunk-by-chunk best fit and preserves all tokens."""

from __future__ import annotations

import random
from array import array
from collections import Counter

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings as examples, strategies as st
from pyspark.sql import functions as F

from tallyworks.llm.best_fit import (
    DOT_PRODUCT,
    RESIDUAL_NORM,
    PackingConfig,
    assemble_sequences,
    chunk_documents,
    pack_best_fit,
    plan_sequences,
)
from tallyworks.llm.tokenizer import Tokenizer, get_tokenizer_path
from tests.llm.support import make_documents_df, make_edge_case_rows, generate_text
from tests.support.checks import assert_same_rows, rows


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer(get_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library_ids():
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        get_tokenizer_path("byte_bpe_50k.json")
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def load(lengths: list[int]) -> tuple[int, int, int]:
    return sum(lengths), len(lengths), sum(length**2 for length in lengths)


def reference_best_fit(lengths: list[int], config: PackingConfig) -> list[list[int]]:
    capacities = config.capacities.tolist()
    sequences = []

    def compute_placement_cost(sequence: list[int], length: int) -> float:
        resources = zip(
            config.weights, capacities, load(sequence), load([length]), strict=True
        )
        if config.choice == DOT_PRODUCT:
            return -sum(
                w * (capacity - used) * demand / capacity**2
                for w, capacity, used, demand in resources
            )
        return sum(
            w * ((capacity - used - demand) / capacity) ** 2
            for w, capacity, used, demand in resources
        )

    for length in sorted(lengths, reverse=True):
        candidates = [
            s for s in sequences if all(map(int.__le__, load([*s, length]), capacities))
        ]
        if not candidates:
            sequences.append([])
        min(
            candidates or sequences[-1:],
            key=lambda sequence: compute_placement_cost(sequence, length),
        ).append(length)
    return sequences


def get_planned_sequences(lengths: list[int], config: PackingConfig) -> list[list[int]]:
    patterns = plan_sequences(Counter(lengths), config)
    assert len(patterns) <= 2 * len(set(lengths))
    sequences = [
        [length for length, num_chunks in pattern.runs for _ in range(num_chunks)]
        for pattern in patterns
    ]
    return [
        sequence
        for sequence, pattern in zip(sequences, patterns, strict=True)
        for _ in range(pattern.count)
    ]


@examples(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 12)),
    st.sampled_from([None, 2, 3, 5]),
    st.sampled_from([None, 1600, 2100]),
    st.sampled_from([RESIDUAL_NORM, DOT_PRODUCT]),
)
def test_plan_matches_reference_best_fit(
    length_counts, max_documents, max_attention, heuristic
):
    # With these weights, only sequences with equal loads can tie.
    config = PackingConfig(
        64, max_documents, max_attention, heuristic, (1, 2**-0.5, 3**-0.5)
    )
    lengths = list(Counter(length_counts).elements())
    assert_same_rows(
        map(load, get_planned_sequences(lengths, config)),
        map(load, reference_best_fit(lengths, config)),
    )


def test_each_resource_weight_can_determine_placement():
    def find_shortest_chunk_sequence(weights: tuple) -> list[int]:
        sequences = get_planned_sequences(
            [12, 5, 5, 5, 1], PackingConfig(16, weights=weights)
        )
        return next(sequence for sequence in sequences if 1 in sequence)

    assert (
        find_shortest_chunk_sequence((1, 0, 0))
        == find_shortest_chunk_sequence((0, 1, 0))
        == [5, 5, 5, 1]
    )
    assert find_shortest_chunk_sequence((0, 0, 1)) == [12, 1]


def test_plan_size_is_bounded_for_large_corpus():
    length_counts = {length: 10**12 // length for length in range(1, 1025)}
    patterns = plan_sequences(length_counts, PackingConfig())
    total_tokens = sum(length * count for length, count in length_counts.items())
    assert (
        len(patterns) <= 2048
        and sum(pattern.count for pattern in patterns) < 1.001 * total_tokens / 1024
    )


def test_oversized_chunk_raises_value_error():
    with pytest.raises(ValueError, match="from 1 to 10 tokens"):
        plan_sequences({11: 1}, PackingConfig(64, max_attention=120))


@examples(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*"aZé'1. \n\t\xa0\x1c日🙂", "'s", "'ll", "<|endoftext|>"])
    )
)
def test_byte_level_token_ids_match_reference_tokenizer(tokenizer, library_ids, parts):
    text = "".join(parts)
    assert tokenizer.encode(pa.array([text]))[0].tolist() == library_ids(text)


@pytest.mark.parametrize(
    "rules", [PackingConfig(64), PackingConfig(64, 3, 2500, DOT_PRODUCT)]
)
def test_packing_respects_capacities_and_preserves_documents(
    spark, tokenizer, library_ids, rules
):
    rng = random.Random(1)
    max_chunk_len = rules.longest_piece
    docs = [
        (n, generate_text(rng, rng.randrange(30))) for n in range(200)
    ] + make_edge_case_rows(300)
    docs += [
        (200, generate_text(rng, 20_000)),
        (201, " a" * (max_chunk_len - 1)),
        (202, " a" * max_chunk_len),
    ]
    chunks_df = chunk_documents(
        make_documents_df(spark, docs).repartition(3), tokenizer, 2, rules
    )
    clashing_cols = dict.fromkeys(
        ["row", "serial", "sort_no", "_id", "place"], F.lit("mine")
    )
    packed_df = pack_best_fit(
        chunks_df.withColumns(clashing_cols).withColumn("offset", F.lit("old")), rules
    )
    assert set(rows(packed_df, *clashing_cols)) == {("mine",) * 5}

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    expected = []
    for doc_id, text in docs:
        token_ids = [*library_ids(text), 2]
        for chunk_index, end in enumerate(
            range(
                len(token_ids) % max_chunk_len or max_chunk_len,
                len(token_ids) + 1,
                max_chunk_len,
            )
        ):
            start = max(end - max_chunk_len, 0)
            expected.append((doc_id, chunk_index, start, *token_ids[start:end]))
    assert_same_rows(
        [
            (
                chunk.doc_id,
                chunk.piece,
                chunk.start,
                *token_ids[chunk.offset : chunk.offset + chunk.length],
            )
            for chunk in packed_df.collect()
            if (token_ids := array("I", bytes(sequences[chunk.sequence_id].token_ids)))
        ],
        expected,
    )
    lengths = [len(chunk) - 3 for chunk in expected]
    assert_same_rows(
        [row.lengths for row in sequences.values()],
        get_planned_sequences(lengths, rules),
    )
    assert all(
        (load(row.lengths) <= rules.capacities).all() for row in sequences.values()
    )
