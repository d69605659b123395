"""Tests that token counts and packed sequences match the reference tokenizer libraries."""

from __future__ import annotations

import random
from array import array
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings as examples, strategies as st

from tallyworks.llm.documents import repartition_by_id_range
from tallyworks.llm.hash_table import MISSING, ShortKeyTable
from tallyworks.llm.packing import bucket_sequences, decompose_documents, write_buckets
from tallyworks.llm.token_counts import count_tokens, build_token_count_table
from tallyworks.llm.tokenizer import Tokenizer, get_tokenizer_path
from tests.llm.support import make_documents_df, make_edge_case_rows, generate_text
from tests.support.checks import (
    NO_COALESCE_CONF,
    assert_same_rows,
    get_physical_plan,
    rows,
    settings,
)

WORD_ENDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\r\t\x1c\x85 　▁.,;'<|>_-7éΣ́日🙂\0",
    *["  ", "the", "Word", "'s", "n't", "<s>", "<|endoftext|>", "</w>", "x" * 30],
]
TEXT_STRATEGY = (
    st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)
)


@cache
def library(name: str):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        ).encode
    model = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: model.encode(text, add_special_tokens=False).ids


@cache
def ours(name: str) -> Tokenizer:
    """Return the tokenizer under test, with a cache small enough to overflow frequently."""
    return Tokenizer(get_tokenizer_path(name), cache_entries=50)


def split(ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(2)
    texts = [f"{generate_text(rng, n)} and the end." for n in (1, 5, 40, 300, 20_000)]
    return [*enumerate(texts), *make_edge_case_rows(10)]


@pytest.mark.parametrize("name", [WORD_ENDS, PIECES, BYTES])
@examples(deadline=None, max_examples=150)
@given(st.lists(TEXT_STRATEGY, min_size=1))
def test_pre_tokenized_encoding_matches_full_text_encoding(name, texts):
    actual = split(*ours(name).encode(pa.array(texts, pa.string())))
    assert actual == [library(name)(text or "") for text in texts]


@pytest.mark.parametrize("name", [WORD_ENDS, PIECES, BYTES])
@examples(deadline=None, max_examples=150)
@given(st.lists(TEXT_STRATEGY), st.integers(1, 6))
def test_chunked_encoding_matches_full_text_encoding(name, texts, part_bytes):
    ids, offsets = ours(name).encode(pa.array(texts, pa.string()), part_bytes)
    actual = pa.LargeListArray.from_arrays(offsets, ids).to_pylist()
    assert actual == [library(name)(text or "") for text in texts]


@pytest.mark.parametrize("name", [WORD_ENDS, PIECES, BYTES])
def test_pre_tokenization_splits_at_word_boundaries(name):
    pre_tokens, _ = ours(name).pre_tokens(pa.array(["a b,  c\nd"]))
    assert pre_tokens.to_pylist()[1:] == [b" b", b",", b"  c", b"\nd"]


def test_skips_word_splitting_when_tokenizer_merges_across_words(tmp_path):
    vocabulary = {"a": 0, " ": 1, "a ": 2, "a a": 3}
    model = tokenizers.Tokenizer(
        tokenizers.models.BPE(vocabulary, [("a", " "), ("a ", "a")])
    )
    model.save(path := str(tmp_path / "phrases.json"))
    assert split(*Tokenizer(path).encode(pa.array(["a a", "a"]), part_bytes=1)) == [
        [3],
        [0],
    ]


@examples(deadline=None)
@given(st.lists(st.binary(max_size=26), unique=True), st.lists(st.binary(max_size=3)))
def test_hash_table_lookup_matches_only_stored_short_keys(keys, extra_keys):
    table = ShortKeyTable(len(keys))
    table.add(pa.array(keys, pa.binary()), np.arange(len(keys)))
    stored = {key: value for value, key in enumerate(keys) if len(key) <= 23}
    lookup_keys = [*keys, *extra_keys, *(key + b"\0" for key in keys)]
    actual = table.lookup(pa.array(lookup_keys, pa.binary()))
    assert actual.tolist() == [stored.get(key, MISSING) for key in lookup_keys]


@pytest.mark.parametrize("name", [PIECES, BYTES])
def test_counts_are_exact_for_lookup_hits_and_misses_without_shuffle(
    spark, corpus, name
):
    docs_df = make_documents_df(spark, [*corpus, (99, "x" + " often" * 500)])
    table = build_token_count_table(docs_df, ours(name), entries=20)
    assert table.lookup(pa.array([b" often", b" end"])).tolist() == [1, MISSING]
    counts_df = count_tokens(docs_df, ours(name), table)
    assert counts_df.columns == [*docs_df.columns, "n_tokens"]
    assert "Exchange" not in get_physical_plan(counts_df)
    expected = [(n, len(library(name)(text or ""))) for n, text in corpus]
    assert_same_rows(rows(counts_df, "doc_id", "n_tokens"), [*expected, (99, 501)])


def test_decomposition_into_power_of_two_chunks_is_lossless(spark, corpus):
    chunks_df = decompose_documents(
        make_documents_df(spark, corpus), ours(WORD_ENDS), end_id=1, max_length=256
    )
    reconstructed = []
    for chunk in chunks_df.collect():
        if chunk.start == 0:
            reconstructed.append((chunk.doc_id, chunk.doc_tokens, []))
        ids = reconstructed[-1][2]
        assert chunk.start == len(ids)
        assert chunk.length == min(
            256, 1 << (chunk.doc_tokens - len(ids)).bit_length() - 1
        )
        ids += array("I", bytes(chunk.token_ids))
    expected = [(n, [*library(WORD_ENDS)(text or ""), 1]) for n, text in corpus]
    assert reconstructed == [(n, len(ids), ids) for n, ids in expected]


def test_sequence_ids_are_consecutive_and_ordered_by_bucket(spark, corpus, tmp_path):
    sequences_df = bucket_sequences(
        decompose_documents(make_documents_df(spark, corpus), ours(WORD_ENDS), end_id=1)
    )
    sequence_rows = rows(sequences_df, "sequence_id", "length", "offset")
    assert [(sequence_id, offset) for sequence_id, _, offset in sequence_rows] == [
        (sequence_id, 0) for sequence_id in range(len(sequence_rows))
    ]
    lengths = [
        length for length, _ in groupby(length for _, length, _ in sequence_rows)
    ]
    assert lengths == sorted(set(lengths), reverse=True)
    write_buckets(sequences_df, str(tmp_path / "buckets"))
    assert len(list((tmp_path / "buckets").glob("length=*"))) == len(lengths)


def test_range_partitioning_spreads_null_ids_across_partitions(spark):
    chunks_df = spark.range(900).selectExpr(
        "if(id % 2 = 0, id, NULL) AS doc_id", "id AS serial"
    )
    with settings(spark, NO_COALESCE_CONF):
        partition_ids = (
            repartition_by_id_range(chunks_df, "serial")
            .selectExpr("spark_partition_id()")
            .collect()
        )
    assert (
        np.bincount([partition_id for (partition_id,) in partition_ids]).max() < 900 / 4
    )


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        decompose_documents(
            make_documents_df(spark, []), ours(WORD_ENDS), end_id=1, max_length=2000
        )


def test_token_count_table_samples_every_partition(spark):
    docs_df = spark.range(5_000, numPartitions=5).selectExpr(
        "repeat('k', int(id / 1000) + 1) AS text"
    )
    tokenizer = ours(PIECES)
    pre_tokens = tokenizer.pre_tokens(docs_df.toArrow()["text"].combine_chunks())[
        0
    ].unique()
    expected = tokenizer.encode_distinct(pre_tokens).value_lengths().to_pylist()
    table = build_token_count_table(docs_df, tokenizer, sample_documents=200)
    assert len(expected) == 5 and table.lookup(pre_tokens).tolist() == expected


@pytest.mark.parametrize("sample_documents", [0, 3])
def test_counts_are_exact_regardless_of_sample_size_or_text_length(
    spark, corpus, sample_documents
):
    input_rows = [*corpus, (99, "Straße 7, über\n  alles " * 220_000)]
    docs_df = make_documents_df(spark, input_rows)
    table = build_token_count_table(
        docs_df, ours(PIECES), sample_documents=sample_documents
    )
    expected = [(n, len(library(PIECES)(text or ""))) for n, text in input_rows]
    assert_same_rows(
        rows(count_tokens(docs_df, ours(PIECES), table), "doc_id", "n_tokens"), expected
    )
