"""Tests for the corpus queries against sample and empty tables."""

from __future__ import annotations

import re
import zlib
from array import array
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers

import corpus_pipeline
from tallyworks.llm import queries
from tallyworks.llm.expected_sql import (
    COLLOCATIONS_SQL,
    COMMON_LINES_SQL,
    REPEATED_PASSAGES_SQL,
)
from tallyworks.llm.tokenizer import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_hamming_pairs,
    components,
    reference_simhash,
    lower,
)
from tests.support.checks import assert_matches_sql, assert_same_rows, rows

EXPECTED_COLUMNS = {
    queries.document_languages: "doc_id held_out lang_pred score",
    queries.packed_sequences: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    queries.near_duplicate_groups: "doc_id fingerprint component_id",
    queries.nearest_embeddings: "query_id rank vec_id score",
    queries.benchmark_leaks: (
        "doc_id item_id leak score question_overlap answer_overlap longest_run"
    ),
    queries.document_token_counts: "doc_id n_bytes n_tokens over_limit",
    queries.document_licenses: (
        "doc_id n_words n_base first_word last_word base_labels labels score"
    ),
    queries.page_articles: "page_id url text n_chars",
    queries.repeated_passages: "doc_id n_words n_removed kept_sha256",
    queries.common_lines: "doc_id n_lines n_dropped kept_sha256",
    queries.strongest_collocations: "lang rank phrase a l r n score",
    queries.whitened_embeddings: "vec_id component n deviation whitened explained identity_error",
    queries.best_fit_sequences: "doc_id piece start length ids_crc32 sequence_id offset",
    corpus_pipeline.run: "doc_id start length ids_crc32 doc_tokens sequence_id offset token_ids",
}


def table(data_dir, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def no_rows(tmp_path_factory, small_sample) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "embeddings", "pages", "benchmark"):
        schema = pq.read_schema(f"{small_sample}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def mixed(tmp_path_factory, small_sample) -> str:
    """Write the smallest sample plus synthetic edge-case rows and return the directory."""
    data_dir = tmp_path_factory.mktemp("mixed")
    notices = "Under the MIT license; CC-BY-NC.\nApache License, Version 2.0 " * 700
    edge_cases_by_table = {
        "documents": [
            {"text": text}
            for text in (*EDGE_CASE_TEXTS, notices, notices, "a<|endoftext|>")
        ],
        "embeddings": [
            {"embedding": v} for v in (None, [None] * 64, [np.nan] * 64, [0.0] * 64)
        ],
    }
    for name, edge_cases in edge_cases_by_table.items():
        sample_table = pq.read_table(f"{small_sample}/{name}.parquet")
        rows_with_ids = [
            row | {sample_table.column_names[0]: 10_000 + 100 * n}
            for n, row in enumerate(edge_cases)
        ]
        combined_table = pa.concat_tables(
            [sample_table, pa.Table.from_pylist(rows_with_ids, sample_table.schema)]
        )
        pq.write_table(combined_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_texts(data_dir) -> dict[int, str]:
    return {doc["doc_id"]: doc["text"] or "" for doc in table(data_dir, "documents")}


def read_finite_vectors(data_dir) -> dict[int, np.ndarray]:
    vectors = {
        r["vec_id"]: np.array(r["embedding"], float)
        for r in table(data_dir, "embeddings")
    }
    return {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if np.isfinite(vector).all()
    }


def token_ids(data_dir, tokenizer_file: str, eos_id: int) -> dict[int, array]:
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    return {
        doc_id: array(
            "I", [*tokenizer.encode(text, add_special_tokens=False).ids, eos_id]
        )
        for doc_id, text in read_texts(data_dir).items()
    }


@pytest.mark.parametrize("query", EXPECTED_COLUMNS, ids=lambda query: query.__name__)
def test_empty_tables_give_empty_results(spark, no_rows, query):
    result_df = query(spark, no_rows)
    assert (result_df.columns, result_df.collect()) == (
        EXPECTED_COLUMNS[query].split(),
        [],
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.common_lines, COMMON_LINES_SQL),
        (queries.repeated_passages, REPEATED_PASSAGES_SQL),
        (queries.strongest_collocations, COLLOCATIONS_SQL),
    ],
    ids=["lines", "passages", "collocations"],
)
def test_queries_match_reference_sql(spark, mixed, query, sql):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{mixed}/documents.parquet'")
    assert connection.execute(sql).fetchone()
    assert_matches_sql(query(spark, mixed), connection, sql)


def test_packed_sequences_have_power_of_two_lengths_and_valid_checksums(spark, mixed):
    chunks = []
    for doc_id, ids in token_ids(mixed, "word_bpe_49k.json", 1).items():
        start = 0
        while start < len(ids):
            length = min(2048, 1 << (len(ids) - start).bit_length() - 1)
            chunks.append(
                (doc_id, start, length, zlib.crc32(ids[start:][:length]), len(ids))
            )
            start += length
    chunks.sort(key=lambda chunk: (-chunk[2], chunk))
    expected = [(*chunk, sequence_id, 0) for sequence_id, chunk in enumerate(chunks)]
    assert_same_rows(queries.packed_sequences(spark, mixed).collect(), expected)


def test_best_fit_sequences_are_contiguous_and_nearly_full(spark, mixed):
    expected, sequence_lengths = [], defaultdict(int)
    for doc_id, ids in token_ids(mixed, "byte_bpe_50k.json", 2).items():
        for chunk_index, end in enumerate(
            range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)
        ):
            start = max(end - 1024, 0)
            expected.append(
                (doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    actual = queries.best_fit_sequences(spark, mixed).collect()
    assert_same_rows([row[:5] for row in actual], expected)
    for row in sorted(actual, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        max(sequence_lengths.values()) == 1024
        and len(sequence_lengths) < 1.02 * sum(sequence_lengths.values()) / 1024
    )


def test_near_duplicate_groups_returns_hex_fingerprints_and_component_ids(spark, mixed):
    hashes = {
        doc_id: reference_simhash(text) for doc_id, text in read_texts(mixed).items()
    }
    roots = components(hashes.values(), find_hamming_pairs(hashes.values(), 3))
    min_id_by_root = {
        roots[hashes[doc_id]]: doc_id for doc_id in sorted(hashes, reverse=True)
    }
    expected = [
        (doc_id, f"{simhash:016x}", min_id_by_root[roots[simhash]])
        for doc_id, simhash in hashes.items()
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, mixed).collect(), expected)


def test_nearest_embeddings_returns_neighbours_for_every_hundredth_vector(spark, mixed):
    vectors = {
        vec_id: vector
        for vec_id, vector in read_finite_vectors(mixed).items()
        if vector.any()
    }
    actual = rows(queries.nearest_embeddings(spark, mixed))
    hits = 0
    query_ids = [vec_id for vec_id in sorted(vectors) if vec_id % 100 == 0]
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 11)
    ]
    for query_id, _, vec_id, score in actual:
        distances = {
            n: np.linalg.norm(v - vectors[query_id])
            for n, v in vectors.items()
            if n != query_id
        }
        assert score == pytest.approx(distances[vec_id], rel=1e-12)
        hits += vec_id in sorted(distances, key=distances.get)[:10]
    assert hits >= 0.9 * len(actual) and actual == sorted(
        actual, key=lambda row: (row[0], row[3])
    )


def test_document_token_counts_reports_sizes_and_over_limit_flag(spark, mixed):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
    sizes = [
        (n, len(text.encode()), len(tokenizer.encode(text)))
        for n, text in read_texts(mixed).items()
    ]
    expected = [(*row, row[2] > 4096) for row in sizes]
    assert_same_rows(queries.document_token_counts(spark, mixed).collect(), expected)


def test_document_licenses_reports_phrase_offsets_and_labels(spark, mixed):
    labels = {"under the mit license": "mit", "apache license version 2": "apache-2"}
    labels["cc by nc"] = "cc-by-nc"
    expected = []
    for doc_id, text in read_texts(mixed).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        matches = {
            start: label
            for start in range(len(words))
            for size in (3, 4)
            if (label := labels.get(" ".join(words[start : start + size])))
        }
        offset_bounds = (min(matches, default=None), max(matches, default=None))
        matched_labels = sorted(set(matches.values()))
        expected.append(
            (doc_id, len(words), len(matches), *offset_bounds, ",".join(matched_labels))
        )
    actual = queries.document_licenses(spark, mixed).collect()
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(
        {*row.base_labels.split(",")} - {""} <= {*row.labels.split(",")}
        for row in actual
    )


def test_whitened_embeddings_match_numpy_pca(spark, mixed):
    vectors = read_finite_vectors(mixed)
    quantized = (
        np.floor(1024 * np.array([vectors[n] for n in sorted(vectors)])).astype(int)
        + 100_000
    )
    centred = quantized - quantized.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(quantized))
    deviations = np.square(len(quantized) * quantized - quantized.sum(axis=0)).sum(
        axis=1
    )
    actual = rows(queries.whitened_embeddings(spark, mixed))
    assert [row[:4] for row in actual] == [
        (vec_id, component, len(quantized), deviation)
        for vec_id, deviation in zip(sorted(vectors), deviations, strict=True)
        for component in range(1, 9)
    ]
    whitened, explained, error = np.array(actual)[:, 4:].T.reshape(3, -1, 8)
    expected = (centred @ eigenvectors / eigenvalues**0.5)[:, :-9:-1]
    assert np.allclose(
        whitened, expected * np.sign(whitened[0] * expected[0]), rtol=0, atol=1e-10
    )
    assert np.allclose(explained, eigenvalues[:-9:-1] / eigenvalues.sum(), rtol=1e-12)
    assert len(np.unique(error)) == 1 and error.max() < 1e-12


def test_language_id_accuracy_on_held_out_documents(spark, samples):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in table(samples / "sf0.01", "documents")
    }
    predictions = (
        queries.document_languages(spark, str(samples / "sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert {row.doc_id for row in predictions} == {
        n for n in labels if zlib.crc32(b"%d" % n) % 5 == 0
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in predictions]) >= 0.97


def test_every_verbatim_benchmark_item_is_reported(spark, small_sample):
    docs = table(small_sample, "documents")
    items = table(small_sample, "benchmark")
    exact_matches = {
        (d["doc_id"], i["item_id"])
        for d in docs
        for i in items
        if i["text"] in d["text"]
    }
    actual = set(
        rows(queries.benchmark_leaks(spark, small_sample), "doc_id", "item_id")
    )
    assert exact_matches and exact_matches <= actual and len(actual) < len(docs) / 20


def test_read_table_repartitions_only_small_tables(spark, tmp_path, monkeypatch):
    data_dir = tmp_path / "data 100%25 +é"
    data_dir.mkdir()
    pq.write_table(pa.table({"doc_id": range(100)}), data_dir / "documents.parquet")

    def count_partitions() -> int:
        return queries.read_table(
            spark, str(data_dir), "documents"
        ).rdd.getNumPartitions()

    assert count_partitions() == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(queries, "_SMALLEST_SPLIT_BYTES", 1)
    assert count_partitions() == 1
