"""Tests for SimHash, the Gray code index and connected components against brute-force references."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings as examples, strategies as st

from tallyworks.llm import components
from tallyworks.llm.gray_index import gray_rank, find_spanning_edges
from tallyworks.llm.simhash import (
    drop_near_duplicates,
    fingerprints,
    find_near_duplicates,
)
from tests.llm import support
from tests.llm.support import (
    make_documents_df,
    reference_simhash,
    make_edge_case_rows,
    generate_text,
)
from tests.support.checks import (
    LOW_SKEW_THRESHOLD_CONF,
    assert_same_rows,
    lookup,
    get_physical_plan,
    rows,
    settings,
)


def signed(code: int) -> int:
    return (code + 2**63) % 2**64 - 2**63


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng, texts = random.Random(3), []
    for _ in range(12):
        words = generate_text(rng, 400).split()
        for _ in range(4):
            texts.append(" ".join(words))
            words[rng.randrange(400)] = "edit"
    texts += [texts[0].upper(), generate_text(rng, 5_000)]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(100), (None, texts[0])]


def reference_duplicate_groups(corpus: list[tuple]) -> list[tuple]:
    hashes = [signed(reference_simhash(text)) for _, text in corpus]
    roots = support.components(hashes, support.find_hamming_pairs(hashes, 3))
    doc_hashes = [
        (doc_id, simhash) for (doc_id, _), simhash in zip(corpus, hashes, strict=True)
    ]

    def get_min_doc_id(simhash: int) -> int | None:
        ids = (
            other_id
            for other_id, other_hash in doc_hashes
            if other_id is not None and roots[other_hash] == roots[simhash]
        )
        return min(ids, default=None)

    return [
        (doc_id, simhash, get_min_doc_id(simhash), roots[simhash])
        for doc_id, simhash in doc_hashes
    ]


@examples(deadline=None, max_examples=60)
@given(st.lists(st.none() | st.text("abAÉé \t\n\x0b ", max_size=30), min_size=1))
def test_fingerprints_match_reference(texts):
    actual = fingerprints(pa.array(["sliced off", *texts], pa.string())[1:], 3)
    assert actual.tolist() == [signed(reference_simhash(text)) for text in texts]


@examples(deadline=None, max_examples=200)
@given(
    st.lists(st.none() | st.text("abÉ \n", max_size=40), min_size=1),
    st.integers(1, 4),
    st.integers(1, 8),
)
def test_fingerprints_are_independent_of_chunk_size(texts, shingle_words, chunk_bytes):
    texts = pa.array(texts, pa.string())
    expected = fingerprints(texts, shingle_words)
    assert fingerprints(texts, shingle_words, chunk_bytes).tolist() == expected.tolist()


def test_long_text_fingerprint_matches_reference():
    texts = ["short", " ".join(f"{n:0200}" for n in range(30_000)), None]
    assert fingerprints(pa.array(texts), 3).tolist() == [
        signed(reference_simhash(t)) for t in texts
    ]


def test_gray_rank_inverts_gray_code(spark):
    ranks = [0, 1, 2, 3, 1000, 2**63, 2**64 - 1]
    codes_df = spark.createDataFrame(
        pa.table({"code": [signed(r ^ r >> 1) for r in ranks]})
    )
    assert [row[0] for row in codes_df.select(gray_rank("code")).collect()] == list(
        map(signed, ranks)
    )


@pytest.mark.parametrize(("distance", "page_size"), [(3, 25), (4, 1000)])
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, distance, page_size
):
    rng = random.Random(distance)
    hashes = {0, 2**64 - 1}
    for n_variants in [150, *[4] * 120]:
        cluster = [rng.getrandbits(64)]
        for _ in range(n_variants):
            flipped_bits = rng.sample(range(64), rng.randint(1, distance + 1))
            cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in flipped_bits))
        hashes.update(cluster)
    hashes = list(map(signed, hashes))
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": hashes * 2}))
    edges = find_spanning_edges(fingerprints_df, distance, page_size).collect()
    expected = support.components(hashes, support.find_hamming_pairs(hashes, distance))
    assert support.components(hashes, edges) == expected


def test_components_span_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_AT_ONCE", 10)
    chain = random.Random(5).sample(range(40), 40)
    node_pairs = [
        *zip(chain, chain[1:], strict=False),
        *((100, leaf) for leaf in range(101, 160)),
    ]
    edges = pa.table(
        {"node": list(map(max, node_pairs)), "root": list(map(min, node_pairs))}
    )
    partition_conf = {
        "adaptive.coalescePartitions.enabled": "false",
        "shuffle.partitions": "2",
    }
    with settings(spark, partition_conf | {"execution.arrow.maxRecordsPerBatch": "10"}):
        components_df = components.connected_components(spark.createDataFrame(edges))
    actual = lookup(components_df, "node", "root")
    assert actual == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        range(101, 160), 100
    )


def test_assigns_each_row_the_min_doc_id_in_its_component(spark, corpus):
    expected = [row[:3] for row in reference_duplicate_groups(corpus)]
    assert (
        len({simhash for _, simhash, _ in expected})
        > len({min_id for _, _, min_id in expected}) + 5
    )
    assert_same_rows(
        find_near_duplicates(make_documents_df(spark, corpus)).collect(), expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, corpus):
    docs_df = make_documents_df(spark, corpus)
    deduped_df = drop_near_duplicates(docs_df)
    min_id_by_root = {
        root: min_id for _, _, min_id, root in reference_duplicate_groups(corpus)
    }
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        rows(deduped_df, "doc_id", "kept"),
        [(n, "mine") for n in min_id_by_root.values()],
    )


def test_deduplicates_hot_key_using_skew_joins(spark):
    rng = random.Random(7)
    distinct_rows = [(doc_id, generate_text(rng, 30)) for doc_id in (None, *range(40))]
    docs_df = make_documents_df(spark, distinct_rows + distinct_rows[:1] * 5000)
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        deduped_df = drop_near_duplicates(docs_df)
        assert_same_rows([row[:2] for row in deduped_df.collect()], distinct_rows)
    assert get_physical_plan(deduped_df).count("ShuffledHashJoin(skew=true)") == 2
