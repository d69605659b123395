"""Tests that approximate nearest neighbour search has high recall and returns exact distances."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm.centroids import CentroidGraph, fit_balanced_clusters
from tallyworks.llm.neighbours import (
    IndexSettings,
    ProbeSettings,
    build_index,
    nearest_neighbours,
)
from tallyworks.llm.posting_lists import PostingListShard
from tests.llm.support import with_clashing_columns
from tests.support.checks import rows


def make_embeddings_df(spark, ids, vectors):
    columns = {
        "vec_id": list(ids),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return with_clashing_columns(spark.createDataFrame(pa.table(columns)))


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Return loosely clustered vectors, with one vector duplicated across a third of the rows."""
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(30, 16))[rng.integers(0, 30, 3000)]
    embeddings += 0.7 * rng.normal(size=embeddings.shape)
    embeddings[::3] = embeddings[0]
    return embeddings.astype(np.float32).astype(float)


@pytest.fixture(scope="module")
def vectors(spark, points):
    return make_embeddings_df(spark, range(len(points)), points.tolist())


@pytest.fixture(scope="module")
def index(vectors):
    index_settings = IndexSettings(
        8, 24, sample_values=24_000, border=0.1, shard_values=8000
    )
    return build_index(vectors, index_settings)


def test_clusters_are_balanced_and_graph_search_finds_nearest_centroid():
    rng = np.random.default_rng(2)
    sample = rng.normal(size=(6000, 8)) * np.repeat([0.05, 1], 3000)[:, None]
    graph = CentroidGraph(fit_balanced_clusters(sample, 200)[0])
    _, assignments = graph.assign(sample, replicas=1, border=0.1)
    assert np.bincount(assignments).max() < 3 * 6000 / 200
    assert (
        graph.search(sample[::20], 1)[0].ravel().tolist() == assignments[::20].tolist()
    )


def test_indexes_every_vector_with_limited_replication(index, points):
    replica_counts = np.bincount(
        [vec_id for row in index.lists.collect() for vec_id in row.ids]
    )
    assert len(replica_counts) == len(points)
    assert (min(replica_counts), np.median(replica_counts), max(replica_counts)) == (
        1,
        1,
        4,
    )
    assert np.diff(index.directory.offsets).max() > index.directory.shard_size


def test_posting_lists_stay_small_and_are_pruned_when_cell_count_is_capped(
    vectors, points
):
    unique_df = vectors.filter("vec_id % 3 > 0")
    queries_df = vectors.filter("vec_id % 30 = 1")
    index = build_index(
        unique_df, IndexSettings(max_cells=30, cell_size=1, list_size=8)
    )
    posting_lists = pa.concat_batches(index.lists.toArrow().to_batches())
    list_sizes = posting_lists["ids"].value_lengths().to_numpy()
    assert len(index.directory.own_sizes) <= 30 and list_sizes.mean() <= 9
    query_batches = (
        queries_df.selectExpr("array(vec_id) AS ids", "embedding AS vector")
        .toArrow()
        .to_batches()
    )
    _, cells, limits, ids, vector = index.directory.deal_queries(
        pa.concat_batches(query_batches), index.tune(queries_df)[0], 10
    )
    routed_queries = pa.record_batch(
        {"cells": cells, "limits": limits, "ids": ids, "vector": vector}
    )
    scanned_counts = list_sizes @ PostingListShard(posting_lists).lists_read(
        routed_queries
    )
    unpruned_count = np.diff(index.directory.offsets)[cells.flatten()].sum()
    assert (
        scanned_counts.sum() < 0.8 * unpruned_count
        and scanned_counts.mean() < 0.1 * len(points)
    )


def test_meets_recall_target_on_held_out_queries(index, vectors, points):
    probe_settings, _ = index.tune(vectors.filter("vec_id % 20 = 1"))
    assert probe_settings.probes < len(index.directory.own_sizes) / 4
    neighbours = defaultdict(list)
    held_out_df = vectors.filter("vec_id % 20 = 0")
    for query_id, rank, vec_id, score in rows(
        index.search(held_out_df, 10, probe_settings)
    ):
        assert score == pytest.approx(
            math.dist(points[query_id], points[vec_id]), rel=1e-14
        )
        assert rank == len(neighbours[query_id]) + 1
        neighbours[query_id].append((score, vec_id))
    hits = 0
    for query_id in range(0, len(points), 20):
        ranked_ids = np.argsort(
            np.linalg.norm(points - points[query_id], axis=1), kind="stable"
        )
        hits += len(
            set(ranked_ids[ranked_ids != query_id][:10])
            & {vec_id for _, vec_id in neighbours[query_id]}
        )
        assert len(neighbours[query_id]) == 10 and neighbours[query_id] == sorted(
            neighbours[query_id]
        )
    assert hits / (10 * len(neighbours)) >= 0.9
    assert neighbours[0] == [(0, vec_id) for vec_id in range(3, 33, 3)]


def test_minimal_probe_settings_still_return_k_neighbours(index, vectors):
    assert (
        index.search(
            vectors.filter("vec_id = 1"), 200, ProbeSettings(probes=1, ratio=1)
        ).count()
        == 200
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    input_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (2, [1, 2]),
        (2, [1, 2]),
        (1, [1, -2]),
        (3, [4, 4]),
        (None, [1, 0]),
        *enumerate(
            [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 0], [1, 0, 0]], 4
        ),
    ]
    vectors = make_embeddings_df(spark, *zip(*input_rows, strict=True))
    result_df = nearest_neighbours(
        vectors, vectors.filter("vec_id NOT BETWEEN 1 AND 3")
    )
    assert rows(result_df) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, 5.0)]


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    vectors = make_embeddings_df(
        spark, range(5), [[1, 0], [1, 1], [1, 3], [1, 0, 0], [1, 0, 2]]
    )
    result_df = nearest_neighbours(vectors, vectors.filter("vec_id % 3 = 0"))
    assert rows(result_df) == [(0, 1, 1, 1.0), (0, 2, 2, 3.0), (3, 1, 4, 2.0)]
    with pytest.raises(ValueError, match="one length"):
        build_index(vectors)


def test_duplicate_rows_are_distributed_and_deduplicated_per_shard(spark):
    vectors = make_embeddings_df(
        spark, [0, 1, *[2] * 2000], [[1, 0], [1, 5], *[[1, 3]] * 2000]
    )
    index = build_index(vectors, IndexSettings(shard_values=400))
    postings_df = index.lists.selectExpr("shard", "explode(ids) AS vec_id").filter(
        "vec_id = 2"
    )
    assert 10 <= postings_df.distinct().count() == postings_df.count()
    assert rows(index.search(vectors.filter("vec_id = 0"))) == [
        (0, 1, 2, 3.0),
        (0, 2, 1, 5.0),
    ]
