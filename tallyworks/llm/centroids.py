"""The in-memory part of the vector index: balanced centroids and a graph to search them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallyworks.llm.arrays import counts_to_offsets, places

_MAX_MATRIX_CELLS = 1 << 21
_SPLIT_PASSES = 4
_REFINING_PASSES = 4
_GRAPH_DEGREE = 24
_MIN_BEAM_WIDTH = 32


def squared_distances(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (slice of ``left``, squared distances to ``right``) in blocks to bound memory use."""
    sq_norms = np.einsum("ij,ij->i", right, right)
    block_size = max(_MAX_MATRIX_CELLS // max(len(right), 1), 1)
    for start in range(0, len(left), block_size):
        block = left[start : start + block_size]
        sq_dists = (
            np.einsum("ij,ij->i", block, block)[:, None]
            + sq_norms
            - 2 * block @ right.T
        )
        yield slice(start, start + block_size), np.maximum(sq_dists, 0, out=sq_dists)


def paired_distances(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the Euclidean distance of each indexed pair directly from the vector difference."""
    distances = np.empty(len(left_idx))
    block_size = max(_MAX_MATRIX_CELLS // left.shape[1], 1)
    for start in range(0, len(left_idx), block_size):
        block = slice(start, start + block_size)
        distances[block] = np.linalg.norm(
            left[left_idx[block]] - right[right_idx[block]], axis=1
        )
    return distances


def fit_balanced_clusters(
    sample: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``num_clusters`` distinct, roughly balanced centroids and each vector's cluster.

    The sample is recursively bisected with 2-means, sizing each side by its share of the clusters.
    A few k-means iterations then reassign vectors across those splits. Centroids stay in bisection
    order, so adjacent centroids tend to be close in vector space.
    """
    initial_clusters = _bisect_clusters(
        sample, min(num_clusters, len(sample)), np.random.default_rng(0)
    )
    centroids = np.array([members.mean(axis=0) for members in initial_clusters])
    for _ in range(_REFINING_PASSES):
        blocks = squared_distances(sample, centroids)
        nearest = np.concatenate([sq_dists.argmin(axis=1) for _, sq_dists in blocks])
        _, cluster_ids, sizes = np.unique(
            nearest, return_inverse=True, return_counts=True
        )
        sums = np.add.reduceat(
            sample[np.argsort(cluster_ids, kind="stable")],
            counts_to_offsets(sizes)[:-1],
        )
        centroids = sums / sizes[:, None]
    return centroids, cluster_ids


def _bisect_clusters(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    if num_clusters == 1:
        yield vectors
        return
    split_idx = len(vectors) * (num_clusters // 2) // num_clusters
    direction = rng.normal(size=vectors.shape[1])
    for _ in range(_SPLIT_PASSES):
        order = np.argpartition(vectors @ direction, split_idx)
        left = vectors[order[:split_idx]]
        right = vectors[order[split_idx:]]
        direction = right.mean(axis=0) - left.mean(axis=0)
    yield from _bisect_clusters(left, num_clusters // 2, rng)
    yield from _bisect_clusters(right, num_clusters - num_clusters // 2, rng)


class CentroidGraph:
    """An undirected nearest-neighbour graph of centroids that also links consecutive centroids."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        num_nodes = len(centroids)
        nearest = np.concatenate(
            [ids for ids, _ in self._nearest(centroids, _GRAPH_DEGREE + 1)]
        )
        # Link each centroid to the next to keep the graph connected.
        targets = np.column_stack([nearest, (np.arange(num_nodes) + 1) % num_nodes])
        sources = np.repeat(np.arange(num_nodes), targets.shape[1])
        edges = np.union1d(
            sources * num_nodes + targets.ravel(), targets.ravel() * num_nodes + sources
        )
        self._links = edges % num_nodes
        self._first_link = np.searchsorted(edges, np.arange(num_nodes + 1) * num_nodes)
        self._entries = np.arange(0, num_nodes, int(np.sqrt(num_nodes)))

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and distances of each query's approximate ``k`` nearest centroids.

        Beam search runs on all queries in lockstep, expanding the nodes newly added to each beam.
        """
        visited = np.zeros((len(queries), len(self.centroids)), bool)
        visited[:, self._entries] = True
        frontier_query, frontier_node = np.nonzero(visited)
        beams = frontier_query[:0], frontier_node[:0], np.empty(0)
        while len(frontier_node):
            candidates = (
                frontier_query,
                frontier_node,
                paired_distances(
                    queries, frontier_query, self.centroids, frontier_node
                ),
            )
            query, node, distance = map(np.append, beams, candidates)
            order = np.lexsort((distance, query))
            order = order[places(np.bincount(query))[1] < max(k, _MIN_BEAM_WIDTH)]
            added, beams = order[order >= len(beams[0])], (
                query[order],
                node[order],
                distance[order],
            )
            source, edge_offset = places(np.diff(self._first_link)[node[added]])
            neighbours = self._links[
                self._first_link[node[added]][source] + edge_offset
            ]
            flat_idx = query[added][source] * len(self.centroids) + neighbours
            frontier_query, frontier_node = np.divmod(
                np.unique(flat_idx[~visited.flat[flat_idx]]), len(self.centroids)
            )
            visited[frontier_query, frontier_node] = True
        return tuple(column.reshape(len(queries), -1)[:, :k] for column in beams[1:])

    def assign(
        self, vectors: np.ndarray, replicas: int, border: float
    ) -> tuple[np.ndarray, ...]:
        """Assign each vector to its nearest centroid, then to up to ``replicas - 1`` others.

        A vector is replicated to another centroid if its distance to the hyperplane bisecting that
        centroid and the nearest one is at most ``border`` times the distance between the two.
        Returns parallel arrays of vector indices and centroid IDs.
        """
        ids, sq_dists = map(
            np.concatenate, zip(*self._nearest(vectors, replicas), strict=True)
        )
        centroid_dists = [
            paired_distances(self.centroids, ids[:, 0], self.centroids, other_ids)
            for other_ids in ids.T
        ]
        is_assigned = (
            sq_dists - sq_dists[:, :1] <= 2 * border * np.square(centroid_dists).T
        )
        is_assigned[:, 0] = True
        return np.nonzero(is_assigned)[0], ids[is_assigned]

    def _nearest(
        self, vectors: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of exact ``k`` nearest centroid IDs and squared distances, nearest first."""
        k = min(k, len(self.centroids))
        for _, sq_dists in squared_distances(vectors, self.centroids):
            ids = np.argpartition(sq_dists, k - 1, axis=1)[:, :k]
            ids = np.take_along_axis(
                ids, np.take_along_axis(sq_dists, ids, 1).argsort(axis=1), 1
            )
            yield ids, np.take_along_axis(sq_dists, ids, 1)
