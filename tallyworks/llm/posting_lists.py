"""One shard of the vector index: its cells divided into posting lists, and queries answered."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyworks.llm.arrays import begins_run, from_bytes, offsets_of, places
from tallyworks.llm.centroids import (
    balanced_clusters,
    paired_distances,
    squared_distances,
)

# Query ids, vector ids and their distances.
Found = tuple[np.ndarray, np.ndarray, np.ndarray]

_PAIRS_AT_ONCE = 1 << 18
# A matrix product picks the contenders, with this much room for its rounding. Their distances are
# then worked out from the differences, so equal vectors tie exactly.
_ROUNDING = 1e-12


def matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """The vectors in a column whose rows each hold one or several, end to end."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)


def divide(postings: pa.RecordBatch, list_size: int) -> list[pa.Array]:
    """Balanced lists of one cell's distinct postings: their ``centroid``, ``ids``, ``vector``."""
    dimensions = len(postings["vector"][0])
    ids = postings["ids"].flatten().to_numpy()
    vectors = matrix(postings["vector"], dimensions)
    rows = np.column_stack([ids, vectors.view(np.int64)])
    coded = from_bytes(
        rows.ravel(), np.arange(len(ids) + 1) * rows.shape[1]
    ).dictionary_encode()
    distinct = np.unique(coded.indices.to_numpy(), return_index=True)[1]
    centroids, homes = balanced_clusters(
        vectors[distinct], -(-len(distinct) // list_size)
    )
    order = distinct[np.argsort(homes, kind="stable")]
    bounds = offsets_of(np.bincount(homes))
    return [
        pa.ListArray.from_arrays(
            np.arange(len(bounds)) * dimensions, centroids.ravel()
        ),
        pa.ListArray.from_arrays(bounds, ids[order]),
        pa.ListArray.from_arrays(
            bounds * dimensions, postings["vector"].take(order).flatten()
        ),
    ]


class Shard:
    """Posting lists in memory."""

    def __init__(self, lists: pa.RecordBatch) -> None:
        self._dimensions = len(lists["centroid"][0])
        self._cells, self._ids = (
            lists[name].flatten().to_numpy() for name in ("cells", "ids")
        )
        self._centroids = matrix(lists["centroid"], self._dimensions)
        self._vectors = matrix(lists["vector"], self._dimensions)
        self._norms = np.einsum("ij,ij->i", self._vectors, self._vectors)
        self._offsets = offsets_of(lists["ids"].value_lengths().to_numpy())

    def lists_read(self, queries: pa.RecordBatch) -> np.ndarray:
        """Whether each list's centroid is within each query's limit for the list's cell."""
        row, _ = places(queries["cells"].value_lengths().to_numpy())
        cells = queries["cells"].flatten().to_numpy()
        first, last = (edge(np.append(cells, self._cells)) for edge in (np.min, np.max))
        limits = np.full((last - first + 1, len(queries)), -1.0)
        limits[cells - first, row] = np.square(queries["limits"].flatten().to_numpy())
        blocks = squared_distances(
            self._centroids, matrix(queries["vector"], self._dimensions)
        )
        return np.concatenate(
            [away <= limits[self._cells[at] - first] for at, away in blocks]
        )

    def answer(
        self, queries: pa.RecordBatch, k: int, reads: np.ndarray | None = None
    ) -> Found:
        """Each query's ``k`` nearest vectors on the lists that it ``reads``, by default on all."""
        ids = queries["ids"].flatten().to_numpy()
        vectors = matrix(queries["vector"], self._dimensions)
        reads = np.ones((len(self._cells), len(ids)), bool) if reads is None else reads
        least, nearest = self._nearest_on_each_list(vectors, reads)

        # The best of the lists' nearest vectors bound how far any of a query's results can be.
        leading = np.argsort(least, axis=0)[: 2 * k].ravel()
        query = np.resize(np.arange(len(ids)), len(leading))
        leads = query, nearest[leading, query], least[leading, query]
        query, _, squares = best(
            *(column[leads[1] != ids[query]] for column in leads), k
        )
        bars = np.full(len(ids), np.inf)
        is_last = places(np.bincount(query))[1] == k - 1
        bars[query[is_last]] = squares[is_last]
        number, query = np.nonzero(
            reads & ~(least > bars + _ROUNDING * (bars + self._norms.max()))
        )

        sizes = np.diff(self._offsets)[number]
        found = [(ids[:0], ids[:0], np.empty(0))]
        starts = np.flatnonzero(begins_run(np.cumsum(sizes) // _PAIRS_AT_ONCE))
        for start, end in pairwise([*starts, len(sizes)]):
            pair, step = places(sizes[start:end])
            asking, held = (
                query[start + pair],
                self._offsets[number[start + pair]] + step,
            )
            asking, held = (
                rows[ids[asking] != self._ids[held]] for rows in (asking, held)
            )
            scores = paired_distances(vectors, asking, self._vectors, held)
            found.append(best(ids[asking], self._ids[held], scores, k))
        return best(*map(np.concatenate, zip(*found, strict=True)), k)

    def _nearest_on_each_list(self, queries: np.ndarray, reads: np.ndarray) -> tuple:
        """The squared distance and id of each list's nearest vector to each query that reads it."""
        least = np.full(reads.shape, np.inf)
        nearest = np.zeros(reads.shape, np.int64)
        for number in np.flatnonzero(reads.any(axis=1)):
            rows = np.flatnonzero(reads[number])
            on = slice(*self._offsets[number : number + 2])
            squares = self._norms[on] - 2 * (queries[rows] @ self._vectors[on].T)
            least[number, rows] = squares.min(axis=1)
            nearest[number, rows] = self._ids[on][squares.argmin(axis=1)]
        return least + np.einsum("ij,ij->i", queries, queries), nearest


def best(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> Found:
    """Each query's ``k`` best ids in order, each at its least score."""
    order = np.lexsort((scores, ids, queries))
    order = order[begins_run(queries[order], ids[order])]
    order = order[np.lexsort((scores[order], queries[order]))]
    _, position = places(np.unique(queries[order], return_counts=True)[1])
    order = order[position < k]
    return queries[order], ids[order], scores[order]
