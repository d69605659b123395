"""Distributed connected components for graphs too large for a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.documents import salted_left_join
from tallyworks.session import materialize

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_AT_ONCE = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its connected component.

    Input edges must point from a ``node`` to a smaller ``root``. Alternates partition-local
    union-find with pointer jumping until every component is a star. The minimum node of each
    component has no output row.
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        sorted_edges = edges.repartition("node").sortWithinPartitions("node")
        merged = materialize(sorted_edges.mapInArrow(_merge_locally, EDGE_SCHEMA))
        if _is_star_forest(merged):
            return merged
        parents = merged.groupBy("node").agg(F.min("root")).toDF("root", "above")
        joined = salted_left_join(merged, parents, "root", spread_by="node")
        edges = materialize(
            joined.select("node", F.coalesce("above", "root").alias("root"))
        )
    return edges


class UnionFind:
    """Vectorized union-find over a fixed set of nodes."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes, self._number = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def connect(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add edges, given as indices into the ``nodes`` array passed to the constructor."""
        left = self._roots[self._number[left]]
        right = self._roots[self._number[right]]
        while (disjoint := left != right).any():
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents
            left = self._roots[left]
            right = self._roots[right]

    def stars(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its component's minimum, sorted by node."""
        is_non_root = self._roots != np.arange(len(self._nodes))
        roots = self._nodes[self._roots[is_non_root]]
        return pa.record_batch({"node": self._nodes[is_non_root], "root": roots})


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that each node has at most one outgoing edge and that roots have none."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, has_root)")
    degrees = endpoints.groupBy("id").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("edges")
    )
    return degrees.filter("has_root = 1 AND edges > 1").count() == 0


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into stars in bounded chunks. The input must be sorted by node."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= EDGES_AT_ONCE:
            stars = _contract_to_stars(buffered)
            # Carry over the last node, since the next batch may contain more of its edges.
            buffered = [stars[-1:]]
            yield stars[:-1]
    if buffered:
        yield _contract_to_stars(buffered)


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[name].to_numpy() for name in ("node", "root") for batch in batches]
    )
    union_find = UnionFind(endpoints)
    union_find.connect(*np.arange(len(endpoints)).reshape(2, -1))
    return union_find.stars()
