"""Hamming-distance self-join of 64-bit fingerprints using a hierarchical Gray-order index.

Neighbours in Gray order differ in few bits, so consecutive sorted fingerprints share many. Each
index node stores the bits common to all fingerprints below it: a *mask* of their positions and a
*pattern* of their values. The join traverses node pairs top-down. Each level adds bits to the masks,
tightening the lower bound on the distance; once it exceeds the limit, the subtree pair is pruned.

Two fingerprints within distance d differ in at most d // 2 bits in one of their halves. The index is
therefore built for two rotations (the ``turn`` column), one with each half leading the sort order,
and also prunes pairs that exceed this bound in the leading half. This loses no matches and prunes
much closer to the root.

The sorted fingerprints are split into fixed-size *pages*, regardless of skew. Spark joins traverse
the levels above the pages, and a single task traverses the levels within each page pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.components import EDGE_SCHEMA, UnionFind
from tallyworks.operators.frames import number_rows
from tallyworks.session import materialize

PAGE_SIZE = 1 << 16

_HALF_BITS = 32
_UPPER_FANOUT = 16
_LOWER_FANOUT = 4
_PAIR_BATCH_SIZE = 1 << 13


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges that span the connected components of the ``fingerprint`` similarity graph.

    Fingerprints are adjacent if their Hamming distance is at most ``max_distance``. Each page pair
    emits at most one edge per fingerprint, however dense the graph is.
    """
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    count = max(distinct.count(), 1)
    rotated = f"shiftleft(fingerprint, {_HALF_BITS}) | shiftrightunsigned(fingerprint, {_HALF_BITS})"
    leaves = distinct.selectExpr(
        f"posexplode(array(fingerprint, {rotated})) AS (turn, pattern)"
    )
    leaves = number_rows(
        leaves.withColumn("rank", gray_rank("pattern")), ["turn", "rank"]
    )
    leaves = leaves.withColumn("node", (F.col("sort_no") - 1) % count).withColumn(
        "mask", F.lit(-1)
    )
    ranks = F.sort_array(F.collect_list("rank")).alias("ranks")
    pages = materialize(_build_parent_nodes(leaves, page_size, ranks))

    pairs = _find_candidate_page_pairs(
        pages.drop("ranks"), -(-count // page_size), max_distance
    )
    for side in ("a", "b"):
        side_pages = pages.selectExpr(
            "turn", f"node AS {side}", f"ranks AS {side}_ranks"
        )
        pairs = pairs.join(side_pages.hint("merge"), ["turn", side])
    return pairs.mapInArrow(
        partial(_find_page_edges, max_distance=max_distance), EDGE_SCHEMA
    )


def gray_rank(code: Column | str) -> Column:
    """Decode a 64-bit reflected Gray code to its rank, reinterpreted as a signed bigint."""
    return F.aggregate(
        F.lit([1, 2, 4, 8, 16, 32]),
        code,
        lambda acc, shift: acc.bitwiseXOR(
            F.call_function("shiftrightunsigned", acc, shift)
        ),
    )


def _build_parent_nodes(
    nodes: DataFrame, fanout: int, *extra_aggs: Column
) -> DataFrame:
    """Aggregate every ``fanout`` consecutive nodes into a parent that stores their common bits."""
    return nodes.groupBy("turn", F.expr(f"node div {fanout}").alias("node")).agg(
        F.expr("bit_and(mask) & ~(bit_and(pattern) ^ bit_or(pattern))").alias("mask"),
        F.bit_and("pattern").alias("pattern"),
        *extra_aggs,
    )


def _find_candidate_page_pairs(
    pages: DataFrame, num_nodes: int, max_distance: int
) -> DataFrame:
    """Return each rotation's page pairs (``a`` <= ``b``) that survive pruning on common bits."""
    levels = [pages]
    while num_nodes > _UPPER_FANOUT:
        levels.append(materialize(_build_parent_nodes(levels[-1], _UPPER_FANOUT)))
        num_nodes = -(-num_nodes // _UPPER_FANOUT)
    diff_bits = "(a_pattern ^ b_pattern) & a_mask & b_mask"
    is_candidate = (
        f"a <= b AND bit_count({diff_bits}) <= {max_distance} AND "
        f"bit_count(shiftrightunsigned({diff_bits}, {_HALF_BITS})) <= {max_distance // 2}"
    )
    pairs = pages.filter("node = 0").selectExpr("turn", "node AS a", "node AS b")
    for level in reversed(levels):
        for side in ("a", "b"):
            children = level.selectExpr(
                "turn",
                f"node div {_UPPER_FANOUT} AS parent",
                f"node AS {side}",
                f"mask AS {side}_mask",
                f"pattern AS {side}_pattern",
            )
            pairs = pairs.withColumnRenamed(side, "parent").join(
                children, ["turn", "parent"]
            )
            pairs = pairs.drop("parent")
        pairs = pairs.filter(is_candidate).select("turn", "a", "b")
    return pairs


class _TreeLevel(NamedTuple):
    """One tree level within a page. Each array column holds the children of one parent."""

    size: int
    masks: np.ndarray
    patterns: np.ndarray


def _find_page_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            ranks = (
                batch[name][row].values.to_numpy() for name in ("a_ranks", "b_ranks")
            )
            left, right = (r.view(np.uint64) ^ (r.view(np.uint64) >> 1) for r in ranks)
            codes = np.concatenate([left, right])
            if batch["turn"][row].as_py():
                codes = codes << _HALF_BITS | codes >> _HALF_BITS
            union_find = UnionFind(codes.view(np.int64))
            same_page = batch["a"][row] == batch["b"][row]
            for a, b in find_close_pairs(left, right, max_distance, same_page):
                union_find.connect(a, len(left) + b)
            yield union_find.stars()


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int, same_page: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs within both the overall and leading-half Hamming bounds."""
    depth = 1
    while _LOWER_FANOUT**depth < max(len(left), len(right)):
        depth += 1
    levels = list(
        zip(
            _build_tree_levels(left, depth),
            _build_tree_levels(right, depth),
            strict=True,
        )
    )
    stack = [(depth, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        height, a, b = stack.pop()
        if not height:
            yield a, b
            continue
        a_level, b_level = levels[height - 1]
        diff_bits = a_level.patterns.take(a, axis=1)[:, None] ^ b_level.patterns.take(
            b, axis=1
        )
        diff_bits &= a_level.masks.take(a, axis=1)[:, None] & b_level.masks.take(
            b, axis=1
        )
        is_close = np.bitwise_count(diff_bits) <= max_distance
        is_close &= np.bitwise_count(diff_bits >> _HALF_BITS) <= max_distance // 2
        a_child, b_child, pair_idx = np.nonzero(is_close)
        a = a[pair_idx] * _LOWER_FANOUT + a_child
        b = b[pair_idx] * _LOWER_FANOUT + b_child
        is_valid = (
            (a < a_level.size) & (b < b_level.size) & ((a <= b) | (not same_page))
        )
        a, b = a[is_valid], b[is_valid]
        for start in range(0, len(a), _PAIR_BATCH_SIZE):
            stack.append(
                (height - 1, a[start:][:_PAIR_BATCH_SIZE], b[start:][:_PAIR_BATCH_SIZE])
            )


def _build_tree_levels(codes: np.ndarray, depth: int) -> Iterator[_TreeLevel]:
    """Yield a page's tree levels bottom-up, padding the last parent by repeating the last node."""
    masks, patterns = ~np.zeros_like(codes), codes
    for _ in range(depth):
        size = len(patterns)
        masks, patterns = (
            np.pad(values, (0, -size % _LOWER_FANOUT), "edge")
            .reshape(-1, _LOWER_FANOUT)
            .T.copy()
            for values in (masks, patterns)
        )
        yield _TreeLevel(size, masks, patterns)
        and_bits = np.bitwise_and.reduce(patterns)
        or_bits = np.bitwise_or.reduce(patterns)
        masks, patterns = np.bitwise_and.reduce(masks) & ~(and_bits ^ or_bits), and_bits
