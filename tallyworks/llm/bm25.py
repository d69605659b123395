"""A BM25 inverted index with batched block-max WAND search.

Each term has a posting list, sorted by item, with the term's weight in every item containing it.
The maximum weight is stored per list and per block. A search keeps one cursor per query term. It
advances to the pivot, the first item where the list maxima could sum to the threshold. The pivot
is scored only if the block maxima also reach the threshold; otherwise the blocks are skipped.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyworks.llm.arrays import run_start_mask, places

K1 = 1.2
B = 0.75
BLOCK_POSTINGS = 16

# Allow for rounding error in long sums, so items exactly at the threshold are not missed.
_THRESHOLD_WITH_TOLERANCE = 1 - 1e-6


class CollectionStats(NamedTuple):
    """Item count, mean item length and per-term document frequency (``spread``)."""

    size: int
    mean_length: float
    spread: np.ndarray


def build_bm25_postings(
    terms: np.ndarray,
    items: np.ndarray,
    num_items: int,
    stats: CollectionStats | None = None,
) -> tuple[np.ndarray, ...]:
    """Aggregate term occurrences into postings, returned as (term, item, BM25 weight) arrays.

    Statistics come from the ``num_items`` items, unless ``stats`` describes a larger collection.
    """
    keys, term_freq = np.unique(terms * num_items + items, return_counts=True)
    term, item = np.divmod(keys, num_items)
    lengths = np.bincount(items, minlength=num_items)
    size, mean_length, doc_freq = stats or CollectionStats(
        num_items, len(items) / num_items, np.bincount(term)
    )
    idf = np.log1p((size - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
    length_norm = K1 * (1 - B + B * lengths[item] / mean_length)
    return term, item, idf * term_freq * (K1 + 1) / (term_freq + length_norm)


class BlockMaxIndex:
    """An index of postings sorted by term and item, with a score threshold per item.

    Weights are normalized by their item's threshold, so a single threshold applies to all items.
    """

    def __init__(
        self,
        term: np.ndarray,
        item: np.ndarray,
        weight: np.ndarray,
        thresholds: np.ndarray,
    ) -> None:
        self._thresholds = thresholds
        self._end = len(thresholds)
        # Terminate each posting list with a zero-weight sentinel one past the last item.
        sizes = np.bincount(term)
        self._item = np.insert(item, np.cumsum(sizes), self._end)
        self._weight = np.insert(weight / thresholds[item], np.cumsum(sizes), 0)
        term, position = places(sizes + 1)
        self._postings = self._key(term, self._item)
        self._list_start = np.flatnonzero(position == 0)
        self._list_max = np.maximum.reduceat(self._weight, self._list_start)

        block_starts = np.flatnonzero(
            (position % BLOCK_POSTINGS == 0) | (self._item == self._end)
        )
        last_in_block = np.append(block_starts[1:], len(term)) - 1
        self._blocks, self._block_last = (
            self._postings[last_in_block],
            self._item[last_in_block],
        )
        self._block_max = np.maximum.reduceat(self._weight, block_starts)

    def search(self, query: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return (query, item, BM25 score) arrays for scores that reach the item's threshold.

        ``query`` and ``term`` are parallel arrays of IDs. Terms must be unique within a query.
        """
        results = [(query[:0], query[:0], np.empty(0))]
        item = self._item[self._list_start[term]]
        while True:
            order = np.argsort(self._key(query, item))
            query = query[order]
            term = term[order]
            item = item[order]
            pivot = self._pivots(query, term, item)
            is_active = (pivot < self._end) & (item < self._end)
            query = query[is_active]
            term = term[is_active]
            item = item[is_active]
            pivot = pivot[is_active]
            if not len(query):
                return tuple(map(np.concatenate, zip(*results, strict=True)))

            group_starts, group_idx = _group_cursors_by_query(query)
            up_to_pivot = item <= pivot
            pivot_keys = self._key(term, pivot)
            block = np.searchsorted(self._blocks, pivot_keys)
            is_candidate = (
                np.add.reduceat(self._block_max[block] * up_to_pivot, group_starts)
                >= _THRESHOLD_WITH_TOLERANCE
            )

            to_score = np.flatnonzero(up_to_pivot & is_candidate[group_idx])
            posting_idx = np.searchsorted(self._postings, pivot_keys[to_score])
            weights = self._weight[posting_idx] * (
                self._postings[posting_idx] == pivot_keys[to_score]
            )
            scores = np.bincount(group_idx[to_score], weights, len(group_starts))
            hits = group_starts[scores >= _THRESHOLD_WITH_TOLERANCE]
            scores = (
                scores[scores >= _THRESHOLD_WITH_TOLERANCE]
                * self._thresholds[pivot[hits]]
            )
            results.append((query[hits], pivot[hits], scores))

            # The upper bound cannot change until a block ends or another cursor's item is reached.
            next_boundary = np.where(up_to_pivot, self._block_last[block] + 1, item)
            next_boundary = np.minimum.reduceat(next_boundary, group_starts)
            target = np.where(
                is_candidate,
                pivot[group_starts] + 1,
                np.minimum(next_boundary, self._end),
            )
            seek_keys = self._key(term[up_to_pivot], target[group_idx[up_to_pivot]])
            item[up_to_pivot] = self._item[np.searchsorted(self._postings, seek_keys)]

    def _pivots(
        self, query: np.ndarray, term: np.ndarray, item: np.ndarray
    ) -> np.ndarray:
        """Return, for each cursor, the first item at which its query could reach the threshold."""
        group_starts, group_idx = _group_cursors_by_query(query)
        max_weights = self._list_max[term]
        upper_bounds = np.cumsum(max_weights)
        upper_bounds -= (upper_bounds - max_weights)[group_starts][group_idx]
        return np.minimum.reduceat(
            np.where(upper_bounds >= _THRESHOLD_WITH_TOLERANCE, item, self._end),
            group_starts,
        )[group_idx]

    def _key(self, prefix: np.ndarray, item: np.ndarray) -> np.ndarray:
        return prefix * (self._end + 1) + item


def _group_cursors_by_query(query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset of each query's cursors and the group index of each cursor."""
    is_group_start = run_start_mask(query)
    return np.flatnonzero(is_group_start), np.cumsum(is_group_start) - 1
