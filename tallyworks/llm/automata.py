"""Batched construction, union and composition of weighted acyclic automata over words.

An automaton maps word sequences to positive weights. A sequence's weight is stored on the last arc
of its path; arcs that end no sequence have weight 0. Automata are deterministic, and states at the
same depth with identical arcs are merged, so common prefixes and suffixes are stored once.
Every operation is vectorized and advances all paths by one word per step.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.arrays import (
    run_start_mask,
    from_bytes,
    counts_to_offsets,
    places,
    split_words,
    to_bytes,
)

# One automaton per row: the out-degree of each state, and each arc's word, weight and target.
AUTOMATA_SCHEMA = "fan_outs binary, words string, weights binary, targets binary"

_NO_STATE = -1


class WeightedPaths(NamedTuple):
    """Weighted word sequences, each with the index of its automaton in ``owner``.

    Each row of ``labels`` holds 1-based indices into a sorted vocabulary, padded with 0.
    """

    owner: np.ndarray
    labels: np.ndarray
    weight: np.ndarray

    def take(self, selection: np.ndarray) -> WeightedPaths:
        """Select paths by index array or boolean mask."""
        return WeightedPaths(*(column[selection] for column in self))

    def in_order(self, merge: np.ufunc = np.add) -> WeightedPaths:
        """Sort by owner and labels, merging the weights of duplicate paths."""
        keys = to_sort_keys(np.column_stack([self.owner, self.labels]))
        order = np.argsort(keys, kind="stable")
        group_starts = np.flatnonzero(run_start_mask(keys[order]))
        return self.take(order[group_starts])._replace(
            weight=merge.reduceat(self.weight[order], group_starts)
        )


def to_sort_keys(labels: np.ndarray) -> np.ndarray:
    """Encode rows of labels as byte strings that preserve lexicographic order."""
    return np.ascontiguousarray(labels, ">u4").view(f"S{4 * labels.shape[1]}").ravel()


def dictionary_encode_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary in byte order and the 1-based label of each input word."""
    encoded = words.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    labels = np.empty(len(order), np.int32)
    labels[order] = np.arange(1, len(order) + 1)
    return encoded.dictionary.take(order), labels[encoded.indices.to_numpy()]


class PathTree:
    """A trie of distinct paths, built one level at a time, with one root per owner."""

    def __init__(self) -> None:
        self._steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def grow(
        self,
        path: np.ndarray,
        label: np.ndarray,
        weight: np.ndarray,
        merge: np.ufunc = np.add,
    ) -> np.ndarray:
        """Extend paths from the previous level, merge duplicates and return the new path IDs."""
        key = path.astype(np.int64) << 32 | label
        order = np.argsort(key)
        is_group_start = run_start_mask(key[order])
        merged = merge.reduceat(weight[order], np.flatnonzero(is_group_start))
        self._steps.append(
            (path[order[is_group_start]], label[order[is_group_start]], merged)
        )
        key[order] = np.cumsum(is_group_start) - 1
        return key

    def spell(self, least: int = 1) -> WeightedPaths:
        """Return the sorted paths of any length whose weight is at least ``least``."""
        width = max(len(self._steps), 1)
        results = [
            (
                np.empty(0, np.int64),
                np.empty((0, width), np.int32),
                np.empty(0, np.int64),
            )
        ]
        for depth, (_, _, weight) in enumerate(self._steps):
            path = selected = np.flatnonzero(weight >= least)
            labels = np.zeros((len(path), width), np.int32)
            for step in range(depth, -1, -1):
                parent, label, _ = self._steps[step]
                labels[:, step], path = label[path], parent[path]
            results.append((path, labels, weight[selected]))
        return WeightedPaths(
            *map(np.concatenate, zip(*results, strict=True))
        ).in_order()


@dataclass(frozen=True)
class Automata:
    """A batch of automata that share a vocabulary.

    Each automaton occupies a contiguous range of states, beginning with its start state. The arcs
    of state ``s`` span ``first_arc[s]`` to ``first_arc[s + 1]`` and are sorted by label.
    """

    vocabulary: pa.Array
    starts: np.ndarray
    first_arc: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    target: np.ndarray

    @classmethod
    def build(cls, vocabulary: pa.Array, paths: WeightedPaths) -> Automata:
        """Build one automaton per owner from sorted, deduplicated paths.

        Uses the incremental construction of Daciuk, Mihov, Watson and Watson (2000): a path adds
        arcs only after the prefix it shares with the previous path, and a finalized state is
        replaced by an equivalent one from the register. States are finalized deepest first.
        """
        owner, labels, weight = paths
        lengths = np.count_nonzero(labels, axis=1)
        is_new_prefix = [run_start_mask(owner)]
        for column in labels.T:
            is_new_prefix.append(is_new_prefix[-1] | run_start_mask(column))
        levels, num_registered = [], 0
        next_state = np.full(len(owner), _NO_STATE)
        for depth in reversed(range(labels.shape[1])):
            arc_paths = np.flatnonzero(is_new_prefix[depth + 1] & (lengths > depth))
            final_weight = weight[arc_paths] * (lengths[arc_paths] == depth + 1)
            arcs = np.column_stack(
                [
                    owner[arc_paths],
                    labels[arc_paths, depth],
                    final_weight,
                    next_state[arc_paths],
                ]
            )
            # An unregistered state is identified by the index of the first path through it.
            source = np.maximum.accumulate(
                np.arange(len(owner)) * is_new_prefix[depth]
            )[arc_paths]
            offsets = np.append(np.flatnonzero(run_start_mask(source)), len(arc_paths))
            state = (
                from_bytes(arcs.ravel(), 4 * offsets)
                .dictionary_encode()
                .indices.to_numpy()
            )
            is_new_state = run_start_mask(np.maximum.accumulate(state))
            levels.append(
                (
                    np.diff(offsets)[is_new_state],
                    arcs[np.repeat(is_new_state, np.diff(offsets))],
                )
            )
            next_state = np.full(len(owner), _NO_STATE)
            next_state[source[offsets[:-1]]] = num_registered + state
            num_registered += int(is_new_state.sum())
        fan_outs, arcs = map(np.concatenate, zip(*levels, strict=True))
        return cls._grouped_by_owner(vocabulary, fan_outs, arcs)

    @classmethod
    def _grouped_by_owner(
        cls, vocabulary: pa.Array, fan_outs: np.ndarray, arcs: np.ndarray
    ) -> Automata:
        """Renumber states to be contiguous per owner, in reverse registration order."""
        first_arc = counts_to_offsets(fan_outs)[:-1]
        owner = arcs[first_arc, 0]
        order = np.argsort(-owner, kind="stable")[::-1]
        new_state_ids = np.append(np.argsort(order), _NO_STATE)
        state, arc_offset = places(fan_outs[order])
        _, label, weight, target = arcs[first_arc[order][state] + arc_offset].T
        starts = np.flatnonzero(run_start_mask(owner[order]))
        first_arc = counts_to_offsets(fan_outs[order])
        return cls(vocabulary, starts, first_arc, label, weight, new_state_ids[target])

    @classmethod
    def from_rows(cls, rows: pa.RecordBatch) -> Automata:
        """Deserialize automata from rows with the ``AUTOMATA_SCHEMA`` columns."""
        fan_outs, byte_offsets = to_bytes(rows["fan_outs"])
        words, arc_offsets = split_words(rows["words"])
        vocabulary, label = dictionary_encode_words(words)
        starts = byte_offsets[:-1] // 4
        local_target = to_bytes(rows["targets"])[0].view("<i4")
        target = np.where(
            local_target > 0,
            local_target + np.repeat(starts, np.diff(arc_offsets)),
            _NO_STATE,
        )
        weight = to_bytes(rows["weights"])[0].view("<i8")
        return cls(
            vocabulary,
            starts,
            counts_to_offsets(fan_outs.view("<i4")),
            label,
            weight,
            target,
        )

    def to_columns(self) -> list[pa.Array]:
        """Serialize to ``AUTOMATA_SCHEMA`` columns, with one self-contained row per automaton."""
        state_offsets = np.append(self.starts, len(self.first_arc) - 1)
        arc_offsets = self.first_arc[state_offsets]
        words = self.vocabulary.cast(pa.string()).take(self.label - 1)
        # No arc targets a start state, so 0 can serve as the sentinel for "no target".
        local_target = np.maximum(
            self.target - np.repeat(self.starts, np.diff(arc_offsets)), 0
        )
        return [
            from_bytes(np.diff(self.first_arc).astype("<i4"), state_offsets),
            pc.binary_join(pa.ListArray.from_arrays(arc_offsets, words), " "),
            from_bytes(self.weight.astype("<i8"), arc_offsets),
            from_bytes(local_target.astype("<i4"), arc_offsets),
        ]

    def only(self, selection: np.ndarray) -> Automata:
        """Return a view of the selected automata. It can be queried but must not be serialized."""
        return replace(self, starts=self.starts[selection])

    def union(self, merge: np.ufunc = np.add, least: int = 1) -> WeightedPaths:
        """Return the paths accepted by any automaton, with a merged weight of at least ``least``.

        All automata are traversed in lockstep, merging arcs that extend the same path with the
        same label.
        """
        tree = PathTree()
        state = self.starts
        path = np.zeros(len(self.starts), np.int64)
        while len(state):
            source_idx, arc = self._arcs_of(state)
            path = tree.grow(path[source_idx], self.label[arc], self.weight[arc], merge)
            has_target = self.target[arc] != _NO_STATE
            state = self.target[arc[has_target]]
            path = path[has_target]
        return tree.spell(least)

    def compose(self, transducer: Automata) -> WeightedPaths:
        """Return each automaton's paths that ``transducer`` accepts, with the transducer's weights.

        ``transducer`` must be a single automaton over the same vocabulary. Only state pairs that
        are reachable by the same word sequence are visited.
        """
        tree = PathTree()
        state = self.starts
        path = np.arange(len(self.starts))
        transducer_state = np.repeat(transducer.starts, len(state))
        while len(transducer_state):
            source_idx, arc = self._arcs_of(state)
            is_match, transducer_arc = transducer._follow(
                transducer_state[source_idx], self.label[arc]
            )
            source_idx = source_idx[is_match]
            arc = arc[is_match]
            weight = transducer.weight[transducer_arc] * (self.weight[arc] > 0)
            path = tree.grow(path[source_idx], self.label[arc], weight)
            state = self.target[arc]
            transducer_state = transducer.target[transducer_arc]
            has_target = (state != _NO_STATE) & (transducer_state != _NO_STATE)
            state = state[has_target]
            transducer_state = transducer_state[has_target]
            path = path[has_target]
        return tree.spell()

    def weigh(self, labels: np.ndarray) -> np.ndarray:
        """Look up the weight of each row of labels in a single automaton, or 0 if not accepted."""
        weights = np.zeros(len(labels), np.int64)
        state = np.repeat(self.starts, len(labels))
        row = np.arange(len(state))
        lengths = np.count_nonzero(labels, axis=1)
        for depth in range(labels.shape[1]):
            is_match, arc = self._follow(state, labels[row, depth])
            row, state = row[is_match], self.target[arc]
            weights[row] = self.weight[arc] * (lengths[row] == depth + 1)
        return weights

    def _arcs_of(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (index into ``state``, arc index) arrays covering all outgoing arcs."""
        source_idx, arc_offset = places(
            self.first_arc[state + 1] - self.first_arc[state]
        )
        return source_idx, self.first_arc[state][source_idx] + arc_offset

    def _follow(
        self, state: np.ndarray, label: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the (state, label) pairs that have an arc, and the matching arcs."""
        arc_keys = np.append(
            places(np.diff(self.first_arc))[0] << 32 | self.label, 2**63 - 1
        )
        lookup_keys = state << 32 | label
        arc = np.searchsorted(arc_keys, lookup_keys)
        is_match = arc_keys[arc] == lookup_keys
        return is_match, arc[is_match]
