"""Collocation mining: find phrases whose subphrases co-occur more often than expected by chance.

Counts are stored as one transducer per prefix range (see ``ngram_counts``). A phrase's subphrases
can belong to other ranges, so each range builds an automaton of the subphrases it needs and
partitions it by destination range. The destination composes the request with its transducer and
returns the result. A subphrase shared by a million phrases is thus requested only once per range,
and no join has a hot key.

A request weights each subphrase by the maximum count of any phrase that needs it. A range can
therefore use the same requests to detect which of its phrases rarely occur outside a longer one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import counts_to_offsets, places
from tallyworks.llm.automata import AUTOMATA_SCHEMA, Automata, WeightedPaths
from tallyworks.llm.ngram_counts import (
    RANGE_BYTES,
    SHARD_BYTES,
    NgramCounts,
    count_ngrams,
    decode_language,
)
from tallyworks.llm.workers import map_batches, map_groups
from tallyworks.operators.frames import number_rows
from tallyworks.session import materialize

MAX_WORDS = 5
MIN_COUNT = 100

_COUNTS, _REQUEST, _REPLY, _ENCLOSING = range(4)
_MESSAGE_SCHEMA = f"kind int, sender int, range_no int, {AUTOMATA_SCHEMA}"
_PHRASE_SCHEMA = """
    language string, phrase string, a bigint, n bigint, enclosing bigint,
    firsts array<bigint>, rests array<bigint>
"""
_WEAKEST_SPLIT_EXPR = """array_min(transform(firsts, (l, k) -> struct(
    (1000 * CAST(a AS decimal(19)) * n) div (CAST(l AS decimal(19)) * rests[k]) AS score,
    k + 1 AS cut, l, rests[k] AS r))) AS weakest"""


def mine_collocations(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    enclosed_percent: int = 100,
    range_bytes: int = RANGE_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Score phrases of 2 to ``max_words`` words seen at least ``min_count`` times in a ``lang``.

    ASCII letters are lowercased. Words are delimited by spaces and tabs; phrases by line breaks
    and any of '.,;:!?'. Each row has ``lang``, ``phrase``, the phrase count ``a`` and the
    language's word count ``n``. The remaining columns describe the lowest-scoring split (the first
    on ties): ``cut`` is the number of words before it, ``l`` and ``r`` are the subphrase counts,
    and ``score`` is the exact floor of 1000 * a * n / (l * r). A phrase is dropped if a longer
    frequent phrase containing it has at least ``enclosed_percent`` percent of its count.

    A null language is treated as 'und'. Null and empty texts contribute no words, and very long
    texts are counted in overlapping shards. Overlapping occurrences and duplicate rows are all
    counted. Other columns, including ``doc_id``, are ignored; empty input yields no rows.
    ``range_bytes`` and ``shard_bytes`` only control partitioning and do not affect the result.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("a phrase has at least two words and one occurrence")
    counts = count_ngrams(docs, max_words, min_count, range_bytes, shard_bytes)
    resolved = map_groups(
        _build_count_requests(counts),
        "range_no",
        counts.range_count,
        _resolve_count_requests,
        _MESSAGE_SCHEMA,
    )
    phrases = map_groups(
        resolved,
        "range_no",
        counts.range_count,
        _attach_subphrase_counts,
        _PHRASE_SCHEMA,
    )
    return (
        phrases.filter(f"enclosing = 0 OR 100 * enclosing < {enclosed_percent} * a")
        .withColumn("lang", decode_language(F.col("language")))
        .selectExpr("*", _WEAKEST_SPLIT_EXPR)
        .select("*", "weakest.*")
        .select("lang", "phrase", "a", "l", "r", "n", "score", "cut")
    )


def select_top_collocations(collocations: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` phrases per language with a ``rank`` by score, count and byte order."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    ranked = number_rows(materialize(collocations), order, "rank", within=["lang"])
    return ranked.filter(F.col("rank") <= top_k)


def _build_count_requests(counts: NgramCounts) -> DataFrame:
    """Return each range's transducer and its count requests to the ranges with its subphrases."""
    get_ranges = counts.ranges

    def build_requests(batch):
        for row in range(len(batch)):
            transducer = Automata.from_rows(batch[row : row + 1])
            phrases = _extract_phrases(transducer)
            phrase_idx, prefixes, suffixes = _enumerate_splits(phrases.labels)
            labels = np.concatenate([prefixes, suffixes, _prefix_keys(prefixes, 0)])
            weight = np.tile(phrases.weight[phrase_idx], 3)
            subphrases = WeightedPaths(np.zeros_like(weight), labels, weight).in_order(
                np.maximum
            )
            requests_by_range = get_ranges().divide(transducer.vocabulary, subphrases)
            yield _build_messages(
                _REQUEST, batch["range_no"][row].as_py(), *requests_by_range
            )

    local_counts = counts.transducers.selectExpr(
        f"{_COUNTS} AS kind", "range_no AS sender", "*"
    )
    return local_counts.union(
        map_batches(counts.transducers, build_requests, _MESSAGE_SCHEMA)
    )


def _resolve_count_requests(
    number: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Compose a range's incoming requests with its transducer and emit enclosing-phrase counts."""
    rows = pa.concat_batches(list(batches))
    automata = Automata.from_rows(rows)
    is_transducer = rows["kind"].to_numpy() == _COUNTS
    requests = automata.only(~is_transducer)
    senders = rows["sender"].to_numpy()[~is_transducer]
    matches = requests.compose(automata.only(is_transducer))
    replies = Automata.build(automata.vocabulary, matches)
    enclosing = Automata.build(automata.vocabulary, requests.union(np.maximum))
    yield rows.filter(is_transducer).columns
    yield _build_messages(
        _REPLY, number, senders[np.unique(matches.owner)], *replies.to_columns()
    )
    yield _build_messages(
        _ENCLOSING, number, [number] * len(enclosing.starts), *enclosing.to_columns()
    )


def _attach_subphrase_counts(
    _: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Decode a range's phrases to text and attach the subphrase counts for every split."""
    rows = pa.concat_batches(list(batches))
    automata = Automata.from_rows(rows)
    kind = rows["kind"].to_numpy()
    _, labels, counts = _extract_phrases(automata.only(kind == _COUNTS))
    subphrase_counts = Automata.build(
        automata.vocabulary, automata.only(kind == _REPLY).union()
    )
    lengths = np.count_nonzero(labels, axis=1) - 1
    words = automata.vocabulary.take(labels[:, 1:][labels[:, 1:] > 0] - 1)
    yield [
        automata.vocabulary.take(labels[:, 0] - 1),
        pc.binary_join(
            pa.ListArray.from_arrays(counts_to_offsets(lengths), words), " "
        ),
        counts,
        subphrase_counts.weigh(_prefix_keys(labels, 0)),
        automata.only(kind == _ENCLOSING).weigh(labels),
        *(
            pa.ListArray.from_arrays(
                counts_to_offsets(lengths - 1), subphrase_counts.weigh(keys)
            )
            for keys in _enumerate_splits(labels)[1:]
        ),
    ]


def _build_messages(
    kind: int, sender: int, receivers: np.ndarray | list, *automata: pa.Array
) -> list:
    return [[kind] * len(receivers), [sender] * len(receivers), receivers, *automata]


def _extract_phrases(transducer: Automata) -> WeightedPaths:
    paths = transducer.union()
    return paths.take(np.count_nonzero(paths.labels, axis=1) > 2)


def _enumerate_splits(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the phrase index, prefix key and suffix key for each split of each phrase, in order."""
    phrase_idx, split_idx = places(np.count_nonzero(keys, axis=1) - 2)
    keys, prefix_length, width = keys[phrase_idx], split_idx[:, None] + 1, keys.shape[1]
    suffix_columns = np.where(np.arange(width) > 0, np.arange(width) + prefix_length, 0)
    suffixes = np.take_along_axis(
        np.pad(keys, [(0, 0), (0, width)]), suffix_columns, axis=1
    )
    return phrase_idx, _prefix_keys(keys, prefix_length), suffixes


def _prefix_keys(keys: np.ndarray, num_words: np.ndarray | int) -> np.ndarray:
    return keys * (np.arange(keys.shape[1]) <= num_words)
