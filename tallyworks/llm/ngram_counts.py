"""Exact counts of a corpus's frequent n-grams, stored as one count transducer per prefix range.

An n-gram's *key* is its language followed by its words; the language-only key holds the total word
count. Keys are partitioned into *prefix ranges* of roughly equal size, so a frequent language or
word can span several ranges. Each text shard sorts its n-grams and builds one automaton per range.
Each range's automata are then unioned, summing their weights. With very many ranges, a shard's
automata would be nearly empty, so it builds them for wide spans of ranges instead, and intermediate
stages union these and partition them further.

Unigrams and bigrams are counted first. A longer n-gram is at most as frequent as any of its
bigrams, so a second pass builds only those whose bigrams all pass a Bloom filter of the frequent
ones. The filter and the sample used for range bounds have bounded sizes; they reduce and distribute
work without affecting the counts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    run_start_mask,
    from_bytes,
    counts_to_offsets,
    places,
    to_bytes,
)
from tallyworks.llm.automata import (
    AUTOMATA_SCHEMA,
    Automata,
    WeightedPaths,
    PathTree,
    dictionary_encode_words,
    to_sort_keys,
)
from tallyworks.llm.hash_filter import BloomFilter, combine_hashes
from tallyworks.llm.workers import map_batches, map_groups, broadcast_value
from tallyworks.operators.frames import number_rows
from tallyworks.session import materialize

SHARD_BYTES = 4 << 20
RANGE_BYTES = 8 << 20
MAX_RANGES = 1 << 20
TRANSDUCER_SCHEMA = f"range_no int, {AUTOMATA_SCHEMA}"

# Segment delimiters, which n-grams never cross, and delimiters that only separate words.
_BREAKS, _GAPS = b".,;:!?\n\x0b\x0c\r", b" \t"
_WORD_BYTE_PATTERN = b"[^" + _BREAKS + _GAPS + b"]"
_IN_WORD, _GAP, _BREAK = range(3)
_BYTE_CLASSES = bytes(
    _BREAK if byte in _BREAKS else _GAP * (byte in _GAPS) for byte in range(256)
)
_SAMPLES_PER_RANGE = 32
_SAMPLE_CHARACTERS = 48
_FAN_OUT = 512
_UNION_AFTER_BYTES = 32 << 20


def decode_language(symbol: Column) -> Column:
    """Decode the language from the first token of a key."""
    return F.unhex(F.substr(symbol, F.lit(2))).cast("string")


class PrefixRanges:
    """Range partitioner given the start key of each range but the first. Any sorted keys work."""

    def __init__(self, start_keys: pa.ListArray) -> None:
        vocabulary, labels = dictionary_encode_words(start_keys.flatten())
        self._words = vocabulary.cast(pa.binary()).to_numpy(False)
        row_idx, position = places(start_keys.value_lengths().to_numpy())
        ranks = np.zeros((len(start_keys), position.max(initial=0) + 1), np.int32)
        ranks[row_idx, position] = 2 * labels
        self._firsts = np.unique(to_sort_keys(ranks))
        self.count = len(self._firsts) + 1

    def divide(
        self, vocabulary: pa.Array, paths: WeightedPaths, span: int = 1, sender: int = 0
    ) -> list:
        """Partition sorted paths into ``TRANSDUCER_SCHEMA`` rows, one automaton per non-empty range.

        With ``span`` above 1, each automaton covers that many ranges, and ``sender`` determines
        which range in the span it is routed to.
        """
        words = vocabulary.cast(pa.binary()).to_numpy(False)
        # Words in the start keys get even ranks; all others get the odd rank in between.
        ranks = (
            sum(np.searchsorted(self._words, words, side) for side in ("left", "right"))
            + 1
        )
        keys = to_sort_keys(np.append(0, ranks)[paths.labels])
        range_ids = (
            np.searchsorted(self._firsts, keys, "right") // span * span + sender % span
        )
        automata = Automata.build(vocabulary, paths._replace(owner=range_ids))
        return [range_ids[run_start_mask(range_ids)], *automata.to_columns()]


class NgramCounts(NamedTuple):
    """Checkpointed ``TRANSDUCER_SCHEMA`` rows and the broadcast ranges that partition them."""

    transducers: DataFrame
    ranges: Callable[[], PrefixRanges]
    range_count: int


def count_ngrams(
    docs: DataFrame,
    max_words: int,
    min_count: int,
    range_bytes: int = RANGE_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> NgramCounts:
    """Count, per ``lang``, all n-grams of ``text`` that occur at least ``min_count`` times.

    A task holds either the n-grams of ``shard_bytes`` of text, regardless of document length, or
    the distinct n-grams of one range. A range corresponds to about ``range_bytes`` of text, or more
    once ``MAX_RANGES`` is reached.
    """
    spark = docs.sparkSession
    # Hex-encode the language so that any name is a single token.
    language_expr = "concat('#', hex(ifnull(string(lang), 'und'))) AS language"
    texts = docs.selectExpr(language_expr, "string(text)")
    ranges = _compute_range_bounds(texts, max_words, range_bytes)
    broadcast_ranges = broadcast_value(spark, ranges)

    def build_automata(extract_ngrams: Callable[[_Shard], WeightedPaths]) -> DataFrame:
        def build_from_batch(batch):
            sender = batch["sender"][0].as_py()
            for shard in _iter_shards(batch, max_words, shard_bytes):
                yield broadcast_ranges().divide(
                    shard.vocabulary, extract_ngrams(shard), widest_span, sender
                )

        def merge_and_split(span, number, batches):
            automata = _merge_automata_batches(batches)
            yield broadcast_ranges().divide(
                automata.vocabulary, automata.union(), span, number
            )

        widest_span, *narrower_spans = _spans(ranges.count)
        routed_automata = map_batches(
            texts.withColumn("sender", F.spark_partition_id()),
            build_from_batch,
            TRANSDUCER_SCHEMA,
        )
        for span in narrower_spans:
            routed_automata = map_groups(
                routed_automata,
                "range_no",
                ranges.count,
                partial(merge_and_split, span),
                TRANSDUCER_SCHEMA,
            )
        return routed_automata

    def sum_by_range(automata: DataFrame) -> DataFrame:
        sum_counts = partial(_sum_range, min_count=min_count)
        return materialize(
            map_groups(
                automata, "range_no", ranges.count, sum_counts, TRANSDUCER_SCHEMA
            )
        )

    transducers = sum_by_range(build_automata(_Shard.words_and_pairs))
    if max_words > 2:
        bigram_filter = broadcast_value(
            spark,
            BloomFilter.of(map_batches(transducers, _hash_bigrams, "hash bigint")),
        )
        higher_order_automata = build_automata(
            lambda shard: shard.longer_ngrams(max_words, bigram_filter())
        )
        transducers = sum_by_range(transducers.union(higher_order_automata))
    return NgramCounts(transducers, broadcast_ranges, ranges.count)


def _spans(num_ranges: int) -> list[int]:
    """Return the number of ranges per automaton at each stage, limiting each task's fan-out."""
    spans = [1]
    while spans[0] * _FAN_OUT < num_ranges:
        spans.insert(0, spans[0] * _FAN_OUT)
    return spans


def _compute_range_bounds(
    texts: DataFrame, max_words: int, range_bytes: int
) -> PrefixRanges:
    """Compute range bounds as quantiles of keys sampled at evenly spaced positions.

    Every core gets a range if there are enough keys.
    """
    sample_interval = max(range_bytes // _SAMPLES_PER_RANGE, 1)
    positions_expr = f"if(first <= length(text), sequence(first, length(text), {sample_interval}), NULL)"
    excerpt = F.lower(F.substring("text", F.col("spot"), _SAMPLE_CHARACTERS))
    words = F.slice(
        F.regexp_extract_all(excerpt, F.lit(f"{_WORD_BYTE_PATTERN.decode()}+"), 0),
        2,
        max_words,
    )
    samples = materialize(
        texts.withColumn("first", (F.rand(1) * sample_interval).cast("int") + 1)
        .selectExpr("language", "text", f"explode({positions_expr}) AS spot")
        .select(F.array_prepend(words, F.col("language")).alias("key"), "spot")
    )
    num_samples = samples.count()
    num_cores = texts.sparkSession.sparkContext.defaultParallelism
    step = (
        num_samples
        // min(max(num_samples // _SAMPLES_PER_RANGE, num_cores), MAX_RANGES)
        + 1
    )
    start_keys = number_rows(samples, ["key", "spot"]).filter(
        F.col("sort_no") % step == 0
    )
    return PrefixRanges(start_keys.select("key").toArrow()["key"].combine_chunks())


class _Shard(NamedTuple):
    """A tokenized text chunk. N-grams start in the first ``own`` words; the rest are lookahead."""

    vocabulary: pa.Array
    language: np.ndarray
    word: np.ndarray
    has_next: np.ndarray
    own: int

    def words_and_pairs(self) -> WeightedPaths:
        return self._ngrams(np.arange(self.own), self.has_next, 0, 2)

    def longer_ngrams(
        self, max_words: int, bigram_filter: BloomFilter
    ) -> WeightedPaths:
        bigrams = np.column_stack([self.language, self.word, np.roll(self.word, -1)])
        has_next = self.has_next & bigram_filter.may_hold(
            _hashes(self.vocabulary, bigrams)
        )
        starts = np.flatnonzero((has_next & np.roll(has_next, -1))[: self.own])
        return self._ngrams(starts, has_next, 3, max_words)

    def _ngrams(
        self,
        positions: np.ndarray,
        has_next: np.ndarray,
        min_words: int,
        max_words: int,
    ) -> WeightedPaths:
        """Return the sorted n-gram keys that start at ``positions``, with their counts."""
        tree = PathTree()
        path = tree.grow(
            np.zeros_like(positions),
            self.language[positions],
            np.full_like(positions, min_words == 0),
        )
        for length in range(1, max_words + 1):
            path = tree.grow(
                path, self.word[positions], np.full_like(positions, length >= min_words)
            )
            path = path[has_next[positions]]
            positions = positions[has_next[positions]] + 1
        return tree.spell()


def _iter_shards(
    batch: pa.RecordBatch, max_words: int, shard_bytes: int
) -> Iterator[_Shard]:
    """Split texts into shards at word boundaries, with lookahead to complete the last n-grams."""
    data, text_offsets = to_bytes(batch["text"])
    lookahead_pattern = re.compile(
        b"(%s*+)(?:[%s]++%s++){0,%d}"
        % (_WORD_BYTE_PATTERN, _GAPS, _WORD_BYTE_PATTERN, max_words - 1)
    )
    start = 0
    while start < len(data):
        split_offset = min(start + shard_bytes, len(data))
        lookahead = lookahead_pattern.match(
            data.data,
            split_offset,
            text_offsets[np.searchsorted(text_offsets, split_offset)],
        )
        owned_bytes = lookahead.end(1) - start
        chunk = data[start : lookahead.end()].tobytes()
        yield _tokenize_shard(
            chunk, owned_bytes, text_offsets - start, batch["language"]
        )
        start += owned_bytes


def _tokenize_shard(
    chunk: bytes, owned_bytes: int, text_offsets: np.ndarray, languages: pa.Array
) -> _Shard:
    byte_classes = np.frombuffer(chunk.translate(_BYTE_CLASSES), np.uint8)
    in_word = byte_classes == _IN_WORD
    continues_word = np.concatenate([[False], in_word[:-1] & in_word[1:], [False]])
    continues_word[text_offsets.clip(0, len(chunk))] = False
    word_starts = np.flatnonzero(in_word & ~continues_word[:-1])
    word_ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = np.frombuffer(chunk.lower().translate(None, _BREAKS + _GAPS), np.uint8)
    words = from_bytes(word_bytes, counts_to_offsets(word_ends - word_starts + 1)).view(
        pa.large_string()
    )

    first_word_idx = np.searchsorted(word_starts, text_offsets)
    is_segment_start = np.zeros(len(word_starts) + 1, bool)
    is_segment_start[first_word_idx] = True
    is_segment_start[
        np.searchsorted(word_starts, np.flatnonzero(byte_classes == _BREAK))
    ] = True
    word_counts = np.diff(first_word_idx)
    shard_languages = languages.filter(word_counts > 0).cast(pa.large_string())
    vocabulary, labels = dictionary_encode_words(
        pa.concat_arrays([words, shard_languages])
    )
    word_labels = labels[: len(words)]
    language_labels = np.repeat(labels[len(words) :], word_counts[word_counts > 0])
    return _Shard(
        vocabulary,
        language_labels,
        word_labels,
        ~is_segment_start[1:],
        np.searchsorted(word_starts, owned_bytes),
    )


def _sum_range(
    number: int, batches: Iterator[pa.RecordBatch], min_count: int
) -> Iterator[list]:
    yield _union_to_columns(number, _merge_automata_batches(batches), min_count)


def _merge_automata_batches(batches: Iterator[pa.RecordBatch]) -> Automata:
    """Collect a group's automata, unioning incrementally so hot n-grams use no extra memory."""
    buffered, remaining_bytes = [], _UNION_AFTER_BYTES
    for batch in batches:
        buffered.append(batch)
        remaining_bytes -= batch.nbytes
        if remaining_bytes < 0:
            merged_columns = _union_to_columns(
                0, Automata.from_rows(pa.concat_batches(buffered)), least=1
            )
            buffered = [pa.record_batch(merged_columns, schema=batch.schema)]
            remaining_bytes = max(_UNION_AFTER_BYTES, buffered[0].nbytes)
    return Automata.from_rows(pa.concat_batches(buffered))


def _union_to_columns(number: int, automata: Automata, least: int) -> list:
    merged = Automata.build(automata.vocabulary, automata.union(least=least))
    return [[number] * len(merged.starts), *merged.to_columns()]


def _hash_bigrams(transducers: pa.RecordBatch) -> Iterator[list]:
    automata = Automata.from_rows(transducers)
    labels = automata.union().labels
    yield [_hashes(automata.vocabulary, labels[np.count_nonzero(labels, axis=1) == 3])]


def _hashes(vocabulary: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Hash each row's words, independently of the vocabulary used to encode them."""
    words = vocabulary.cast(pa.binary()).to_numpy(False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    return combine_hashes(*(word_hashes[column - 1] for column in labels.T))
