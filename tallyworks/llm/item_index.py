"""BM25 index of benchmark items, used to detect test data leaked into documents.

Texts are tokenized into *words*: sequences of letters and digits, ignoring case, punctuation and
whitespace. Index terms are word trigrams. Every leak contains an exact match of one of the item's
*anchor* n-grams, and an item's retrieval threshold is its lowest anchor score. Retrieval therefore
has the same recall as comparing every document against every item.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyworks.llm.arrays import run_start_mask, counts_to_offsets, places, split_words
from tallyworks.llm.bm25 import BlockMaxIndex, CollectionStats, build_bm25_postings
from tallyworks.llm.hash_filter import combine_hashes
from tallyworks.llm.long_texts import chunk_texts
from tallyworks.llm.workers import slices

TERM_WORDS = 3

_WORDS_AT_ONCE = 1 << 20
_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
# In scripts written without spaces, each character is treated as a word.
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for leak detection. All lengths are in words.

    An item's word is *matched* if it is part of an n-gram of length ``phrase`` that also occurs in
    the document. A question or answer shorter than ``phrase`` also matches if it occurs in full.
    An item shorter than ``phrase`` matches only in full. The *overlap* of a question or answer is
    the fraction of its words that are matched. Leak types, from most to least severe:

    - 'question and answer': both overlaps are at least ``min_overlap``.
    - 'question': the question overlap is at least ``min_overlap``, and either at least ``telling``
      question words are matched or the item has no answer.
    - 'excerpt': at least ``excerpt`` consecutive words are matched anywhere in the item.

    Items with fewer than ``shortest`` words are skipped as indistinguishable from ordinary text.
    """

    shortest: int = 4
    phrase: int = 5
    telling: int = 8
    excerpt: int = 13
    min_overlap: float = 0.5
    passage_stride: int = 64
    passage_overlap: int = 32

    def __post_init__(self) -> None:
        max_phrase_length = min(self.telling, self.excerpt, self.passage_overlap)
        if (
            self.shortest < TERM_WORDS
            or not 2 * TERM_WORDS - 1 <= self.phrase <= max_phrase_length
        ):
            raise ValueError(
                "need 3 <= shortest and 5 <= phrase <= telling, excerpt and overlap"
            )
        if self.passage_overlap > self.passage_stride or self.min_overlap <= 0:
            raise ValueError(
                "need passage_overlap <= passage_stride and a positive min_overlap"
            )


class HashedWords(NamedTuple):
    """Flat array of 64-bit word hashes for a batch of texts, with per-text offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedWords:
        """Tokenize and hash texts, chunking very long ones and keeping only the hashes."""
        chunks, chunk_offsets = chunk_texts(texts)
        hashed_batches = [
            _hash_words(chunks[batch]) for batch in slices(chunks) or [slice(0)]
        ]
        hashes, counts = map(np.concatenate, zip(*hashed_batches, strict=True))
        return cls(hashes, counts_to_offsets(counts)[chunk_offsets])

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset of every n-gram of ``size`` words."""
        text_idx, positions = places(np.maximum(np.diff(self.offsets) - size + 1, 0))
        return text_idx, self.offsets[text_idx] + positions

    def hashed(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` words at each offset in ``starts``."""
        return combine_hashes(*(self.hashes[starts + shift] for shift in range(size)))


class BenchmarkItems:
    """Tokenized ``item_id``, ``question`` and ``answer`` rows. Skipped items have no words."""

    def __init__(self, rows: pa.RecordBatch | pa.Table, rules: LeakRules) -> None:
        self.rules = rules
        self.ids = rows["item_id"].to_pylist()
        qa_pairs = zip(
            rows["question"].to_pylist(), rows["answer"].to_pylist(), strict=True
        )
        hashes, offsets = HashedWords.of(
            pa.array([text for pair in qa_pairs for text in pair], pa.string())
        )
        self.lengths = np.diff(offsets[::2])
        self.question_lengths = np.diff(offsets)[::2]
        self.is_checked = self.lengths >= rules.shortest
        item_offsets = np.append(0, np.cumsum(self.lengths * self.is_checked))
        self.words = HashedWords(
            hashes[np.repeat(self.is_checked, self.lengths)], item_offsets
        )

    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the item index and hash of every term occurrence."""
        item_idx, starts = self.words.runs(TERM_WORDS)
        return item_idx, self.words.hashed(starts, TERM_WORDS)

    def anchors(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (size, item indices, start offsets) for each anchor size.

        Anchors are n-grams of length ``phrase``. A shorter item is its own anchor. Otherwise, if
        the question and answer are both shorter than ``phrase``, the longer one is also an anchor.
        """
        ngram_size = self.rules.phrase
        question_lengths = self.question_lengths
        yield ngram_size, *self.words.runs(ngram_size)
        is_short = self.lengths < ngram_size
        answer_lengths = self.lengths - question_lengths
        sizes = (
            np.where(
                is_short, self.lengths, np.maximum(question_lengths, answer_lengths)
            )
            * self.is_checked
        )
        starts = self.words.offsets[:-1] + question_lengths * (
            ~is_short & (answer_lengths > question_lengths)
        )
        for size in range(TERM_WORDS, ngram_size):
            yield size, np.flatnonzero(sizes == size), starts[sizes == size]


class ItemIndex:
    """Inverted index over all items, or over one shard weighted by global collection statistics.

    For a shard, ``global_stats`` holds the total item count, the mean number of terms per item,
    and a table with the document frequency (``spread``) of each ``term`` in the shard that occurs
    in more than one item of the collection.
    """

    def __init__(
        self,
        rows: pa.Table,
        rules: LeakRules,
        global_stats: tuple[int, float, pa.Table] | None = None,
    ) -> None:
        self._rules = rules
        self._items = BenchmarkItems(rows, rules)
        self.unchecked = int(np.count_nonzero(~self._items.is_checked))
        item_idx, hashes = self._items.terms()
        vocabulary, term_ids = np.unique(hashes, return_inverse=True)
        self._terms = pa.array(vocabulary)
        if not len(vocabulary):
            return
        if global_stats:
            num_items, mean_length, shared_terms = global_stats
            doc_freqs = (
                shared_terms["spread"]
                .take(pc.index_in(self._terms, shared_terms["term"]))
                .fill_null(1)
            )
            global_stats = CollectionStats(num_items, mean_length, doc_freqs.to_numpy())
        postings = build_bm25_postings(term_ids, item_idx, len(rows), global_stats)
        self._index = BlockMaxIndex(
            *postings, self._thresholds(term_ids, item_idx, postings)
        )

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the leaks detected in each text."""
        results = [[] for _ in range(len(texts))]
        if not len(self._terms):
            return results
        words = HashedWords.of(texts)
        passage_length = self._rules.passage_stride + self._rules.passage_overlap
        for (text_idx, item_idx), hits in groupby(
            self._retrieve(words), itemgetter(0, 1)
        ):
            _, _, starts, scores = zip(*hits, strict=True)
            text_hashes = words.hashes[
                words.offsets[text_idx] : words.offsets[text_idx + 1]
            ]
            passages = [text_hashes[start : start + passage_length] for start in starts]
            leak_type, *metrics = self._verify(item_idx, text_hashes, passages)
            if leak_type:
                results[text_idx].append(
                    (self._items.ids[item_idx], leak_type, max(scores), *metrics)
                )
        return results

    def _retrieve(self, words: HashedWords) -> list[tuple]:
        """Return all hits as sorted (text index, item index, passage start, score) tuples."""
        stride = self._rules.passage_stride
        text_idx, starts, term_ids = map(
            np.concatenate, zip(*self._known_terms(words), strict=True)
        )
        # Each passage is identified by its start offset and overlaps the next passage.
        positions = starts - words.offsets[text_idx]
        passage_starts = starts - positions % stride
        in_overlap = (positions >= stride) & (
            positions % stride < self._rules.passage_overlap
        )
        query_keys = np.append(
            passage_starts, passage_starts[in_overlap] - stride
        ) * len(self._terms)
        query_keys = np.sort(query_keys + np.append(term_ids, term_ids[in_overlap]))
        queries = np.divmod(query_keys[run_start_mask(query_keys)], len(self._terms))
        passage_starts, item_idx, scores = self._index.search(*queries)
        text_idx = np.searchsorted(words.offsets, passage_starts, "right") - 1
        hits = (
            text_idx,
            item_idx,
            passage_starts - words.offsets[text_idx],
            scores.round(6),
        )
        return sorted(zip(*(column.tolist() for column in hits), strict=True))

    def _known_terms(self, words: HashedWords) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (text indices, start offsets, term ids) for indexed terms, in batches."""
        end = len(words.hashes) - TERM_WORDS + 1
        for batch_start in range(0, max(end, 1), _WORDS_AT_ONCE):
            starts = np.arange(batch_start, min(batch_start + _WORDS_AT_ONCE, end))
            term_ids = pc.index_in(words.hashed(starts, TERM_WORDS), self._terms)
            starts = starts[term_ids.is_valid().to_numpy(False)]
            text_idx = np.searchsorted(words.offsets, starts, "right") - 1
            in_bounds = starts + TERM_WORDS <= words.offsets[text_idx + 1]
            yield text_idx[in_bounds], starts[
                in_bounds
            ], term_ids.drop_null().to_numpy()[in_bounds]

    def _verify(
        self, item_idx: int, text: np.ndarray, passages: list[np.ndarray]
    ) -> tuple:
        """Return (leak type or None, question overlap, answer overlap, longest matched run)."""
        rules, (hashes, offsets) = self._rules, self._items.words
        words = hashes[offsets[item_idx] : offsets[item_idx + 1]]
        answer_start = self._items.question_lengths[item_idx]
        # The retrieved passages include every passage that shares a phrase with the item.
        matched = _matched_word_mask(words, passages, min(rules.phrase, len(words)))
        longest_run = max(
            (len(list(run)) for is_match, run in groupby(matched) if is_match),
            default=0,
        )
        question = slice(None, answer_start)
        answer = slice(answer_start, None)
        for span in (question, answer):
            if 0 < len(words[span]) < rules.phrase <= len(words):
                matched[span] |= words[span].tobytes() in text.tobytes()
        question_overlap, answer_overlap = (
            float(mask.mean()) if len(mask) else None
            for mask in np.split(matched, [answer_start])
        )

        leak_type = "excerpt" if longest_run >= rules.excerpt else None
        if question_overlap is not None and question_overlap >= rules.min_overlap:
            if answer_overlap is not None and answer_overlap >= rules.min_overlap:
                leak_type = "question and answer"
            elif answer_overlap is None or matched[question].sum() >= rules.telling:
                leak_type = "question"
        return leak_type, question_overlap, answer_overlap, longest_run

    def _thresholds(
        self, term_ids: np.ndarray, item_idx: np.ndarray, postings: tuple
    ) -> np.ndarray:
        """Compute each item's lowest anchor score. Terms must be in order of occurrence."""
        num_items, (posting_terms, posting_items, weights) = (
            len(self._items.ids),
            postings,
        )
        # A repeated term scores only once, so split its weight evenly across its occurrences.
        posting_idx = np.searchsorted(
            posting_terms * num_items + posting_items, term_ids * num_items + item_idx
        )
        occurrence_weights = np.zeros(len(self._items.words.hashes))
        occurrence_weights[self._items.words.runs(TERM_WORDS)[1]] = (
            weights / np.bincount(posting_idx)
        )[posting_idx]
        thresholds = np.full(num_items, np.inf)
        for size, anchor_items, starts in self._items.anchors():
            scores = sum(
                occurrence_weights[starts + shift]
                for shift in range(size - TERM_WORDS + 1)
            )
            np.minimum.at(thresholds, anchor_items, scores)
        return thresholds


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and the word count of each text.

    Unicode normalization and case folding are expensive, so they run once per distinct
    whitespace-delimited token.
    """
    tokens, offsets = split_words(pc.ascii_lower(texts))
    encoded = tokens.dictionary_encode()
    # Both lowercase sigmas and the sharp s must fold to the same value as their uppercase forms.
    casefolded = pc.utf8_lower(
        pc.utf8_upper(pc.utf8_normalize(encoded.dictionary, "NFKD"))
    )
    casefolded = pc.replace_substring(casefolded, "ß", "ss")
    delimited = pc.replace_substring_regex(
        casefolded, f"({_UNSPACED_SCRIPT_PATTERN})|{_NON_WORD_PATTERN}", r" \1 "
    )
    words, word_offsets = split_words(delimited)
    hashes = map(
        xxhash.xxh3_64_intdigest, words.cast(pa.large_binary()).to_numpy(False)
    )
    hash_lookup = pa.ListArray.from_arrays(
        word_offsets, np.fromiter(hashes, np.uint64, len(words))
    )
    token_hashes = hash_lookup.take(encoded.indices)
    return token_hashes.flatten().to_numpy(), np.diff(
        token_hashes.offsets.to_numpy()[offsets]
    )


def _matched_word_mask(
    words: np.ndarray, passages: Sequence[np.ndarray], ngram_size: int
) -> np.ndarray:
    """Return a mask of the ``words`` covered by an n-gram that also occurs in any passage."""

    def iter_ngrams(hashes: np.ndarray) -> Iterator[tuple]:
        return zip(
            *(hashes[shift:].tolist() for shift in range(ngram_size)), strict=False
        )

    unmatched = set(iter_ngrams(words)).difference(*map(iter_ngrams, passages))
    return np.convolve(
        [ngram not in unmatched for ngram in iter_ngrams(words)],
        np.ones(ngram_size, bool),
    )
