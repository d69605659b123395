"""Detect benchmark items in training documents using BM25 retrieval and an overlap check.

Each document is split into overlapping passages, and each passage retrieves all items that meet the
score threshold. Their questions and answers are then matched word by word (see ``item_index``).

If the items fit in one index, it is broadcast and the corpus is not shuffled. Otherwise they are
split into shards, whose indexes all weight terms using statistics from the whole benchmark. A single
pass over the corpus then routes each document only to the shards for which it contains an anchor.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.documents import DOCUMENT_KEY_TYPE, document_key, unique_column_name
from tallyworks.llm.hash_filter import BloomFilter
from tallyworks.llm.item_index import (
    TERM_WORDS,
    ItemIndex,
    BenchmarkItems,
    LeakRules,
    HashedWords,
)
from tallyworks.llm.workers import (
    map_batches,
    map_slices,
    apply_text_udf,
    broadcast_value,
)
from tallyworks.operators.frames import union_all, with_computed
from tallyworks.operators.lookups import join_large, join_lookup
from tallyworks.session import materialize

log = logging.getLogger(__name__)

INDEX_TEXT_BYTES = 8 << 20

# Question/answer split points, in priority order: at a line with an answer label, after the last
# question mark, or before the last sentence.
_QUESTION_ANSWER_PATTERNS = (
    r"(?is)^(.*\S)\s*\n\h*(?:answer|a):(.*)$",
    r"(?s)^(.*\?)\s+(\S.*)$",
    r"(?s)^(.*[.!])\s+(\S.*)$",
)
_LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, leak: string, score: double, question_overlap: double, "
    "answer_overlap: double, longest_run: int>>"
)


def split_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into ``question`` and ``answer``.

    The answer is the text after a line-leading 'Answer:' or 'A:' label, falling back to the text
    after the last question mark, then to the last sentence. A single-sentence item becomes a
    question with a null answer.
    """
    question, answer = F.col("text"), F.lit(None)
    for pattern in reversed(_QUESTION_ANSWER_PATTERNS):
        matches = F.col("text").rlike(pattern)
        question = F.when(matches, F.regexp_extract("text", pattern, 1)).otherwise(
            question
        )
        answer = F.when(matches, F.regexp_extract("text", pattern, 2)).otherwise(answer)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    index_text_bytes: int = INDEX_TEXT_BYTES,
) -> DataFrame:
    """Return one row per document and leaked item (``item_id``, ``question``, ``answer``).

    Each row has ``doc_id``, ``item_id``, the ``leak`` type, the best passage's BM25 ``score``,
    ``question_overlap`` and ``answer_overlap`` (null if that part has no words), and the
    ``longest_run`` of matched words. Each index holds about ``index_text_bytes`` of item text; this
    setting does not affect the results. Items too short to check trigger a warning and can be
    listed with ``find_unchecked_items``.

    Null and empty texts never match, and long texts are not truncated. Each row of ``docs`` is
    checked independently, including duplicate rows and null ids. Items are deduplicated, and all
    tied items are reported. Other columns are ignored; an empty input produces no rows.
    """
    items, num_shards = _shard_items(items, index_text_bytes)
    if num_shards == 1:
        return docs.select("doc_id", F.inline(_build_leaks_column(items, rules)))
    return _find_leaks_by_shard(docs, items, rules, num_shards).select(
        "document.doc_id", F.inline("leaks")
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    index_text_bytes: int = INDEX_TEXT_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_leaks`` and return the rest unchanged."""
    items, num_shards = _shard_items(items, index_text_bytes)
    if num_shards == 1:
        count_col = unique_column_name(docs, "found")
        checked_docs = with_computed(
            docs, count_col, F.size(_build_leaks_column(items, rules))
        )
        return checked_docs.filter(F.col(count_col) == 0).drop(count_col)
    contaminated = materialize(
        _find_leaks_by_shard(docs, items, rules, num_shards)
        .select("document")
        .distinct()
    )
    keyed_docs = docs.select(
        document_key(docs).alias("document"), F.struct("*").alias("row")
    )
    return join_lookup(keyed_docs, contaminated, ["document"], "left_anti").select(
        "row.*"
    )


def find_unchecked_items(items: DataFrame, rules: LeakRules = LeakRules()) -> DataFrame:
    """Return the ``item_id`` and ``n_words`` of items that are too short to check."""

    def select_short_items(batch):
        parsed = BenchmarkItems(batch, rules)
        yield [
            batch["item_id"].filter(~parsed.is_checked),
            parsed.lengths[~parsed.is_checked],
        ]

    return map_batches(
        _deduplicate_items(items), select_short_items, "item_id bigint, n_words bigint"
    )


def _deduplicate_items(items: DataFrame) -> DataFrame:
    return items.selectExpr(
        "bigint(item_id)", "string(question)", "string(answer)"
    ).distinct()


def _shard_items(items: DataFrame, index_text_bytes: int) -> tuple[DataFrame, int]:
    """Return the deduplicated items with a shard id (``share_no``), and the number of shards."""
    items = _deduplicate_items(items)
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", *items.columns)))).first()[0]
        or 0
    )
    num_shards = total_bytes // index_text_bytes + 1
    return (
        items.withColumn(
            "share_no", F.pmod(F.xxhash64(*items.columns), F.lit(num_shards))
        ),
        num_shards,
    )


def _build_leaks_column(
    items: DataFrame, rules: LeakRules, global_stats: tuple | None = None
) -> Column:
    """Build a column of the leaks found in ``text``. The items must fit in one broadcast index."""
    index = ItemIndex(items.toArrow(), rules, global_stats)
    if index.unchecked:
        log.warning("%d test items have too few words to be checked", index.unchecked)
    get_index = broadcast_value(items.sparkSession, index)
    return apply_text_udf(lambda texts: get_index().leaks(texts), _LEAKS_SCHEMA, "text")


def _find_leaks_by_shard(
    docs: DataFrame, items: DataFrame, rules: LeakRules, num_shards: int
) -> DataFrame:
    """Find each contaminated row's ``document`` key and ``leaks``, one shard index at a time."""
    items = materialize(items.repartition(num_shards, "share_no"))

    def count_terms(batch):
        item_idx, hashes = BenchmarkItems(batch, rules).terms()
        item_terms, counts = np.unique(
            np.column_stack([item_idx, hashes]), axis=0, return_counts=True
        )
        yield [batch["share_no"].take(item_terms[:, 0]), item_terms[:, 1], counts]

    term_stats = materialize(
        map_batches(items, count_terms, "share_no bigint, term bigint, uses bigint")
        .groupBy("term")
        .agg(
            F.count("*").alias("spread"),
            F.sum("uses").alias("uses"),
            _collect_shard_ids(),
        )
    )
    num_items = items.count()
    candidates = _find_candidate_documents(docs, items, rules)
    results = []
    mean_length = (term_stats.agg(F.sum("uses")).first()[0] or 0) / num_items
    for shard_id in range(num_shards):
        in_shard = F.array_contains("shares", shard_id)
        doc_freqs = (
            term_stats.filter(in_shard & (F.col("spread") > 1))
            .select("term", "spread")
            .toArrow()
        )
        shard_items = items.filter(F.col("share_no") == shard_id)
        leaks = _build_leaks_column(
            shard_items, rules, (num_items, mean_length, doc_freqs)
        )
        checked_docs = with_computed(candidates.filter(in_shard), "leaks", leaks)
        results.append(
            materialize(
                checked_docs.filter("size(leaks) > 0").select("document", "leaks")
            )
        )
    return union_all(results)


def _find_candidate_documents(
    docs: DataFrame, items: DataFrame, rules: LeakRules
) -> DataFrame:
    """Return documents containing any item's anchor, with the matching shard ids in ``shares``."""

    def extract_anchors(batch):
        parsed = BenchmarkItems(batch, rules)
        for ngram_size, item_idx, starts in parsed.anchors():
            yield [
                batch["share_no"].take(item_idx),
                parsed.words.hashed(starts, ngram_size),
            ]

    anchors = map_batches(items, extract_anchors, "share_no bigint, hash bigint")
    anchors = materialize(anchors.groupBy("hash").agg(_collect_shard_ids()))
    get_bloom_filter = broadcast_value(docs.sparkSession, BloomFilter.of(anchors))

    def extract_probes(batch: pa.RecordBatch) -> Iterator[list]:
        words = HashedWords.of(batch["text"])
        for ngram_size in range(TERM_WORDS, rules.phrase + 1):
            doc_idx, starts = words.runs(ngram_size)
            hashes = words.hashed(starts, ngram_size)
            may_match = get_bloom_filter().may_hold(hashes)
            yield [batch["document"].take(doc_idx[may_match]), hashes[may_match]]

    texts = docs.select(
        document_key(docs).alias("document"), F.col("text").cast("string")
    )
    probes = map_slices(
        texts, extract_probes, f"document {DOCUMENT_KEY_TYPE}, hash bigint"
    )
    hits = join_large(probes, anchors, ["hash"]).withColumn(
        "share_no", F.explode("shares")
    )
    doc_shards = materialize(hits.groupBy("document").agg(_collect_shard_ids()))
    return materialize(join_lookup(texts, doc_shards, ["document"]))


def _collect_shard_ids() -> Column:
    return F.collect_set("share_no").alias("shares")
