"""Exact token counts using a two-tier, map-side lookup.

The first tier is a broadcast hash table with the token counts of the corpus's most frequent
pre-tokens. Misses are encoded through the second tier, a per-worker cache. Texts and pre-tokens
are never shuffled. The table is only an optimization: its contents do not affect the counts.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import counts_to_offsets
from tallyworks.llm.documents import unique_column_name
from tallyworks.llm.hash_table import KEY_BYTES, MISSING, ShortKeyTable
from tallyworks.llm.tokenizer import Tokenizer
from tallyworks.llm.workers import apply_text_udf, broadcast_value, slices
from tallyworks.operators.frames import with_computed

TABLE_ENTRIES = 1 << 17
SAMPLE_DOCUMENTS = 8000
EXCERPT_CHARACTERS = 1500

_SUMMARY_SCHEMA = pa.schema([("values", pa.large_binary()), ("counts", pa.int64())])


def build_token_count_table(
    docs: DataFrame,
    tokenizer: Tokenizer,
    entries: int = TABLE_ENTRIES,
    sample_documents: int = SAMPLE_DOCUMENTS,
    excerpt_characters: int = EXCERPT_CHARACTERS,
) -> ShortKeyTable:
    """Build a token count lookup table for up to ``entries`` frequent pre-tokens in ``docs``.

    Frequencies are estimated from a random sample of at most ``sample_documents`` documents, each
    contributing up to ``excerpt_characters`` characters from a pseudo-random offset. Sampling only
    affects which tier serves a pre-token, never its count. The table can be reused for any corpus
    with the same tokenizer.
    """
    texts = docs.select(F.col("text").cast("string"))
    sampled_texts = texts.sample(
        min(sample_documents / max(texts.count(), 1), 1.0), seed=0
    )
    max_start = F.greatest(F.length("text") - excerpt_characters, F.lit(0)) + 1
    start = F.pmod(F.hash("text"), max_start) + 1
    excerpts = sampled_texts.select(F.substring("text", start, excerpt_characters))
    sample = excerpts.limit(sample_documents).toArrow()[0].combine_chunks()

    def count_short_pre_tokens(batch):
        counts = batch[0].value_counts()
        return counts.filter(
            pc.less_equal(pc.binary_length(counts.field(0)), KEY_BYTES)
        )

    top_counts = _merge_top_counts(
        map(count_short_pre_tokens, tokenizer.stretches(sample)[0]), entries
    )
    top_pre_tokens = top_counts["values"].combine_chunks()
    table = ShortKeyTable(len(top_pre_tokens))
    table.add(top_pre_tokens, _encoded_lengths(tokenizer, top_pre_tokens))
    return table


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, table: ShortKeyTable | None = None
) -> DataFrame:
    """Add ``n_tokens``, the number of ids the tokenizer library produces for the full text.

    If ``table`` is omitted, it is built from ``docs``. Null and empty texts have zero tokens. Very
    long texts are counted in chunks, without truncation. Rows are counted independently, including
    duplicates and rows with null ids. An existing ``n_tokens`` is replaced and all other columns
    are preserved. Empty input produces an empty result.
    """
    get_broadcast = broadcast_value(
        docs.sparkSession,
        (table or build_token_count_table(docs, tokenizer), tokenizer),
    )

    def count_batch_tokens(texts):
        lookup_table, worker_tokenizer = get_broadcast()
        batches, chunk_offsets = worker_tokenizer.stretches(texts)
        counts = []
        for pre_tokens, offsets in batches:
            dict_encoded = pre_tokens.dictionary_encode()
            lengths = lookup_table.lookup(dict_encoded.dictionary)
            is_miss = lengths == MISSING
            lengths[is_miss] = _encoded_lengths(
                worker_tokenizer, dict_encoded.dictionary.filter(is_miss)
            )
            counts.append(
                np.diff(
                    counts_to_offsets(lengths[dict_encoded.indices.to_numpy()])[offsets]
                )
            )
        return np.diff(counts_to_offsets(np.concatenate(counts))[chunk_offsets])

    temp_col = unique_column_name(docs, "total")
    counts_df = with_computed(
        docs, temp_col, apply_text_udf(count_batch_tokens, "bigint", "text")
    )
    return counts_df.withColumn("n_tokens", F.col(temp_col)).drop(temp_col)


def _encoded_lengths(tokenizer: Tokenizer, pre_tokens: pa.Array) -> np.ndarray:
    return tokenizer.encode_distinct(pre_tokens).value_lengths().to_numpy()


def _merge_top_counts(
    partial_counts: Iterable[pa.StructArray], entries: int
) -> pa.Table:
    """Merge partial pre-token counts, keeping only the top ``entries`` after each batch.

    Ties go to longer pre-tokens, since they cost more to encode.
    """
    top_counts = _SUMMARY_SCHEMA.empty_table()
    for batch in partial_counts:
        combined = pa.concat_tables(
            [top_counts, pa.Table.from_struct_array(batch).cast(_SUMMARY_SCHEMA)]
        )
        sums = combined.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        top_counts = pa.table(
            [sums["values"], sums["counts_sum"]], schema=_SUMMARY_SCHEMA
        )
        if len(top_counts) > entries:
            sizes = pc.binary_length(top_counts["values"]).to_numpy()
            top_counts = top_counts.take(
                np.lexsort((-sizes, -top_counts["counts"].to_numpy()))[:entries]
            )
    return top_counts
