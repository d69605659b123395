"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = Sequence[tuple[int | None, str | None]]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two joined WORDS",
    "ÄÖÜ İstanbul K 日本語 🙂 é",
    "nul\x00byte\x1cand\x85more lines",
    "12 345 !!! ???",
]
# Names that the operators use for intermediate or output columns.
CLASHING_COLUMNS = """
    document keep_bitmap verdict total kept copy found route keys salt root position words blocks
    article length start fingerprint lost_lines lot rank vector
""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    "ka": "ka ki ku ta te to ra ri na no".split(),
    "el": "el ol ul le lo ve vo me mé dè".split(),
    "zh": "жа жи ша ши да ду бо бе го гу".split(),
}


def make_text_table(rows: Iterable[tuple], id_col: str, *text_cols: str) -> pa.Table:
    schema = pa.schema(
        [(id_col, pa.int64()), *((name, pa.string()) for name in text_cols)]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Build a DataFrame with ID, text and extra string columns, plus ``CLASHING_COLUMNS``."""
    return with_clashing_columns(
        spark.createDataFrame(make_text_table(rows, "doc_id", "text", *extra_cols))
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("mine").alias(name) for name in CLASHING_COLUMNS])


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Return the edge-case text rows, followed by a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [
        *rows,
        rows[4],
        (first_id, "the same id again"),
        (None, "no id"),
        (None, None),
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "ka") -> str:
    syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, syllables))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def reference_line_dedup(
    rows: Rows, min_documents: int, keep_first: bool = False
) -> list[tuple]:
    docs_by_line = defaultdict(set)
    first_occurrence = {}
    for row in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        for position, line in enumerate(lower(row[1]).split("\n")):
            docs_by_line[key := line.strip(string.whitespace)].add(row)
            first_occurrence.setdefault(key, (row, position))

    def should_keep_line(row: tuple, position: int, line: str) -> bool:
        key = lower(line).strip(string.whitespace)
        is_first = keep_first and first_occurrence[key] == (row, position)
        return not key or len(docs_by_line[key]) < min_documents or is_first

    def deduplicate_lines(row: tuple) -> str:
        lines = enumerate(row[1].split("\n"))
        return "\n".join(
            line for position, line in lines if should_keep_line(row, position, line)
        )

    return [(row[0], row[1] and deduplicate_lines(row)) for row in rows]


def find_duplicate_word_positions(rows: Rows, window_size: int) -> list[set[int]]:
    tokenized_docs = [split_words(text) for _, text in rows]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        for words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window_size)
        }
        for ngrams in ngrams_by_doc
    ]


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(lower(text))
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[start:][:shingle_size]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {node: min(group) for node, group in groups.items()}


def find_hamming_pairs(
    fingerprints: Iterable[int], max_distance: int
) -> list[tuple[int, int]]:
    fingerprints = set(fingerprints)
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
