"""License scanning as an exact set-similarity join, using only DataFrame functions.

Set elements are *shingles* (word bigrams). A *block* of text matches a template if some window of
it, at most twice the template's length, contains at least a given fraction of the template's
distinct shingles. Both sides sort their shingles in the same global order, by ascending corpus
frequency. Three filters then prune candidate pairs without introducing false negatives:

- length: the block has too few template shingles;
- prefix: it has none of the template's rarest shingles, at least one of which any match must have;
- position: too few shingles follow the first shared one, on either side.

The templates are broadcast, so neither texts nor words are shuffled.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.values import complex_literal, let
from tallyworks.llm.documents import document_key
from tallyworks.llm.license_templates import PHRASES, TEMPLATES
from tallyworks.operators.frames import with_computed
from tallyworks.session import materialize

MIN_CONTAINMENT = 0.9
MAX_TEMPLATE_WORDS = 1_000_000

_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A block ends after a line that ends a sentence, or before a line that is blank apart from comment
# markers. This keeps a notice wrapped over several lines in a single block.
_BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|(?=[ \t\r#*/;-]*\n))"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

LabelledTexts = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Detect the licenses that each document names or quotes.

    ``templates`` and ``phrases`` are ``(label, text)`` pairs. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lowercased. Each output row contains:

    - ``doc_id`` and ``n_words``;
    - ``places``: the zero-based ``word`` index and ``label`` of every phrase occurrence;
    - ``matches``: the zero-based ``block`` index, ``label`` and ``containment`` of every template
      match;
    - ``labels``: the sorted labels from both. A match is excluded if its shingles are a strict
      subset of another match's in the same block, e.g. a version 2 template matching a version 3
      notice; ties are all kept;
    - ``score``: 1 if any phrase occurs, otherwise the maximum containment, or 0 without a match.

    Null or empty texts have no words and no matches, and long texts are scanned in full. Duplicate
    rows and rows with null ids each get a result. Other columns are ignored, and empty input
    produces an empty result.
    """
    template_shingles = [
        (label, list(map(" ".join, pairwise(_words(text)))))
        for label, text in templates
    ]
    if not all(shingles for _, shingles in template_shingles) or not all(
        _words(text) for _, text in phrases
    ):
        raise ValueError("a template needs two words, and a phrase one")
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must lie in (0, 1]")
    if sum(len(shingles) for _, shingles in template_shingles) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates of over {MAX_TEMPLATE_WORDS} words cannot be broadcast"
        )
    vocabulary = sorted(
        {shingle for _, shingles in template_shingles for shingle in shingles}
    )
    features = materialize(_extract_text_features(docs, vocabulary, phrases))
    blocks = features.select(
        "document", F.posexplode("blocks").alias("block", "placed")
    )
    matches = _containment_join(blocks, template_shingles, vocabulary, min_containment)

    match = F.struct("block", "label", "containment", "shared")
    block_matches = matches.groupBy("document", "block").agg(
        F.collect_set(match).alias("found")
    )
    is_subsumed = (
        "exists(found, other -> size(other.shared) > size(own.shared) "
        "AND size(array_except(own.shared, other.shared)) = 0)"
    )
    best_labels = F.expr(f"filter(found, own -> NOT {is_subsumed}).label")
    document_matches = block_matches.groupBy("document").agg(
        F.flatten(F.collect_list("found")).alias("found"),
        F.flatten(F.collect_set(best_labels)).alias("best"),
    )
    return features.join(document_matches, "document", "left").selectExpr(
        "document.doc_id",
        "n_words",
        "places",
        "ifnull(sort_array(transform(found, m -> struct(m.block, m.label, m.containment))), "
        "array()) AS matches",
        "sort_array(array_union(places.label, ifnull(best, array()))) AS labels",
        "if(size(places) > 0, 1D, ifnull(array_max(found.containment), 0D)) AS score",
    )


def _words(text: str) -> list[str]:
    return [
        word
        for word in re.split(_WORD_SEPARATOR_PATTERN, text.translate(_LOWER))
        if word
    ]


def _extract_text_features(
    docs: DataFrame, vocabulary: list[str], phrases: LabelledTexts
) -> DataFrame:
    """Extract each document's word count, phrase positions and per-block template shingles."""
    text = F.ifnull(F.col("text").cast("string"), F.lit(""))
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    blocks = F.transform(
        F.split(lowercased, _BLOCK_END_PATTERN),
        lambda block: F.array_remove(F.split(block, _WORD_SEPARATOR_PATTERN), ""),
    )
    df = docs.select(document_key(docs).alias("document"), "text")
    df = with_computed(
        with_computed(df, "blocks", blocks), "words", F.flatten("blocks")
    )
    empty_positions = F.array().cast("array<struct<word: bigint, label: string>>")
    phrase_positions = [
        F.ifnull(_find_phrase_positions(label, _words(phrase)), empty_positions)
        for label, phrase in phrases
    ]
    block_shingles = F.transform(
        "blocks", lambda words: _match_vocabulary_shingles(words, vocabulary)
    )
    return df.select(
        "document",
        F.size("words").cast("bigint").alias("n_words"),
        F.sort_array(F.concat(empty_positions, *phrase_positions)).alias("places"),
        block_shingles.alias("blocks"),
    )


def _match_vocabulary_shingles(words: Column, vocabulary: list[str]) -> Column:
    """Return every vocabulary ``shingle`` in a block, with its word index in ``at``."""
    first_words = sorted({shingle.partition(" ")[0] for shingle in vocabulary})

    def match_shingle(word: Column, position: Column) -> Column:
        shingle = F.concat(word, F.lit(" "), F.get(words, position + 1))
        in_vocabulary = word.isin(first_words) & shingle.isin(vocabulary)
        return F.when(
            in_vocabulary, F.struct(position.alias("at"), shingle.alias("shingle"))
        )

    return F.array_compact(F.transform(words, match_shingle))


def _find_phrase_positions(label: str, phrase: list[str]) -> Column:
    """Return the phrase's start positions in ``words``, or null if any of its words is absent."""
    phrase_words = F.lit(phrase)
    starts = F.filter(
        F.sequence(F.lit(0), F.size("words") - 1),
        lambda start: F.slice("words", start + 1, len(phrase)) == phrase_words,
    )
    positions = F.transform(
        starts,
        lambda start: F.struct(
            start.cast("bigint").alias("word"), F.lit(label).alias("label")
        ),
    )
    return F.when(
        F.forall(phrase_words, lambda word: F.array_contains("words", word)), positions
    )


def _containment_join(
    blocks: DataFrame,
    templates: list[tuple[str, list]],
    vocabulary: list[str],
    threshold: float,
) -> DataFrame:
    """Return all matching block-template pairs, with the ranks of their ``shared`` shingles."""
    blocks = blocks.withColumn("shingles", F.array_distinct("placed.shingle"))
    shingle_counts = (
        blocks.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
    )
    frequency = dict(shingle_counts.collect())
    most_frequent_first = sorted(
        vocabulary, key=lambda shingle: -frequency.get(shingle, 0)
    )
    # Ranks are negated list positions, so the rarest shingle sorts first while the linear lookup
    # stays short for most occurrences.
    rank_by_shingle = {
        shingle: -position for position, shingle in enumerate(most_frequent_first, 1)
    }
    shingle_order = complex_literal(most_frequent_first, "array<string>")

    template_rows = [
        {
            "label": label,
            "wanted": sorted(map(rank_by_shingle.get, set(shingles))),
            "needed": math.ceil(threshold * len(set(shingles)) - 1e-9),
            "reach": 2 * len(shingles),
        }
        for label, shingles in templates
    ]
    template_schema = (
        "array<struct<label: string, wanted: array<bigint>, needed: int, reach: int>>"
    )
    prefixes = blocks.sparkSession.range(0, 1, 1, 1).select(
        F.inline(complex_literal(template_rows, template_schema))
    )
    prefixes = prefixes.selectExpr(
        "*",
        "posexplode(slice(wanted, 1, size(wanted) - needed + 1)) AS (wanted_at, rank)",
    )

    min_overlap = min((row["needed"] for row in template_rows), default=1)
    ranks = F.sort_array(
        F.transform(
            "shingles", lambda shingle: -F.array_position(shingle_order, shingle)
        )
    )
    probes = with_computed(
        blocks.filter(F.size("shingles") >= min_overlap), "held", ranks
    ).selectExpr(
        "*",
        f"posexplode(slice(held, 1, size(held) - {min_overlap} + 1)) AS (held_at, rank)",
    )
    candidates = probes.join(F.broadcast(prefixes), "rank").filter(
        "size(held) >= needed AND least(size(held) - held_at, size(wanted) - wanted_at) >= needed"
    )
    with_overlap = with_computed(
        candidates, "shared", F.array_intersect("held", "wanted")
    )
    # The join emits a pair once per shared prefix shingle; deduplicate by keeping the first.
    verified = with_overlap.filter(
        "size(shared) >= needed AND array_min(shared) = rank"
    )
    with_window_overlap = with_computed(
        verified, "together", _max_shingles_in_window(shingle_order)
    )
    return with_window_overlap.filter("together >= needed").selectExpr(
        "document", "block", "label", "together / size(wanted) AS containment", "shared"
    )


def _max_shingles_in_window(shingle_order: Column) -> Column:
    """Return the maximum number of distinct template shingles in any ``reach``-word window."""

    def is_in_template(entry: Column) -> Column:
        return F.array_contains(
            "wanted", -F.array_position(shingle_order, entry["shingle"])
        )

    def compute_max_overlap(entries: Column) -> Column:
        def count_in_window(first: Column, index: Column) -> Column:
            candidates = F.slice(entries, index + 1, F.col("reach"))
            window = F.filter(
                candidates, lambda entry: entry["at"] < first["at"] + F.col("reach")
            )
            return F.size(F.array_distinct(window["shingle"]))

        return F.array_max(F.transform(entries, count_in_window))

    return let(F.filter("placed", is_in_template), compute_max_overlap)
