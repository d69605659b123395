"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents, then applied to fixed-length
sliding windows over each full text. Window probabilities are averaged, weighted by their distinct
letter n-gram counts, so that numbers or repeated phrases do not dominate the prediction.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import counts_to_offsets, places, to_bytes
from tallyworks.llm.byte_cnn import ByteCNN, NetworkSettings, extract_windows
from tallyworks.llm.documents import unique_column_name
from tallyworks.llm.workers import apply_text_udf, broadcast_value
from tallyworks.operators.frames import with_computed

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 8000
EXCERPT_CHARACTERS = 1000
MAX_LANGUAGES = 1000
MIN_SCORE = 0.5

_LETTER_PATTERN = r"\p{L}"
_SAMPLING_BUCKETS = 1 << 40
_MIN_WEIGHT = 1e-6
_WINDOWS_AT_ONCE = 24_000


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels, ordered by class index."""

    languages: tuple[str, ...]
    network: ByteCNN

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted ``lang`` and its ``score`` for each text."""
        labels = np.array([*self.languages, UNDETERMINED], object)
        label_idx = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        has_letters = (
            pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(False)
        )
        if self.languages and has_letters.any():
            probs = self._mean_probabilities(texts.filter(has_letters))
            label_idx[has_letters], scores[has_letters] = probs.argmax(
                axis=1
            ), probs.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [labels[label_idx], scores], ["lang", "score"]
        )

    def _mean_probabilities(self, texts: pa.Array) -> np.ndarray:
        data, offsets = _input_bytes(texts)
        text_lengths = np.diff(offsets)
        window_size = self.network.settings.window
        # Overlap windows so no filter misses a position; align the last one to the end of the text.
        stride = window_size - self.network.reach + 1
        last_starts = np.maximum(text_lengths - window_size, 0)
        window_counts = -(-last_starts // stride) + 1
        text_idx, window_idx = places(window_counts)
        starts = offsets[text_idx] + np.minimum(
            window_idx * stride, last_starts[text_idx]
        )
        batches = np.split(
            np.arange(len(text_idx)), range(0, len(text_idx), _WINDOWS_AT_ONCE)[1:]
        )
        weighted_probs = np.vstack(
            [
                self._votes(data, starts[batch], text_lengths[text_idx[batch]])
                for batch in batches
            ]
        )
        sums = np.add.reduceat(weighted_probs, counts_to_offsets(window_counts)[:-1])
        return sums / sums.sum(axis=1, keepdims=True)

    def _votes(
        self, data: np.ndarray, starts: np.ndarray, text_lengths: np.ndarray
    ) -> np.ndarray:
        base_offset = starts[0]
        window_size = self.network.settings.window
        windows = extract_windows(
            data[base_offset : starts[-1] + window_size],
            starts - base_offset,
            text_lengths,
            window_size,
        )
        weights = np.maximum(_estimate_distinct_ngrams(windows), _MIN_WEIGHT)
        return self.network.probabilities(windows) * weights[:, None]


def train_language_model(
    labelled_df: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    excerpt_characters: int = EXCERPT_CHARACTERS,
    settings: NetworkSettings = NetworkSettings(),
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with no label or no letters.

    Training uses a stratified sample of at most ``sample_documents`` documents, roughly balanced
    across languages. Each contributes an excerpt of at most ``excerpt_characters`` from anywhere
    in its text. Documents and excerpts are selected by a hash of the text, so the model does not
    depend on ids, row order or partitioning. If no rows are usable, the model has no languages.
    """
    train_df = labelled_df.selectExpr("string(lang)", "string(text)")
    train_df = train_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    train_df = train_df.withColumn(
        "lot", F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_BUCKETS))
    )
    lang_stats = train_df.groupBy("lang").agg(F.count("*"), F.min("lot"))
    lang_stats = sorted(lang_stats.limit(MAX_LANGUAGES + 1).collect())
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = tuple(lang for lang, _, _ in lang_stats)
    network = ByteCNN(len(languages), settings)
    if not languages:
        return LanguageModel(languages, network)

    # Scale each hash bucket ("lot") to an approximate zero-based rank within its language ("turn").
    # Taking the lowest ranks overall samples languages equally and keeps all rows of rare ones.
    rank_exprs = [
        (F.col("lot") - min_bucket) * (count / _SAMPLING_BUCKETS)
        for _, count, min_bucket in lang_stats
    ]
    approx_rank = F.map_from_arrays(F.lit(list(languages)), F.array(*rank_exprs))[
        F.col("lang")
    ]
    num_offsets = F.greatest(F.length("text") - excerpt_characters, F.lit(0)) + 1
    excerpt = F.substring(
        "text", (F.col("lot") % num_offsets + 1).cast("int"), excerpt_characters
    )
    sample = (
        train_df.withColumn("turn", approx_rank)
        .filter(
            F.col("turn")
            < _per_language_quota(
                [count for _, count, _ in lang_stats], sample_documents
            )
        )
        .select("turn", "lang", excerpt.alias("excerpt"))
        .distinct()
        .orderBy("turn", "lang", "excerpt")
        .limit(sample_documents)
        .collect()
    )
    labels = np.array([languages.index(row.lang) for row in sample])
    network.fit(*_input_bytes(pa.array([row.excerpt for row in sample])), labels)
    return LanguageModel(languages, network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` in [0, 1], using the full text as the only input.

    Texts that are null or have no letters get 'und' with score 0, as do all texts if the model has
    no languages. Ties are broken alphabetically. Rows are classified independently, including
    duplicates and rows with null ids. Existing ``lang_pred`` and ``score`` columns are replaced and
    other columns are preserved. Empty input gives empty output. Very long texts are not truncated;
    their windows are scored in batches.
    """
    prediction_col = unique_column_name(docs, "verdict")
    scored_df = with_computed(docs, prediction_col, _predict_language(docs, model))
    output_cols = {
        "lang_pred": scored_df[prediction_col]["lang"],
        "score": scored_df[prediction_col]["score"],
    }
    return scored_df.withColumns(output_cols).drop(prediction_col)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

    Rows are returned unchanged, and texts with no letters are dropped. If the model has no
    languages and ``languages`` is None, all other rows are kept, since they cannot be scored.
    """
    if not model.languages and languages is None:
        return docs.filter(F.col("text").rlike(_LETTER_PATTERN))
    prediction_col = unique_column_name(docs, "verdict")
    scored_df = with_computed(docs, prediction_col, _predict_language(docs, model))
    is_allowed = scored_df[prediction_col]["lang"].isin(
        list(model.languages if languages is None else languages)
    )
    return scored_df.filter(
        is_allowed & (scored_df[prediction_col]["score"] >= min_score)
    ).drop(prediction_col)


def _per_language_quota(counts: list[int], total: int) -> int:
    """Return the per-language document cap that yields a sample size of about ``total``."""
    return bisect_left(
        range(total), total, key=lambda quota: sum(min(n, quota) for n in counts)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    get_model = broadcast_value(docs.sparkSession, model)
    return_type = "struct<lang: string, score: double>"
    return apply_text_udf(lambda texts: get_model().predict(texts), return_type, "text")


def _estimate_distinct_ngrams(windows: np.ndarray) -> np.ndarray:
    """Estimate each window's count of distinct byte 4-grams starting with a-z or non-ASCII."""
    ngrams = sliding_window_view(windows, 4, axis=1)
    first_byte = ngrams[..., 0]
    is_letter = (first_byte >= ord("a")) & (first_byte <= ord("z")) | (
        first_byte >= 0x80
    )
    codes = ngrams.view(np.uint32)[..., 0] * is_letter
    codes.sort(axis=1)
    return np.count_nonzero(codes[:, 1:] != codes[:, :-1], axis=1)


def _input_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return UTF-8 bytes and offsets, lowercasing A-Z so that case does not affect predictions."""
    return to_bytes(pc.ascii_lower(texts))
