"""Tests for byte-level CNN training and document language identification on synthetic languages."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm import language_id
from tallyworks.llm.byte_cnn import ByteCNN, NetworkSettings
from tallyworks.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.checks import rows

FAST_TRAINING_SETTINGS = NetworkSettings(steps=150)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    languages = ["ka"] * 150 + ["el"] * 20 + ["zh"] * 3
    input_rows = [
        (n, generate_text(rng, 60, language), language)
        for n, language in enumerate(languages)
    ]
    return make_documents_df(
        spark,
        [*input_rows, (-1, None, "ka"), (-2, "123", "xx"), (-3, "ka", None)],
        "lang",
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(
        labelled, sample_documents=30, settings=FAST_TRAINING_SETTINGS
    )


def test_gradients_match_finite_differences():
    network = ByteCNN(3, NetworkSettings(filters_per_width=3, embedding_size=2))
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    rng = np.random.default_rng(0)
    windows = rng.integers(0, 256, (5, 12), dtype=np.uint8)
    labels = np.array([0, 1, 2, 1, 0])

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape) * (gradient != 0)
        loss_before = compute_loss()
        network.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_classifies_unseen_texts_despite_class_imbalance(spark, model):
    rng = random.Random(2)
    input_rows = [
        (n, generate_text(rng, 3 + n, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    predictions = identify_languages(
        make_documents_df(spark, input_rows, "lang"), model
    ).collect()
    assert model.languages == ("el", "ka", "zh")
    assert all(
        row.lang_pred == row.lang and 0.8 < row.score <= 1 for row in predictions
    )


def test_prediction_uses_full_text_and_handles_edge_cases(spark, model):
    rng = random.Random(3)
    mixed_text = f"{generate_text(rng, 5_000, 'ka')} {generate_text(rng, 15_000, 'el')}"
    input_rows = [(0, mixed_text), *make_edge_case_rows(1)]
    predictions = identify_languages(
        make_documents_df(spark, input_rows), model
    ).collect()
    assert [(row.doc_id, row.text, row.verdict) for row in predictions] == [
        (*r, "mine") for r in input_rows
    ]
    assert (predictions[0].lang_pred, predictions[0].score) == (
        "el",
        pytest.approx(0.76, abs=0.05),
    )
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == (row.score > 0) == has_letter


def test_predictions_are_independent_of_window_batch_size(model, monkeypatch):
    rng = random.Random(6)
    texts = pa.array(
        [
            f"{generate_text(rng, n, 'ka')} {generate_text(rng, n, 'el')}"
            for n in (1, 900, 2)
        ]
    )
    expected = model.predict(texts)
    monkeypatch.setattr(language_id, "_WINDOWS_AT_ONCE", 7)
    actual = model.predict(texts)
    assert actual.field("lang") == expected.field("lang")
    assert np.allclose(actual.field("score"), expected.field("score"))


def test_numbers_and_repeated_phrases_do_not_dominate_prediction(spark, model):
    rng = random.Random(5)
    numeric_text = " ".join(str(rng.randrange(10**6)) for _ in range(3000))
    suffixes = [numeric_text, "lelo " * 500, "-" * 20_000]
    input_rows = [
        (n, f"{generate_text(rng, 150, 'ka')} {suffix}")
        for n, suffix in enumerate(suffixes)
    ]
    predictions = identify_languages(
        make_documents_df(spark, [*input_rows, (9, f"{numeric_text}k")]), model
    ).collect()
    assert all(row.lang_pred == "ka" and row.score > 0.8 for row in predictions[:-1])
    assert 0 < predictions[-1].score <= 1


def test_training_is_independent_of_ids_and_partitioning(labelled, model):
    repartitioned_df = labelled.withColumn("doc_id", labelled.doc_id * 7).repartition(3)
    retrained_model = train_language_model(
        repartitioned_df, sample_documents=30, settings=FAST_TRAINING_SETTINGS
    )
    assert np.allclose(
        retrained_model.network.weights["output"], model.network.weights["output"]
    )


def test_filter_drops_non_alphabetic_low_confidence_and_other_language_texts(
    spark, model
):
    rng = random.Random(4)
    mixed_text = " ".join(
        generate_text(rng, n, lang)
        for lang, n in (("ka", 400), ("el", 400), ("zh", 220))
    )
    input_rows = [
        (1, generate_text(rng, 50)),
        (2, generate_text(rng, 50, "el")),
        (3, mixed_text),
        (4, "4"),
        (5, None),
    ]
    docs_df = make_documents_df(spark, input_rows)
    assert rows(filter_by_language(docs_df, model), "doc_id") == [(1,), (2,)]
    assert rows(filter_by_language(docs_df, model, languages=["el"]), "doc_id") == [
        (2,)
    ]


def test_untrained_model_predicts_und_and_drops_only_non_alphabetic_texts(spark):
    docs_df = make_documents_df(spark, [(1, "kaki", None), (2, "...", "ka")], "lang")
    untrained_model = train_language_model(docs_df)
    assert (
        rows(identify_languages(docs_df, untrained_model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert rows(filter_by_language(docs_df, untrained_model), "doc_id") == [(1,)]
