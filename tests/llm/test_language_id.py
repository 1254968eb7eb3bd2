"""Tests for the language ID network's gradients and its predictions on unseen texts."""

from __future__ import annotations

import random
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest

from scoopmart.functions.frames import create_local_dataframe
from scoopmart.llm.byte_cnn import ByteCnn
from scoopmart.llm.language_id import (
    NetworkSettings,
    fit_language_model,
    identify_languages,
    train,
)
from scoopmart.llm.sampling import SampleLimits
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import values

# Synthetic languages. The first two use the same letters in a different order.
SYLLABLES = {
    "aa": ("kla", "mri", "sto", "pnu"),
    "bb": ("alk", "irm", "ots", "unp"),
    "cc": ("жу", "ля", "мо", "ти"),
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_text(language: str, num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def make_labelled_rows(doc_ids: range) -> list[tuple[int, str, str]]:
    languages = list(SYLLABLES)
    return [
        (n, generate_text(languages[n % 3], 2 + n % 50, n), languages[n % 3])
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (500, None, "aa"),
        (501, "123", "digits"),
        (502, "kla", None),
        (None, "kla", "zz"),
    ]
    docs_df = create_local_dataframe(
        spark, make_labelled_rows(range(150)) * 2 + invalid_rows, LABELLED_SCHEMA
    )
    return fit_language_model(docs_df, NetworkSettings(steps=100))


def test_identifies_language_of_unseen_texts(spark, model):
    rows = make_labelled_rows(range(1000, 1150))
    predictions_df = identify_languages(
        documents(spark, [row[:2] for row in rows]), model
    )
    assert model.languages == ("aa", "bb", "cc")
    assert values(predictions_df, "doc_id", "lang_pred") == [
        (n, language) for n, _, language in rows
    ]


def test_handles_edge_cases_and_long_text_with_misleading_prefix(spark, model):
    rows = [
        (1, f"{generate_text('aa', 20_000, 1)} {generate_text('bb', 60_000, 2)}"),
        *make_edge_case_rows(),
    ]
    predictions = values(identify_languages(documents(spark, rows), model))
    assert len(predictions) == len(rows)
    assert predictions[0] == (1, "bb", pytest.approx(0.75, abs=0.02))
    undetermined = [row for row in predictions if row[1] not in SYLLABLES]
    assert undetermined == [
        (n, "und", 0.0) for n in (9000, 9001, 9002, 9003, 9005, 9006)
    ]
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_learns_rare_language_despite_class_imbalance(spark):
    rows = [(n, generate_text("aa", 20, n), "aa") for n in range(5000)]
    rows += [(n, generate_text("bb", 20, n), "bb") for n in range(5000, 5010)]
    docs_df = create_local_dataframe(spark, rows, LABELLED_SCHEMA)
    model = fit_language_model(
        docs_df, NetworkSettings(steps=100), SampleLimits(rows=40)
    )
    unseen_texts = pa.array([generate_text("aa", 20, -1), generate_text("bb", 20, -2)])
    assert model.predict(unseen_texts).field("lang_pred").to_pylist() == ["aa", "bb"]


def test_training_is_robust_to_one_mislabelled_document():
    _, texts, languages = zip(
        *make_labelled_rows(range(900)), (900, generate_text("aa", 500, 900), "AA")
    )
    model = train(pa.array(texts), languages, NetworkSettings(steps=100))
    unseen_texts = pa.array(
        [generate_text("aa", 2 + n % 20, n) for n in range(1000, 1200)]
    )
    assert model.predict(unseen_texts).field("lang_pred").unique().to_pylist() == ["aa"]


def test_model_fit_on_empty_data_predicts_undetermined(spark):
    untrained_model = fit_language_model(
        create_local_dataframe(spark, [], LABELLED_SCHEMA)
    )
    assert values(
        identify_languages(documents(spark, [(1, "kla")]), untrained_model)
    ) == [(1, "und", 0)]
    assert identify_languages(documents(spark, []), untrained_model).collect() == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    untrained = ByteCnn.untrained(3, (1, 3), 4, 5, rng)
    network = ByteCnn(*(layer.astype(np.float64) for layer in astuple(untrained)))
    windows = rng.integers(20, size=(6, 12))
    labels = rng.integers(3, size=6)

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        delta = 1e-7 * rng.normal(size=parameter.shape)
        delta *= network.taps if parameter is network.filters else 1
        base_loss = compute_loss()
        parameter += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        parameter -= delta
