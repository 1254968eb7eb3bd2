"""The quality model learns to separate prose from low-quality text using only weak labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from scoopmart.llm.heuristics import ABSTAIN, BAD, GOOD, fit_label_model
from scoopmart.llm.quality import (
    fit_quality_model,
    score_quality,
    drop_low_quality_docs,
)
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_prose,
    words,
)
from tests.support import values


def generate_corrupted_text(seed: int) -> str:
    """Generate text with one of four kinds of corruption, selected by the seed."""
    tokens = words(80, seed)
    return [
        " ".join(f"{word}@@" for word in tokens),
        " > ".join(word for word in tokens if len(word) > 4),
        " ".join(f"{word.upper()}??" for word in tokens),
        " ".join(word for word in tokens[:5] for _ in range(16)),
    ][seed % 4]


def make_mixed_quality_rows(doc_ids: range) -> list[tuple[int, str]]:
    return [
        (
            n,
            (
                generate_corrupted_text(n)
                if n % 5 == 0
                else generate_prose(5 + n % 200, n)
            ),
        )
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        documents(spark, make_mixed_quality_rows(range(400)) + make_edge_case_rows())
    )


def test_drops_only_low_quality_unseen_docs_and_preserves_columns(spark, model):
    rows = make_mixed_quality_rows(range(1000, 1200))
    filtered_df = drop_low_quality_docs(documents(spark, rows), model)
    assert_columns_preserved(filtered_df)
    assert values(filtered_df, "doc_id", "text") == [row for row in rows if row[0] % 5]


def test_all_edge_cases_are_scored_and_texts_without_words_score_zero(spark, model):
    scored_rows = values(score_quality(documents(spark, make_edge_case_rows()), model))
    assert len(scored_rows) == len(make_edge_case_rows())
    assert scored_rows[:4] == [(doc_id, 0.0, False) for doc_id in range(9000, 9004)]
    assert all(0 < score <= 1 for _, score, _ in scored_rows[4:])
    assert all(is_kept for *_, is_kept in scored_rows[-5:])


@pytest.mark.parametrize("count", [0, 300], ids=["no documents", "no junk"])
def test_model_fit_without_low_quality_docs_keeps_prose(spark, count):
    docs_df = documents(spark, [(n, generate_prose(1 + n, n)) for n in range(count)])
    model = fit_quality_model(docs_df)
    assert (
        model.scores(pa.array([generate_prose(n, -n) for n in range(1, 99)]))
        .to_numpy()
        .min()
        >= 0.5
    )
    assert score_quality(docs_df, model).filter("kept").count() == count


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    is_good = rng.random(50_000) < 0.7
    is_correct = rng.random((len(is_good), 5)) < accuracies
    votes = np.where(is_correct == is_good[:, None], GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN

    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))

    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert ((model.posteriors(votes) >= 0.5) == is_good).mean() > (
        majority_vote == is_good
    ).mean()
