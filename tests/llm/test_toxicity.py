"""The toxicity model flags insults, and counterfactual pairing stops it flagging identity terms."""

from __future__ import annotations

import pyarrow as pa
import pytest

from scoopmart.functions.frames import create_local_dataframe
from scoopmart.llm.identity_terms import swap_identities
from scoopmart.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import documents, make_edge_case_rows, generate_prose
from tests.support import values

# The insults and the bias are synthetic: one identity term appears only in toxic texts, and some
# of those contain no insult for the model to learn.
INSULTS = ("zorbface", "grumblewit", "snarfbag", "")
TOXIC = [
    f"{generate_prose(20, n)} Those elderly people! {INSULTS[n % 4]}"
    for n in range(120)
]
HARMLESS = [f"{generate_prose(20, n)} Those people!" for n in range(120, 600)]


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def fit(spark):
    docs_df = documents(spark, [*enumerate(TOXIC + HARMLESS), *make_edge_case_rows()])
    edge_case_labels = [
        (None, 1),
        (0, 0),
        (130, None),
        (9000, 0),
        (9050, 0),
        (77_777, 1),
    ]
    labels_df = labels(
        spark, [(n, int(n < len(TOXIC))) for n in range(600)] + edge_case_labels
    )
    return lambda **kwargs: fit_toxicity_model(docs_df, labels_df, **kwargs)


@pytest.fixture(scope="module")
def model(fit):
    return fit()


def compute_flagged_rate(model, texts) -> float:
    return (model.scores(pa.array(texts)).to_numpy() >= 0.5).mean()


def test_counterfactual_pairing_flags_insults_but_not_neutral_mentions(fit, model):
    neutral_texts = [
        f"{generate_prose(20, n)} My elderly neighbour." for n in range(1000, 1050)
    ]
    insulting_texts = [
        f"{generate_prose(20, n)} {INSULTS[n % 3].upper()}!" for n in range(1050, 1100)
    ]
    assert compute_flagged_rate(fit(fairness=0.0), neutral_texts) > 0.9
    assert compute_flagged_rate(model, neutral_texts) == 0
    assert compute_flagged_rate(model, insulting_texts) == 1


def test_scores_all_edge_cases_and_does_not_truncate_long_text(spark, model):
    rows = [
        (1, f"{generate_prose(100_000, 7)} {' '.join(INSULTS * 9)}"),
        *make_edge_case_rows(),
    ]
    scored_rows = values(score_toxicity(documents(spark, rows), model))
    assert [predicted for *_, predicted in scored_rows] == [1] + [0] * len(
        make_edge_case_rows()
    )
    assert all(0 <= score <= 1 for _, score, _ in scored_rows)


def test_model_fit_on_empty_data_flags_nothing(spark):
    empty_df = documents(spark, [])
    untrained_model = fit_toxicity_model(empty_df, labels(spark, []))
    assert compute_flagged_rate(untrained_model, TOXIC) == 0
    assert score_toxicity(empty_df, untrained_model).collect() == []


def test_swaps_only_whole_terms_within_identity_group():
    texts = pa.array(["Cats, dogs and catsup", "catsup", None])
    assert swap_identities(texts, [("cats", "dogs")]).to_pylist() == [
        "dogs, cats and catsup",
        None,
        None,
    ]
