"""A toxicity classifier trained to be invariant to identity terms.

Insults often name a group, so a naive classifier learns to flag the term itself. Counterfactual
logit pairing (Garg et al., "Counterfactual fairness in text classification through robustness",
2019) swaps the identity terms in each training text and penalizes any change in its score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scoopmart.llm.arrays import combine_hashes
from scoopmart.llm.frames import apply_text_udf
from scoopmart.llm.identity_terms import IDENTITY_GROUPS, swap_identities
from scoopmart.llm.linear import (
    COUNTS_SCHEMA,
    SparseMatrix,
    hash_to_feature,
    fit_logistic,
    sigmoid,
)
from scoopmart.llm.sampling import SampleLimits, sample_labelled_docs
from scoopmart.llm.words import Words, split_normalized_words

# Prefix lengths in bytes. Words with the same prefix share a feature, which approximates stemming.
_STEM_BYTES = (4, 6)
# Word count feature, which lets the model require more evidence from long texts.
_LENGTH_FEATURE = 0
_TYPICAL_WORDS = 200
# G-test critical value for a significant association with the toxic class (p = 0.001).
_MIN_G_STATISTIC = 10.83
_MAX_FEATURES = 20_000
# Cap on the count that a single text contributes to a feature during feature selection.
_MAX_EVIDENCE = 3
# Log odds ratio (toxic vs. non-toxic) at which a feature's scale reaches its maximum of 1.
_FULL_SCALE_ASSOCIATION = 4.0
_L1, _L2 = 0.05, 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model over log-scaled counts of the sorted, hashed ``features``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        inputs = _build_model_inputs(
            count_features(texts, self.features), self.features
        )
        return pa.array(sigmoid(inputs.times(self.weights) + self.bias))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    fairness: float = 1.0,
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS,
    limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Fit a model on documents with a 0/1 ``toxic`` value in ``labels``, sampled up to ``limits``.

    ``fairness`` weights the penalty on the squared logit change when identity terms are swapped; 0
    disables it. Null labels are ignored, and conflicting labels for a document resolve to toxic.
    With no training data, all texts get the same score, below 0.5.
    """
    doc_labels = labels.select("doc_id", col("toxic").alias("label"))
    sample = sample_labelled_docs(
        docs, doc_labels.join(docs, "doc_id", "left_semi"), limits
    )
    swapped_text = apply_text_udf(
        partial(swap_identities, groups=identity_groups), "string"
    )
    counts = apply_text_udf(
        lambda texts: count_features(texts).to_arrow(), COUNTS_SCHEMA
    )
    training_data = (
        sample.select(
            "doc_id", "label", counts.alias("counts"), swapped_text.alias("text")
        )
        .select(
            "doc_id", col("label").cast("double"), "counts", counts.alias("swapped")
        )
        .toArrow()
        .sort_by("doc_id")
    )
    count_matrices = (
        SparseMatrix.from_arrow(training_data[name]) for name in ("counts", "swapped")
    )
    return train(*count_matrices, training_data["label"].to_numpy(), fairness)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the full-text ``score`` and ``predicted`` (1 if score >= 0.5) per row.

    Null or empty texts get the bias-only score. Each row is scored independently, regardless of
    its id.
    """
    scored = docs.select(
        "doc_id", apply_text_udf(model.scores, "double").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def count_features(
    texts: pa.Array, selected_features: np.ndarray | None = None
) -> SparseMatrix:
    """Count word and stem features per text, optionally restricted to ``selected_features``."""

    def filter_features(
        rows: np.ndarray, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keep = (
            slice(None)
            if selected_features is None
            else np.isin(features, selected_features, kind="table")
        )
        return rows[keep], features[keep]

    return SparseMatrix.of_counts(
        len(texts),
        (
            filter_features(*pair)
            for pair in _extract_features(split_normalized_words(texts))
        ),
    )


def train(
    counts: SparseMatrix,
    swapped_counts: SparseMatrix,
    labels: np.ndarray,
    fairness: float,
) -> ToxicityModel:
    """Fit a model on feature counts. ``swapped_counts`` has each text's counterfactual, if any."""
    if not len(labels):
        return ToxicityModel(np.array([_LENGTH_FEATURE]), np.zeros(1), bias=-2.0)
    features, scales = _select_features(counts, labels)

    def build_scaled_inputs(matrix: SparseMatrix) -> SparseMatrix:
        matrix = _build_model_inputs(matrix, features)
        return replace(matrix, values=matrix.values * scales[matrix.columns])

    inputs = build_scaled_inputs(counts)
    deltas = inputs.plus(build_scaled_inputs(swapped_counts), -1.0)
    has_counterfactual = np.bincount(swapped_counts.rows, minlength=len(labels)) > 0

    def penalty_gradient(weights: np.ndarray) -> np.ndarray:
        pairing_gradient = deltas.transposed_times(
            has_counterfactual * deltas.times(weights), len(weights)
        )
        gradient = (
            2 * fairness * pairing_gradient + _L1 * np.sign(weights) + _L2 * weights
        )
        # Penalize a positive length weight: length may lower the score but must not raise it.
        gradient[_LENGTH_FEATURE] += len(labels) * max(weights[_LENGTH_FEATURE], 0)
        return gradient

    weights, bias = fit_logistic(inputs, labels, len(features), penalty_gradient)
    return ToxicityModel(features, weights * scales, bias)


def _extract_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    rows = words.owners
    yield rows, np.full(len(rows), _LENGTH_FEATURE)
    yield rows, hash_to_feature(words.hashes())
    for size in _STEM_BYTES:
        is_longer = words.lengths > size
        yield rows[is_longer], hash_to_feature(
            combine_hashes(words.prefixes(size)[is_longer], size)
        )


def _build_model_inputs(counts: SparseMatrix, features: np.ndarray) -> SparseMatrix:
    counts = counts.restricted(features)
    divisor = np.where(features[counts.columns] == _LENGTH_FEATURE, _TYPICAL_WORDS, 1)
    return replace(counts, values=np.log2(1 + counts.values / divisor))


def _select_features(
    counts: SparseMatrix, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return features significantly associated with toxicity, and scales based on their log odds.

    Without feature selection, the thousands of benign words in a long text would outweigh its few
    toxic ones.
    """
    capped_counts = np.minimum(counts.values, _MAX_EVIDENCE)
    toxic_occurrences = np.repeat(
        counts.columns, capped_counts * (labels > 0)[counts.rows]
    )
    features, toxic_counts = np.unique(
        np.append(toxic_occurrences, _LENGTH_FEATURE), return_counts=True
    )
    all_occurrences = np.sort(
        np.append(np.repeat(counts.columns, capped_counts), np.int32(_LENGTH_FEATURE))
    )
    total_counts = np.searchsorted(
        all_occurrences, features, "right"
    ) - np.searchsorted(all_occurrences, features)
    benign_counts = total_counts - toxic_counts
    toxic_rate = (len(toxic_occurrences) + 1) / (len(all_occurrences) + 1)
    g_statistic = 2 * toxic_counts * np.log(toxic_counts / (total_counts * toxic_rate))
    g_statistic += (
        2
        * benign_counts
        * np.log(np.maximum(benign_counts, 1) / (total_counts * (1 - toxic_rate)))
    )
    log_odds_ratio = np.log(
        (toxic_counts / toxic_rate + 0.5) / (benign_counts / (1 - toxic_rate) + 0.5)
    )
    g_statistic[0], log_odds_ratio[0] = np.inf, _FULL_SCALE_ASSOCIATION
    selected = np.flatnonzero((g_statistic >= _MIN_G_STATISTIC) & (log_odds_ratio > 0))
    selected = np.sort(
        selected[np.argsort(-g_statistic[selected], kind="stable")[:_MAX_FEATURES]]
    )
    return features[selected], np.square(
        np.minimum(log_odds_ratio[selected] / _FULL_SCALE_ASSOCIATION, 1)
    )
