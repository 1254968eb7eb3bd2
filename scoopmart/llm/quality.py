"""Text quality filtering with weak supervision.

Overlapping labelling functions vote on every document. A label model estimates their accuracies
from their agreement, and its posteriors are the soft labels for a linear scorer over hashed
features. The scorer generalizes to texts on which the labelling functions abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from scoopmart.llm.arrays import combine_hashes, to_list_array
from scoopmart.llm.frames import apply_text_udf
from scoopmart.llm.heuristics import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    WordFeatures,
    apply_labelling_functions,
    fit_label_model,
)
from scoopmart.llm.linear import (
    COUNTS_SCHEMA,
    SparseMatrix,
    hash_to_feature,
    fit_logistic,
    sigmoid,
)
from scoopmart.llm.sampling import SampleLimits, sample_labelled_docs

# Words of up to _SHORT_WORD bytes are features; longer ones use their length, capped at _LONG_WORD.
_SHORT_WORD, _LONG_WORD = 3, 16
_L2 = 0.03


@dataclass(frozen=True)
class QualityModel:
    """The label model, and the scorer's weights for the sorted hashed ``features``."""

    label_model: LabelModel
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is good, or 0 for a text with no words."""
        word_features = WordFeatures(texts)
        inputs = _normalize_counts(count_features(word_features)).restricted(
            self.features
        )
        return pa.array(
            sigmoid(inputs.times(self.weights) + self.bias)
            * (word_features.words.counts > 0)
        )


def fit_quality_model(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    limits: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Fit the label model on all documents' votes, and the scorer on a sample capped by ``limits``.

    The label model collects only distinct vote patterns to the driver, at most
    ``3 ** len(labelling_functions)``. A model fitted on no documents keeps every text that has at
    least one word.
    """

    def compute_votes(texts: pa.Array) -> pa.Array:
        vote_matrix = apply_labelling_functions(
            WordFeatures(texts), labelling_functions
        )
        return to_list_array(
            vote_matrix.ravel(), np.arange(len(texts) + 1) * len(labelling_functions)
        )

    def to_vote_matrix(column: pa.ChunkedArray) -> np.ndarray:
        return (
            column.combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(labelling_functions))
        )

    votes = apply_text_udf(compute_votes, "array<byte>").alias("votes")
    patterns = docs.select(votes).groupBy("votes").count().toArrow()
    label_model = fit_label_model(
        to_vote_matrix(patterns["votes"]), patterns["count"].to_numpy()
    )

    sample = sample_labelled_docs(
        docs, docs.select("doc_id", lit(0).alias("label")), limits
    )
    counts = apply_text_udf(
        lambda texts: count_features(WordFeatures(texts)).to_arrow(), COUNTS_SCHEMA
    )
    train_data = (
        sample.select("doc_id", votes, counts.alias("counts"))
        .toArrow()
        .sort_by("doc_id")
    )
    return train(
        label_model,
        to_vote_matrix(train_data["votes"]),
        SparseMatrix.from_arrow(train_data["counts"]),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the full text's quality ``score`` and a ``kept`` flag for every row.

    A text is kept if its score is at least ``threshold``. A text that is null or has no words
    scores 0. Each row is scored independently, regardless of its id.
    """
    scored = docs.select("doc_id", _score_column(model).alias("score"))
    return scored.withColumn("kept", col("score") >= threshold)


def drop_low_quality_docs(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_quality`` keeps, with all columns and no shuffle."""
    return docs.filter(_score_column(model) >= threshold)


def count_features(word_features: WordFeatures) -> SparseMatrix:
    """Count each text's hashed features: short words, word lengths, shapes and repetition types."""
    shapes = word_features.shapes()
    lengths = np.minimum(word_features.lengths, _LONG_WORD).view(np.uint64)
    repetition_flags = (
        word_features.stutters
        + 2 * word_features.in_repeated_phrase
        + 4 * (word_features.copies > 1)
    )
    feature_groups = (
        np.where(lengths <= _SHORT_WORD, word_features.hashes, lengths),
        shapes,
        word_features.previous(shapes) >> 24 << 8 | shapes & 0xFF,
        repetition_flags.view(np.uint64),
    )
    occurrences = (
        (word_features.rows, hash_to_feature(combine_hashes(values, i)))
        for i, values in enumerate(feature_groups)
    )
    return SparseMatrix.of_counts(len(word_features.words.counts), occurrences)


def train(
    label_model: LabelModel, votes: np.ndarray, counts: SparseMatrix
) -> QualityModel:
    """Fit the scorer on feature counts, using the label model's posteriors as soft labels."""
    features = np.unique(counts.columns)
    inputs = _normalize_counts(counts).restricted(features)
    targets = label_model.posteriors(votes)
    weights, bias = fit_logistic(
        inputs, targets, len(features), lambda w: _L2 * w, steps=150
    )
    return QualityModel(label_model, features, weights, bias)


def _normalize_counts(counts: SparseMatrix) -> SparseMatrix:
    """Take square roots of relative frequencies, so rows have unit L2 norm at any text length."""
    totals = np.bincount(counts.rows, counts.values, counts.height)
    return replace(counts, values=np.sqrt(counts.values / totals[counts.rows]))


def _score_column(model: QualityModel) -> Column:
    return apply_text_udf(model.scores, "double")
