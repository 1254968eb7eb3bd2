"""Logistic regression over hashed features, and the optimizer shared by this package's models."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from scoopmart.llm.arrays import (
    from_list_array,
    offsets_to_parent_indices,
    to_list_array,
)

FEATURE_BITS = 24
COUNTS_SCHEMA = "array<struct<feature: int, count: int>>"


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix with ``height`` rows, in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_counts(
        cls, height: int, occurrences: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> SparseMatrix:
        """Build a feature count matrix from pairs of row index and feature index arrays."""
        keys = np.concatenate(
            [rows << FEATURE_BITS | features for rows, features in occurrences]
        )
        keys, counts = np.unique(keys, return_counts=True)
        return cls(height, keys >> FEATURE_BITS, keys & (1 << FEATURE_BITS) - 1, counts)

    @classmethod
    def from_arrow(cls, column: pa.ChunkedArray) -> SparseMatrix:
        """Build a count matrix from an Arrow column of type ``COUNTS_SCHEMA``."""
        entries, offsets = from_list_array(column.combine_chunks())
        return cls(
            len(column),
            offsets_to_parent_indices(offsets),
            *(c.to_numpy() for c in entries.flatten()),
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow column of type ``COUNTS_SCHEMA``. Entries must be sorted by row."""
        fields = [self.columns.astype(np.int32), self.values.astype(np.int32)]
        entries = pa.StructArray.from_arrays(fields, ["feature", "count"])
        return to_list_array(
            entries, np.searchsorted(self.rows, np.arange(self.height + 1))
        )

    def restricted(self, selected_columns: np.ndarray) -> SparseMatrix:
        """Keep only ``selected_columns``, which must be sorted, and reindex them from zero."""
        indices = np.flatnonzero(np.isin(self.columns, selected_columns, kind="table"))
        columns = np.searchsorted(selected_columns, self.columns[indices])
        return SparseMatrix(
            self.height, self.rows[indices], columns, self.values[indices]
        )

    def plus(self, other: SparseMatrix, factor: float = 1.0) -> SparseMatrix:
        """Return ``self + factor * other``."""
        rows = np.append(self.rows, other.rows)
        columns = np.append(self.columns, other.columns)
        return SparseMatrix(
            self.height, rows, columns, np.append(self.values, factor * other.values)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply this matrix by a vector with one value per column."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transpose of this matrix by a vector with one value per row."""
        return np.bincount(self.columns, self.values * vector[self.rows], n_columns)


def hash_to_feature(hashes: np.ndarray) -> np.ndarray:
    """Map well-mixed 64-bit hashes to feature indices."""
    return (hashes >> 64 - FEATURE_BITS).view(np.int64)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize(
    parameters: list[np.ndarray],
    gradient_fn: Callable[[], list[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Run Adam with linear learning rate decay, updating ``parameters`` in place."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - step / (steps + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (np.square(gradient) - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)


def fit_logistic(
    inputs: SparseMatrix,
    targets: np.ndarray,
    n_features: int,
    penalty_gradient: Callable[[np.ndarray], np.ndarray],
    steps: int = 300,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize the summed log loss plus a penalty on the weights.

    Targets are probabilities, so soft labels need no rounding.
    """
    weights, bias = np.zeros(n_features), np.zeros(1)

    def compute_gradients() -> list[np.ndarray]:
        errors = sigmoid(inputs.times(weights) + bias) - targets
        return [
            inputs.transposed_times(errors, n_features) + penalty_gradient(weights),
            errors.sum(),
        ]

    minimize([weights, bias], compute_gradients, steps, rate=0.5)
    return weights, float(bias[0])
