"""NumPy kernels for regression and co-occurrence counts, run on executors over Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Treat features as collinear when their independent variation is below this fraction of their scale.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_least_squares(
    features: np.ndarray, targets: np.ndarray
) -> tuple[list[list[float]], list[float]] | None:
    """Return the weights (intercept first) and R^2 per target, or None if the fit is not unique."""
    n_samples, n_features = features.shape
    if n_samples <= n_features:
        return None
    scale = np.maximum(np.abs(features).max(axis=0), 1.0)
    feature_means = features.mean(axis=0)
    is_constant = np.ptp(targets, axis=0) == 0
    target_means = np.where(is_constant, targets[0], targets.mean(axis=0))
    design = (features - feature_means) / scale
    response = targets - target_means

    solution, _, _, singular_values = np.linalg.lstsq(design, response, rcond=None)
    if singular_values[-1] < _COLLINEARITY_TOLERANCE * np.sqrt(n_samples):
        return None
    slopes = solution / scale[:, None]
    weights = np.vstack([target_means - feature_means @ slopes, slopes])
    ss_residual = ((response - design @ solution) ** 2).sum(axis=0)
    ss_total = np.where(is_constant, 1.0, (response**2).sum(axis=0))
    return weights.T.tolist(), (1.0 - ss_residual / ss_total).tolist()


def fit_each_row(
    batches: Iterator[pa.RecordBatch], feature_count: int, target_count: int
) -> Iterator[pa.RecordBatch]:
    """Fit a least-squares model per row, replacing ``samples`` with ``weights`` and ``r2``.

    Each sample lists its features followed by its targets. Rows without a unique fit are dropped.
    """
    vector_type = pa.list_(pa.float64())
    for batch in batches:
        fits = {}
        for row_index, samples in enumerate(batch.column("samples")):
            matrix = (
                samples.values.flatten()
                .to_numpy()
                .reshape(-1, feature_count + target_count)
            )
            if fit := fit_least_squares(
                matrix[:, :feature_count], matrix[:, feature_count:]
            ):
                fits[row_index] = fit
        yield (
            batch.drop_columns(["samples"])
            .take(pa.array(list(fits), pa.int64()))
            .append_column(
                "weights",
                pa.array([w for w, _ in fits.values()], pa.list_(vector_type)),
            )
            .append_column("r2", pa.array([r2 for _, r2 in fits.values()], vector_type))
        )


def count_companions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count product pair co-occurrences in each batch of sorted ``items`` lists.

    Computes the upper triangle of X^T X one product at a time, where X is the batch's sparse
    basket-by-product matrix. Each batch yields one row per nonzero cell, regardless of its basket
    count. Diagonal cells count the baskets containing each product, and a row with both products
    null gives the total number of baskets.
    """
    names = ["product_a", "product_b", "baskets"]
    for batch in batches:
        null_product = pa.nulls(1, pa.int64())
        yield pa.record_batch(
            [null_product, null_product, pa.array([batch.num_rows])], names
        )

        baskets = batch.column("items")
        sizes = baskets.value_lengths().to_numpy()
        products, codes, product_counts = np.unique(
            baskets.flatten().to_numpy(), return_inverse=True, return_counts=True
        )
        basket_end = np.repeat(np.cumsum(sizes), sizes)
        indices_by_product = np.split(np.argsort(codes), np.cumsum(product_counts)[:-1])

        for product, indices in zip(products, indices_by_product):
            lengths = basket_end[indices] - indices
            suffix_indices = np.arange(lengths.sum()) + np.repeat(
                basket_end[indices] - np.cumsum(lengths), lengths
            )
            paired_codes, counts = np.unique(codes[suffix_indices], return_counts=True)
            columns = [np.full(len(counts), product), products[paired_codes], counts]
            yield pa.record_batch(columns, names)
