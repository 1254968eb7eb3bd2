"""A small convolutional network that classifies fixed-length windows of bytes, in NumPy.

The layers are a byte embedding, 1D convolutions of several widths, global max pooling, a ReLU
and a softmax output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Small enough for a batch's feature maps to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 32


@dataclass(frozen=True)
class ByteCnn:
    """Byte-level CNN with one matrix column per filter; ``taps`` masks narrow filters' padding."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    taps: np.ndarray

    @classmethod
    def untrained(
        cls,
        num_classes: int,
        widths: Sequence[int],
        filters_per_width: int,
        embedding_size: int,
        rng: np.random.Generator,
    ) -> ByteCnn:
        """Create a network with randomly initialized weights."""
        fan_in = np.repeat(widths, filters_per_width) * embedding_size
        taps = np.arange(fan_in.max())[:, None] < fan_in
        layers = (
            rng.normal(size=(256, embedding_size)),
            rng.normal(size=taps.shape) * taps / np.sqrt(fan_in),
            np.zeros(len(fan_in)),
            rng.normal(size=(len(fan_in), num_classes)) / len(fan_in),
            np.zeros(num_classes),
            taps,
        )
        return cls(*(layer.astype(np.float32) for layer in layers))

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    @property
    def width(self) -> int:
        """The maximum filter width, in bytes."""
        return len(self.filters) // self.embedding.shape[1]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        batches = np.array_split(windows, len(windows) // _WINDOW_BATCH_SIZE + 1)
        pooled = np.concatenate(
            [self._convolve(batch)[1].max(axis=0) for batch in batches]
        )
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with respect to ``parameters``."""
        patches, feature_maps = self._convolve(windows)
        hidden, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[np.arange(len(windows)), labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.output.T * (hidden > 0)

        # Max pooling propagates the gradient only to each filter's argmax position.
        max_pos = feature_maps.argmax(axis=0)
        window_idx = np.arange(len(windows))[:, None]
        grad_filters = (
            np.einsum("wfi,wf->if", patches[max_pos, window_idx], grad_pooled)
            * self.taps
        )
        input_bytes = windows[
            window_idx[:, :, None], max_pos[:, :, None] + np.arange(self.width)
        ].ravel()
        grad_inputs = (grad_pooled[:, :, None] * self.filters.T).reshape(
            len(input_bytes), -1
        )
        grad_embedding = np.column_stack(
            [np.bincount(input_bytes, grad, 256) for grad in grad_inputs.T]
        )
        return [
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and feature maps, indexed by position and window."""
        byte_patches = sliding_window_view(windows.T, self.width, axis=0)
        num_positions = len(byte_patches)
        num_windows = len(windows)
        patch_size = len(self.filters)
        patches = self.embedding.take(byte_patches, axis=0).reshape(-1, patch_size)
        feature_maps = (patches @ self.filters).reshape(
            num_positions, num_windows, len(self.filter_bias)
        )
        return patches.reshape(num_positions, num_windows, patch_size), feature_maps

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)
