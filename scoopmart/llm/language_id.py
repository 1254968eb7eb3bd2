"""Language identification using a byte-level CNN over sliding windows of each text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scoopmart.llm.arrays import lengths_to_offsets, concat_ranges
from scoopmart.llm.byte_cnn import ByteCnn
from scoopmart.llm.frames import apply_text_udf
from scoopmart.llm.linear import minimize
from scoopmart.llm.sampling import SampleLimits, sample_labelled_docs
from scoopmart.llm.words import encode_utf8

UNDETERMINED = "und"
_MIN_TEXTS_FOR_FULL_WEIGHT = 100


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters. More languages need more capacity and steps."""

    window_bytes: int = 128
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    embedding_size: int = 8
    steps: int = 400
    windows_per_step: int = 64
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its sorted language labels, indexed by class."""

    languages: tuple[str, ...]
    network: ByteCnn
    window_bytes: int

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its probability, averaged over all windows.

        Windows overlap so that every filter covers every position. The last window is aligned with
        the end of the text.
        """
        padded = _PaddedTexts(texts, self.window_bytes)
        stride = self.window_bytes - self.network.width + 1
        counts = -(-padded.last_starts // stride) + 1
        text_indices = np.repeat(np.arange(len(texts)), counts)
        starts = np.minimum(
            concat_ranges(0, counts) * stride, padded.last_starts[text_indices]
        )
        window_probs = self.network.probabilities(padded.windows(text_indices, starts))
        mean_probs = (
            np.add.reduceat(
                window_probs, lengths_to_offsets(counts)[:-1], dtype=np.float64
            )
            / counts[:, None]
        )
        top_language = pa.array(self.languages).take(mean_probs.argmax(axis=1))
        language = pc.if_else(_has_letter(texts), top_language, UNDETERMINED)
        score = pc.if_else(
            pc.equal(language, UNDETERMINED), 0.0, mean_probs.max(axis=1)
        )
        return pa.StructArray.from_arrays([language, score], ["lang_pred", "score"])


def fit_language_model(
    docs: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
    limits: SampleLimits = SampleLimits(),
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of a sample capped by ``limits``.

    The sample is balanced by language, so common languages cannot crowd out rare ones. Rows with a
    null id, a null language or no letters are ignored. With no training data, the model predicts
    ``und`` for every text.
    """
    labels = docs.select("doc_id", col("lang").alias("label"))
    sample = (
        sample_labelled_docs(docs, labels, limits, balanced=True)
        .toArrow()
        .sort_by("doc_id")
    )
    sample = sample.filter(_has_letter(sample["text"]))
    return train(sample["text"].combine_chunks(), sample["label"].to_pylist(), settings)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a confidence ``score`` from 0 to 1 for every row.

    A text that is null or has no letters gets ``und`` with a score of 0. Ties go to the language
    that sorts first. Each row is classified independently on its full text, regardless of its id.
    """
    prediction = apply_text_udf(
        model.predict, "struct<lang_pred: string, score: double>"
    )
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


def train(
    texts: pa.Array, labels: Sequence[str], settings: NetworkSettings
) -> LanguageModel:
    """Train the network on windows sampled at random offsets.

    Languages with enough texts are sampled equally often. A label with only a few texts may be a
    labelling error, so it is downweighted in proportion to its count.
    """
    languages, classes, class_counts = np.unique(
        labels or [UNDETERMINED], return_inverse=True, return_counts=True
    )
    rng = np.random.default_rng(settings.seed)
    network = ByteCnn.untrained(
        len(languages),
        settings.widths,
        settings.filters_per_width,
        settings.embedding_size,
        rng,
    )
    padded = _PaddedTexts(texts, settings.window_bytes)
    sampling_probs = 1 / np.maximum(class_counts[classes], _MIN_TEXTS_FOR_FULL_WEIGHT)
    sampling_probs /= sampling_probs.sum()

    def compute_gradients() -> list[np.ndarray]:
        batch_indices = rng.choice(
            len(texts), settings.windows_per_step, p=sampling_probs
        )
        windows = padded.windows(
            batch_indices, rng.integers(padded.last_starts[batch_indices] + 1)
        )
        # Randomly truncate windows so the model generalizes to short texts.
        lengths = rng.integers(
            network.width, settings.window_bytes * 5 // 4, (len(batch_indices), 1)
        )
        windows[np.arange(settings.window_bytes) > lengths] = ord(" ")
        return network.gradients(windows, classes[batch_indices])

    if labels:
        minimize(
            network.parameters,
            compute_gradients,
            settings.steps,
            settings.learning_rate,
        )
    return LanguageModel(tuple(languages.tolist()), network, settings.window_bytes)


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)


class _PaddedTexts:
    """Lowercased texts, padded with spaces on both sides to at least one window in length."""

    def __init__(self, texts: pa.Array, size: int) -> None:
        padded = [
            (b" %b   " % text).ljust(size) for text in encode_utf8(pc.utf8_lower(texts))
        ]
        self._size = size
        self._data = np.frombuffer(b"".join(padded), np.uint8)
        self._offsets = lengths_to_offsets([len(text) for text in padded])
        self.last_starts = np.diff(self._offsets) - size

    def windows(self, texts: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return sliding_window_view(self._data, self._size)[
            self._offsets[texts] + starts
        ]
