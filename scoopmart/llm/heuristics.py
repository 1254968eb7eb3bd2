"""Heuristic labelling functions for text quality, and the label model that combines their votes."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from scoopmart.llm.arrays import combine_hashes, find_run_offsets, segment_sums
from scoopmart.llm.linear import sigmoid
from scoopmart.llm.words import split_words

BAD, ABSTAIN, GOOD = range(3)

# Strength of the label model's prior, as a fraction of the number of texts.
_PRIOR_SHARE = 0.003


def _table(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


# Treat non-ASCII bytes as lowercase letters so the heuristics do not penalize other scripts.
_UPPER = _table(string.ascii_uppercase)
_LOWER = _table(string.ascii_lowercase) | (np.arange(256) >= 128)
_LETTER = _UPPER | _LOWER
_SYMBOL = _table("#$%&*+<=>@\\^_`{|}~")
_PUNCTUATION = _table(string.punctuation)
_SHAPE = np.select(
    [_UPPER, _LOWER, _table(string.digits)], list(b"Aa0"), np.arange(256)
)


class WordFeatures:
    """Per-word features for a batch of texts, used by the labelling functions and the scorer."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = split_words(texts)
        self.rows = words.owners
        self.lengths = words.lengths
        self.hashes = words.hashes()
        self.first = words.data[words.starts]
        self.second = words.data[words.starts + 1]
        self.before_last = words.data[words.ends - 2]
        self.last = words.data[words.ends - 1]
        doc_word_hashes = combine_hashes(self.hashes, self.rows.view(np.uint64))
        self.stutters = self.hashes == self.previous(self.hashes)
        self.copies = _count_occurrences(doc_word_hashes)
        bigram = combine_hashes(doc_word_hashes, self.previous(self.hashes))
        self.in_repeated_phrase = (
            _count_occurrences(combine_hashes(bigram, self.previous(bigram))) > 1
        )

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one word, using 0 for the first word of each text."""
        shifted = np.roll(values, 1)
        shifted[self.words.offsets[:-1][self.words.counts > 0]] = 0
        return shifted

    def shapes(self) -> np.ndarray:
        """Pack the character classes of each word's first and last two bytes into one integer."""
        edge_bytes = (self.first, self.second, self.before_last, self.last)
        return sum(_SHAPE[byte] << 8 * i for i, byte in enumerate(edge_bytes)).view(
            np.uint64
        )


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    run_lengths = np.diff(find_run_offsets(values[order]))
    counts = np.empty(len(values), dtype=np.int64)
    counts[order] = np.repeat(run_lengths, run_lengths)
    return counts


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that labels a text by the fraction of its words that ``suspect`` flags.

    Votes good at or below ``good_to`` and bad at or above ``bad_from``. Abstains between the two
    thresholds, and on texts with fewer than ``min_words`` words.
    """

    name: str
    suspect: Callable[[WordFeatures], np.ndarray]
    good_to: float
    bad_from: float
    min_words: int = 4

    def votes(self, facts: WordFeatures) -> np.ndarray:
        counts = facts.words.counts
        ratio = segment_sums(self.suspect(facts), facts.words.offsets) / np.maximum(
            counts, 1
        )
        conditions = [
            counts < self.min_words,
            ratio >= self.bad_from,
            ratio <= self.good_to,
        ]
        return np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN)


def _ends_with_repeated_punctuation(facts: WordFeatures) -> np.ndarray:
    return _PUNCTUATION[facts.last] & (facts.last == facts.before_last)


def _is_not_prose(facts: WordFeatures) -> np.ndarray:
    ends_in_letters = (
        _LOWER[facts.last] | _LOWER[facts.before_last] | (facts.lengths <= 2)
    )
    return ~(_LETTER[facts.first] & ends_in_letters)


def _is_not_function_word(facts: WordFeatures) -> np.ndarray:
    return ~(_LOWER[facts.first] & _LOWER[facts.last] & (facts.lengths <= 4))


def _is_overused(facts: WordFeatures) -> np.ndarray:
    return facts.copies > np.maximum(0.2 * facts.words.counts[facts.rows], 3)


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "symbols", lambda f: _SYMBOL[f.first] | _SYMBOL[f.last], 0.03, 0.25
    ),
    LabellingFunction(
        "unlettered_ends",
        lambda f: ~_LETTER[f.last] & ~_LETTER[f.before_last],
        0.1,
        0.35,
    ),
    LabellingFunction("doubled_marks", _ends_with_repeated_punctuation, 0.02, 0.2),
    LabellingFunction(
        "capitals", lambda f: _UPPER[f.first] & _UPPER[f.second], 0.05, 0.3
    ),
    LabellingFunction("not_prose", _is_not_prose, 0.15, 0.35),
    LabellingFunction(
        "no_function_words", _is_not_function_word, 0.85, 0.93, min_words=20
    ),
    LabellingFunction("overused_words", _is_overused, 0.0, 0.3, min_words=12),
    LabellingFunction("stutter", lambda f: f.stutters, 0.05, 0.25, min_words=8),
    LabellingFunction(
        "repeated_phrases", lambda f: f.in_repeated_phrase, 0.2, 0.6, min_words=12
    ),
    LabellingFunction("no_fresh_words", lambda f: f.copies > 1, 0.75, 0.9, min_words=8),
)


def apply_labelling_functions(
    facts: WordFeatures, labelling_functions: Sequence[LabellingFunction]
) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labelling function."""
    return np.column_stack([lf.votes(facts) for lf in labelling_functions]).astype(
        np.int8
    )


@dataclass(frozen=True)
class LabelModel:
    """The class prior, and each labelling function's vote probabilities given the true class."""

    good_share: float
    if_bad: np.ndarray
    if_good: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each labelling function, excluding abstentions."""
        joint_good = self.good_share * self.if_good
        joint_bad = (1 - self.good_share) * self.if_bad
        correct = joint_good[:, GOOD] + joint_bad[:, BAD]
        return correct / (correct + joint_good[:, BAD] + joint_bad[:, GOOD])

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good, given its votes."""
        log_ratios = np.log(self.if_good / self.if_bad)[
            np.arange(votes.shape[1]), votes
        ]
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share)) + log_ratios.sum(axis=1)
        )


def fit_label_model(votes: np.ndarray, texts: np.ndarray) -> LabelModel:
    """Estimate the labelling functions' accuracies from their agreement, without ground truth.

    ``votes`` has one row per vote pattern, and ``texts`` holds the number of texts per pattern.
    Runs the expectation-maximization of Dawid and Skene (1979) until convergence. The prior assumes
    that a bad vote indicates a bad text and that abstentions are uninformative. This stops the
    latent classes from drifting to another split, such as short versus long, on a clean corpus.
    """
    vote_counts = (votes[:, :, None] == np.arange(3)) * texts[:, None, None]
    abstain_rate = (vote_counts[:, :, ABSTAIN].sum(axis=0) + 1) / (texts.sum() + 2)
    pseudocount = 1 + _PRIOR_SHARE * texts.sum()

    def estimate_vote_probs(
        membership: np.ndarray, prior_bad_rate: float
    ) -> np.ndarray:
        expected_counts = np.tensordot(membership, vote_counts, 1)
        bad_rate = (expected_counts[:, BAD] + prior_bad_rate * pseudocount) / (
            expected_counts[:, BAD] + expected_counts[:, GOOD] + pseudocount
        )
        return np.column_stack(
            [
                bad_rate * (1 - abstain_rate),
                abstain_rate,
                (1 - bad_rate) * (1 - abstain_rate),
            ]
        )

    p_good = 1.0 * ((votes == BAD).sum(axis=1) < 2)
    while True:
        class_prior = (p_good @ texts + 1) / (texts.sum() + 2)
        model = LabelModel(
            class_prior,
            estimate_vote_probs(1 - p_good, 0.5),
            estimate_vote_probs(p_good, 0.01),
        )
        prev_p_good = p_good
        p_good = model.posteriors(votes)
        if np.abs(p_good - prev_p_good).max(initial=0) < 1e-6:
            return model
