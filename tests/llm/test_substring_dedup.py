"""Substring deduplication matches brute-force window counts, as equal windows share an anchor."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoopmart.llm.arrays import mix
from scoopmart.llm.recompression import find_window_anchors
from scoopmart.llm.substring_dedup import dedup_substrings
from tests.llm.corpora import documents, make_edge_case_rows, split, words
from tests.support import in_order, values


def brute_force(rows, window):
    tokenized_docs = [(doc_id, split(text)) for doc_id, text in rows]

    def get_ngrams(tokens):
        return [
            " ".join(tokens[i : i + window]) for i in range(len(tokens) - window + 1)
        ]

    counts = Counter(
        ngram for _, tokens in tokenized_docs for ngram in get_ngrams(tokens)
    )
    for doc_id, tokens in tokenized_docs:
        duplicate_starts = [
            i for i, ngram in enumerate(get_ngrams(tokens)) if counts[ngram] > 1
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(tokens), len(removed_indices), " ".join(
            w for i, w in enumerate(tokens) if i not in removed_indices
        )


def generate_overlapping_text(seed: int) -> str:
    """Mix shared and unique prose with runs and short periodic patterns to vary repeat boundaries."""
    rng = random.Random(seed)
    shared_tokens = words(400, seed=0)
    tokens = []
    for segment_index in range(rng.randint(1, 6)):
        start = rng.randrange(400)
        length = rng.randint(1, 60)
        periodic_tokens = (rng.choices("abc", k=rng.randint(1, 4)) * 60)[:length]
        unique_tokens = words(length, seed=1000 * seed + segment_index)
        tokens += rng.choice(
            [shared_tokens[start : start + length], periodic_tokens, unique_tokens]
        )
    return rng.choice([" ", "\n", " \t "]).join(tokens)


@pytest.mark.parametrize("window", [2, 35])
def test_overlapping_texts_and_edge_cases_match_brute_force(spark, window):
    rows = [
        (doc_id, generate_overlapping_text(doc_id)) for doc_id in range(1, 120)
    ] + make_edge_case_rows()
    cleaned_df = dedup_substrings(documents(spark, rows), window)
    assert cleaned_df.columns == ["doc_id", "n_words", "n_removed", "text"]
    assert values(cleaned_df) == in_order(brute_force(rows, window))


def test_duplicate_requires_case_sensitive_match_of_full_window(spark):
    passage = words(35, seed=1)
    rows = [
        (1, " ".join(["before", *passage, "after"])),
        (2, " ".join(passage)),
        (3, " ".join(["other", *passage[1:]])),
        (4, " ".join([passage[0].upper(), *passage[1:]])),
        (5, "la " * 36),
        (6, "lo " * 35),
    ]
    cleaned_df = dedup_substrings(documents(spark, rows))
    assert values(cleaned_df, "doc_id", "n_removed") == [
        (1, 35),
        (2, 35),
        (3, 0),
        (4, 0),
        (5, 36),
        (6, 0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_handles_empty_input_and_null_text(spark, rows):
    assert values(dedup_substrings(documents(spark, rows))) == [(1, 0, 0, "")] * len(
        rows
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), min_size=20, max_size=80),
    st.integers(2, 35),
    st.randoms(),
)
def test_equal_windows_have_same_anchor_at_same_offset(source_tokens, window, rng):
    segments = (
        source_tokens[rng.randrange(10) :][: rng.randint(9, 70)] for _ in range(8)
    )
    tokens = [token for segment in segments for token in segment]
    starts = np.arange(len(tokens) - window + 1)
    symbols, anchor_indices = find_window_anchors(
        mix(np.array(tokens, dtype=np.uint64)), starts, window
    )
    anchor_by_window = {}
    for start, symbol_id, first, _, low, high in zip(
        starts, *symbols.take(anchor_indices)
    ):
        assert start <= low <= high < start + window
        anchor = symbol_id, first - start, low - start, high - start
        assert (
            anchor_by_window.setdefault(tuple(tokens[start : start + window]), anchor)
            == anchor
        )
