"""Tests that exact and edited copies of benchmark items are flagged and clean documents are not."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoopmart.functions.frames import create_local_dataframe
from scoopmart.llm.alignment import align, score_upper_bound
from scoopmart.llm.decontamination import (
    MatchRules,
    find_contamination,
    drop_contaminated_docs,
)
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_prose,
    words,
)
from tests.support import values

COMMON_PREFIX = "which of the following is true".split()
BENCHMARK_ITEMS = {
    item_id: [*COMMON_PREFIX, *words(30, seed=500 + item_id)]
    for item_id in range(1, 13)
}


def reference_alignment_score(item, passage) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            diagonal_score = prev_row[i] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal_score, prev_row[i + 1] - 1, row[-1] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def benchmark(spark, rows=None):
    edge_cases = [
        (None, None),
        (40, ""),
        (41, "the of"),
        (42, " ".join(BENCHMARK_ITEMS[1]).upper()),
    ]
    items = [
        (item_id, " ".join(item) + "?") for item_id, item in BENCHMARK_ITEMS.items()
    ]
    return create_local_dataframe(
        spark, items + edge_cases if rows is None else rows, "item_id long, text string"
    )


def wrap_in_prose(passage, seed: int, before: int = 60) -> str:
    return f"{generate_prose(before, seed)} {' '.join(passage)} {generate_prose(60, seed + 1000)}"


def brute_force_matches(texts, items) -> list[tuple]:
    """Compute expected ``find_contamination_matches`` output by aligning every text-item pair."""
    rules, expected = MatchRules(), []
    for doc_id, text in enumerate(texts):
        scores = [reference_alignment_score(item, text) for item in items]
        matches = [
            (-similarity, item_id, score)
            for item_id, (item, score) in enumerate(zip(items, scores))
            if (similarity := score / (2 * len(item))) >= rules.min_similarity
            or score >= rules.min_score
        ]
        if matches:
            expected.append((doc_id, len(matches), *min(matches)[1:]))
    return expected


def find_contamination_matches(spark, texts, items, rules=MatchRules()) -> list[tuple]:
    """Return ``(doc_id, n_items, item_id, score)`` per flagged text, verifying the matched span."""
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    benchmark_df = benchmark(spark, list(enumerate(map(" ".join, items))))
    flagged = find_contamination(docs, benchmark_df, rules).filter("contaminated")
    matches = values(
        flagged, "doc_id", "n_items", "item_id", "score", "start_word", "end_word"
    )
    for doc_id, _, item_id, score, start, end in matches:
        assert (
            reference_alignment_score(items[item_id], texts[doc_id][start:end]) == score
        )
    return [row[:4] for row in matches]


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 3), max_size=25)] * 2)
def test_alignment_matches_reference(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 9), max_size=25)] * 2)
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    assert score_upper_bound(
        np.array(item), np.array(passage)
    ) >= reference_alignment_score(item, passage)


def test_detects_exact_edited_and_partial_copies_among_edge_case_rows(spark):
    reworded = [
        "changed" if i % 6 == 5 else word for i, word in enumerate(BENCHMARK_ITEMS[2])
    ]
    spliced = [
        *BENCHMARK_ITEMS[3][:12],
        "added",
        "words",
        *BENCHMARK_ITEMS[3][12:22],
        *BENCHMARK_ITEMS[3][25:],
    ]
    rows = [
        (1, wrap_in_prose(BENCHMARK_ITEMS[1], 1)),
        (1, wrap_in_prose(BENCHMARK_ITEMS[1], 1)),
        (2, wrap_in_prose(reworded, 2)),
        (3, wrap_in_prose(spliced, 3)),
        (4, wrap_in_prose(BENCHMARK_ITEMS[4][15:28], 4)),
        (
            5,
            wrap_in_prose(
                [f"“{word.upper()}”," for word in BENCHMARK_ITEMS[5]], 5, before=100_000
            ),
        ),
        (6, " ".join(BENCHMARK_ITEMS[7] + BENCHMARK_ITEMS[6])),
        (7, wrap_in_prose(COMMON_PREFIX, 7)),
        (8, wrap_in_prose(BENCHMARK_ITEMS[8][10:17], 8)),
        (9, wrap_in_prose(BENCHMARK_ITEMS[9][::-1], 9)),
        *make_edge_case_rows(),
    ]
    actual = values(find_contamination(documents(spark, rows), benchmark(spark)))

    assert len(actual) == len(rows)
    assert actual[0] == actual[1] == (1, True, 1, 1.0, 1, 72, 60, 96)
    assert [(row[0], row[2], row[4], row[5]) for row in actual[2:7]] == [
        (2, 1, 2, reference_alignment_score(BENCHMARK_ITEMS[2], reworded)),
        (3, 1, 3, reference_alignment_score(BENCHMARK_ITEMS[3], spliced)),
        (4, 1, 4, 26),
        (5, 1, 5, 72),
        (6, 2, 6, 72),
    ]
    assert {row[1:] for row in actual[7:]} == {(False, 0, 0.0, None, None, None, None)}


def test_frequently_leaked_item_is_not_treated_as_boilerplate(spark):
    leak = ["changed" if i == 20 else word for i, word in enumerate(BENCHMARK_ITEMS[1])]
    rows = [(n, wrap_in_prose(COMMON_PREFIX if n % 3 else leak, n)) for n in range(90)]
    rules = MatchRules(seed_contexts=5)
    clean_docs = drop_contaminated_docs(documents(spark, rows), benchmark(spark), rules)
    assert_columns_preserved(clean_docs)
    assert values(clean_docs, "doc_id", "text") == [row for row in rows if row[0] % 3]


def test_item_with_many_distinct_excerpts_is_not_treated_as_boilerplate(spark):
    rows = [
        (n, wrap_in_prose(BENCHMARK_ITEMS[1][6 + n % 17 :][:14], n)) for n in range(170)
    ]
    rules = MatchRules(seed_contexts=5)
    result = find_contamination(documents(spark, rows), benchmark(spark), rules)
    assert values(result, "contaminated", "item_id") == [(True, 1)] * len(rows)


def test_many_distinct_edited_copies_match_brute_force(spark):
    # Synthetic edits: each copy replaces a few words with tokens unique to that copy.
    def make_edited_copy(n: int) -> list[str]:
        edit_positions = random.Random(n).sample(range(len(BENCHMARK_ITEMS[1])), 6)
        return [
            f"edit{n}x{i}" if i in edit_positions else word
            for i, word in enumerate(BENCHMARK_ITEMS[1])
        ]

    excerpts = [
        BENCHMARK_ITEMS[1][start : start + size]
        for size in (12, 13)
        for start in range(24)
    ]
    leaks = [*map(make_edited_copy, range(2000)), *excerpts]
    texts = [
        [*words(8, n), *leak, *words(8, n + 5000)] for n, leak in enumerate(leaks, 1000)
    ]
    expected = brute_force_matches(texts, [BENCHMARK_ITEMS[1]])
    assert 2000 < len(expected) < len(texts)
    actual = find_contamination_matches(spark, texts, [BENCHMARK_ITEMS[1]])
    assert len(actual) == len(expected)
    assert actual == expected


def test_detects_copy_from_single_common_seed(spark):
    # Synthetic edits: replace every fourth word, leaving only one 4-gram intact.
    def make_single_seed_copy(seed_start: int) -> list[str]:
        edit_positions = {
            *range(seed_start - 1, -1, -4),
            *range(seed_start + 4, len(item), 4),
        }
        return [
            "changed" if i in edit_positions else word for i, word in enumerate(item)
        ]

    item = BENCHMARK_ITEMS[1]
    texts = [make_single_seed_copy(seed_start) for seed_start in range(len(item) - 3)]
    actual = find_contamination_matches(
        spark, texts, [item], MatchRules(seed_contexts=0)
    )
    assert len(actual) == len(texts)
    assert actual == brute_force_matches(texts, [item])


def test_passage_shared_by_many_items_matches_each_item(spark):
    passage = words(50, seed=700)
    item_count = MatchRules().seed_items + 1
    items = [[*passage, *(f"q{n}w{i}" for i in range(6))] for n in range(item_count)]
    quoted = [*words(100, 701), *passage, *words(100, 702)]
    texts = [
        passage,
        quoted,
        quoted,
        [*words(7, 703), *quoted],
        quoted + quoted,
        items[7],
    ]
    texts += [
        passage[20:33],
        ["changed" if i % 6 == 5 else w for i, w in enumerate(passage)],
    ]
    texts += [passage[20:32], words(80, 704)]
    actual = find_contamination_matches(spark, texts, items)
    assert [row[:2] for row in actual] == [(n, item_count) for n in range(8)]
    assert actual == brute_force_matches(texts, items)


@pytest.mark.parametrize("empty", ["documents", "benchmark"])
def test_empty_input_has_no_contamination(spark, empty):
    rows = (
        []
        if empty == "documents"
        else [(1, wrap_in_prose(BENCHMARK_ITEMS[1], 1)), (2, None)]
    )
    items = benchmark(spark, [] if empty == "benchmark" else None)
    result = find_contamination(documents(spark, rows), items)
    assert values(result, "contaminated") == [(False,)] * len(rows)
