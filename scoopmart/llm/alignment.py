"""Smith-Waterman local alignment of two sequences of words."""

from __future__ import annotations

import numpy as np

from scoopmart.llm.arrays import lengths_to_offsets

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its alignment's start column into this many low bits and its score into the rest.
_START_BITS = 32


def align(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score, and its start and exclusive end in ``passage``.

    The scoring matrix is computed one row at a time. The gap penalty is linear, so gaps within a
    row reduce to a running maximum. Ties are broken by the latest start position.
    """
    columns = np.arange(len(passage) + 1)
    gap_costs = (-GAP << _START_BITS) * columns
    row, best = columns.copy(), columns.copy()
    for word in query:
        match_scores = np.where(
            passage == word, MATCH << _START_BITS, MISMATCH << _START_BITS
        )
        row[1:] = np.maximum(row[:-1] + match_scores, row[1:] + (GAP << _START_BITS))
        row = np.maximum.accumulate(np.maximum(row, columns) + gap_costs) - gap_costs
        np.maximum(best, row, out=best)
    end = int(best.argmax())
    score, start = divmod(int(best[end]), 1 << _START_BITS)
    return score, start, end


def score_upper_bound(query: np.ndarray, passage: np.ndarray) -> int:
    """Return an upper bound on the ``align`` score, at the cost of a few scoring matrix rows.

    Every word in ``passage`` that appears in ``query`` counts as a match, regardless of order.
    """
    query_words = np.sort(query)
    is_match = query_words.searchsorted(passage, "right") > query_words.searchsorted(
        passage
    )
    prefix_sums = lengths_to_offsets(np.where(is_match, MATCH, max(MISMATCH, GAP)))
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())
