"""Recompression of word sequences, and anchor symbol selection for each window of words.

Recompression (Jeż, "Recompression: a simple and powerful technique for word equations", 2016)
shortens a sequence level by level: each run of one symbol is replaced by a new symbol, and then so
is every pair of a "left" and a "right" symbol. Here a symbol's name is a hash of its content, and
its side is derived from that hash, so all tasks assign the same names without a shared dictionary.

Equal substrings therefore get the same symbols, except near their boundaries. To bound this effect,
every symbol tracks its *context*: the range of words it depends on. Equal windows have exactly the
same symbols with a fully contained context, so they select the same anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from scoopmart.llm.arrays import combine_hashes, mix, find_run_offsets

# A pair is a left symbol followed by a right one, so each level is 25% shorter in expectation.
_LEVEL_GROWTH_FACTOR = 4 / 3


class Symbols(NamedTuple):
    """Symbols, each spanning words ``first`` to ``last`` with context ``low`` to ``high``."""

    names: np.ndarray
    first: np.ndarray
    last: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        return Symbols(*(column[indices] for column in self))


def find_window_anchors(
    words: np.ndarray, starts: np.ndarray, window: int
) -> tuple[Symbols, np.ndarray]:
    """Return the candidate symbols and the anchor index for the window at each of ``starts``.

    The anchor is the longest symbol whose context lies in the window and covers at most half of
    it, so many consecutive windows can share one anchor. Ties go to a context that is not inside a
    run, and then to the highest hash. The fallback is a single word, so every window has an anchor.
    """
    max_context = max(2, (window + 1) // 2)
    candidates = (
        new_symbols.take(
            np.flatnonzero(new_symbols.high - new_symbols.low < max_context)
        )
        for new_symbols in recompress(
            words, math.ceil(math.log(max_context, _LEVEL_GROWTH_FACTOR))
        )
    )
    symbols = Symbols(*map(np.concatenate, zip(*candidates)))
    ends_differ = words.take(symbols.low, mode="clip") != words.take(
        symbols.high, mode="clip"
    )
    priority = (2 * np.minimum(symbols.last - symbols.first, 127) + ends_differ).astype(
        np.uint64
    )
    sort_keys = (
        priority << 56
        | symbols.names >> 40 << 32
        | np.arange(len(priority), dtype=np.uint64)
    )

    # Index windows by their last word to avoid negative indices.
    max_keys = _max_over_ranges(
        sort_keys, symbols.high, symbols.low + window, len(words) + window
    )
    return symbols, (max_keys[starts + window - 1] & 0xFFFFFFFF).astype(np.int64)


def recompress(words: np.ndarray, levels: int) -> Iterator[Symbols]:
    """Yield the words as symbols, then the run and pair symbols created at each level."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions, positions - 1, positions)
    yield symbols
    for level in range(levels if len(words) else 0):
        symbols, runs = _compress_runs(symbols, words)
        yield symbols.take(runs)
        symbols, pairs = _compress_pairs(symbols, level)
        yield symbols.take(pairs)


def _compress_runs(symbols: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Collapse runs of equal symbols; return the sequence and the indices of the new symbols.

    A run ends where the adjacent symbol differs. That symbol's nearest word is usually enough
    context to establish the boundary.
    """
    offsets = find_run_offsets(symbols.names)
    head = offsets[:-1]
    tail = offsets[1:] - 1
    run_lengths = np.diff(offsets)
    hashes = symbols.names[head]
    first = symbols.first[head]
    last = symbols.last[tail]
    runs = np.flatnonzero(run_lengths > 1)
    hashes[runs] = combine_hashes(~hashes[runs], run_lengths[runs].view(np.uint64))

    low = np.minimum(symbols.low[head], first - 1)
    high = np.maximum(symbols.high[tail], last + 1)
    first_words = words[first]
    last_words = words[last]
    matches = np.flatnonzero(last_words[:-1] == last_words[1:])
    low[matches + 1] = np.minimum(low[matches + 1], symbols.low[tail[matches]])
    matches = np.flatnonzero(first_words[:-1] == first_words[1:])
    high[matches] = np.maximum(high[matches], symbols.high[head[matches + 1]])

    inner_indices = np.flatnonzero(symbols.names[:-1] == symbols.names[1:])
    run_ids = inner_indices - np.arange(len(inner_indices))
    np.minimum.at(low, run_ids, symbols.low[inner_indices + 1])
    np.maximum.at(high, run_ids, symbols.high[inner_indices])
    return Symbols(hashes, first, last, low, high), runs


def _compress_pairs(symbols: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
    """Merge left-right pairs; return the sequence and the indices of the new symbols.

    Whether a symbol merges depends on its successor if it is a left symbol, or its predecessor if
    it is a right symbol, so its context is extended to include that neighbour's.
    """
    is_left = (symbols.names >> level % 64 & 1).astype(bool)
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    head = np.flatnonzero(~np.roll(is_pair_start, 1))
    neighbour = np.clip(head + 2 * is_left[head] - 1, 0, len(is_left) - 1)
    hashes = symbols.names[head]
    last = symbols.last[head]
    pairs = np.flatnonzero(is_pair_start[head])
    hashes[pairs] = combine_hashes(hashes[pairs], mix(symbols.names[neighbour[pairs]]))
    last[pairs] = symbols.last[neighbour[pairs]]
    low = np.minimum(symbols.low[head], symbols.low[neighbour])
    high = np.maximum(symbols.high[head], symbols.high[neighbour])
    return Symbols(hashes, symbols.first[head], last, low, high), pairs


def _max_over_ranges(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each position, the maximum value among the ranges that contain it.

    Uses a reverse sparse table: each range is covered by two overlapping power-of-two blocks, and
    each block propagates its value down to its two halves.
    """
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    blocks = np.zeros((levels.max(initial=0) + 1, size), dtype=values.dtype)
    np.maximum.at(blocks.ravel(), levels * size + starts, values)
    np.maximum.at(blocks.ravel(), levels * size + ends - (1 << levels), values)
    for level in range(len(blocks) - 1, 0, -1):
        parents = blocks[level]
        children = blocks[level - 1]
        child_size = 1 << level - 1
        np.maximum(children, parents, out=children)
        np.maximum(
            children[child_size:], parents[:-child_size], out=children[child_size:]
        )
    return blocks[0]
