"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoopmart.llm.arrays import (
    GOLDEN_RATIO_64,
    combine_hashes,
    mix,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sums,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def _build_translation_table(separators: str, fold_case: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if fold_case else table


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts backed by a single byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` begins at word ``offsets[t]``. Every word
    is followed by a space, and the buffer is padded so an 8-byte read from within any word is safe.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return self.ends - self.starts

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_parent_indices(self.offsets)

    def prefixes(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most 8) of each word as an integer."""
        return self._read(self.starts, np.minimum(self.lengths, size))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        lengths = self.lengths
        hashes = mix(self.prefixes(8))
        long_words = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_words] - 1) // 8
        block_idx = concat_ranges(1, block_counts)
        word_idx = np.repeat(long_words, block_counts)
        blocks = self._read(
            self.starts[word_idx] + 8 * block_idx,
            np.minimum(lengths[word_idx] - 8 * block_idx, 8),
        )
        np.add.at(
            hashes, word_idx, combine_hashes(mix(blocks), block_idx.view(np.uint64))
        )
        return combine_hashes(hashes, lengths.view(np.uint64))

    def gram_starts(self, size: int) -> np.ndarray:
        """Return the starting word index of each n-gram of ``size`` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def packed(self, mask: np.ndarray | None = None) -> Words:
        """Return a compacted copy with one space after each word, filtered by ``mask`` if given."""
        mask = np.ones(len(self.starts), dtype=bool) if mask is None else mask
        starts, ends = self.starts[mask], self.ends[mask]
        deltas = np.zeros(len(self.data), dtype=np.int8)
        deltas[starts] = 1
        deltas[ends + 1] -= 1
        selected_bytes = self.data[np.cumsum(deltas, dtype=np.int8).view(bool)]
        byte_offsets = lengths_to_offsets(ends - starts + 1)
        data = np.pad(selected_bytes, (0, 8), constant_values=_SPACE)
        return Words(
            data,
            byte_offsets[:-1],
            byte_offsets[1:] - 1,
            lengths_to_offsets(segment_sums(mask, self.offsets)),
        )

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``mask``, joined by single spaces."""
        packed = self.packed(mask)
        byte_offsets = np.concatenate([[0], packed.ends + 1])[packed.offsets].tolist()
        data = packed.data.tobytes()
        return pa.array(
            [
                data[start:end][:-1]
                for start, end in zip(byte_offsets, byte_offsets[1:])
            ],
            pa.string(),
        )

    def _read(self, positions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[positions] & _LOW_BYTE_MASKS[sizes]


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode each text as UTF-8, treating nulls as empty strings."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def split_words(
    texts: pa.Array, fold_case: bool = False, separators: str = string.whitespace
) -> Words:
    """Split texts on ASCII ``separators``. ``fold_case`` lowercases A-Z only."""
    encoded = encode_utf8(texts)
    joined = b" ".join([b"", *encoded, b" " * 8]).translate(
        _build_translation_table(separators, fold_case)
    )
    data = np.frombuffer(joined, np.uint8)
    is_space = data == _SPACE
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    text_starts = lengths_to_offsets(np.array([len(text) + 1 for text in encoded]))
    return Words(data, starts, ends, np.searchsorted(starts, text_starts))


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts in any script into lowercase words, dropping punctuation.

    Each Chinese or Japanese character is treated as a separate word.
    """
    cjk_or_symbol_pattern = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7f\pL\pM\pN]"
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), cjk_or_symbol_pattern, r" \1 "
    )
    return split_words(normalized, separators=string.whitespace + string.punctuation)


class SpanHasher:
    """Computes a position-independent rolling hash of any span of words in constant time."""

    def __init__(self, word_hashes: np.ndarray) -> None:
        count = len(word_hashes)
        inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
        self._prefix = np.zeros(count + 1, dtype=np.uint64)
        np.cumsum(
            word_hashes * np.cumprod(np.full(count, GOLDEN_RATIO_64)),
            out=self._prefix[1:],
        )
        self._unshift = np.cumprod(np.full(count, inverse))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a signed 64-bit hash for each half-open word range ``[start, end)``."""
        return (
            (self._prefix[ends] - self._prefix[starts]) * self._unshift[starts]
        ).view(np.int64)
