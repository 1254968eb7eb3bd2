"""Byte-pair encoding (BPE) and decoding, with merges vectorized across words in NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scoopmart.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_by_size,
    concat_ranges,
    find_run_offsets,
    segment_sums,
    to_list_array,
)
from scoopmart.llm.frames import select_keyed_texts, map_text_batches
from scoopmart.llm.vocabulary import Vocabulary

# Each distinct word is merged once per batch, so batches are larger here than for other operators.
_MAX_BATCH_BYTES = 3 << 19
_MAX_BATCH_IDS = 1 << 20


def encode(
    docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, without adding tokens or truncating.

    ``with_decoded`` adds a ``decoded`` column with the ``decode`` output, computed in the same
    pass. Special tokens in the text map to their own ids. Null or empty text yields no ids. Rows
    are encoded independently, regardless of ``doc_id``. When identical pairs overlap, the leftmost
    is merged.

    The ids match the ``tokenizers`` library, except for the newest Unicode characters, where its
    tables differ from Python's.
    """

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = encode_texts(batch["text"], vocabulary)
        decoded = {"decoded": decode_ids(ids, vocabulary)} if with_decoded else {}
        return pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    texts = select_keyed_texts(docs).select("doc_id", "text")
    return map_text_batches(texts, encode_batch, schema, _MAX_BATCH_BYTES)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from each row's ``ids``, keeping special tokens.

    A byte-level decoder restores the original text; a vocabulary without a decoder joins tokens
    with spaces. Null and unknown ids are skipped, and a null list decodes to an empty string.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                np.diff(from_list_array(batch["ids"])[1]), _MAX_BATCH_IDS
            ):
                text = decode_ids(batch["ids"][row_slice], vocabulary)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": text}
                )

    ids_df = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode texts to token ids, deduplicating chunks before splitting and words before merging."""
    chunks, text_offsets = _split_into_chunks(texts)
    chunks = chunks.dictionary_encode()
    chunk_words = vocabulary.words(chunks.dictionary.to_numpy(zero_copy_only=False))
    words, chunk_offsets = from_list_array(pa.array(chunk_words, pa.list_(pa.string())))
    words = words.dictionary_encode()
    word_ids = to_list_array(
        *apply_merges(*_to_symbol_ids(words.dictionary, vocabulary), vocabulary)
    )
    chunk_ids = _concat_lists_by_group(word_ids.take(words.indices), chunk_offsets)
    return _concat_lists_by_group(chunk_ids.take(chunks.indices), text_offsets)


def decode_ids(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids to a string."""
    ids, offsets = from_list_array(id_lists)
    ids = ids.fill_null(-1).to_numpy()
    in_vocab = (ids >= 0) & (ids < len(vocabulary.spellings))
    tokens = to_list_array(
        vocabulary.spellings.take(ids[in_vocab]),
        lengths_to_offsets(segment_sums(in_vocab, offsets)),
    )
    joined = pc.binary_join(tokens, vocabulary.separator).to_pylist()
    return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def apply_merges(
    symbols: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to a flattened array of word symbols and return token ids and offsets.

    Each iteration merges all occurrences of each word's lowest-ranked pair. Finished words are
    removed from the working arrays, and ranks are recomputed only for pairs adjacent to a merge.
    """
    tokens = np.full(len(symbols), -1, dtype=np.int32)
    symbols, positions, word_idx = (
        symbols.copy(),
        np.arange(len(symbols)),
        offsets_to_parent_indices(offsets),
    )
    ranks, is_new = np.empty_like(symbols), np.ones(len(symbols), dtype=bool)
    while len(symbols):
        ranks[is_new] = vocabulary.no_rank
        stale_idx = np.flatnonzero(
            (is_new[:-1] | is_new[1:]) & (word_idx[:-1] == word_idx[1:])
        )
        ranks[stale_idx] = vocabulary.ranks(symbols[stale_idx], symbols[stale_idx + 1])

        word_offsets = find_run_offsets(word_idx)
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
        )
        is_active = min_ranks < vocabulary.no_rank
        tokens[positions[~is_active]] = symbols[~is_active]

        merge_idx = np.flatnonzero(is_active & (ranks == min_ranks))
        run_lengths = np.diff(find_run_offsets(merge_idx - np.arange(len(merge_idx))))
        merge_idx = merge_idx[concat_ranges(0, run_lengths) % 2 == 0]
        symbols[merge_idx] = vocabulary.merged_ids[ranks[merge_idx]]
        is_new = np.zeros(len(symbols), dtype=bool)
        is_new[merge_idx], is_active[merge_idx + 1] = True, False
        active_idx = np.flatnonzero(is_active)
        symbols, positions, word_idx, ranks, is_new = (
            a[active_idx] for a in (symbols, positions, word_idx, ranks, is_new)
        )
    return tokens[tokens >= 0], lengths_to_offsets(segment_sums(tokens >= 0, offsets))


def _to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space followed by visible ASCII, which is always a word boundary."""
    data, text_starts = _to_utf8_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[:-2] = (
        (data[:-1] == ord(" ")) & (data[1:] >= ord("!")) & (data[1:] <= ord("~"))
    )
    is_boundary[text_starts] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(pa.large_string(), len(chunk_offsets) - 1, buffers)
    return chunks, np.searchsorted(chunk_offsets, text_starts)


def _to_symbol_ids(
    words: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return symbol ids and word offsets: one id per byte, or a single id for a special token."""
    special_idx = pc.index_in(words, pa.array(vocabulary.special_ids, pa.string()))
    data, offsets = _to_utf8_buffer(pc.if_else(special_idx.is_valid(), "?", words))
    symbols = vocabulary.byte_ids[data]
    last_idx = offsets[1:] - 1
    special_ids = pa.array(vocabulary.special_ids.values(), pa.int32()).take(
        special_idx
    )
    symbols[last_idx] = pc.coalesce(
        special_ids, vocabulary.word_end_ids[data[last_idx]]
    ).to_numpy()
    return symbols, offsets


def _concat_lists_by_group(lists: pa.ListArray, groups: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets in ``groups``."""
    values, offsets = from_list_array(lists)
    return to_list_array(values, offsets[groups])
