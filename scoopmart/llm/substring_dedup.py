"""Exact substring deduplication: remove all repeated passages of a minimum length from a corpus.

Recompression assigns each window of words an anchor symbol shared by identical windows. Adjacent
windows with the same anchor form a *span* of about a dozen windows. Spark then finds duplicates in
three steps, each processing only the candidates that the previous step left unresolved:

1. By anchor. If an anchor occurs once in the corpus, its span has no duplicate windows.
2. By signature, the hash of all words in a span. All windows of identical spans are duplicates.
3. By window, where different spans share an anchor. This finds the exact duplicate boundaries.

Windows are considered equal if both their anchors and their hashes match, 128 bits in total.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    first,
    min_by,
    struct,
    xxhash64,
)

from scoopmart.llm.arrays import (
    combine_hashes,
    from_list_array,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)
from scoopmart.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    select_keyed_texts,
    map_text_batches,
    slice_texts_by_bytes,
)
from scoopmart.llm.recompression import find_window_anchors
from scoopmart.llm.words import SpanHasher, Words, split_words
from scoopmart.workspace import checkpoint

_SPAN_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, start long, windows long, repeats long, anchor long, signature long, "
    "salt long, varied boolean"
)
_WINDOW_SCHEMA = f"{ROW_KEY_SCHEMA}, start long, anchor long, name long, copies long"


def dedup_substrings(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    overlapping ones and those within one text. Duplicates are detected on the original input.
    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text`` for each row, where ``text`` is the
    remaining words joined by single spaces.

    Null or empty texts have no words, and texts shorter than the window keep all their words. Each
    row is a separate text regardless of its id, so all windows of a duplicate row are duplicates.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    texts = select_keyed_texts(docs)
    shared_spans = checkpoint(_find_shared_spans(texts, window))
    span = struct("start", (col("windows") * col("repeats")).alias("windows"))
    candidate_spans = shared_spans.groupBy(*ROW_KEY).agg(
        collect_set(span).alias("suspects")
    )
    unique_windows = _find_unique_windows(texts, shared_spans, window)
    return map_text_batches(
        texts.join(candidate_spans, ROW_KEY, "left").join(
            unique_windows, ROW_KEY, "left"
        ),
        partial(_remove_duplicate_spans, window=window),
        "doc_id long, n_words long, n_removed long, text string",
    )


def _find_shared_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the spans whose anchor occurs more than once.

    If an anchor has multiple signatures, at least one span per signature is flagged ``varied``.
    Sorting ensures that a retried task builds the same batches and assigns the same salts.
    """
    spans = texts.sortWithinPartitions(*ROW_KEY).mapInArrow(
        partial(_extract_salted_spans, window=window), _SPAN_SCHEMA
    )
    by_salted_anchor = Window.partitionBy("anchor", "salt")
    is_shared = (col("salt") > 0) | (F.sum("repeats").over(by_salted_anchor) > 1)
    signatures_differ = F.min("signature").over(by_salted_anchor) != F.max(
        "signature"
    ).over(by_salted_anchor)
    flagged_spans = spans.withColumns(
        {"shared": is_shared, "varied": col("varied") | signatures_differ}
    )
    return flagged_spans.filter("shared").drop("shared", "salt")


def _find_unique_windows(
    texts: DataFrame, shared_spans: DataFrame, window: int
) -> DataFrame:
    """Find unique windows with a shared anchor and collect their starts per row as ``cleared``."""
    location_cols = (*ROW_KEY, "start", "windows")
    distinct_spans = shared_spans.groupBy("anchor", "signature").agg(
        F.sum("repeats").alias("copies"),
        F.max("varied").alias("varied"),
        *(min_by(name, xxhash64(*location_cols)).alias(name) for name in location_cols),
    )
    span_list = collect_list(struct("start", "windows", "anchor", "copies")).alias(
        "stretches"
    )
    unresolved_spans = distinct_spans.filter("varied").groupBy(*ROW_KEY).agg(span_list)
    hash_windows = partial(_hash_windows, window=window)
    return (
        map_text_batches(
            texts.join(unresolved_spans, ROW_KEY), hash_windows, _WINDOW_SCHEMA
        )
        .groupBy("anchor", "name")
        .agg(
            F.sum("copies").alias("copies"),
            *(first(name).alias(name) for name in (*ROW_KEY, "start")),
        )
        .filter("copies = 1")
        .groupBy(*ROW_KEY)
        .agg(collect_list("start").alias("cleared"))
    )


def _extract_salted_spans(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of each batch, salted to avoid partition skew from hot anchors.

    For each anchor in a batch, the spans with the lowest and highest signature get salt 0, which
    suffices for comparison across batches. The rest are known to be shared and can go to any
    partition.
    """
    for batch in batches:
        span_batches = [
            _extract_spans(batch[chunk], window)
            for chunk in slice_texts_by_bytes(batch["text"])
        ]
        spans = pa.concat_batches(span_batches).sort_by(
            [("anchor", "ascending"), ("signature", "ascending")]
        )
        run_offsets = find_run_offsets(spans["anchor"].to_numpy())
        signatures = spans["signature"].to_numpy()
        run_lengths = np.diff(run_offsets)
        salt = concat_ranges(0, run_lengths)
        salt[run_offsets[1:] - 1] = 0
        signatures_differ = np.repeat(
            signatures[run_offsets[:-1]] != signatures[run_offsets[1:] - 1], run_lengths
        )
        yield spans.append_column("salt", salt).append_column(
            "varied", signatures_differ
        )


def _extract_spans(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Extract spans, run-length encoding identical ones (from periodic text) with ``repeats``."""
    words = split_words(batch["text"])
    hashes = words.hashes()
    starts = words.gram_starts(window)
    hash_spans = SpanHasher(hashes)
    symbols, anchor_indices = find_window_anchors(hashes, starts, window)

    offsets = find_run_offsets(anchor_indices)
    starts = starts[offsets[:-1]]
    anchor_indices = anchor_indices[offsets[:-1]]
    window_counts = np.diff(offsets)
    rows = words.owners[starts]
    signatures = hash_spans(starts, starts + window_counts + window - 1)
    offsets = find_run_offsets(rows, signatures)
    run_starts = offsets[:-1]
    anchors = symbols.take(anchor_indices[run_starts])
    context_hashes = hash_spans(anchors.low, anchors.high + 1).view(np.uint64)
    return _build_keyed_batch(
        batch,
        rows[run_starts],
        start=starts[run_starts] - words.offsets[rows[run_starts]],
        windows=window_counts[run_starts],
        repeats=np.diff(offsets),
        anchor=combine_hashes(anchors.names, context_hashes).view(np.int64),
        signature=signatures[run_starts],
    )


def _hash_windows(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = split_words(batch["text"])
    spans, starts = _expand_spans_to_windows(batch["stretches"], words)
    rows = words.owners[starts]
    return _build_keyed_batch(
        batch,
        rows,
        start=starts - words.offsets[rows],
        anchor=np.repeat(spans["anchor"], spans["windows"]),
        name=SpanHasher(words.hashes())(starts, starts + window),
        copies=np.repeat(spans["copies"], spans["windows"]),
    )


def _remove_duplicate_spans(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = split_words(batch["text"])
    is_duplicate = np.zeros(len(words.starts), dtype=bool)
    is_duplicate[_expand_spans_to_windows(batch["suspects"], words)[1]] = True
    unique_starts, offsets = from_list_array(batch["cleared"])
    is_duplicate[
        words.offsets[offsets_to_parent_indices(offsets)] + unique_starts.to_numpy()
    ] = False
    cumulative_duplicates = np.cumsum(np.pad(is_duplicate, (window, 0)))
    is_removed = cumulative_duplicates[window:] > cumulative_duplicates[:-window]
    counts = {
        "n_words": words.counts,
        "n_removed": segment_sums(is_removed, words.offsets),
    }
    return pa.record_batch(
        {"doc_id": batch["doc_id"], **counts, "text": words.joined(~is_removed)}
    )


def _expand_spans_to_windows(
    span_lists: pa.ListArray, words: Words
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the flattened span fields and each window's starting word index within the batch."""
    values, offsets = from_list_array(span_lists)
    fields = {field.name: values.field(field.name).to_numpy() for field in values.type}
    return fields, concat_ranges(
        words.offsets[offsets_to_parent_indices(offsets)] + fields["start"],
        fields["windows"],
    )


def _build_keyed_batch(
    batch: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {**{name: batch[name].take(rows) for name in ROW_KEY}, **columns}
    )
