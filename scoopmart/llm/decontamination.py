"""Detect training documents that contain exact or edited copies of benchmark items.

1. Every n-gram of a benchmark item is a seed. The first pass over the corpus counts each seed's
   distinct contexts. Frequent seeds are never dropped: they may be boilerplate, but may also come
   from a leak with many edited variants or from a reading passage shared by many items.
2. The second pass extracts the passages around the seeds, which are deduplicated and joined to the
   items on the seeds. Both passes check n-grams against a fixed-size Bloom filter and shuffle no
   other text.
3. Smith-Waterman alignment scores each candidate passage-item pair. Pairs that share no rare seed
   are pruned first if an upper bound on their score rules out a match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from scoopmart.llm.alignment import MATCH, align, score_upper_bound
from scoopmart.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    to_list_array,
)
from scoopmart.llm.frames import (
    MAX_HOT_KEYS,
    ROW_KEY,
    pack_keyed_rows,
    select_keyed_texts,
    skew_join,
    map_text_batches,
    apply_text_udf,
)
from scoopmart.llm.words import SpanHasher, split_normalized_words
from scoopmart.workspace import checkpoint

_CONTEXT_WORDS = 4
# Search radius around a seed for edited copies, as a multiple of the item's length.
_PASSAGE_RADIUS_FACTOR = 1.5
_MAX_BROADCAST_WORDS = 1 << 20
_PASSAGES_SCHEMA = "array<struct<start: long, passage: array<long>, hits: array<struct<seed: long, at: long>>>>"
_MATCH_COLUMNS = ("item", "item_id", "similarity", "score", "start_word", "end_word")


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for classifying a seed as rare and an alignment as a match.

    A seed is rare if it occurs in at most ``seed_items`` distinct items and its context count is
    at most ``seed_contexts`` plus ``seed_contexts_per_document`` times the document count. Rarity
    affects only how many pairs are aligned, never the results.

    A matching word scores 2, and a substitution, insertion or deletion scores -1. An alignment is
    a match if it reaches ``min_similarity`` of the item's maximum score (by default, a third of
    the words may change) or a total of ``min_score`` (by default, thirteen consecutive words).
    """

    seed_words: int = 4
    seed_items: int = 10
    seed_contexts: int = 100
    seed_contexts_per_document: float = 1e-5
    min_similarity: float = 0.5
    min_score: int = 26

    def is_copy(self, score: int, item_length: int) -> bool:
        return (
            score >= self.min_score
            or score / (MATCH * item_length) >= self.min_similarity
        )


@dataclass(frozen=True)
class _SeedBloomFilter:
    """A blocked Bloom filter of at most 32 MB, in which each seed sets a few bits of one block."""

    blocks: np.ndarray

    _SHIFTS = (8, 14, 20, 26)
    _MIN_BITS, _MAX_BITS = 16, 22

    @classmethod
    def of(cls, seeds: DataFrame) -> _SeedBloomFilter:
        index_bits = min(max(seeds.count().bit_length(), cls._MIN_BITS), cls._MAX_BITS)
        bit_masks = (
            expr(f"shiftleft(1L, int(seed >> {shift} & 63))") for shift in cls._SHIFTS
        )
        seeds_by_block = seeds.groupBy(shiftrightunsigned("seed", 64 - index_bits))
        block_idx, block_masks = (
            seeds_by_block.agg(bit_or(reduce(Column.bitwiseOR, bit_masks)))
            .toArrow()
            .columns
        )
        blocks = np.zeros(1 << index_bits, dtype=np.int64)
        blocks[block_idx.to_numpy()] = block_masks.to_numpy()
        return cls(blocks)

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of seeds that pass the filter, which may include false positives."""
        index_bits = len(self.blocks).bit_length() - 1
        indices = np.arange(len(seeds))
        block_masks = self.blocks[
            (seeds.view(np.uint64) >> 64 - index_bits).view(np.int64)
        ]
        for shift in self._SHIFTS:
            passed = np.flatnonzero(block_masks >> (seeds >> shift & 63) & 1)
            indices = indices[passed]
            block_masks = block_masks[passed]
            seeds = seeds[passed]
        return indices


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Check each row of ``docs`` for a copy of any ``text`` in ``benchmark``.

    Returns ``doc_id``, ``contaminated``, ``n_items`` (distinct items matched), and the best match's
    ``similarity`` (0 if there is none), ``item_id``, ``score``, ``start_word`` and exclusive
    ``end_word``. Comparison ignores case and punctuation, and a match requires at least
    ``seed_words`` consecutive unchanged words.

    Null and empty texts never match, nor do items shorter than a seed, which are too short to be
    evidence of a leak. Items with identical words are deduplicated to their smallest id, and ties
    between matches also go to the smaller id. Duplicate input rows produce duplicate results.
    """
    best_match = F.min(
        struct(
            -col("similarity"),
            "item_id",
            "similarity",
            "score",
            "start_word",
            "end_word",
        )
    )
    keyed_docs, matches = _find_matches(docs, benchmark, rules)
    n_items = F.size(collect_set("item")).alias("n_items")
    match_summary = matches.groupBy(*ROW_KEY).agg(n_items, best_match.alias("best"))
    return keyed_docs.join(match_summary, ROW_KEY, "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).cast("long").alias("n_items"),
        coalesce("best.similarity", lit(0.0)).alias("similarity"),
        *(f"best.{name}" for name in ("item_id", "score", "start_word", "end_word")),
    )


def drop_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags, preserving all columns."""
    _, matches = _find_matches(docs, benchmark, rules)
    return pack_keyed_rows(docs).join(matches, ROW_KEY, "left_anti").select("row.*")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> tuple[DataFrame, DataFrame]:
    """Return all row keys and the matches. The keys save the caller a third scan of the texts."""
    items = checkpoint(_prepare_benchmark_items(benchmark, rules.seed_words))
    seeds = checkpoint(_find_corpus_seeds(select_keyed_texts(docs), items, rules))
    max_item_length = items.agg(F.max(F.size("words"))).first()[0] or 0
    extract_passages = partial(
        _extract_passages,
        seeds=_SeedBloomFilter.of(seeds),
        size=rules.seed_words,
        reach=int(_PASSAGE_RADIUS_FACTOR * max_item_length),
    )
    keyed_docs = checkpoint(
        select_keyed_texts(
            docs, apply_text_udf(extract_passages, _PASSAGES_SCHEMA).alias("passages")
        ).drop("text")
    )
    occurrences = keyed_docs.select(*ROW_KEY, inline("passages"))
    occurrences = occurrences.withColumn("wording", xxhash64("passage"))
    passages = occurrences.groupBy("wording").agg(
        *(first(name).alias(name) for name in ("passage", "hits")),
        count("*").alias("places"),
    )
    matches = checkpoint(
        _build_candidate_pairs(checkpoint(passages), items, seeds)
        .mapInArrow(
            partial(_align_candidate_pairs, rules=rules),
            "wording long, places long, item long, item_id long, "
            "similarity double, score long, start_word long, end_word long",
        )
        .groupBy("wording")
        .agg(
            F.max("places").alias("uses"),
            collect_list(struct(*_MATCH_COLUMNS)).alias("copies"),
        )
    )
    return keyed_docs, (
        _join_array_lookup(
            occurrences.select(*ROW_KEY, "start", "wording"),
            matches,
            "wording",
            "copies",
        )
        .select(*ROW_KEY, "start", inline("copies"))
        .withColumns(
            {name: col("start") + col(name) for name in ("start_word", "end_word")}
        )
    )


def _build_candidate_pairs(
    passages: DataFrame, items: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Pair passages and items that share a seed; ``near`` holds the words around those seeds.

    To avoid skew, neither a passage's items nor an item's passages are collected in a single task.
    """
    candidates = checkpoint(
        _join_array_lookup(
            passages.select("wording", inline("hits")), seeds, "seed", "items"
        )
        .withColumn("item", explode("items"))
        .groupBy("wording", "item")
        .agg(
            F.min("at").alias("first_hit"),
            F.max("at").alias("last_hit"),
            bool_or("rare").alias("rare"),
        )
    )

    def build_lookup(df: DataFrame, join_key: str) -> DataFrame:
        return checkpoint(
            df.join(
                candidates.groupBy(join_key).agg(count("*").alias("uses")), join_key
            )
        )

    pairs = _join_array_lookup(
        candidates, build_lookup(items.drop("seeds"), "item"), "item", "words"
    )
    pairs = _join_array_lookup(
        pairs, build_lookup(passages.drop("hits"), "wording"), "wording", "passage"
    )
    radius = floor(_PASSAGE_RADIUS_FACTOR * F.size("words"))
    start = greatest(col("first_hit") - radius, lit(0))
    end = col("last_hit") + radius
    window_words = F.slice(
        "passage", (start + 1).cast("int"), (end - start).cast("int")
    )
    return pairs.withColumns({"low": start, "near": window_words}).drop(
        "passage", "first_hit", "last_hit"
    )


def _join_array_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, array_col: str
) -> DataFrame:
    """Run ``skew_join``, broadcasting fewer hot keys as the longest ``array_col`` value grows."""
    max_length = lookup_df.agg(F.max(F.size(array_col))).first()[0] or 0
    max_hot_keys = max(1, min(MAX_HOT_KEYS, _MAX_BROADCAST_WORDS // (max_length + 1)))
    return skew_join(df, lookup_df, join_key, max_hot_keys).drop("uses")


def _prepare_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Return each distinct ``item``, its smallest ``item_id``, hashed ``words`` and ``seeds``."""

    def hash_words_and_seeds(texts: pa.Array) -> pa.Array:
        words = split_normalized_words(texts)
        hashes = words.hashes()
        starts = words.gram_starts(seed_words)
        seeds = SpanHasher(hashes)(starts, starts + seed_words)
        fields = (
            to_list_array(hashes.view(np.int64), words.offsets),
            to_list_array(seeds, np.searchsorted(starts, words.offsets)),
        )
        return pa.StructArray.from_arrays(fields, ["words", "seeds"])

    hashed = apply_text_udf(
        hash_words_and_seeds, "struct<words: array<long>, seeds: array<long>>"
    ).alias("hashed")
    return (
        benchmark.select(col("item_id").cast("long"), hashed)
        .groupBy("hashed.words", "hashed.seeds")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", xxhash64("words"))
    )


def _find_corpus_seeds(
    texts: DataFrame, items: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return each corpus ``seed`` with its ``items``, hit count (``uses``) and ``rare`` flag."""
    seeds = items.select("item", explode(array_distinct("seeds")).alias("seed"))
    extract_contexts = partial(
        _extract_seed_contexts, seeds=_SeedBloomFilter.of(seeds), size=rules.seed_words
    )
    corpus_counts = (
        map_text_batches(
            texts.select("text"), extract_contexts, "seed long, context long"
        )
        .groupBy("seed", "context")
        .count()
        .groupBy("seed")
        .agg(count("*").alias("contexts"), F.sum("count").alias("hits"))
    )
    item_counts = seeds.groupBy("seed").agg(count("*").alias("uses"))
    counts = checkpoint(item_counts.join(corpus_counts, "seed"))

    max_contexts = (
        rules.seed_contexts + rules.seed_contexts_per_document * texts.count()
    )
    is_rare = (col("uses") <= rules.seed_items) & (col("contexts") <= max_contexts)
    return (
        skew_join(seeds, counts, "seed")
        .groupBy("seed")
        .agg(
            collect_list("item").alias("items"),
            F.max("hits").alias("uses"),
            bool_or(is_rare).alias("rare"),
        )
    )


class _SeedHits:
    """A batch's Bloom filter hits: n-gram hashes (``seeds``), positions (``at``) and ``rows``."""

    def __init__(self, texts: pa.Array, seeds: _SeedBloomFilter, size: int) -> None:
        self.words = split_normalized_words(texts)
        self.hashes, self.size = self.words.hashes(), size
        self.name_of = SpanHasher(self.hashes)
        starts = self.words.gram_starts(size)
        ngram_hashes = self.name_of(starts, starts + size)
        hit_idx = seeds.passing(ngram_hashes)
        self.seeds = ngram_hashes[hit_idx]
        self.at = starts[hit_idx]
        self.rows = np.searchsorted(self.words.offsets, self.at, "right") - 1

    def widened(self, margin: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each hit's start and end, extended by ``margin`` words and clipped to its text."""
        text_starts = self.words.offsets[self.rows]
        text_ends = self.words.offsets[self.rows + 1]
        return np.maximum(self.at - margin, text_starts), np.minimum(
            self.at + self.size + margin, text_ends
        )


def _extract_seed_contexts(
    batch: pa.RecordBatch, seeds: _SeedBloomFilter, size: int
) -> pa.RecordBatch:
    """Hash each hit's context. Context-length runs of hits are quotations and all share a hash."""
    hits = _SeedHits(batch["text"], seeds, size)
    contexts = hits.name_of(*hits.widened(_CONTEXT_WORDS))
    run_lengths = np.diff(
        find_run_offsets(hits.rows, hits.at - np.arange(len(hits.at)))
    )
    contexts[np.repeat(run_lengths > 2 * _CONTEXT_WORDS, run_lengths)] = 0
    return pa.record_batch({"seed": hits.seeds, "context": contexts})


def _extract_passages(
    texts: pa.Array, seeds: _SeedBloomFilter, size: int, reach: int
) -> pa.Array:
    """Extract each text's passages within ``reach`` words of a hit, merging overlapping spans."""
    hits = _SeedHits(texts, seeds, size)
    starts, ends = hits.widened(reach)
    hit_offsets = np.append(
        np.flatnonzero(starts >= np.append(0, ends)[:-1]), len(starts)
    )
    starts = starts[hit_offsets[:-1]]
    ends = ends[hit_offsets[1:] - 1]
    row_idx = hits.rows[hit_offsets[:-1]]
    words = hits.hashes[concat_ranges(starts, ends - starts)].view(np.int64)
    hit_positions = hits.at - np.repeat(starts, np.diff(hit_offsets))
    fields = {
        "start": starts - hits.words.offsets[row_idx],
        "passage": to_list_array(words, lengths_to_offsets(ends - starts)),
        "hits": to_list_array(
            pa.StructArray.from_arrays([hits.seeds, hit_positions], ["seed", "at"]),
            hit_offsets,
        ),
    }
    text_offsets = np.searchsorted(row_idx, np.arange(len(texts) + 1))
    return to_list_array(pa.record_batch(fields).to_struct_array(), text_offsets)


def _align_candidate_pairs(
    batches: Iterable[pa.RecordBatch], rules: MatchRules
) -> Iterator[pa.RecordBatch]:
    """Align candidate passage-item pairs and yield the matches with their scores and word spans."""

    def to_numpy_arrays(lists: pa.ListArray) -> list[np.ndarray]:
        values, offsets = from_list_array(lists)
        return np.split(values.to_numpy(), offsets[1:-1])

    passthrough_cols = ("wording", "places", "item", "item_id")
    for batch in batches:
        word_arrays = (to_numpy_arrays(batch[name]) for name in ("words", "near"))
        hit_metadata = (batch[name].to_pylist() for name in ("low", "rare"))
        matches = []
        for pair_idx, (item_words, window_words, window_start, is_rare) in enumerate(
            zip(*word_arrays, *hit_metadata)
        ):
            if is_rare or rules.is_copy(
                score_upper_bound(item_words, window_words), len(item_words)
            ):
                score, start, end = align(item_words, window_words)
                if rules.is_copy(score, len(item_words)):
                    matches.append(
                        (
                            pair_idx,
                            len(item_words),
                            score,
                            window_start + start,
                            window_start + end,
                        )
                    )
        if matches:
            matched_idx, lengths, scores, starts, ends = np.array(matches).T.copy()
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(matched_idx) for name in passthrough_cols
                    },
                    "similarity": scores / (MATCH * lengths),
                    "score": scores,
                    "start_word": starts,
                    "end_word": ends,
                }
            )
