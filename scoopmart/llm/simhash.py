"""Near-duplicate document detection using SimHash and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive hashing without false negatives" (2016): any two
fingerprints within the Hamming radius agree on all bits of at least one mask, so no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    sequence,
    xxhash64,
)

from scoopmart.functions.frames import union_all
from scoopmart.llm.arrays import offsets_to_parent_indices, concat_ranges
from scoopmart.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    merge_roots,
    build_spanning_edges,
)
from scoopmart.llm.frames import (
    NULL_ID_SENTINEL,
    ROW_KEY,
    pack_keyed_rows,
    select_keyed_texts,
    skew_join,
    map_groups,
    apply_text_udf,
)
from scoopmart.llm.words import split_words
from scoopmart.workspace import checkpoint

_SHINGLE_SEED = 42
# Each covering round halves the number of bits that can differ within a bucket: 32, 16, then 8.
_MAX_COVERINGS = 3
_BITS_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)


def simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, tile_rows: int = 512
) -> DataFrame:
    """Return ``doc_id``, a 64-bit ``fingerprint`` and a near-duplicate ``component_id`` per row.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in
    more than half of the XXH64 shingle hashes, counting duplicates; ties give 0. A text shorter
    than ``shingle_words`` is a single shingle, and a text that is null or has no words gets
    fingerprint 0. Fingerprints within Hamming distance ``max_distance`` are connected, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Duplicate rows produce
    duplicate results. A row with a null id forms a singleton group with a null ``component_id``.

    Fingerprints are deduplicated before the search. Buckets with more than ``tile_rows`` distinct
    fingerprints are split across tasks, which emit a spanning forest rather than all pairs. Much
    larger buckets are rehashed.
    """
    groups = _assign_components(docs, shingle_words, max_distance, tile_rows)
    component_id = nullif("component_id", lit(NULL_ID_SENTINEL)).alias("component_id")
    return groups.select("doc_id", "fingerprint", component_id)


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, tile_rows: int = 512
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``simhash_groups`` component, keeping the smallest id."""
    groups = _assign_components(docs, shingle_words, max_distance, tile_rows)
    canonical_keys = groups.filter("row_id = component_id").select(*ROW_KEY)
    deduplicated = (
        pack_keyed_rows(docs)
        .join(canonical_keys, ROW_KEY, "left_semi")
        .dropDuplicates(ROW_KEY)
    )
    return deduplicated.select("row.*")


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the SimHash of each text as a signed 64-bit integer."""
    words = split_words(texts, fold_case=True).packed()
    shingle_sizes = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    shingle_starts = concat_ranges(words.offsets[:-1], shingle_counts)
    rows = np.repeat(np.arange(len(texts)), shingle_counts)
    spans = zip(
        words.starts[shingle_starts].tolist(),
        words.ends[shingle_starts + shingle_sizes[rows] - 1].tolist(),
    )
    data = words.data.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(data[start:end], _SHINGLE_SEED) for start, end in spans], "<u8"
    )
    bit_counts = [
        np.bincount(rows * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def build_covering_masks(radius: int, seed: int = 0) -> list[int]:
    """Build ``2 ** (radius + 1) - 1`` signed masks so that some mask excludes any ``radius`` bits.

    Each bit position is assigned a binary vector of length ``radius + 1``, and the mask for a
    vector ``v`` selects the positions whose vector is not orthogonal to ``v``. No ``radius``
    vectors can span that space, so some ``v`` is orthogonal to all of them.
    """
    vectors = np.arange(1, 2 << radius)
    bit_vectors = np.random.default_rng(seed).permutation(np.resize(vectors, 64))
    mask_bits = np.bitwise_count(vectors[:, None] & bit_vectors) & 1
    return (
        np.packbits(mask_bits, axis=1, bitorder="little").view("<i8").ravel().tolist()
    )


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return spanning edges that connect nodes whose fingerprints are within ``max_distance``."""
    find_edges = partial(_find_tile_edges, max_distance=max_distance)
    tiles = build_candidate_tiles(nodes, max_distance, tile_rows)
    return map_groups(tiles, ["bucket", "tile"], find_edges, EDGE_SCHEMA)


def build_candidate_tiles(
    nodes: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Assign ``bucket`` and ``tile`` so that any two rows within ``max_distance`` share a tile.

    Tiling replicates each row once per block, so the output is quadratic in the bucket size. If
    the replication factor would exceed the number of masks, the bucket is rehashed with another
    mask family instead. Near-duplicates agree on a mask in every family, so no pair is lost.
    """
    entries = nodes.select("node", "fingerprint", lit(0).alias("bucket"))
    tiles = []
    for covering_round in range(1, _MAX_COVERINGS + 1):
        masks = build_covering_masks(max_distance, seed=covering_round)
        buckets = (
            xxhash64("bucket", lit(mask_index), col("fingerprint").bitwiseAND(mask))
            for mask_index, mask in enumerate(masks)
        )
        entries = entries.withColumn("bucket", explode(array(*buckets)))
        bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("uses"))
        shared_buckets = checkpoint(bucket_sizes.filter("uses > 1"))
        candidates = skew_join(entries, shared_buckets, "bucket")
        is_oversized = col("uses") > len(masks) * tile_rows
        if (
            covering_round == _MAX_COVERINGS
            or shared_buckets.filter(is_oversized).isEmpty()
        ):
            break
        tiles.append(_split_into_tiles(candidates.filter(~is_oversized), tile_rows))
        entries = checkpoint(candidates.filter(is_oversized).drop("uses"))
    return union_all([*tiles, _split_into_tiles(candidates, tile_rows)])


def _split_into_tiles(candidates: DataFrame, tile_rows: int) -> DataFrame:
    """Hash-partition each bucket into blocks and create one tile per pair of blocks."""
    num_blocks = ceil(col("uses") / tile_rows)
    block_id = pmod(xxhash64("fingerprint"), num_blocks)
    tile = least(block_id, col("other")) * num_blocks + greatest(block_id, col("other"))
    replicated = candidates.withColumn(
        "other", explode(sequence(lit(0), num_blocks - 1))
    )
    return replicated.select("bucket", tile.alias("tile"), "node", "fingerprint")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    fingerprint = apply_text_udf(
        partial(fingerprints, shingle_words=shingle_words), "long"
    )
    rows = checkpoint(
        select_keyed_texts(docs, fingerprint.alias("fingerprint")).drop("text")
    )
    rows_with_id = rows.filter("doc_id IS NOT NULL")
    nodes = checkpoint(
        rows_with_id.groupBy("fingerprint").agg(
            F.min("row_id").alias("node"), count("*").alias("uses")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(nodes, max_distance, tile_rows)
    )
    labelled = nodes.join(components, "node", "left").select(
        "fingerprint", "uses", coalesce("component_id", "node").alias("component_id")
    )
    rows_without_id = rows.filter("doc_id IS NULL").withColumn(
        "component_id", col("row_id")
    )
    return (
        skew_join(rows_with_id, checkpoint(labelled), "fingerprint")
        .drop("uses")
        .unionByName(rows_without_id)
    )


def _find_tile_edges(
    batch: pa.RecordBatch, offsets: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all row pairs within each tile, vectorized across tiles, and yield spanning edges."""
    nodes = batch["node"].to_numpy()
    hashes = batch["fingerprint"].to_numpy().view(np.uint64)
    tile_ends = offsets[1:][offsets_to_parent_indices(offsets)]
    roots = np.arange(len(nodes))
    left = np.arange(len(nodes))
    for step in range(1, np.diff(offsets).max()):
        left = left[left + step < tile_ends[left]]
        matches = left[
            np.bitwise_count(hashes[left] ^ hashes[left + step]) <= max_distance
        ]
        merge_roots(roots, matches, matches + step)
    yield build_spanning_edges(nodes, nodes[roots])
