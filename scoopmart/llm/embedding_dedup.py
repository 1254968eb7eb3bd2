"""Near-duplicate embedding detection using a subspace pigeonhole join, with no false negatives.

Unit vectors with cosine similarity of at least ``t`` have a squared distance of at most ``2 - 2t``.
For any rotation and split into ``m`` equal blocks, some block contributes at most ``1/m`` of that.
Each block is therefore range-joined within that bound, and all candidate pairs are verified.

Each block's subspace is partitioned into cells by the signs of its leading coordinates. A vector is
indexed in one cell (as a ``resident``) and probes those in range. Large cells are split into tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from scoopmart.llm.arrays import mix, lengths_to_offsets, slice_by_size, to_list_array
from scoopmart.llm.components import connected_components, merge_roots
from scoopmart.llm.frames import NULL_ID_SENTINEL, coalesce_id, skew_join, map_groups
from scoopmart.workspace import checkpoint

# Rotated coordinates are quantized to multiples of 1 / _GRID. This makes squared distances exact in
# single precision, so all tasks agree on which block is the first to find a pair.
_GRID = 1024
_MIN_CELL_BITS, _MAX_CELL_BITS = 2, 16
_BLOCK_BITS = 16
_PROBES_PER_INDEXED_ROW = 4
_LEAF_RESIDENTS, _LEAF_PROBES = 256, 2048
_ASSIGNMENT_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class _Subspaces:
    """Rotation and block decomposition for vectors with ``dimension`` components."""

    dimension: int
    block_size: int
    threshold: float

    @property
    def padded(self) -> int:
        return max(1 << (self.dimension - 1).bit_length(), self.block_size)

    @property
    def blocks(self) -> int:
        return self.padded // self.block_size

    @property
    def budget(self) -> int:
        """The maximum squared distance per block, including a margin for quantization error."""
        radius = math.sqrt(2 - 2 * self.threshold) * _GRID + math.sqrt(self.padded)
        return math.ceil(radius**2 / self.blocks)

    def units(self, embeddings: pa.ListArray) -> np.ndarray:
        vectors = (
            embeddings.flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, self.dimension)
        )
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        return vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Apply a randomized Hadamard transform and quantize to a (row, block, axis) array."""
        signs = 1.0 - 2.0 * (mix(np.arange(1, self.dimension + 1, dtype=np.uint64)) & 1)
        rotated = np.pad(
            unit_vectors * signs, ((0, 0), (0, self.padded - self.dimension))
        )
        for _ in range(self.padded.bit_length() - 1):
            even, odd = rotated[:, 0::2], rotated[:, 1::2]
            rotated = np.hstack([even + odd, even - odd])
        points = np.rint(rotated * (_GRID / math.sqrt(self.padded))).astype(np.float32)
        return points.reshape(-1, self.blocks, self.block_size)


def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.95,
    block_size: int = 16,
    tile_rows: int = 16384,
) -> DataFrame:
    """Cluster rows whose ``embedding`` cosine similarity, in float64, is at least ``threshold``.

    Returns each row's ``vec_id``, ``n_links`` (neighbor count), ``component_id`` (the smallest id
    in its connected component) and ``kept`` (whether that id is its own). Null, empty and zero
    vectors never match, nor do vectors with a null or non-finite element or vectors of different
    dimensions. Repeated rows are treated as ordinary duplicates. A row with a null id never
    matches: it is kept as a singleton group with a null id.

    Identical vectors are deduplicated before the search. A task holds about ``tile_rows`` indexed
    rows at a time and emits neighbor counts and a spanning forest, never the pairs themselves.
    ``block_size`` must be a power of two.
    """
    if block_size.bit_count() != 1 or not -1 <= threshold <= 1:
        raise ValueError("block_size must be a power of two and threshold a cosine")
    digest = struct(xxhash64("embedding"), xxhash64(lit(1), "embedding"))
    is_valid = col("vec_id").isNotNull() & _is_valid_embedding(col("embedding"))
    keyed_vectors = vectors.select(
        col("vec_id").cast("long").alias("vec_id"),
        coalesce_id("vec_id").alias("row_id"),
        when(is_valid, digest).alias("digest"),
        col("embedding").alias("embedding"),
    )
    distinct_vectors = checkpoint(
        keyed_vectors.filter("digest IS NOT NULL")
        .groupBy("digest", "embedding")
        .agg(F.min("row_id").alias("node"), count("*").alias("copies"))
        .withColumn("vector", monotonically_increasing_id())
    )
    matches = checkpoint(
        _find_similar_vectors(distinct_vectors, threshold, block_size, tile_rows)
    )
    neighbor_counts = matches.groupBy("vector").agg(F.sum("partners").alias("partners"))
    components = connected_components(
        matches.filter("node != parent").select("node", "parent")
    )
    labelled = (
        distinct_vectors.join(neighbor_counts, "vector", "left")
        .join(components, "node", "left")
        .select(
            "digest",
            col("copies").alias("uses"),
            (coalesce("partners", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component_id", "node").alias("component_id"),
        )
    )
    row_keys = checkpoint(keyed_vectors.drop("embedding"))
    invalid_df = row_keys.filter("digest IS NULL")
    valid_df = skew_join(
        row_keys.filter("digest IS NOT NULL"), checkpoint(labelled), "digest"
    )
    component_id = coalesce("component_id", "row_id")
    return valid_df.unionByName(invalid_df, allowMissingColumns=True).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        nullif(component_id, lit(NULL_ID_SENTINEL)).alias("component_id"),
        (component_id == col("row_id")).alias("kept"),
    )


def _is_valid_embedding(embedding: Column) -> Column:
    """Check for a finite, nonzero vector. Spark sorts NaN above infinity, so ``<`` rejects both."""
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    return is_finite & exists(embedding, lambda x: x != 0)


def _find_similar_vectors(
    distinct_vectors: DataFrame, threshold: float, block_size: int, tile_rows: int
) -> DataFrame:
    """Return ``node``, ``parent`` and neighbor count (``partners``) per tile and matched vector."""
    cell_bits = max(
        _MIN_CELL_BITS, (distinct_vectors.count() // tile_rows).bit_length()
    )
    cell_bits = min(cell_bits, _MAX_CELL_BITS, block_size)
    assign_cells_udf = arrow_udf(
        lambda embeddings: _assign_cells(embeddings, block_size, threshold, cell_bits),
        "array<struct<cell: long, resident: boolean>>",
    )
    assigned_vectors = checkpoint(
        distinct_vectors.drop("digest").withColumn(
            "places", assign_cells_udf("embedding")
        )
    )
    assignments = assigned_vectors.select("*", inline("places")).drop("places")
    cell_counts = checkpoint(
        assignments.groupBy("cell")
        .agg(count_if("resident").alias("residents"), count("*").alias("uses"))
        .filter("residents > 0 AND uses > 1")
    )
    return map_groups(
        _assign_tiles(skew_join(assignments, cell_counts, "cell"), tile_rows),
        ["cell", "tile"],
        partial(_join_tiles, block_size=block_size, threshold=threshold),
        "vector long, node long, parent long, partners long",
    )


def _assign_tiles(assignments: DataFrame, tile_rows: int) -> DataFrame:
    """Split cells into tiles, each pairing a bucket of indexed rows with a bucket of probes.

    Every row assigned to a cell is a probe, including its indexed rows.
    """
    num_index_buckets = ceil(col("residents") / tile_rows)
    num_probe_buckets = ceil(col("uses") / (_PROBES_PER_INDEXED_ROW * tile_rows))
    salt = xxhash64("vector")

    def build_tile_entry(
        index_bucket: Column, probe_bucket: Column, is_probe: bool
    ) -> Column:
        tile = index_bucket * num_probe_buckets + probe_bucket
        return struct(tile.alias("tile"), lit(is_probe).alias("probe"))

    probe_entries = transform(
        sequence(lit(0), num_index_buckets - 1),
        lambda bucket: build_tile_entry(bucket, pmod(salt, num_probe_buckets), True),
    )
    index_entries = transform(
        sequence(lit(0), num_probe_buckets - 1),
        lambda bucket: build_tile_entry(pmod(salt, num_index_buckets), bucket, False),
    )
    tile_entries = when(
        col("resident"), concat(probe_entries, index_entries)
    ).otherwise(probe_entries)
    return assignments.select("*", inline(tile_entries)).drop("residents", "uses")


def _assign_cells(
    embeddings: pa.Array, block_size: int, threshold: float, cell_bits: int
) -> pa.Array:
    """Return each vector's index cell and probe cells in every block."""
    lengths = embeddings.value_lengths().to_numpy()
    results = []
    for dimension in np.unique(lengths).tolist():
        subspaces = _Subspaces(dimension, block_size, threshold)
        same_dim_idx = np.flatnonzero(lengths == dimension)
        for row_slice in slice_by_size(
            np.full(len(same_dim_idx), 1 << cell_bits), _ASSIGNMENT_BATCH_SIZE
        ):
            points = subspaces.rotate(
                subspaces.units(embeddings.take(same_dim_idx[row_slice]))
            )
            for block in range(subspaces.blocks):
                row_idx, signs, is_indexed = _find_probe_cells(
                    points[:, block, :cell_bits], subspaces.budget
                )
                cells = (dimension << _BLOCK_BITS | block) << _MAX_CELL_BITS | signs
                results.append((same_dim_idx[row_slice][row_idx], cells, is_indexed))
    row_idx, cells, is_indexed = map(np.concatenate, zip(*results))
    assignments = pa.StructArray.from_arrays([cells, is_indexed], ["cell", "resident"])
    return to_list_array(
        assignments.take(np.argsort(row_idx)), lengths_to_offsets(np.bincount(row_idx))
    )


def _find_probe_cells(
    points: np.ndarray, max_sq_dist: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, cells in range and whether the row is indexed in each cell.

    Cells below a row's index cell are skipped so that each pair is compared only once.
    """
    index_cells = (points >= 0) @ (1 << np.arange(points.shape[1]))
    row_idx = np.arange(len(points))
    cells = index_cells
    sq_dist = np.zeros(len(points))
    for axis, coordinates in enumerate(points.T):
        flipped_sq_dist = sq_dist + np.square(coordinates[row_idx])
        in_range = flipped_sq_dist <= max_sq_dist
        row_idx = np.concatenate([row_idx, row_idx[in_range]])
        cells = np.concatenate([cells, cells[in_range] ^ (1 << axis)])
        sq_dist = np.concatenate([sq_dist, flipped_sq_dist[in_range]])
    should_probe = cells >= index_cells[row_idx]
    return (
        row_idx[should_probe],
        cells[should_probe],
        (cells == index_cells[row_idx])[should_probe],
    )


def _join_tiles(
    batch: pa.RecordBatch, offsets: np.ndarray, block_size: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    for start, end in zip(offsets, offsets[1:]):
        tile = batch[start:end].sort_by("node")
        dimension, block = divmod(
            tile["cell"][0].as_py() >> _MAX_CELL_BITS, 1 << _BLOCK_BITS
        )
        duplicate_counts = tile["copies"].to_numpy()
        nodes = tile["node"].to_numpy()
        roots = np.arange(len(tile))
        neighbor_counts = np.zeros(len(tile), dtype=np.int64)
        for left, right in _find_tile_edges(
            tile, _Subspaces(dimension, block_size, threshold), block
        ):
            np.add.at(neighbor_counts, left, duplicate_counts[right])
            np.add.at(neighbor_counts, right, duplicate_counts[left])
            merge_roots(roots, left, right)
        edge_cols = {"node": nodes, "parent": nodes[roots], "partners": neighbor_counts}
        yield pa.record_batch({"vector": tile["vector"], **edge_cols}).filter(
            neighbor_counts > 0
        )


def _find_tile_edges(
    tile: pa.RecordBatch, subspaces: _Subspaces, block: int
) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Yield a tile's verified row pairs, excluding those found by an earlier block."""
    unit_vectors = subspaces.units(tile["embedding"])
    points = subspaces.rotate(unit_vectors)
    vector_ids = tile["vector"].to_numpy()
    is_probe, is_indexed = (
        tile[name].to_numpy(zero_copy_only=False) for name in ("probe", "resident")
    )
    join_sides = np.flatnonzero(~is_probe), np.flatnonzero(is_probe)
    for left, right, pair_mask in _range_join(
        points[:, block].copy(), *join_sides, subspaces.budget
    ):
        pair_mask &= ~is_indexed[right] | (vector_ids[left, None] < vector_ids[right])
        for prev_block in range(block):
            prev_sq_dist = _squared_distances(
                points[left, prev_block], points[right, prev_block]
            )
            pair_mask &= prev_sq_dist > subspaces.budget
        pair_mask &= unit_vectors[left] @ unit_vectors[right].T >= subspaces.threshold
        left_idx, right_idx = np.nonzero(pair_mask)
        yield left[left_idx], right[right_idx]


def _range_join(
    points: np.ndarray,
    indexed_rows: np.ndarray,
    probe_rows: np.ndarray,
    max_sq_dist: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded batches of indexed rows, probe rows and a mask of pairs within ``max_sq_dist``.

    Indexed rows are bisected recursively, pruning probes too far from each half's bounding box.
    """
    if not len(indexed_rows):
        return
    indexed_points = points[indexed_rows]
    probe_points = points[probe_rows]
    box_min = indexed_points.min(axis=0)
    box_max = indexed_points.max(axis=0)
    probe_rows = probe_rows[
        np.square(probe_points - np.clip(probe_points, box_min, box_max)).sum(axis=1)
        <= max_sq_dist
    ]
    if len(indexed_rows) > _LEAF_RESIDENTS:
        for half in np.array_split(
            indexed_rows[np.argsort(indexed_points[:, np.argmax(box_max - box_min)])], 2
        ):
            yield from _range_join(points, half, probe_rows, max_sq_dist)
        return
    for start in range(0, len(probe_rows), _LEAF_PROBES):
        probe_batch = probe_rows[start : start + _LEAF_PROBES]
        in_range = (
            _squared_distances(indexed_points, points[probe_batch]) <= max_sq_dist
        )
        indexed_mask = in_range.any(axis=1)
        probe_mask = in_range.any(axis=0)
        yield indexed_rows[indexed_mask], probe_batch[probe_mask], in_range[
            indexed_mask
        ][:, probe_mask]


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = (-2 * left) @ right.T
    distances += np.square(left).sum(axis=1)[:, None]
    distances += np.square(right).sum(axis=1)
    return distances
