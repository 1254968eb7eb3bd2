"""SimHash groups match a brute-force all-pairs comparison of fingerprints."""

from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from scoopmart.functions.frames import create_local_dataframe
from scoopmart.llm import simhash
from tests.llm.corpora import (
    ASCII_LOWER,
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    split,
    words,
)
from tests.llm.graphs import reference_connected_components
from tests.support import in_order, values


def reference_fingerprint(text: str | None) -> int:
    tokens = split((text or "").translate(ASCII_LOWER))
    shingles = [
        " ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], dtype=np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(fingerprint: int) -> int:
    return int.from_bytes(fingerprint.to_bytes(8), signed=True)


def generate_near_duplicate(seed: int) -> str:
    tokens = words(300, seed=seed % 5)
    rng = random.Random(seed)
    for _ in range(rng.randrange(5)):
        tokens[rng.randrange(300)] = f"Edit{seed}"
    return " ".join(tokens)


def test_near_duplicates_and_edge_cases_match_brute_force(spark):
    rows = (
        [(n, generate_near_duplicate(n)) for n in range(150)]
        + [(200, "A b"), (201, "a\tB")]
        + make_edge_case_rows()
    )
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    nodes = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in fingerprints
        if doc_id is not None
    ]
    component_ids = reference_connected_components(
        (a, b)
        for (a, fp_a), (b, fp_b) in product(nodes, nodes)
        if (fp_a ^ fp_b).bit_count() <= 4
    )
    assert (
        len(set(component_ids.values()))
        < len({fingerprint for _, fingerprint in nodes}) - 20
    )

    groups_df = simhash.simhash_groups(documents(spark, rows), tile_rows=3)

    assert values(groups_df) == in_order(
        (n, to_signed_int64(fp), component_ids.get(n)) for n, fp in fingerprints
    )


def test_tiling_oversized_bucket_preserves_connected_components(spark):
    rng = random.Random(2)
    fingerprints = sorted({rng.getrandbits(24) for _ in range(600)})
    nodes_df = create_local_dataframe(
        spark, zip(fingerprints, fingerprints), "node long, fingerprint long"
    )
    edges = values(
        simhash.find_near_duplicate_edges(nodes_df, max_distance=4, tile_rows=2)
    )
    expected_edges = [
        (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 4
    ]
    assert expected_edges and reference_connected_components(
        edges
    ) == reference_connected_components(expected_edges)


def test_fully_skewed_bucket_is_rehashed_and_preserves_connected_components(spark):
    rng = random.Random(3)
    unmasked_bits = ~simhash.build_covering_masks(4, seed=1)[0]
    fingerprints = np.unique(
        [to_signed_int64(rng.getrandbits(64)) & unmasked_bits for _ in range(4000)]
    )
    nodes_df = create_local_dataframe(
        spark, enumerate(fingerprints.tolist()), "node long, fingerprint long"
    )
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    expected_edges = np.argwhere((distances > 0) & (distances <= 4)).tolist()

    # Without rehashing, tiling would replicate each fingerprint 500 times.
    assert simhash.build_candidate_tiles(nodes_df, 4, tile_rows=8).count() < 20 * len(
        fingerprints
    )
    edges = values(simhash.find_near_duplicate_edges(nodes_df, 4, tile_rows=8))
    assert len(expected_edges) > 20 and reference_connected_components(
        edges
    ) == reference_connected_components(expected_edges)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("radius", [1, 2, 4])
def test_every_bit_difference_is_disjoint_from_some_covering_mask(radius, seed):
    bit_positions = np.array(list(combinations(range(64), radius)))
    differences = np.bitwise_or.reduce(1 << bit_positions, axis=1)
    is_disjoint = [
        differences & mask == 0 for mask in simhash.build_covering_masks(radius, seed)
    ]
    assert np.logical_or.reduce(is_disjoint).all()


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_near_duplicate(1)
    other_text = generate_near_duplicate(2)
    rows = [
        (5, text),
        (3, text.upper()),
        (3, text.upper()),
        (7, other_text),
        (8, None),
        (9, " "),
    ]
    deduped_df = simhash.remove_near_duplicates(documents(spark, rows))
    assert_columns_preserved(deduped_df)
    assert values(deduped_df, "doc_id", "text") == [
        (3, text.upper()),
        (7, other_text),
        (8, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.simhash_groups(documents(spark, [])).collect() == []
