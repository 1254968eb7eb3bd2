"""The pigeonhole similarity join finds the same pairs as a brute-force all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from scoopmart.functions.frames import create_local_dataframe
from scoopmart.llm.embedding_dedup import embedding_groups
from tests.llm.graphs import reference_connected_components
from tests.support import values


def make_embeddings_df(spark, rows, element_type="double"):
    df = create_local_dataframe(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    )
    return df.withColumns(
        dict.fromkeys(("digest", "node", "copies", "kept"), lit("extra"))
    )


@pytest.mark.parametrize(
    ("dimension", "settings"), [(64, {}), (24, {"block_size": 8, "tile_rows": 40})]
)
def test_clusters_near_threshold_match_brute_force(spark, dimension, settings):
    rng = np.random.default_rng(dimension)
    centroids = rng.normal(size=(60, dimension))
    # A third of the rows are in one cluster, and noise puts many pairs on each side of 0.95.
    cluster_ids = np.concatenate([np.zeros(300, dtype=int), rng.integers(60, size=600)])
    vectors = (centroids[cluster_ids] + rng.normal(0, 0.26, (900, dimension))).astype(
        np.float32
    )
    vectors[::30] = vectors[1]
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    component_ids = reference_connected_components(np.argwhere(adjacency).tolist())
    assert 60 < len(set(component_ids.values())) < 800

    groups_df = embedding_groups(
        make_embeddings_df(spark, enumerate(vectors.tolist()), "float"), **settings
    )

    assert values(groups_df) == [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(900)
    ]


def test_edge_case_vectors_match_only_when_cosine_similarity_is_defined(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, 100),
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [1e300, 2e300]),
        (3, [1e-300, 2e-300]),
        (4, [-1.0, -2.0]),
        (5, [1.0, 2.0, 0.0]),
        (None, [3.0, 6.0, 0.1]),
        (None, [7.0]),
    ]
    assert values(embedding_groups(make_embeddings_df(spark, rows))) == [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (3, 3, 1, False),
        (4, 0, 4, True),
        (5, 0, 5, True),
        *((n, 0, n, True) for n in range(100, 112)),
        (None, 0, None, True),
        (None, 0, None, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(make_embeddings_df(spark, [])).collect() == []
