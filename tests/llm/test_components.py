"""Tests that connected components match a reference depth-first search."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from scoopmart.functions.frames import create_local_dataframe
from scoopmart.llm.components import EDGE_SCHEMA, connected_components
from scoopmart.llm.frames import skew_join
from tests.llm.graphs import reference_connected_components
from tests.support import values


def test_path_star_and_random_graphs_match_reference_across_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    pairs = [
        *zip(path, path[1:]),
        *((leaf, 999) for leaf in range(500, 900)),
        *(rng.sample(range(-300, 0), 2) for _ in range(150)),
    ]
    edges = create_local_dataframe(
        spark, [(max(pair), min(pair)) for pair in pairs], EDGE_SCHEMA
    )
    assert dict(values(connected_components(edges))) == reference_connected_components(
        pairs
    )


def test_skew_join_distributes_hot_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    skewed = spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    key_counts = (
        skewed.groupBy("key").agg(F.count("*").alias("uses")).filter("key % 5 <> 1")
    )

    joined = skew_join(skewed, key_counts, "key")

    assert values(joined) == values(skewed.join(key_counts, "key"))
    partition_sizes = [
        count for _, count in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.15 * sum(partition_sizes)
