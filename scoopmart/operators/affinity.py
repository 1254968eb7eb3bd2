"""Market basket analysis: product pairs and frequent itemsets.

In this module, a basket is the set of distinct products for a ticket id, ignoring quantities.
"""

from __future__ import annotations

import logging
import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from scoopmart.functions import kernels
from scoopmart.functions.distinct import count_distinct_ids
from scoopmart.functions.frames import union_all
from scoopmart.operators.joins import join_lookup
from scoopmart.workspace import cached, checkpoint

log = logging.getLogger(__name__)


def collect_basket_items(lines: DataFrame) -> DataFrame:
    """Return one row per basket, with its product ids in ascending order as ``items``."""
    items = sort_array(collect_set("product_id")).alias("items")
    return lines.groupBy("ticket_id").agg(items).select("items")


def product_pairs(lines: DataFrame, basket_part: int = 1024) -> DataFrame:
    """Return every co-occurring product pair, with its lift and confidence in both directions.

    Tasks count co-occurrences over batches of baskets instead of exploding each basket into pairs,
    so the subsequent shuffle scales with the catalog size. Tickets with more than ``basket_part``
    lines are split into chunks. Splitting is skipped unless the number of distinct products also
    exceeds ``basket_part``.
    """
    if lines.select("product_id").distinct().count() <= basket_part:
        partial_counts = _count_whole_basket_pairs(lines)
    else:
        chunk_counts = lines.groupBy("ticket_id").agg(
            ceil(count("*") / basket_part).alias("parts")
        )
        large_baskets = checkpoint(chunk_counts.filter("parts > 1"))
        tagged_lines = join_lookup(
            lines, large_baskets, "ticket_id", row_key=["product_id"]
        )
        partial_counts = union_all(
            [
                _count_whole_basket_pairs(tagged_lines.filter("parts IS NULL")),
                count_large_basket_pairs(tagged_lines.filter("parts IS NOT NULL")),
                large_baskets.selectExpr("1L AS baskets"),
            ]
        )
    cooccurrences = checkpoint(
        partial_counts.groupBy("product_a", "product_b").agg(
            F.sum("baskets").alias("baskets")
        )
    )
    product_counts = cooccurrences.filter("product_a = product_b")
    total_baskets = cooccurrences.filter("product_a IS NULL").select("baskets").scalar()
    return (
        cooccurrences.filter("product_a < product_b")
        .join(product_counts.selectExpr("product_a", "baskets AS with_a"), "product_a")
        .join(product_counts.selectExpr("product_b", "baskets AS with_b"), "product_b")
        .withColumn("all_baskets", total_baskets)
        .selectExpr(
            "product_a",
            "product_b",
            "baskets",
            "baskets / with_a AS confidence_a",
            "baskets / with_b AS confidence_b",
            "double(baskets) * all_baskets / (double(with_a) * with_b) AS lift",
        )
    )


def count_large_basket_pairs(lines: DataFrame) -> DataFrame:
    """Emit partial pair counts for baskets split into ``parts`` chunks, grouped by chunk pair."""
    product_chunk = pmod(xxhash64("product_id"), col("parts"))
    other_chunk = col("other")
    chunk_pairs = lines.withColumn(
        "other", explode(sequence(lit(0), col("parts") - 1))
    ).select(
        "ticket_id",
        least(product_chunk, other_chunk).alias("low"),
        greatest(product_chunk, other_chunk).alias("high"),
        when(product_chunk <= other_chunk, col("product_id")).alias("a"),
        when(product_chunk >= other_chunk, col("product_id")).alias("b"),
    )
    # Set the partition count explicitly, or AQE would coalesce the small pre-explode partitions.
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_keys = ("ticket_id", "low", "high")
    return (
        chunk_pairs.repartition(num_partitions, *partition_keys)
        .groupBy(*partition_keys)
        .agg(collect_set("a").alias("a"), collect_set("b").alias("b"))
        .withColumn("a", explode("a"))
        .withColumn("b", explode("b"))
        .filter("low < high OR a <= b")
        .selectExpr(
            "least(a, b) AS product_a", "greatest(a, b) AS product_b", "1L AS baskets"
        )
    )


def frequent_baskets(
    lines: DataFrame, min_support: Decimal = Decimal("0.001"), min_baskets: int = 10
) -> DataFrame:
    """Return the itemsets of any size that meet both ``min_support`` and ``min_baskets``.

    Infrequent products are pruned before baskets are built, which bounds basket size regardless of
    a ticket's line count. Each iteration then extends only the frequent itemsets, by one product.
    Between iterations, a basket is represented by its frequent itemsets (``chosen``), each with its
    candidate extensions (``rest``), and identical rows are aggregated. Unlike building an FP-tree
    per product, this never collects all of a product's baskets in a single task.
    """
    total_baskets = (
        count_distinct_ids(lines, [], "ticket_id", "baskets").first()[0] or 0
    )
    min_count = max(min_baskets, math.ceil(min_support * total_baskets))
    basket_count = F.sum("baskets").alias("baskets")

    prefixes = _count_distinct_baskets(lines, min_count)
    itemsets_by_size = []
    while True:
        candidates = prefixes.selectExpr(
            "*", "posexplode(rest) AS (place, item)"
        ).selectExpr(
            "array_append(chosen, item) AS chosen",
            "slice(rest, place + 2, size(rest)) AS rest",
            "baskets",
        )
        support_counts = candidates.groupBy("chosen").agg(basket_count)
        itemsets_by_size.append(
            checkpoint(support_counts.filter(col("baskets") >= min_count))
        )
        with cached(itemsets_by_size[-1].select("chosen")) as frequent:
            if not frequent.count():
                break
            extendable = candidates.filter("size(rest) > 0")
            frequent_prefixes = join_lookup(
                extendable, frequent, "chosen", "inner", row_key=["rest"]
            )
            prefixes = checkpoint(
                frequent_prefixes.groupBy("chosen", "rest").agg(basket_count)
            )

    return union_all(itemsets_by_size).selectExpr(
        "array_join(CAST(chosen AS ARRAY<STRING>), ',') AS product_ids",
        "size(chosen) AS size",
        "baskets",
        f"try_divide(baskets, {total_baskets}) AS support",
    )


def _count_whole_basket_pairs(lines: DataFrame) -> DataFrame:
    return collect_basket_items(lines).mapInArrow(
        kernels.count_companions, "product_a bigint, product_b bigint, baskets bigint"
    )


def _count_distinct_baskets(lines: DataFrame, min_count: int) -> DataFrame:
    """Count each distinct basket after pruning products with fewer than ``min_count`` lines."""
    candidate_products = (
        lines.groupBy("product_id")
        .count()
        .filter(col("count") >= min_count)
        .drop("count")
    )
    with cached(candidate_products):
        log.info(
            "%d products may be in %d baskets or more",
            candidate_products.count(),
            min_count,
        )
        baskets = collect_basket_items(
            join_lookup(lines, candidate_products, "product_id", "inner")
        )
        return checkpoint(
            baskets.groupBy("items")
            .count()
            .selectExpr(
                "CAST(array() AS ARRAY<BIGINT>) AS chosen",
                "items AS rest",
                "count AS baskets",
            )
        )
