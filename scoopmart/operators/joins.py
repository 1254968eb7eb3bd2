"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, expr

from scoopmart.workspace import checkpoint

_SLICES_PER_PARTITION = 4
_MINIMUM_SLICES = 256
# 8 MB of 64-bit ids.
_MAX_BROADCAST_IDS = 1_000_000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the session's broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def find_hot_keys(facts: DataFrame, key: str) -> DataFrame:
    """Return the hot keys, with the number of salt buckets for each as ``pieces``.

    A key is hot if its rows exceed one slice, a fraction of an evenly sized shuffle partition.
    There are always fewer hot keys than slices, so the result size is bounded for any input.
    """
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = max(_MINIMUM_SLICES, _SLICES_PER_PARTITION * num_partitions)
    # Both uses of the counts share one shuffle, so the fact table is scanned once.
    key_counts = facts.groupBy(key).count()
    rows_per_slice = key_counts.agg(expr(f"sum(count) div {num_slices} + 1")).scalar()
    bucket_counts = key_counts.select(key, ceil(col("count") / rows_per_slice))
    return bucket_counts.toDF(key, "pieces").filter("pieces > 1")


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    *,
    row_key: Sequence[str] = ("ticket_id",),
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left- or inner-join ``facts`` to ``lookup``, which must be unique on ``key``.

    The lookup is broadcast if it fits the broadcast threshold. Otherwise a salted shuffle join
    distributes fact rows with hot or null join keys across tasks by hashing ``row_key``.
    Pass ``keys_from`` to detect hot keys in another DataFrame when ``facts`` is expensive to
    compute twice. The key counts affect only partition balance, never the result.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a lookup is a left or an inner join, not {how!r}")
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), key, how)

    hot_keys = broadcast(find_hot_keys(facts if keys_from is None else keys_from, key))
    row_hash = f"xxhash64({', '.join(row_key)})"
    salt = expr(f"if({key} IS NULL, {row_hash}, pmod({row_hash}, coalesce(pieces, 1)))")
    all_salts = expr("explode(sequence(0L, coalesce(pieces, 1) - 1))")
    salted_facts = (
        facts.join(hot_keys, key, "left").withColumn("salt", salt).drop("pieces")
    )
    salted_lookup = (
        lookup.join(hot_keys, key, "left").withColumn("salt", all_salts).drop("pieces")
    )
    return salted_facts.join(salted_lookup, [key, "salt"], how).drop("salt")


def join_sparse_lookup(
    facts: DataFrame, lookup: DataFrame, key: str, row_key: Sequence[str]
) -> DataFrame:
    """Left-join to a lookup that is expensive to compute and usually small or empty.

    The lookup is materialized eagerly. Up to a fixed row limit it is broadcast to avoid shuffling
    ``facts``; above that, this falls back to ``join_lookup``.
    """
    materialized_lookup = checkpoint(lookup)
    if materialized_lookup.count() > _MAX_BROADCAST_IDS:
        return join_lookup(facts, materialized_lookup, key, row_key=row_key)
    return facts.join(broadcast(materialized_lookup), key, "left")


def filter_by_ids(df: DataFrame, filter_ids: DataFrame, id_col: str) -> DataFrame:
    """Return the rows of ``df`` whose id appears in ``filter_ids``.

    ``filter_ids`` is read twice: for a count and for the join. Up to a fixed row limit the ids are
    broadcast, so a small change never shuffles a large table.
    """
    ids = filter_ids.select(id_col).distinct()
    row_count = filter_ids.count()
    if row_count > _MAX_BROADCAST_IDS:
        return join_lookup(df, ids, id_col, "inner", row_key=df.columns)
    return df.join(broadcast(ids), id_col, "left_semi") if row_count else df.limit(0)
