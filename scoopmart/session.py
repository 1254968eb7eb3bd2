"""Spark session setup and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from scoopmart.config import ShopRules

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only improve performance and cleanup on large runs; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Config key for a session's JSON overrides of the default business rules.
RULES_SETTING = "spark.scoopmart.rules"

_CONCURRENT_STEPS = 8

# Compressed IDs and amounts expand 10x or more in a task's sort buffers and hash tables.
_SMALL_TASK_BYTES = 8 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("scoopmart")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_session_rules(spark: SparkSession) -> ShopRules:
    """Return the default rules with the session's ``RULES_SETTING`` overrides applied."""
    return ShopRules.from_json(spark.conf.get(RULES_SETTING, "{}"))


def with_isolated_session(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``df`` bound to a copy of its session, so ``settings`` do not affect other jobs."""
    spark = df.sparkSession
    isolated_session = df.sparkSession.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if spark.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    view_name = f"handover_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.sql(f"SELECT * FROM global_temp.{view_name}")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def with_bounded_task_size(df: DataFrame) -> DataFrame:
    """Return ``df`` in an isolated session where task count, not task size, grows with the input.

    Unlike ``repartition``, this still lets Spark split skewed join partitions.
    """
    conf = df.sparkSession._jconf
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaf_sizes = [
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    ]
    known_bytes = sum(size for size in leaf_sizes if size < conf.defaultSizeInBytes())
    num_partitions = max(
        conf.numShufflePartitions(), 2 * known_bytes // _SMALL_TASK_BYTES
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions
    }
    parse_bytes = (
        df.sparkSession._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    for key in ("files.maxPartitionBytes", "adaptive.advisoryPartitionSizeInBytes"):
        configured_bytes = parse_bytes(df.sparkSession.conf.get(f"spark.sql.{key}"))
        settings[f"spark.sql.{key}"] = min(configured_bytes, _SMALL_TASK_BYTES)
    return with_isolated_session(
        df, {key: str(value) for key, value in settings.items()}
    )


def run_steps_concurrently(
    spark: SparkSession, *steps: Callable[[], Result]
) -> list[Result]:
    """Run independent steps concurrently, so that small jobs do not leave the cluster idle.

    All steps finish before the first exception is re-raised, so no writes are still in progress
    when control returns to the caller.
    """
    with ThreadPoolExecutor(_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to all items concurrently; see ``run_steps_concurrently``."""
    return run_steps_concurrently(spark, *(partial(action, item) for item in items))
