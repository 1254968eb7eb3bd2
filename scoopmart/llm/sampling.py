"""Bounded, deterministic sampling of labelled texts for models trained in a single process."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    desc,
    octet_length,
    xxhash64,
)

from scoopmart.llm.frames import document_text
from scoopmart.workspace import checkpoint

# Ranks are approximate, so keep candidates up to twice the row limit plus this margin.
_SAMPLE_RANK_MARGIN = 64
_SAMPLE_ORDER_COLUMNS = ("turn", "doc_id")


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on a sample's row count and total text size in bytes."""

    rows: int = 10_000
    text_bytes: int = 24 << 20


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, balanced: bool = False
) -> DataFrame:
    """Sample documents by a hash of their id, returning ``doc_id``, full ``text`` and ``label``.

    ``labels`` has a ``doc_id`` referencing ``docs`` and a ``label``; rows with a null in either are
    skipped. Documents are deduplicated by id, keeping the maximum sampled label and the maximum
    text. If ``balanced``, each label contributes about the same number of documents, or all of them
    if it has fewer. The sample is independent of row order and partitioning. Only candidate rows
    are shuffled, so only the scans grow with the corpus.
    """
    sampled_labels = (
        _add_sample_rank(labels.select("doc_id", "label").dropna(), limits, balanced)
        .filter(col("turn") <= 2 * limits.rows + _SAMPLE_RANK_MARGIN)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"), F.min("turn").alias("turn"))
        .orderBy(*_SAMPLE_ORDER_COLUMNS)
        .limit(limits.rows)
    )
    texts = checkpoint(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label", "turn")
        .agg(F.max(document_text()).alias("text"))
    )
    sizes = texts.select(*_SAMPLE_ORDER_COLUMNS, octet_length("text").alias("size"))
    cumulative_bytes = F.sum("size").over(Window.orderBy(*_SAMPLE_ORDER_COLUMNS))
    within_limits = (
        sizes.filter(col("size") <= limits.text_bytes)
        .orderBy(*_SAMPLE_ORDER_COLUMNS)
        .limit(limits.rows)
        .withColumn("fits", cumulative_bytes <= limits.text_bytes)
        .filter("fits")
    )
    return texts.drop("turn").join(broadcast(within_limits), "doc_id", "left_semi")


def _add_sample_rank(
    labels: DataFrame, limits: SampleLimits, balanced: bool
) -> DataFrame:
    """Add ``turn``, the approximate rank of each id by hash, within its label if ``balanced``."""
    hash_quantile = xxhash64("doc_id") / 2.0**64 + 0.5
    id_count = approx_count_distinct("doc_id").alias("ids")
    if not balanced:
        return labels.withColumn(
            "turn", hash_quantile * labels.agg(id_count).first().ids
        )
    label_counts = (
        labels.groupBy("label")
        .agg(id_count)
        .orderBy(desc("ids"), "label")
        .limit(limits.rows)
    )
    return labels.join(broadcast(label_counts), "label").withColumn(
        "turn", hash_quantile * col("ids")
    )
