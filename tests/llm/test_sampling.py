"""Training samples are bounded and deterministic; shuffle cost does not grow with corpus size."""

from __future__ import annotations

from collections import Counter

from scoopmart.llm.sampling import SampleLimits, sample_labelled_docs
from tests.costs import measured
from tests.llm.corpora import documents
from tests.support import values


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs_df = documents(
        spark, [(n, "x" * (5000 if n % 10 == 0 else 10)) for n in range(200)]
    )
    labels_df = docs_df.selectExpr("doc_id", "1 AS label")
    sample = values(
        sample_labelled_docs(docs_df, labels_df, SampleLimits(rows=50, text_bytes=300))
    )
    assert [text for *_, text in sample] == ["x" * 10] * 30
    larger_sample = values(
        sample_labelled_docs(docs_df.repartition(7), labels_df, SampleLimits(rows=50))
    )
    assert len(larger_sample) == 50 and set(sample) < set(larger_sample)


def test_shuffled_rows_do_not_grow_with_partition_count(spark, tmp_path):
    docs_df = spark.range(0, 20_000, numPartitions=100).selectExpr(
        "id AS doc_id", "'x' AS text"
    )
    labels_df = docs_df.selectExpr("doc_id", "0 AS label")
    with measured(spark, tmp_path / "events") as metrics:
        assert (
            sample_labelled_docs(docs_df, labels_df, SampleLimits(rows=100)).count()
            == 100
        )
    assert metrics.shuffled < 1000


def test_heavily_duplicated_doc_id_is_sampled_at_most_once(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id % 300 AS doc_id", "'x' AS text", "0 AS label"
    )
    sampled_ids = values(
        sample_labelled_docs(docs_df, docs_df, SampleLimits(rows=50)), "doc_id"
    )
    assert len(sampled_ids) == len(set(sampled_ids)) == 50


def test_balanced_sample_keeps_all_rare_label_rows_and_splits_remainder(spark):
    label_expr = "CASE WHEN id < 5 THEN 'rare' WHEN id < 1000 THEN 'usual' ELSE 'hot' END AS label"
    docs_df = spark.range(50_000).selectExpr("id AS doc_id", "'x' AS text", label_expr)
    sample_df = sample_labelled_docs(
        docs_df, docs_df, SampleLimits(rows=205), balanced=True
    )
    counts = Counter(row.label for row in sample_df.collect())
    assert counts.total() == 205 and counts["rare"] == 5 and 75 < counts["usual"] < 125
