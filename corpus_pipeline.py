"""Corpus pipeline: quality filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output, and the table directory. Stages
process texts of any length without truncation and return an empty result for empty input. Every
stage except the last preserves all input columns, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from scoopmart.llm.bpe import encode
from scoopmart.llm.decontamination import drop_contaminated_docs
from scoopmart.llm.line_dedup import remove_common_lines
from scoopmart.llm.quality import fit_quality_model, drop_low_quality_docs
from scoopmart.llm.queries import default_vocabulary, read_table
from scoopmart.llm.simhash import remove_near_duplicates
from scoopmart.workspace import new_work_folder, scratch_folder


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the input's weak labels.

    Texts that are null or contain no words are dropped. Rows are scored independently of their ID.
    """
    return drop_low_quality_docs(docs, fit_quality_model(docs))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, keeping documents that become empty.

    Null texts become empty strings. Rows that share an ID are all kept and count as one document.
    """
    cleaned_df = remove_common_lines(docs, min_documents=10)
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (SimHash Hamming distance <= 4).

    Null and empty texts count as duplicates of each other. Duplicate rows are kept once, and each
    row with a null ID forms its own cluster.
    """
    return remove_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the ``benchmark`` table.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows are kept or
    dropped together.
    """
    return drop_contaminated_docs(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and the SHA-256 of its decoded text.

    Null and empty texts produce no tokens. Rows are encoded independently of their ID.
    """
    return encode(docs, default_vocabulary(), with_decoded=True).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", drop_junk),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_test_items),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table, materializing each stage's output.

    Outputs are written as Parquet to the shared directory. The final output is retained for the
    caller to read.
    """
    docs = read_table(spark, sf_dir, "documents")
    with scratch_folder(spark, "corpus-stages") as scratch_dir:
        paths = [f"{scratch_dir}/{name}" for name, _ in STAGES[:-1]]
        for (_, stage), path in zip(
            STAGES, [*paths, new_work_folder(spark, "corpus-tokens")]
        ):
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
