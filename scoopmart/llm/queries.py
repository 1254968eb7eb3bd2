"""Queries that run each corpus operator on a folder of tables, with equivalent SQL where useful.

Large outputs, such as cleaned texts and token ids, are reported as SHA-256 digests so that runs
can be compared cheaply. The operators themselves return the full values.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, format_string, sha2, size

from scoopmart.llm import (
    bpe,
    decontamination,
    embedding_dedup,
    language_id,
    line_dedup,
    quality,
    simhash,
    substring_dedup,
    toxicity,
)
from scoopmart.llm.vocabulary import Vocabulary, load_vocabulary

TOKENIZER_FILE = "word_bpe_49k.json"

DEDUPED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""

DEDUPED_SUBSTRINGS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, count(*) OVER ahead = 35 AS whole, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (SELECT *, whole AND count(*) OVER (PARTITION BY passage) > 1 AS repeated FROM windows),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the tokenizer vocabulary from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return load_vocabulary(Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def held_out(folds: int, fold: int) -> Column:
    """Return a predicate for the holdout ``fold``, assigned by the CRC-32 of the id as a string."""
    return crc32(col("doc_id").cast("string")) % folds == fold


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95, duplicate group and keep flag."""
    return embedding_dedup.embedding_groups(
        read_table(spark, folder, "embeddings"), threshold=0.95
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    is_held_out = held_out(folds=5, fold=0)
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, labels.filter(~is_held_out))
    )
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one quarter of the documents from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = held_out(folds=4, fold=2)
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    return bpe.encode(docs, default_vocabulary(), with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduped_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines found in ten or more documents; return per-document counts and a digest."""
    cleaned = line_dedup.dedup_lines(
        read_table(spark, folder, "documents"), min_documents=10
    )
    return cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def deduped_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 35-word spans that occur more than once; return per-document counts and a digest."""
    cleaned = substring_dedup.dedup_substrings(
        read_table(spark, folder, "documents"), window=35
    )
    return cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document contains a benchmark item, along with its closest match."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.find_contamination(docs, benchmark)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and keep flag from a weakly supervised model."""
    docs = read_table(spark, folder, "documents")
    return quality.score_quality(docs, quality.fit_quality_model(docs))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and duplicate group at Hamming distance <= 4."""
    docs = read_table(spark, folder, "documents")
    groups = simhash.simhash_groups(docs, shingle_words=4, max_distance=4)
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))
