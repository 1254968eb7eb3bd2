"""Line-level deduplication: remove boilerplate lines that appear in many documents."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
)

from scoopmart.llm.frames import ROW_KEY, select_keyed_texts, skew_join
from scoopmart.workspace import checkpoint


def dedup_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Drop every line whose deduplication key appears in at least ``min_documents`` documents.

    The key is the line with surrounding ASCII whitespace trimmed and A to Z lowercased. Lines whose
    key is shorter than ``min_length`` code points are always kept. Returns ``doc_id``, the original
    line count ``n_lines``, ``n_dropped`` and the remaining ``text`` for every row.

    A null or empty text counts as one empty line. Document frequency uses distinct ``doc_id``
    values, so duplicate rows count once and all rows with a null id count as one document. Every
    input row still produces an output row.
    """
    cleaned = _apply_line_dedup(docs, min_documents, min_length)
    return cleaned.select("doc_id", "n_lines", "n_dropped", "text")


def remove_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Clean ``text`` as in ``dedup_lines``, preserving all rows and columns of ``docs``."""
    without_text = struct("*").withField("text", lit("")).alias("row")
    cleaned = _apply_line_dedup(docs, min_documents, min_length, without_text)
    return cleaned.withColumn("row", col("row").withField("text", col("text"))).select(
        "row.*"
    )


def _apply_line_dedup(
    docs: DataFrame, min_documents: int, min_length: int, *extra_cols: Column
) -> DataFrame:
    """Remove common lines, passing ``extra_cols`` through.

    Only hashes and positions are aggregated. Texts are shuffled once, to join with the positions.
    """
    common_positions = _find_common_line_positions(
        select_keyed_texts(docs), min_documents, min_length
    )
    joined = select_keyed_texts(docs, *extra_cols).join(
        common_positions, ROW_KEY, "left"
    )
    joined = joined.withColumns(
        {
            "lines": split("text", "\n"),
            "dropped": coalesce("dropped", array().cast("array<int>")),
        }
    )
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return joined.withColumns(
        {
            "n_lines": size("lines").cast("long"),
            "n_dropped": size("dropped").cast("long"),
            "text": array_join(
                transform(retained_positions, lambda i: col("lines")[i]), "\n"
            ),
        }
    )


def _find_common_line_positions(
    texts: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the positions of each row's common lines as ``dropped``, omitting rows with none."""
    stripped = btrim("line", lit(string.whitespace))
    dedup_key = translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    lines = checkpoint(
        texts.select(
            *ROW_KEY, posexplode(split("text", "\n")).alias("position", "line")
        )
        .filter(length(stripped) >= min_length)
        .select(*ROW_KEY, "position", unhex(md5(dedup_key)).alias("line_hash"))
    )
    common_hashes = checkpoint(
        lines.select("line_hash", "row_id")
        .distinct()
        .groupBy("line_hash")
        .agg(count("*").alias("uses"))
        .filter(col("uses") >= min_documents)
    )
    return (
        skew_join(lines, common_hashes, "line_hash")
        .groupBy(*ROW_KEY)
        .agg(collect_set("position").alias("dropped"))
    )
