"""Each corpus pipeline stage changes the data it targets and leaves the rest intact."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from scoopmart.functions.frames import create_local_dataframe
from scoopmart.llm.bpe import encode
from scoopmart.llm.queries import default_vocabulary
from tests.llm.corpora import documents, generate_prose, words
from tests.support import in_order, values

ITEM = generate_prose(30, seed=777)
FOOTER = "All rights are with the makers."
NULL = (1, None)
EMPTY = (2, "")
REPEATED = (3, generate_prose(100, 3))
NAMELESS = (None, generate_prose(100, 4))
EDGE_CASE_ROWS = [NULL, EMPTY, REPEATED, REPEATED, NAMELESS]


@pytest.fixture
def tables(spark, tmp_path):
    def write_tables(doc_rows, benchmark_rows) -> str:
        docs_df = documents(spark, doc_rows).withColumn(
            "n_chars", length("text").cast("long")
        )
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = create_local_dataframe(
            spark, benchmark_rows, "item_id long, text string"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_tables


def test_outputs_only_clean_documents_with_boilerplate_removed(spark, tables):
    clean_rows = [(n, generate_prose(100, n)) for n in range(60)]
    clean_rows += [(60, generate_prose(90_000, 60)), (None, generate_prose(80, 61))]
    rows_to_drop = [
        # Deliberately corrupted, low-quality documents.
        *(
            (100 + n, " ".join(f"{word.upper()}##" for word in words(60, n)))
            for n in range(12)
        ),
        (200, None),
        (201, ""),
        (3, f"{generate_prose(100, 3)}\n{FOOTER}"),
        (202, generate_prose(100, 4).lower()),
        (203, f"{generate_prose(50, 203)} {ITEM} {generate_prose(50, 204)}"),
    ]
    data_dir = tables(
        [(n, f"{text}\n{FOOTER}") for n, text in clean_rows] + rows_to_drop, [(1, ITEM)]
    )

    tokens_df = corpus_pipeline.run(spark, data_dir)

    expected_df = encode(documents(spark, clean_rows), default_vocabulary())
    assert values(tokens_df, "doc_id", "ids") == values(expected_df)


def test_recomputes_n_chars_from_cleaned_text(spark):
    rows = [(n, f"line {n}\n{FOOTER}", 99) for n in range(10)]
    docs_df = create_local_dataframe(
        spark, rows, "doc_id long, text string, n_chars long"
    )
    cleaned_df = corpus_pipeline.drop_common_lines(spark, docs_df, "")
    assert cleaned_df.dtypes == docs_df.dtypes
    assert values(cleaned_df) == [(n, f"line {n}", 6) for n in range(10)]


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.drop_junk, [REPEATED, REPEATED, NAMELESS]),
        (
            corpus_pipeline.drop_common_lines,
            [(1, ""), EMPTY, REPEATED, REPEATED, NAMELESS],
        ),
        (corpus_pipeline.drop_near_duplicates, [NULL, REPEATED, NAMELESS]),
        (corpus_pipeline.drop_test_items, EDGE_CASE_ROWS),
    ],
)
def test_each_stage_handles_edge_cases_and_preserves_schema(spark, tables, stage, kept):
    data_dir = tables(EDGE_CASE_ROWS, [(1, ITEM)])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = stage(spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert values(result_df, "doc_id", "text") == in_order(kept)


def test_null_and_empty_texts_have_no_tokens(spark):
    tokens_df = corpus_pipeline.tokenize(
        spark, documents(spark, [NULL, EMPTY, EMPTY]), ""
    )
    assert values(tokens_df, "doc_id", "n_tokens") == [(1, 0), (2, 0), (2, 0)]


def test_empty_input_returns_no_rows(spark, tables):
    assert corpus_pipeline.run(spark, tables([], [])).collect() == []
