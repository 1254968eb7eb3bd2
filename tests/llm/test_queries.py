"""Validate the corpus queries on the sample tables against SQL, pure Python or held-out labels."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from scoopmart.llm import queries
from tests.llm.test_simhash import reference_fingerprint
from tests.support import in_order, values


@pytest.fixture(scope="module")
def column(sample_shop):
    def read_column_by_id(table_name: str, column_name: str) -> dict:
        table = pq.read_table(Path(sample_shop, f"{table_name}.parquet"))
        return dict(zip(table.column(0).to_pylist(), table[column_name].to_pylist()))

    return read_column_by_id


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def share(flags) -> float:
    flags = list(flags)
    return sum(flags) / len(flags)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.deduped_lines, queries.DEDUPED_LINES_SQL),
        (queries.deduped_substrings, queries.DEDUPED_SUBSTRINGS_SQL),
    ],
    ids=["lines", "substrings"],
)
def test_query_matches_reference_sql(spark, sample_shop, query, statement):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_shop}/documents.parquet").create_view("documents")
    actual_df = query(spark, sample_shop)
    expected = connection.sql(statement)
    assert (actual_df.columns, values(actual_df)) == (
        expected.columns,
        in_order(expected.fetchall()),
    )


def test_token_digests_match_tokenizers_library(spark, sample_shop, column):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )

    def compute_digests(text: str) -> tuple:
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        return len(token_ids), sha256(" ".join(map(str, token_ids))), sha256(decoded)

    expected = [
        (n, *compute_digests(text)) for n, text in column("documents", "text").items()
    ]
    assert values(queries.token_digests(spark, sample_shop)) == sorted(expected)


def test_fingerprints_are_formatted_as_16_hex_digits(spark, sample_shop, column):
    texts = column("documents", "text")
    actual = values(
        queries.simhash_duplicates(spark, sample_shop), "doc_id", "fingerprint"
    )
    assert actual == sorted(
        (n, f"{reference_fingerprint(text):016x}") for n, text in texts.items()
    )


def test_toxicity_accuracy_and_recall_on_held_out_documents(spark, sample_shop, column):
    labels = column("labels", "toxic")
    rows = queries.toxicity_scores(spark, sample_shop).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert share(row.predicted == labels[row.doc_id] for row in held_out_rows) > 0.95
    assert share(row.predicted for row in held_out_rows if labels[row.doc_id]) > 0.6


def test_language_accuracy_on_held_out_documents(spark, sample_shop, column):
    labels = column("documents", "lang")
    held_out_rows = (
        queries.predicted_languages(spark, sample_shop).filter("held_out").collect()
    )
    assert {row.doc_id for row in held_out_rows} == {
        n for n in labels if zlib.crc32(b"%d" % n) % 4 == 2
    }
    assert share(row.lang_pred == labels[row.doc_id] for row in held_out_rows) > 0.98


def test_quality_accuracy_on_labels_not_used_in_training(spark, sample_shop, column):
    predictions = dict(
        values(queries.quality_scores(spark, sample_shop), "doc_id", "kept")
    )
    assert (
        share(
            predictions[n] == label for n, label in column("labels", "quality").items()
        )
        > 0.98
    )


def test_contamination_matches_substring_search_for_full_items(
    spark, sample_shop, column
):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    benchmark_items = [normalize(item) for item in column("benchmark", "text").values()]
    texts = {n: normalize(text) for n, text in column("documents", "text").items()}
    expected = [
        (n,)
        for n, text in texts.items()
        if any(item in text for item in benchmark_items)
    ]
    contaminated_df = queries.benchmark_contamination(spark, sample_shop).filter(
        "contaminated"
    )
    assert expected and values(contaminated_df, "doc_id") == sorted(expected)
