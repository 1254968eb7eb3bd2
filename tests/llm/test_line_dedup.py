"""Line deduplication matches a brute-force reference that counts documents per line."""

from __future__ import annotations

import string
from collections import defaultdict

from scoopmart.llm.line_dedup import dedup_lines, remove_common_lines
from tests.llm.corpora import (
    ASCII_LOWER,
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
)
from tests.support import in_order, values


def brute_force(rows, min_documents):
    def normalize(line):
        return line.strip(string.whitespace).translate(ASCII_LOWER)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if not normalize(line)
            or len(doc_ids_by_line[normalize(line)]) < min_documents
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def test_edge_cases_match_brute_force(spark):
    rows = [
        (1, "Menu\nown\n\nÉté\nmenu"),
        (2, " MENU\r\n\nété\ntwice"),
        (3, "\x0bmenu\x0c"),
        (4, "\xa0menu\n\nété\ntwice\ntwice\ntwice"),
        (4, "twice\nmenu"),
        (None, "own too\nmenu"),
        (5, "\n".join(["menu", "kept"] * 20_000)),
        *make_edge_case_rows(),
    ]
    cleaned_df = dedup_lines(documents(spark, rows), min_documents=3)
    assert cleaned_df.columns == ["doc_id", "n_lines", "n_dropped", "text"]
    actual = values(cleaned_df)
    assert actual == in_order(brute_force(rows, 3))
    assert actual[:3] == [
        (1, 5, 2, "own\n\nÉté"),
        (2, 4, 1, "\nété\ntwice"),
        (3, 1, 1, ""),
    ]


def test_preserves_columns_and_short_lines(spark):
    docs_df = documents(spark, [(1, "ok\nfooter\na"), (2, "footer\nok"), (3, None)])
    cleaned_df = remove_common_lines(docs_df, min_documents=2, min_length=3)
    assert_columns_preserved(cleaned_df)
    assert values(cleaned_df, "doc_id", "text", "lines") == [
        (1, "ok\na", "extra"),
        (2, "ok", "extra"),
        (3, "", "extra"),
    ]


def test_preserves_columns_with_backticks_or_duplicate_names(spark):
    docs_df = spark.sql(
        "SELECT 1 AS `a``b`, 2 AS twin, 3 AS twin, 'x' AS text, 4L AS doc_id"
    )
    cleaned_df = remove_common_lines(docs_df)
    assert (cleaned_df.columns, values(cleaned_df)) == (
        docs_df.columns,
        [(1, 2, 3, "x", 4)],
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
