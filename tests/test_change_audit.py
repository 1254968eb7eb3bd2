"""Tests for detecting changed rows by digest, without serializing each row to JSON."""

from __future__ import annotations

from types import SimpleNamespace

from scoopmart.functions.frames import create_local_dataframe
from scoopmart.plans import maintenance


def test_digests_distinguish_nulls_and_strings_without_json(spark, capsys):
    distinct_rows = [
        ("a", None, None),
        (None, "a", None),
        ("a", "", None),
        ("", "a", None),
        ("A", "", None),
        ("a", "", {"x": None, "y": None}),
        ("a", "", {"x": 1}),
        ("a", "", {"y": 1}),
    ]
    df = create_local_dataframe(
        spark, distinct_rows * 2, "a string, b string, inner struct<x: int, y: int>"
    )
    digests = maintenance.compute_row_digests(SimpleNamespace(read=lambda _: df))
    assert digests.filter("dataset = 'enrich_tickets'").distinct().count() == len(
        distinct_rows
    )
    digests.explain("extended")
    assert "to_json" not in capsys.readouterr().out
