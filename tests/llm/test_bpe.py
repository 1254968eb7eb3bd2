"""Tests that BPE matches the ``tokenizers`` library and that byte-level round trips are lossless."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scoopmart.functions.frames import create_local_dataframe
from scoopmart.llm import bpe
from scoopmart.llm.vocabulary import load_vocabulary
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import in_order, values

PIECES = (
    "a",
    "aa",
    "The",
    "ing",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "'s",
    "'",
    "'LL",
    "7",
    "½",
    "!",
    "é",
    "e\u0301",
    "İ",
    "Σ",
    "ß",
    "日本",
    "🍦",
    "</w>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
)
TEXTS = st.lists(st.lists(st.sampled_from(PIECES)).map("".join), min_size=1, max_size=5)


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], f"{name}.json")


@pytest.fixture(scope="module", params=["word_bpe_49k", "byte_bpe_50k"])
def both(request):
    path = tokenizer_file(request.param)
    return load_vocabulary(path), Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def byte_level():
    return load_vocabulary(tokenizer_file("byte_bpe_50k"))


def reference_round_trip(
    tokenizer: Tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@settings(deadline=None, database=None, max_examples=200)
@given(texts=TEXTS)
def test_generated_texts_match_reference_tokenizer(both, texts):
    vocabulary, tokenizer = both
    ids = bpe.encode_texts(pa.array(texts), vocabulary)
    actual = zip(ids.to_pylist(), bpe.decode_ids(ids, vocabulary).to_pylist())
    assert list(actual) == [reference_round_trip(tokenizer, text) for text in texts]


def test_edge_case_rows_match_reference_tokenizer(spark, both):
    vocabulary, tokenizer = both
    encoded = bpe.encode(
        documents(spark, make_edge_case_rows()), vocabulary, with_decoded=True
    )
    assert values(encoded) == in_order(
        (doc_id, *reference_round_trip(tokenizer, text))
        for doc_id, text in make_edge_case_rows()
    )


def test_byte_level_round_trip_is_lossless(spark, byte_level):
    decoded = bpe.decode(
        bpe.encode(documents(spark, make_edge_case_rows()), byte_level), byte_level
    )
    assert values(decoded) == in_order(
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    )


def test_decode_skips_null_and_unknown_ids(spark, byte_level):
    rows = [(1, None), (2, [64, None, -1, 10**6, 65])]
    encoded = create_local_dataframe(spark, rows, "doc_id long, ids array<long>")
    assert values(bpe.decode(encoded, byte_level)) == [(1, ""), (2, "ab")]


def test_empty_input_returns_no_rows(spark, byte_level):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), byte_level), byte_level).collect()
        == []
    )


def test_load_vocabulary_rejects_unsupported_setting(tmp_path):
    config = json.loads(tokenizer_file("word_bpe_49k").read_text("utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        load_vocabulary(tmp_path / "tokenizer.json")
