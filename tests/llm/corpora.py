"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scoopmart.functions.frames import create_local_dataframe

Row = tuple[int | None, str | None]

# Names that collide with the operators' internal columns.
CLASHING_NAMES = (
    "row",
    "row_id",
    "text_hash",
    "carried",
    "lines",
    "dropped",
    "position",
    "fingerprint",
    "node",
    "uses",
    "score",
    "kept",
    "start",
    "item",
    "label",
    "ids",
    "spans",
    "a.b",
)
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

_SYLLABLES = (
    "ba",
    "ren",
    "tor",
    "mi",
    "sal",
    "ke",
    "dun",
    "lo",
    "pra",
    "vi",
    "gest",
    "nu",
)
_FUNCTION_WORDS = ("the", "of", "and", "to", "in", "a", "is", "for", "with")


def words(count: int, seed: int) -> list[str]:
    """Generate random lowercase words, about a third of which are function words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.33
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_prose(word_count: int, seed: int) -> str:
    """Generate random text in twelve-word sentences."""
    tokens = words(word_count, seed)
    return " ".join(
        " ".join(tokens[i : i + 12]).capitalize() + "."
        for i in range(0, word_count, 12)
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows(first_id: int = 9000) -> list[Row]:
    """Return rows with null, empty, blank, non-ASCII and very long texts, and null or duplicate IDs."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\n\n",
        "x",
        "\0 \0\0",
        "1234 -- ?!",
        "É\xa0é ΟΔΟΣ 日本語 🍦\x1c",
        "w" * 30_000,
        generate_prose(120_000, seed=90),
    ]
    duplicate_row = (first_id + 50, generate_prose(40, seed=91))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (first_id + 50, generate_prose(45, seed=92)),
        (None, generate_prose(50, seed=93)),
    ]


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a multi-partition DataFrame with an extra column for each of ``CLASHING_NAMES``."""
    docs = create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )
    return docs.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def assert_columns_preserved(result: DataFrame) -> None:
    assert result.columns == ["doc_id", "text", *CLASHING_NAMES]
