"""Identity terms, and counterfactual text generation by swapping them."""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc

# Lowercase English identity terms. Terms in the same group can be substituted for each other.
IDENTITY_GROUPS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "transgender", "trans", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "latina", "hispanic", "arab", "indigenous"),
    (
        "african",
        "american",
        "european",
        "mexican",
        "chinese",
        "indian",
        "japanese",
        "russian",
    ),
    (
        "africans",
        "americans",
        "europeans",
        "mexicans",
        "asians",
        "indians",
        "arabs",
        "latinos",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)


def swap_identities(
    texts: pa.Array, groups: Sequence[Sequence[str]] = IDENTITY_GROUPS
) -> pa.Array:
    """Lowercase each text and replace every identity term with another from the same group.

    Replacements are chosen by a hash of the text, so they vary across a corpus but are
    deterministic across runs. Returns null for a text with no identity terms.
    """
    alternatives = {
        term: [t for t in group if t != term] for group in groups for term in group
    }
    term_pattern = "|".join(map(re.escape, alternatives))
    whole_term_regex = re.compile(rf"\b(?:{term_pattern})\b")

    def swap_terms(text: str) -> str | None:
        text_hash = zlib.crc32(text.encode())
        swapped = whole_term_regex.sub(
            lambda m: alternatives[m[0]][text_hash % len(alternatives[m[0]])], text
        )
        return swapped if swapped != text else None

    lowercased = pc.utf8_lower(texts)
    candidates = pc.if_else(
        pc.match_substring_regex(lowercased, term_pattern), lowercased, None
    ).to_pylist()
    return pa.array(
        [swap_terms(text) if text and alternatives else None for text in candidates],
        pa.string(),
    )
