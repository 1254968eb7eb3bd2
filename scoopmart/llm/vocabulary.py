"""Load a trained byte-level BPE vocabulary from a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import regex

# Default split pattern of the ByteLevel pre-tokenizer, used when the file does not specify one.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Valid text never contains a lone surrogate, so it can delimit texts for batch normalization.
_TEXT_END = "\ud800"


@dataclass(frozen=True)
class Vocabulary:
    """Encoding and decoding tables, stored as arrays that are cheap to serialize for tasks."""

    normalizers: tuple[Callable[[str], str], ...]
    word_pattern: regex.Pattern
    special_pattern: regex.Pattern
    special_ids: dict[str, int]
    byte_ids: np.ndarray
    word_end_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    spellings: pa.Array
    separator: bytes

    @property
    def no_rank(self) -> int:
        """The sentinel rank for a pair with no merge rule."""
        return len(self.merged_ids)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each id pair by binary search over the sorted pair keys."""
        keys = _pack_pair_keys(left, right)
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], self.no_rank
        )

    def words(self, texts: Sequence[str]) -> Iterator[list[str]]:
        """Normalize and pre-tokenize each text, keeping special tokens verbatim as single words."""
        joined = _TEXT_END.join([*texts, ""])
        pending_words: list[str] = []
        for index, part in enumerate(self.special_pattern.split(joined)):
            if index % 2:
                pending_words.append(part)
                continue
            for normalize in self.normalizers:
                part = normalize(part)
            *completed, remainder = part.split(_TEXT_END)
            if completed:
                yield pending_words + self.word_pattern.findall(completed[0])
                yield from map(self.word_pattern.findall, completed[1:])
                pending_words = []
            pending_words += self.word_pattern.findall(remainder)


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a tokenizer file, raising ``ValueError`` for unsupported settings."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config["added_tokens"]
    decoders = [step["type"] for step in _flatten_steps(config["decoder"])]
    _require_supported(
        model["type"] == "BPE" and decoders in ([], ["ByteLevel"]), "model or decoder"
    )
    for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
        _require_supported(not model.get(option), option)
    for option in ("single_word", "lstrip", "rstrip"):
        _require_supported(not any(token[option] for token in added_tokens), option)
    _require_supported(
        not (config["normalizer"] and any(t["normalized"] for t in added_tokens)),
        "added tokens",
    )

    ids = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    special_ids = {token["content"]: token["id"] for token in added_tokens}
    word_pattern = regex.compile(
        _get_pre_tokenizer_pattern(_flatten_steps(config["pre_tokenizer"]))
    )
    _require_supported(
        not any(map(word_pattern.fullmatch, special_ids)), "added tokens that are words"
    )

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = np.array(
        [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
    ).reshape(-1, 3)
    id_to_token = {
        token_id: token for token, token_id in {**ids, **special_ids}.items()
    }
    _require_supported(
        _merges_are_topologically_sorted(merges, max(id_to_token) + 1),
        "order of merges",
    )
    keys = np.append(
        _pack_pair_keys(merges[:, 0], merges[:, 1]), np.iinfo(np.int64).max
    )

    alphabet = _byte_alphabet()
    char_to_byte = {character: byte for byte, character in enumerate(alphabet)}

    def token_to_bytes(token: str) -> bytes:
        is_byte_level = decoders and token not in special_ids
        return bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()

    special_regex = (
        "|".join(map(regex.escape, sorted(special_ids, key=len, reverse=True)))
        or "(?!)"
    )
    return Vocabulary(
        normalizers=tuple(map(_build_normalizer, _flatten_steps(config["normalizer"]))),
        word_pattern=word_pattern,
        special_pattern=regex.compile(f"({special_regex})"),
        special_ids=special_ids,
        byte_ids=np.array([ids[character] for character in alphabet], np.int32),
        word_end_ids=np.array(
            [ids[character + suffix] for character in alphabet], np.int32
        ),
        pair_keys=np.sort(keys),
        pair_ranks=np.argsort(keys).astype(np.int32),
        merged_ids=merges[:, 2].copy(),
        spellings=pa.array(
            [
                token_to_bytes(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ]
        ),
        separator=b"" if decoders else b" ",
    )


def _require_supported(supported: bool, setting_name: str) -> None:
    if not supported:
        raise ValueError(f"unsupported tokenizer setting: {setting_name}")


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _merges_are_topologically_sorted(merges: np.ndarray, size: int) -> bool:
    """Check that no merge creates a lower-rank pair, so all its occurrences can merge at once."""
    ranks = np.arange(len(merges))
    creation_ranks = np.full(size, -1)
    np.maximum.at(creation_ranks, merges[:, 2], ranks)
    return bool((creation_ranks[merges[:, :2]] < ranks[:, None]).all())


def _byte_alphabet() -> list[str]:
    """Map visible Latin-1 bytes to their own characters, and all other bytes to U+0100 onward."""
    fallback_codepoints = iter(range(256, 512))
    return [
        chr(b if chr(b).isprintable() and b != ord(" ") else next(fallback_codepoints))
        for b in range(256)
    ]


def _flatten_steps(config: dict[str, Any] | None) -> list[dict[str, Any]]:
    if config is None:
        return []
    if config["type"] != "Sequence":
        return [config]
    members = next(value for value in config.values() if isinstance(value, list))
    return [step for member in members for step in _flatten_steps(member)]


def _build_normalizer(step: dict[str, Any]) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            compiled = regex.compile(pattern)
            replacement = content.replace("\\", "\\\\")
            return lambda text: compiled.sub(replacement, text)
        case {"type": "Lowercase"}:
            # ``tokenizers`` lowercases per character, so bypass Python's final-sigma rule.
            return lambda text: text.replace("Σ", "σ").lower()
    raise ValueError(f"unsupported tokenizer setting: normalizer {step['type']}")


def _get_pre_tokenizer_pattern(steps: list[dict[str, Any]]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError("unsupported tokenizer setting: pre-tokenizer")
