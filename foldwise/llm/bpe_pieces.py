"""Normalization and pre-tokenization of words into the pieces that BPE merges operate on.

Token ids depend on the Unicode tables of the ``tokenizers`` library, which differ from Python's
for newer characters. Words containing such characters fall back to that library, as do all words
when the configured rules are not implemented here. The rest are split directly, which is several
times faster.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Mapping
from functools import cache, partial

import regex
from tokenizers import Tokenizer

# Split pattern of the ByteLevel pre-tokenizer when use_regex is enabled.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class PreTokenizer:
    """Applies a tokenizer config's ``normalizer`` and ``pre_tokenizer`` to individual words."""

    def __init__(self, config: Mapping) -> None:
        empty_model = {"model": {"type": "BPE", "vocab": {}, "merges": []}}
        tokenizer = Tokenizer.from_str(json.dumps({**config, **empty_model}))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._changes = [
            _build_normalizer(step) for step in _flatten_steps(config["normalizer"])
        ]
        self._pattern = _build_split_pattern(_flatten_steps(config["pre_tokenizer"]))
        has_fast_path = self._pattern and all(self._changes)
        self._own_characters = _stable_unicode_chars() if has_fast_path else frozenset()

    def __call__(self, word: str) -> list[bytes]:
        """Normalize a non-empty word and split it into UTF-8 encoded pieces."""
        if not self._own_characters.issuperset(word):
            return self._ask_library(word)
        for normalize in self._changes:
            word = normalize(word)
        return [piece.encode() for piece in self._pattern.findall(word)]

    def _ask_library(self, word: str) -> list[bytes]:
        normalized = self._normalizer.normalize_str(word) if self._changes else word
        pieces = self._pre_tokenizer.pre_tokenize_str(normalized)
        return [bytes(map(byte_alphabet().get, piece)) for piece, _ in pieces]


@cache
def byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level vocabularies.

    Visible bytes represent themselves; the rest are assigned code points starting at U+0100.
    """
    visible = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


def _stable_unicode_chars() -> frozenset[str]:
    """Return the assigned BMP characters whose category is unchanged since Unicode 3.2."""
    old_category = unicodedata.ucd_3_2_0.category
    new_category = unicodedata.category
    return frozenset(
        c
        for c in map(chr, range(1 << 16))
        if old_category(c) == new_category(c) != "Cn"
    )


def _flatten_steps(config: Mapping | None) -> list[Mapping]:
    if config and config["type"] == "Sequence":
        return config.get("normalizers") or config.get("pretokenizers") or []
    return [config] if config else []


def _build_normalizer(step: Mapping) -> Callable[[str], str] | None:
    match step:
        case {"type": "NFC"}:
            return partial(unicodedata.normalize, "NFC")
        case {"type": "Lowercase"}:
            # The tokenizers library lowercases per character, so it never produces a final sigma.
            return lambda word: word.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            whitespace = regex.compile(r"\s+")
            return lambda word: (
                word if word.split() == [word] else whitespace.sub(" ", word)
            )
    return None


def _build_split_pattern(steps: list[Mapping]) -> regex.Pattern | None:
    match steps:
        case [{"type": "ByteLevel", "use_regex": True}]:
            return regex.compile(_BYTE_LEVEL_PATTERN)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return regex.compile(pattern)
    return None
