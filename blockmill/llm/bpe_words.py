"""Pre-tokenization for BPE: split text into words as configured in a tokenizer file.

Normalization and character classes come from the `tokenizers` package, because the vocabularies
are used with its Unicode tables rather than Python's.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Normalizer, Replace

# The two supported split patterns: drop whitespace, or keep it as a prefix of the next word.
_DROP_WHITESPACE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_KEEP_WHITESPACE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"
_SUPPORTED_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_TEXTS_PER_CALL = 128


@dataclass(frozen=True)
class PreTokenizer:
    """Finds special tokens, then normalizes the text between them and splits it into words."""

    normalizer: Normalizer | None
    word: re.Pattern
    special: re.Pattern

    @classmethod
    def of(cls, config: dict, normalizer: Normalizer | None) -> PreTokenizer:
        """Build a pre-tokenizer from a parsed tokenizer file. Raise ValueError if unsupported."""
        steps = _get_component_steps(config["normalizer"], "normalizers")
        if any(step not in _SUPPORTED_NORMALIZERS for step in steps):
            raise ValueError("This normalizer is not supported")
        pattern = _get_word_pattern(
            _get_component_steps(config["pre_tokenizer"], "pretokenizers")
        )
        for character_class in (r"\p{L}", r"\p{N}", r"\s"):
            pattern = pattern.replace(
                character_class, _to_regex_ranges(character_class)
            )

        added_tokens = config["added_tokens"]
        for token in added_tokens:
            flags = ["single_word", "lstrip", "rstrip", *["normalized"] * bool(steps)]
            if any(map(token.get, flags)) or re.search(r"\s", token["content"]):
                raise ValueError(
                    f"The added token {token['content']} depends on its surroundings"
                )
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        special_pattern = "|".join(map(re.escape, special_tokens)) or "(?!)"
        return cls(normalizer, re.compile(pattern), re.compile(f"({special_pattern})"))

    def cut(self, texts: list[str]) -> list[list[str | None]]:
        """Split each text into words, with None as a placeholder for each special token."""
        segments = [self.special.split(text)[::2] for text in texts]
        matches = map(
            self.word.findall, self._normalised(list(chain.from_iterable(segments)))
        )
        words = []
        for text_segments in segments:
            words.append(next(matches))
            for _ in text_segments[1:]:
                words[-1] += [None, *next(matches)]
        return words

    def special_tokens(self, texts: list[str]) -> list[str]:
        """Return the special tokens of all texts, in order of appearance."""
        return self.special.findall(" ".join(texts))

    def _normalised(self, texts: list[str]) -> list[str]:
        if self.normalizer is None:
            return texts
        normalize = self.normalizer.normalize_str
        results = []
        for batch in batched(texts, _TEXTS_PER_CALL):
            normalized = normalize("\0".join(batch)).split("\0")
            results += (
                normalized if len(normalized) == len(batch) else map(normalize, batch)
            )
        return results


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _get_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
            "use_regex", 1
        ):
            return _KEEP_WHITESPACE_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == _DROP_WHITESPACE_PATTERN
        ):
            return pattern
    raise ValueError("This pre-tokenizer is not supported")


def _to_regex_ranges(character_class: str) -> str:
    """Expand a character class into code point ranges for use inside `[...]` in Python's `re`."""
    keep_matching = Replace(Regex(f"[^{character_class}]+"), "").normalize_str
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    chunks = (
        chunk.tobytes().decode("utf-32-le") for chunk in np.array_split(code_points, 17)
    )
    matched = np.frombuffer(
        "".join(map(keep_matching, chunks)).encode("utf-32-le"), "<u4"
    )
    runs = np.split(matched, np.flatnonzero(np.diff(matched) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
