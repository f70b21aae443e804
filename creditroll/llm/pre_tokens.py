"""Normalise and pre-tokenize text according to a `tokenizers` configuration.

Common steps use Python string functions, which are several times faster than the library because
it tracks the offset of every byte. The two use different Unicode versions, so we fall back to the
library for text with characters they might classify differently, as well as for unsupported steps.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import partial, reduce

import regex
from tokenizers import Tokenizer

# Split pattern of the byte-level pre-tokenizer, used unless an earlier step has split the text.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

PreTokenizeFn = Callable[[str], list[str]]


def pre_tokenizer(config: dict) -> PreTokenizeFn:
    """Build a function that normalises text and splits it into pre-tokens."""
    fallback = library_pre_tokenizer(config)
    normalizers = [
        _build_normalizer(step)
        for step in _get_steps(config["normalizer"], "normalizers")
    ]
    split = _build_pre_tokenizer(_get_steps(config["pre_tokenizer"], "pretokenizers"))
    if not (split and all(normalizers)):
        return fallback
    unstable_char_pattern = re.compile(f"[^{re.escape(stable_unicode_characters())}]")

    def pre_tokenize(text: str) -> list[str]:
        if unstable_char_pattern.search(text):
            return fallback(text)
        return split(reduce(lambda acc, normalize: normalize(acc), normalizers, text))

    return pre_tokenize


def library_pre_tokenizer(config: dict) -> PreTokenizeFn:
    steps = {name: config[name] for name in ("normalizer", "pre_tokenizer")}
    empty_model = {"type": "BPE", "vocab": {}, "merges": []}
    tokenizer = Tokenizer.from_str(json.dumps(steps | {"model": empty_model}))

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        splits = tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return [text[start:stop] for _, (start, stop) in splits]

    return pre_tokenize


def stable_unicode_characters() -> str:
    """Return the BMP characters whose major category is unchanged from Unicode 3.2."""
    old_category = unicodedata.ucd_3_2_0.category
    current_category = unicodedata.category
    assigned = (
        c for c in map(chr, range(0x10000)) if old_category(c) not in ("Cn", "Co", "Cs")
    )
    return "".join(c for c in assigned if old_category(c)[0] == current_category(c)[0])


def _get_steps(stage: dict | None, key: str) -> list[dict]:
    return stage.get(key, [stage]) if stage else []


def _build_normalizer(step: dict) -> Callable[[str], str] | None:
    match step:
        case {"type": "NFC"}:
            return partial(unicodedata.normalize, "NFC")
        case {"type": "Lowercase"}:
            # The library lowercases each character independently, so it never emits a final sigma.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(regex.compile(r"\s{2,}|[^\S ]").sub, " ")
    return None


def _build_pre_tokenizer(steps: list[dict]) -> PreTokenizeFn | None:
    match steps:
        case [{"type": "ByteLevel", "use_regex": True}]:
            return regex.compile(BYTE_LEVEL_PATTERN).findall
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False},
        ]:
            return regex.compile(pattern).findall
    return None
