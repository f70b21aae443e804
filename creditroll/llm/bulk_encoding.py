"""Batched byte-pair encoding, for jobs that only need token ids.

Each distinct word in a batch is pre-tokenized once, and all distinct pre-tokens are merged together
(see `merge_rounds`). Two gather operations then produce the token ids for each text.
"""

from __future__ import annotations

import json
import re
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from creditroll.llm.arrays import (
    bytes_and_offsets,
    concat_ranges,
    start_offsets,
    segment_sums,
)
from creditroll.llm.bpe import byte_alphabet
from creditroll.llm.merge_rounds import ABSORBED, PairMerger
from creditroll.llm.pre_tokens import pre_tokenizer

_PROBE_TEXTS = [
    "It's  1234 naïve words,\n\n\tUPPER case… 漢字.\nEnd ",
    "",
    " It's  🙂 Too",
]

# Prefix for special tokens, chosen so the result never collides with a regular pre-token.
_SPECIAL_MARKER = "special 1 "

_WORD_END = "\0"
_WORDS_PER_BATCH = 256


class IdLists(NamedTuple):
    """Lists of token ids, stored as a flat array plus the length of each list."""

    ids: np.ndarray
    lengths: np.ndarray

    def concatenated(self, indices: np.ndarray, counts: np.ndarray) -> IdLists:
        """Gather the lists at `indices` and concatenate them in groups sized by `counts`."""
        lengths = self.lengths[indices]
        positions = concat_ranges(start_offsets(self.lengths)[indices], lengths)
        return IdLists(self.ids[positions], segment_sums(lengths, counts))


class BulkEncoder:
    """Batch encoder that matches `tokenizers` without added tokens, truncation or padding.

    The file is read once, on the submitting machine, and the encoder is serialized with the tasks.
    An unsupported vocabulary raises `ValueError`.
    """

    def __init__(self, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._cut = pre_tokenizer(config)
        whitespace_probe = f" a\t\n\v\f\rb , {2 * _WORD_END} "
        self._drops_white_space = (
            self._cut(whitespace_probe) == whitespace_probe.split()
        )
        try:
            self._read_model(config["model"])
        except KeyError as error:
            raise ValueError(f"{path} is not a BPE vocabulary over bytes") from error

        reference = Tokenizer.from_str(definition)
        reference.no_truncation()
        reference.no_padding()
        expected = chain(
            *[
                reference.encode(text, add_special_tokens=False).ids
                for text in _PROBE_TEXTS
            ]
        )
        if self(pa.array(_PROBE_TEXTS)).ids.tolist() != list(expected):
            raise ValueError(f"{path} uses tokenizer options that are not supported")

    def __call__(self, texts: pa.Array) -> IdLists:
        """Encode a batch of texts, which must not contain nulls."""
        if not self._drops_white_space:
            return self._encode_texts(texts)
        words = pc.ascii_split_whitespace(texts)
        distinct = words.flatten().dictionary_encode()
        encoded = self._encode_words(distinct.dictionary)
        return encoded.concatenated(
            distinct.indices.to_numpy(), words.value_lengths().to_numpy()
        )

    def _read_model(self, model: dict) -> None:
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = {
            (vocabulary[left], vocabulary[right]): (rank, vocabulary[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._merger = PairMerger(merges, max(vocabulary.values()) + 1)
        alphabet = sorted(byte_alphabet(), key=byte_alphabet().get)
        self._inner = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._final = np.array(
            [vocabulary[char + suffix] for char in alphabet], np.int32
        )

    def _encode_texts(self, texts: pa.Array) -> IdLists:
        splits = pa.array(
            map(self._pre_tokens, texts.to_pylist()), pa.list_(pa.large_string())
        )
        distinct = splits.flatten().dictionary_encode()
        merged = self._merge(distinct.dictionary)
        return merged.concatenated(
            distinct.indices.to_numpy(), splits.value_lengths().to_numpy()
        )

    def _encode_words(self, words: pa.Array) -> IdLists:
        """Encode words, pre-tokenizing them in batches with a separator that no word contains."""
        separator = _WORD_END
        while pc.any(pc.match_substring(words, separator)).as_py():
            separator *= 2
        strings = words.to_numpy(zero_copy_only=False)
        pre_tokens = []
        for start in range(0, len(strings), _WORDS_PER_BATCH):
            batch_text = f" {separator} ".join(
                [*strings[start : start + _WORDS_PER_BATCH], ""]
            )
            pre_tokens.append(pa.array(self._pre_tokens(batch_text), pa.large_string()))
        distinct = pa.concat_arrays(pre_tokens).dictionary_encode()
        indices = distinct.indices.to_numpy()
        is_separator = indices == distinct.dictionary.index(separator).as_py()
        counts = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        return self._merge(distinct.dictionary).concatenated(
            indices[~is_separator], counts
        )

    def _pre_tokens(self, text: str) -> list[str]:
        pre_tokens = []
        for part in self._specials.split(text):
            pre_tokens += (
                [_SPECIAL_MARKER + part]
                if part in self._special_ids
                else self._cut(part)
            )
        return pre_tokens

    def _merge(self, pre_tokens: pa.Array) -> IdLists:
        data, offsets = bytes_and_offsets(pre_tokens)
        symbols = self._inner[data]
        lengths = np.diff(offsets)
        symbols[offsets[1:] - 1] = self._final[data[offsets[1:] - 1]]
        merged = self._merger.merge(symbols, lengths)
        specials = pa.array(
            [_SPECIAL_MARKER + text for text in self._special_ids], pre_tokens.type
        )
        special_indices = pc.index_in(pre_tokens, specials).fill_null(-1).to_numpy()
        for i in np.flatnonzero(special_indices >= 0):
            merged[offsets[i] : offsets[i + 1]] = ABSORBED
            merged[offsets[i]] = list(self._special_ids.values())[special_indices[i]]
        is_token = merged != ABSORBED
        return IdLists(merged[is_token], segment_sums(is_token, lengths))
