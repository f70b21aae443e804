"""Byte-pair encoding (BPE) and decoding with a vocabulary in the `tokenizers` JSON format.

Text is split into pre-tokens, whose bytes are merged using a priority queue over a linked list.
Each task caches the pre-tokens it has merged. Decoding concatenates vocabulary strings.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditroll.llm.batches import make_batch_udf
from creditroll.llm.expressions import sanitize_utf8
from creditroll.llm.pre_tokens import pre_tokenizer

# Maps a pair of adjacent token ids to (merge rank, merged id). Lower ranks merge first.
Merges = Mapping[tuple[int, int], tuple[int, int]]

CACHE_ENTRIES = 650_000
MAX_CACHED_LENGTH = 48

_PROBE_TEXTS = ["It's  1234 naïve words,\n\n\tUPPER case… 漢字.\nEnd ", "It's  🙂 Too"]
_NO_SYMBOL = -1


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Merge the lowest-ranked adjacent pair (leftmost on ties) until no merge applies."""
    end = len(symbols)
    # The sentinel is both the last symbol's successor and, at index -1, the first's predecessor.
    symbols = [*symbols, _NO_SYMBOL]
    next_pos = list(range(1, end + 2))
    prev_pos = list(range(-1, end))
    get_merge = merges.get
    queue = [
        (m[0], pos, m) for pos, m in enumerate(map(get_merge, pairwise(symbols))) if m
    ]
    heapify(queue)
    while queue:
        _, pos, merge = heappop(queue)
        right = next_pos[pos]
        if get_merge((symbols[pos], symbols[right])) != merge:
            continue  # Stale entry: one of the symbols was merged after this pair was queued.
        symbols[pos], symbols[right] = merge[1], _NO_SYMBOL
        before, after = prev_pos[pos], next_pos[right]
        next_pos[pos], prev_pos[after] = after, pos
        if left_merge := get_merge((symbols[before], merge[1])):
            heappush(queue, (left_merge[0], before, left_merge))
        if right_merge := get_merge((merge[1], symbols[after])):
            heappush(queue, (right_merge[0], pos, right_merge))
    return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


class BpeTokenizer:
    """Column functions that convert between text and token ids, row by row with no shuffle.

    The file is read once, on the submitting machine. Byte-level vocabularies are supported, with
    or without an end-of-word suffix; an unsupported vocabulary raises `ValueError`.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        reference = Tokenizer.from_str(self._definition)
        reference.no_truncation()
        reference.no_padding()
        ids = [
            reference.encode(probe, add_special_tokens=False).ids
            for probe in _PROBE_TEXTS
        ]
        texts = [
            reference.decode(seq, skip_special_tokens=False).encode() for seq in ids
        ]
        try:
            encoded = _Encoder(self._definition)(pa.array(_PROBE_TEXTS))
            decoded = _Decoder(self._definition)(encoded)
        except KeyError as error:
            raise ValueError(f"{path} is not a BPE vocabulary over bytes") from error
        if (encoded.to_pylist(), decoded.to_pylist()) != (ids, texts):
            raise ValueError(f"{path} uses tokenizer options that are not supported")

    def encode(self, text: Column) -> Column:
        """Encode text as an `array<int>` of token ids; null or empty text gives an empty array.

        No special tokens are added, and there is no truncation or padding. A special token that
        appears in the text is encoded as its own id.
        """
        definition = self._definition
        return make_batch_udf(lambda: _Encoder(definition), "array<int>")(
            sanitize_utf8(text)
        )

    def decode(self, ids: Column) -> Column:
        """Decode ids by concatenating their vocabulary strings, skipping null and unknown ids.

        A byte-level decoder restores the text. Without a decoder, tokens are joined by spaces.
        """
        definition = self._definition
        decode = make_batch_udf(lambda: _Decoder(definition), "binary")
        return sanitize_utf8(
            decode(F.coalesce(ids, F.array()).cast("array<int>")).cast("string")
        )

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in a single Python UDF, returning a struct of `ids` and `decoded`."""
        definition = self._definition

        def make_codec():
            encode = _Encoder(definition)
            decode = _Decoder(definition)

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = encode(texts)
                decoded = decode(ids).cast("string")
                return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

            return encode_and_decode

        return make_batch_udf(make_codec, "ids array<int>, decoded string")(
            sanitize_utf8(text)
        )


class _PreTokenCache(dict):
    """Maps pre-tokens to packed ids on demand. Caches only short ones and is cleared when full."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges = {
            (vocabulary[left], vocabulary[right]): (rank, vocabulary[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        alphabet = byte_alphabet().items()
        self.inner = {byte: vocabulary[char] for char, byte in alphabet}
        self.final = {byte: vocabulary[char + suffix] for char, byte in alphabet}

    def __missing__(self, pre_token: str) -> bytes:
        content = pre_token.encode()
        symbols = [*map(self.inner.get, content[:-1]), self.final[content[-1]]]
        ids = _pack_ids(merge_symbols(symbols, self.merges))
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        if len(content) <= MAX_CACHED_LENGTH:
            self[pre_token] = ids
        return ids


class _Encoder:
    """Per-task encoder. Ids are packed as 32-bit integers so they concatenate without a loop."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self.special_ids = {
            t["content"]: _pack_ids([t["id"]]) for t in config["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.pre_tokens = pre_tokenizer(config)
        self.ids_of = _PreTokenCache(config["model"]).__getitem__

    def __call__(self, texts: pa.Array) -> pa.Array:
        encoded = [self.encode(text) for text in texts.to_pylist()]
        offsets = np.cumsum([0, *(len(ids) // 4 for ids in encoded)], dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), np.int32)
        )

    def encode(self, text: str) -> bytes:
        return b"".join(
            self.special_ids.get(part)
            or b"".join(map(self.ids_of, self.pre_tokens(part)))
            for part in self.specials.split(text)
        )


class _Decoder:
    def __init__(self, definition: str):
        config = json.loads(definition)
        is_byte_level = (config["decoder"] or {}).get("type") == "ByteLevel"
        alphabet = byte_alphabet()
        strings = {
            token_id: (
                bytes(map(alphabet.__getitem__, token))
                if is_byte_level
                else token.encode()
            )
            for token, token_id in dict(config["model"]["vocab"]).items()
        } | {token["id"]: token["content"].encode() for token in config["added_tokens"]}
        self.strings = pa.array(map(strings.get, range(max(strings) + 1)), pa.binary())
        self.is_known = np.append(
            self.strings.is_valid().to_numpy(zero_copy_only=False), False
        )
        self.separator = b"" if is_byte_level else b" "

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_known = self.is_known[ids.clip(-1, len(self.strings))]
        known_cumsum = np.cumulative_sum(is_known, dtype=np.int32, include_initial=True)
        offsets = id_lists.offsets.to_numpy()
        tokens = self.strings.take(ids[is_known])
        token_lists = pa.ListArray.from_arrays(
            known_cumsum[offsets - offsets[0]], tokens
        )
        return pc.binary_join(token_lists, self.separator)


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level vocabularies.

    Visible bytes keep their own code point; the rest are assigned consecutively from U+0100.
    """
    visible = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    remapped = [byte for byte in range(0x100) if byte not in visible]
    return {chr(b): b for b in visible} | {
        chr(0x100 + n): b for n, b in enumerate(remapped)
    }
