"""Token counting for SentencePiece BPE models without materialising the tokens.

The distinct pre-tokens in a batch of texts are concatenated into one symbol array. Each round merges
the lowest-ranked pair of every pre-token in one vectorised step. A pre-token with no merges left is
removed from the array, and its remaining symbols are its tokens (see `merge_rounds`).
"""

from __future__ import annotations

import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from creditroll.llm.arrays import bytes_and_offsets, segment_sums
from creditroll.llm.batches import make_batch_udf
from creditroll.llm.expressions import text_or_empty, sanitize_utf8
from creditroll.llm.merge_rounds import ABSORBED, PairMerger

_SPACE_MARKER = "\u2581"
_PROBE_TEXT = (
    "  It's 1234 naïve  unsegmentedwords,\n\n\tUPPER <s> case… 漢字 and 🙂\U0010fffd. "
)


def token_count(text: Column, model_path: str) -> Column:
    """Count the tokens in the full text, excluding BOS and EOS tokens; 0 for null or empty text.

    The model is read once, on the driver. Raises `ValueError` unless it is a BPE model with byte
    fallback and no pieces that cross word boundaries.
    """
    model = Path(model_path).read_bytes()
    counter = _TokenCounter(model)
    probe_texts = [_PROBE_TEXT, "".join(list(counter.pieces)[::50])]
    counts_match = counter(pa.array(probe_texts)).to_pylist() == [
        len(counter.library.encode(probe_text)) for probe_text in probe_texts
    ]
    if not counts_match or any(" " in piece.lstrip(" ") for piece in counter.pieces):
        raise ValueError(
            f"{model_path} is not a word-by-word BPE model with byte fallback"
        )
    return make_batch_udf(lambda: _TokenCounter(model), "long")(sanitize_utf8(text))


def with_token_counts(
    docs: DataFrame, model_path: str, text: str = "text"
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` to every row, including duplicates, without a shuffle.

    Both are 0 for null or empty text, and overwrite existing columns with those names. Empty input
    gives empty output. A task needs memory for up to about 40 times the size of its longest text.
    """
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty(text)).cast("long"),
            "n_tokens": token_count(text_or_empty(text), model_path),
        }
    )


class _TokenCounter:
    """Per-task token counter. Uses SentencePiece for normalisation and vocabulary, not for merging."""

    def __init__(self, model: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self.pieces = vocab = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in reserved_checks)
        }
        scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(len(processor))]
        )
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        merges = {
            (vocab[piece[:split]], vocab[piece[split:]]): (ranks[piece_id], piece_id)
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }

        # Sentinel symbol for out-of-vocabulary characters; it is never merged.
        self.inert = len(processor)
        self.symbol_of = np.full(sys.maxunicode + 1, self.inert, np.int32)
        for piece, piece_id in vocab.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = piece_id
        self.merger = PairMerger(merges, self.inert)

    def __call__(self, texts: pa.Array) -> pa.Array:
        escaped_texts = map(self.library.normalize, texts.to_pylist())
        normalized = [text.replace(_SPACE_MARKER, " ") for text in escaped_texts]
        data, text_offsets = bytes_and_offsets(pa.array(normalized, pa.large_string()))
        # A pre-token is a run of spaces plus the word that follows it.
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(offsets), pa.py_buffer(data)
        pre_tokens = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, *buffers
        ).dictionary_encode()

        counts = self._count_pre_tokens(pre_tokens.dictionary)[
            pre_tokens.indices.to_numpy()
        ]
        return pa.array(
            segment_sums(counts, np.diff(np.searchsorted(offsets, text_offsets)))
        )

    def _count_pre_tokens(self, pre_tokens: pa.Array) -> np.ndarray:
        concatenated = bytes_and_offsets(pre_tokens)[0].tobytes().decode()
        code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4")
        symbols = self.symbol_of[code_points]
        lengths = pc.utf8_length(pre_tokens).to_numpy()
        token_counts = (self.merger.merge(symbols, lengths) != ABSORBED).view(np.int8)

        # Byte fallback: an unknown character stays one symbol but counts as one token per UTF-8 byte.
        is_unknown = symbols == self.inert
        token_counts[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points[is_unknown], "right"
        )
        return segment_sums(token_counts, lengths)
