import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creditroll.frames import create_local_df
from creditroll.llm import packing, queries
from creditroll.llm.bulk_encoding import BulkEncoder
from creditroll.llm.packing import pack_texts, pack_token_ids
from creditroll.llm.tables import tokenizer_path
from tests.llm.checks import write_corpus
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    with_clashing_columns,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


def encode_with_library(texts, tokenizer_name=WORDS):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def make_encoded_df(spark, lengths, num_partitions=1):
    """Build tokenized documents that have the given lengths once the EOS token is appended."""
    rows = [(doc_id, [7] * (length - 1)) for doc_id, length in enumerate(lengths)]
    return create_local_df(spark, rows, "doc_id long, token_ids array<int>").coalesce(
        num_partitions
    )


def layout(sequences):
    sorted_rows = sorted(sequences.collect())
    assert [row.sequence_id for row in sorted_rows] == list(range(len(sorted_rows)))
    return [
        [(piece.doc_id, piece.length) for piece in row.pieces] for row in sorted_rows
    ]


def test_packs_each_token_exactly_once_into_nearly_full_sequences(
    spark, tmp_path, corpus_rows
):
    texts = [text for _, text in corpus_rows] + EDGE_CASE_TEXTS
    pieces = queries.packed_pieces(
        spark, write_corpus(tmp_path, list(enumerate(texts)))
    ).collect()
    encoded_docs = [
        np.array([*token_ids, 1], "<u4") for token_ids in encode_with_library(texts)
    ]

    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = encoded_docs[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.length and piece.ids_crc32 == crc32(
            token_ids[piece.start :][: piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == dict(enumerate(map(len, encoded_docs)))
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert all(
        2032 <= length <= 2048 for length in sorted(sequence_lengths.values())[1:]
    )


def test_best_fit_packing_matches_hand_computed_layout(spark):
    packed = pack_token_ids(
        make_encoded_df(spark, [5, 7, 2, 6, 4, 23]), 1, 10, 2, most_padding=1
    )
    assert layout(packed) == [
        [(1, 7), (2, 2)],
        [(3, 6), (4, 4)],
        [(5, 10)],
        [(5, 10)],
        [(0, 5), (5, 3)],
    ]


def test_splits_equal_length_documents_to_avoid_excess_padding(spark):
    rows = layout(pack_token_ids(make_encoded_df(spark, [6] * 51), 1, 10, 4))
    assert sorted(sum(n for _, n in row) for row in rows) == [6] + [10] * 30


def test_merges_partial_sequences_over_multiple_levels(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(packing, "MERGE_FAN_IN", 2)
    rng = random.Random(0)
    lengths = [rng.randint(1, 70) for _ in range(300)]
    rows = layout(
        pack_token_ids(make_encoded_df(spark, lengths).repartition(9), 1, 100, 4, 0.1)
    )
    piece_lengths = defaultdict(list)
    for doc_id, length in (piece for row in rows for piece in row):
        piece_lengths[doc_id].append(length)
    assert [sum(piece_lengths[i]) for i in range(300)] == lengths
    assert sum(len(doc_pieces) > 1 for doc_pieces in piece_lengths.values()) < 30
    assert all(
        90 <= total <= 100
        for total in sorted(sum(n for _, n in row) for row in rows)[1:]
    )


def test_packs_duplicate_rows_and_rows_with_null_ids(spark):
    docs = with_clashing_columns(make_documents_df(spark, make_edge_case_rows()))
    actual = Counter()
    for row in pack_texts(docs, tokenizer_path(WORDS), 1, 512).collect():
        tokens = np.frombuffer(row.tokens, "<u4").tolist()
        for doc_id, start, length, _, offset in row.pieces:
            actual.update(
                (doc_id, *pair) for pair in enumerate(tokens[offset:][:length], start)
            )
    encoded = zip(
        make_edge_case_rows(),
        encode_with_library(text for _, text in make_edge_case_rows()),
        strict=True,
    )
    assert actual == Counter(
        (row[0], *pair)
        for row, token_ids in encoded
        for pair in enumerate([*token_ids, 1])
    )


def test_skips_null_arrays_and_null_tokens_but_appends_eos(spark):
    docs = create_local_df(
        spark, [(1, None), (2, [None, 5])], "doc_id long, token_ids array<int>"
    )
    (row,) = pack_token_ids(docs.coalesce(1), 9, 8).collect()
    assert np.frombuffer(row.tokens, "<u4").tolist() == [9, 5, 9]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_bulk_encoder_matches_tokenizers_library(name):
    encode = BulkEncoder(tokenizer_path(name))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    fragments = st.sampled_from(
        [*" \n\x0b\x1c\xa0's1.Σé", "<|endoftext|>", "<|ENDOFTEXT|>"]
    )

    @settings(max_examples=150)
    @given(st.lists(st.text() | st.lists(fragments).map("".join), min_size=1))
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, lengths = encode(pa.array(texts))
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_encodings_match()
