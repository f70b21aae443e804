import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditroll.llm import blocks, queries, suffix_dedup
from creditroll.llm.suffix_dedup import remove_repeated_passages, with_repeated_spans
from creditroll.llm.suffix_sort import SuffixRecords, multikey_quicksort
from tests.llm.checks import assert_rows, sha256, write_corpus
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def brute_force_spans(rows, length=50):
    """Yield `(doc_id, text, spans)` by mapping each byte window to its minimum document ID."""
    encoded = [(doc_id, text, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, _, content in encoded:
        for offset in range(len(content) - length + 1 if doc_id is not None else 0):
            window = content[offset : offset + length]
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text, content in encoded:
        covered = [False] * len(content)
        for offset in range(len(content) - length + 1 if doc_id is not None else 0):
            if min_doc_ids[content[offset : offset + length]] < doc_id:
                covered[offset : offset + length] = [True] * length
        runs = [
            list(run)
            for hit, run in groupby(range(len(content)), covered.__getitem__)
            if hit
        ]
        yield doc_id, text, [(run[0], run[-1] + 1) for run in runs]


def test_repeated_passages_match_brute_force(spark, tmp_path, corpus_rows):
    rows = [
        (doc_id + 1000, text) for doc_id, text in corpus_rows
    ] + make_edge_case_rows()
    expected = []
    for doc_id, text, spans in brute_force_spans(rows):
        deduped = bytearray(content := (text or "").encode())
        for start, stop in reversed(spans):
            del deduped[start:stop]
        expected.append(
            (
                doc_id,
                len(content),
                len(content) - len(deduped),
                len(spans),
                sha256(deduped),
            )
        )
    assert sum(n_spans > 1 for *_, n_spans, _ in expected) > 3
    assert_rows(
        queries.repeated_passages(spark, write_corpus(tmp_path, rows)), expected
    )


@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, "abcdefgé"), (9, "abé"), (16, "a\0"), (50, "ab")]
)
def test_no_spans_are_lost_at_bucket_boundaries(
    spark, many_partitions, length, alphabet
):
    rng = random.Random(length)
    fragments = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 2 * length))) for _ in range(8)
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 6))))
        for n in range(-20, 40)
    ]
    actual = with_repeated_spans(
        make_documents_df(spark, rows), length, bucket_records=25
    )
    assert_rows(actual, brute_force_spans(rows, length))


def test_common_passage_is_retained_only_in_first_document(spark):
    passage = generate_text("everywhere", 30)
    rows = [
        (n, f"{generate_text(n, 8)} {passage} {generate_text(-n - 1000, 8)}")
        for n in range(300)
    ]
    actual = with_repeated_spans(make_documents_df(spark, rows), bucket_records=100)
    assert_rows(actual, brute_force_spans(rows))
    assert actual.filter("size(repeated_spans) = 0").count() == 1


def test_ranges_are_repartitioned_until_buckets_fit_size_limit(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MOST_RANGES", 4)
    rows = [
        (n, f"{generate_text(n, 40)} {generate_text(n % 7, 20)}") for n in range(100)
    ]
    docs = make_documents_df(spark, rows)
    suffixes = SuffixRecords(50)
    assert_rows(with_repeated_spans(docs, bucket_records=60), brute_force_spans(rows))

    texts = docs.selectExpr("doc_id", "0L AS version", "binary(text) AS content")
    bucketed = suffix_dedup._dealt(texts, suffixes, 60).toArrow()
    unpacked = blocks.unpack(bucketed["block"], suffixes.dtype)
    sizes = np.bincount(bucketed["bucket"], list(map(len, unpacked)))
    assert len(sizes) > 4**2 and 0 < sizes.min() and sizes.max() <= 2 * 60


def test_run_of_identical_bytes_yields_one_span_per_document():
    suffixes = SuffixRecords(50)
    data = np.full(50_100, 45, np.uint8)
    ids = np.array([1, 2])
    records = np.concatenate(
        list(suffixes.of_texts(data, np.array([0, 100, 50_100]), ids, ids))
    )
    actual = [
        zip(batch["doc_id"], batch["start"], batch["stop"])
        for batch in suffixes.repeats(records)
    ]
    assert sorted(span for spans in actual for span in spans) == [
        (1, 0, 100),
        (2, 0, 50_000),
    ]


def test_repeated_span_requires_fifty_byte_match_in_one_earlier_document(spark):
    text = "".join(map(chr, range(40, 120)))
    rows = [
        (1, text[:30]),
        (2, text[30:]),
        (3, text * 2),
        (4, text[:49]),
        (5, f"~{text[:50]}~"),
    ]
    actual = with_repeated_spans(make_documents_df(spark, rows, 1)).drop("text")
    assert_rows(
        actual, [(1, []), (2, []), (3, [(30, 80), (110, 160)]), (4, []), (5, [(1, 51)])]
    )


def test_removal_respects_utf8_boundaries_and_preserves_other_columns(spark):
    passage = generate_text("cut", 20)
    # In UTF-8, é and è begin with the same byte, and é and ũ end with the same byte.
    rows = [
        (1, f"é{passage}é"),
        (2, f"left ũ{passage}è right"),
        (3, passage),
        (4, None),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    deduped_df = remove_repeated_passages(docs)
    extra_values = ["theirs"] * (len(docs.columns) - 2)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df,
        [
            (*row, *extra_values)
            for row in [rows[0], (2, "left  right"), (3, ""), (4, None)]
        ],
    )


@settings(max_examples=200)
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2, 2**64 - 1])] * 3)))
def test_multikey_quicksort_matches_builtin_sort(rows):
    order = multikey_quicksort(np.array(rows, np.uint64).reshape(-1, 3))
    assert sorted(order) == list(range(len(rows)))
    assert [rows[i] for i in order] == sorted(rows)


def test_suffix_records_cover_all_windows_compactly_and_round_trip():
    suffixes = SuffixRecords(50)
    data = np.frombuffer(generate_text(1, 30_000).encode(), np.uint8)
    ids = np.array([-7])
    records = np.concatenate(
        list(suffixes.of_texts(data, np.array([0, len(data)]), ids, ids))
    )
    assert (records["last"] - records["first"] + 1).sum() == len(data) - 49
    assert len(records) < len(data) / 14

    buckets = np.arange(len(records)) % 300
    packed = blocks.pack(buckets, records)
    unpacked = blocks.unpack(packed["block"], suffixes.dtype)
    for bucket, actual in zip(packed["bucket"].to_pylist(), unpacked, strict=True):
        assert np.array_equal(actual, records[buckets == bucket])
