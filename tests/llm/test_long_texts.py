"""Test each operator on a synthetic 10 MB document."""

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from creditroll.llm import queries
from creditroll.llm.html_text import extract_main_text
from creditroll.llm.suffix_dedup import with_repeated_spans
from creditroll.llm.tables import read_documents, tokenizer_path
from tests.llm.checks import assert_rows, write_corpus
from tests.llm.corpora import generate_text

PART = " ".join(generate_text("part", 30_000).split())
ITEM = generate_text("item", 12)
PARTS = 55
LAST_LINE = f"{ITEM} Released under the MIT License."
TEXT = " ".join([PART] * PARTS + [LAST_LINE])
WORDS = len(TEXT.split())


def expected_tokens(encode):
    """Return the token count of TEXT by summing the counts of its parts."""
    return PARTS * len(encode(PART)) + len(encode(LAST_LINE))


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    assert len(TEXT) >= 10**7
    return write_corpus(tmp_path_factory.mktemp("long"), [(1, TEXT)], [(0, ITEM)])


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.near_duplicates, {"component_id": 1}),
        (queries.licence_scan, {"licences": "MIT"}),
        (queries.shard_assignment, {"size": len(TEXT.encode()) + 1, "slot": 0}),
        (queries.benchmark_overlap, {"n_words": WORDS, "n_hit": 12}),
        (queries.language_model_scores, {"n_tokens": WORDS + 1}),
        (
            queries.quality_verdicts,
            {"n_words": WORDS, "n_repeat_words": PARTS * 30_000},
        ),
    ],
)
def test_query_processes_the_full_text(spark, data_dir, query, expected):
    assert_rows(query(spark, data_dir).select(*expected), [tuple(expected.values())])


def test_all_tokens_are_counted_encoded_and_packed(spark, data_dir):
    sp_model = SentencePieceProcessor(model_file=tokenizer_path(queries.COUNTING_MODEL))
    n_ids = expected_tokens(
        Tokenizer.from_file(tokenizer_path(queries.ENCODING_VOCABULARY)).encode
    )
    assert queries.token_counts(spark, data_dir).collect()[
        0
    ].n_tokens == expected_tokens(sp_model.encode)
    assert queries.token_digests(spark, data_dir).collect()[0].n_tokens == n_ids
    assert_rows(
        queries.packed_pieces(spark, data_dir).agg(F.sum("length")), [(n_ids + 1,)]
    )


def test_extracts_page_text_without_truncation():
    assert extract_main_text(f"<nav>Home</nav><p>{TEXT}</p>") == " ".join(TEXT.split())


def test_long_run_of_one_or_two_byte_pattern_is_a_single_repeated_span(spark, tmp_path):
    rows = enumerate(["-" * 100, "ab" * 50, "-" * 10**7, "ab" * (10**7 // 2)])
    result = with_repeated_spans(
        read_documents(spark, write_corpus(tmp_path, list(rows)))
    )
    expected = [(0, []), (1, []), (2, [(0, 10**7)]), (3, [(0, 10**7)])]
    assert_rows(result.select("doc_id", "repeated_spans"), expected)
