import random
import re

import pyarrow.parquet as pq
import pytest

from creditroll.frames import create_local_df
from creditroll.llm import decontamination, queries
from creditroll.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.checks import (
    assert_plan_lacks,
    assert_rows,
    sha256,
    fetch_sql_rows,
    write_corpus,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

# All benchmark items in these tests are synthetic.
NUMBER_WORDS = "one two three four five six seven eight nine ten eleven twelve"


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def brute_force_overlap(data_dir):
    """Yield the expected query rows using an in-memory index of all benchmark n-grams."""

    def read_tokenized(table, id_col):
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist():
            lowered = (row["text"] or "").encode().lower()
            yield row[id_col], tuple(
                re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
            )

    ngram_index = {}
    for item_id, words in read_tokenized("benchmark", "item_id"):
        for i in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[i : i + 10], set()).add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, words in read_tokenized("documents", "doc_id"):
        spans = [range(i, i + n) for n in lengths for i in range(len(words) - n + 1)]
        matches = [
            (span, ids)
            for span in spans
            if (ids := ngram_index.get(words[span.start : span.stop]))
        ]
        hits = {i for span, _ in matches for i in span}
        items = sorted(
            {str(item) for _, ids in matches for item in ids if item is not None}
        )
        yield doc_id, len(words), len(hits), len(items), sha256(",".join(items)), bool(
            hits
        )


def assert_equals_sql(spark, data_dir):
    expected = fetch_sql_rows(queries.BENCHMARK_OVERLAP_SQL, data_dir)
    assert sorted(expected, key=repr) == sorted(brute_force_overlap(data_dir), key=repr)
    assert {contaminated for *_, contaminated in expected} == {False, True}
    assert_rows(queries.benchmark_overlap(spark, data_dir), expected)


def test_query_matches_exhaustive_ngram_join(spark, medium_dir):
    assert_equals_sql(spark, medium_dir)


def test_handles_edge_case_documents_and_items(spark, tmp_path):
    items = [
        *enumerate(EDGE_CASE_TEXTS[:8]),
        (9, "tick tock " * 8),
        (10, "tock"),
        (10, "tick"),
    ]
    items += [
        (None, generate_text("no id")),
        (11, generate_text("shared")),
        (11, generate_text("shared")),
    ]
    assert_equals_sql(spark, write_corpus(tmp_path, make_edge_case_rows(), items))


def test_winnowing_has_no_false_negatives_at_any_ngram_length(spark, tmp_path):
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(200)]
    items = [(n, " ".join(rng.choices("ab", k=n))) for n in range(5, 30)]
    assert_equals_sql(spark, write_corpus(tmp_path, rows, items))


@pytest.mark.parametrize("filter_slots", [1, 2**16])
def test_short_items_require_full_match_regardless_of_filter_saturation(
    spark, tmp_path, monkeypatch, filter_slots
):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_SLOTS", filter_slots)
    passages = [generate_text(n, n % 12 + 1).split() for n in range(240)]
    variants = [
        variant for words in passages for variant in (words, words[1:], words[:-1])
    ]
    rows = [
        (n, "x " * (n % 2) + " ".join(v) + " y" * (n % 5))
        for n, v in enumerate(variants)
    ]
    items = [(n, " ".join(words)) for n, words in enumerate(passages)]
    assert_equals_sql(spark, write_corpus(tmp_path, rows, items))


@pytest.mark.parametrize(("window_words", "n_hit"), [(1, 12), (4, 9), (7, 9), (12, 0)])
def test_window_size_sets_minimum_match_length(spark, window_words, n_hit):
    docs = make_documents_df(spark, [(1, NUMBER_WORDS.replace(" four", " x four"))])
    result = find_contamination(
        docs, make_benchmark_df(spark, [(7, NUMBER_WORDS)]), window_words
    )
    assert result.first().n_hit == n_hit


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_matches_extend_to_the_full_overlapping_span(spark, broadcast_bytes):
    rows = [
        (1, f"So: {NUMBER_WORDS.upper().replace(' ', ', ')}! The end"),
        (2, "x one two three four five six seven eight nine x eleven twelve"),
        (3, f"{NUMBER_WORDS[4:]} x {NUMBER_WORDS[:48]}"),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    items = make_benchmark_df(spark, [(7, NUMBER_WORDS), (12, "the END")])
    result = find_contamination(docs, items, broadcast_bytes=broadcast_bytes)
    expected = [
        (1, 15, 14, [(1, 15)], [7, 12]),
        (2, 13, 0, [], []),
        (3, 22, 21, [(0, 11), (12, 22)], [7]),
    ]
    assert_rows(result, expected)
    assert_plan_lacks(result, "Python|Arrow|Cartesian|NestedLoop")

    clean_docs = drop_contaminated(docs, items, broadcast_bytes=broadcast_bytes)
    assert clean_docs.collect() == docs.filter("doc_id = 2").collect()
    assert clean_docs.columns == docs.columns


def test_shared_item_prefix_does_not_cause_join_fan_out(spark, monkeypatch):
    join_row_counts = []
    original_join = decontamination.lookup_join

    def counting_join(*args):
        join_row_counts.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(decontamination, "lookup_join", counting_join)
    prefix = "which of the following is the best description of"
    items = make_benchmark_df(
        spark, [(n, f"{prefix} item{n} here") for n in range(1000)]
    )
    rows = [(n, f"{prefix} thing{n} there") for n in range(999)]
    docs = make_documents_df(spark, [*rows, (999, f"{prefix} item7")])
    contaminated = find_contamination(docs, items).filter("n_hit > 0")
    assert_rows(contaminated, [(999, 10, 10, [(0, 10)], [7])])
    assert max(join_row_counts) <= 1000


def test_empty_benchmark_drops_no_documents(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    assert_rows(
        drop_contaminated(docs, make_benchmark_df(spark, [])), make_edge_case_rows()
    )
