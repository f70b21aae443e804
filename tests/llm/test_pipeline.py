import inspect
from unittest import mock

import pytest

import corpus_pipeline
from creditroll.llm import queries
from creditroll.llm.tables import read_documents
from tests.llm.checks import assert_rows, write_corpus
from tests.llm.corpora import make_edge_case_rows, generate_text, with_clashing_columns
from tests.support.stops import stopped_while_writing

DOCUMENT_QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and name[0] != "_"
    if query not in (queries.page_texts, queries.vector_codes)
]


def test_pipeline_applies_every_stage(spark, tmp_path):
    original = generate_text(1, 2000)
    passage = generate_text(2, 60)
    item = generate_text(3, 20)
    rows = [
        (1, original),
        (2, original + " again"),
        (3, "too short"),
        (4, f"{generate_text(4)} ({passage})"),
        (5, f"{generate_text(5)} [{passage}]"),
        (6, f"{generate_text(6)} {item}"),
        (7, original[:600]),
        (8, None),
    ]
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, rows, [(0, item)]))
    expected = [rows[0], rows[3], (5, f"{generate_text(5)} []")]
    assert_rows(
        result.select("doc_id", "text", "n_chars"),
        [(n, t, len(t)) for n, t in expected],
    )
    assert all(
        row.n_tokens == len(row.token_ids) > 0 and row.decoded
        for row in result.collect()
    )


def test_restart_reruns_only_incomplete_stages_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    def drop_first(spark, docs, data_dir):
        return docs.orderBy("doc_id").offset(1)

    stages = [
        (name, mock.Mock(side_effect=drop_first)) for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    data_dir = write_corpus(tmp_path, [(n, "text") for n in range(6)])
    work_dir = tmp_path / "work"
    with stopped_while_writing("4-benchmark_decontamination"):
        corpus_pipeline.run(spark, data_dir, work_dir)
    assert_rows(corpus_pipeline.run(spark, data_dir, work_dir).select("doc_id"), [(5,)])
    assert [stage.call_count for _, stage in stages] == [1, 1, 1, 2, 1]

    write_corpus(tmp_path, [(n, "text") for n in range(7)])
    assert corpus_pipeline.run(spark, data_dir, work_dir).count() == 2


@pytest.mark.parametrize(("number", "kept"), list(enumerate([9, 15, 16, 21, 21])))
def test_each_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, tmp_path, number, kept
):
    data_dir = write_corpus(
        tmp_path, make_edge_case_rows(), [(0, None), (None, generate_text("item"))]
    )
    docs = with_clashing_columns(read_documents(spark, data_dir))
    result = corpus_pipeline.STAGES[number][1](spark, docs, data_dir)
    assert result.columns == docs.columns + ["decoded"] * (number == 4)
    assert [row["odd.name"] for row in result.collect()] == ["theirs"] * kept


@pytest.mark.parametrize("query", [*DOCUMENT_QUERIES, corpus_pipeline.run])
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, [])).collect() == []
