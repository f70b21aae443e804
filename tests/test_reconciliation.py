"""Tests for reconciling incoming files against a stored table. All data errors are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from creditroll.frames import create_local_df
from creditroll.plans import reconciliation
from creditroll.plans.reconciliation import (
    Reconciliation,
    reconcile_files,
    reconcile_records,
)
from creditroll.schema import RECORD_SCHEMA
from tests.support.catalogues import credit, make_df, records
from tests.support.compare import assert_same_rows
from tests.support.stops import stopped_while_writing
from tests.support.traffic import incompressible_text, measure_shuffle_bytes

FILES = {
    "a full.csv": 'Score,Note,Film,Film\n7.50,x,A,ignored\n8,x," A",B\nNA,x,,B\n1,x,a,B\n-0,x,Z,B',
    "b keys.csv": "Film\nA\nA\nC\n",
    "c keyless.csv": "Score\n7.5\nseven\n",
    "d flawed.csv": 'Film,Score\nA\nA,"7.5\n\nA,6\n',
    "e header.csv": "Film,Score\n",
    "f empty.csv": "",
}


def test_reconciliation_reports_every_file_and_record(spark, tmp_path):
    (raw_dir := tmp_path / "raw").mkdir()
    for name, content in FILES.items():
        (raw_dir / name).write_text(content)
    rows = [
        (9, "A", 7.5),
        (4, "A\t", 6.0),
        (7, " A", 7.5),
        (5, "NA", math.nan),
        (6, "Z", 0.0),
    ]
    stored = create_local_df(spark, rows, "id long, `film.name` string, mark double")
    column_mapping = {"mark": "Score", "film.name": "Film"}
    result = reconcile_files(
        raw_dir, stored, tmp_path / "out", column_mapping, ["film.name"], row_id="id"
    )

    assert [tuple(row)[2:] for row in sorted(result.statuses.collect())] == [
        ("same", 7, []),
        ("changed", 4, ["mark"]),
        ("same", 5, []),
        ("new", None, None),
        ("same", 6, []),
        *[("same", 4, [])] * 2,
        ("new", None, None),
        ("no_key", None, None),
        *[("malformed", None, None)] * 3,
        ("same", 4, []),
    ]
    assert [
        (row.line_text, *row.reasons) for row in sorted(result.malformed.collect())
    ] == [
        ("seven", (1, "bad_number", "seven")),
        ("A", (0, "field_count", "1")),
        ('A,"7.5', (0, "unclosed_quote", None), (2, "bad_number", '"7.5')),
    ]
    assert [tuple(row)[1:] for row in sorted(result.files.collect())] == [
        (["film.name", "mark"], False, 0, 5, 0, 0, 3, 1, 1),
        (["film.name"], False, 0, 3, 0, 0, 2, 0, 1),
        (["mark"], False, 0, 2, 1, 1, 0, 0, 0),
        (["film.name", "mark"], False, 1, 3, 2, 0, 1, 0, 0),
        (["film.name", "mark"], True, *[0] * 7),
        ([], True, *[0] * 7),
    ]


def test_interrupted_run_preserves_previous_results(spark, tmp_path):
    def reconcile(*titles):
        lines = make_df(spark, records(delivery=["Title", *titles]), RECORD_SCHEMA)
        reconcile_records(lines, make_df(spark, [credit(1)]), tmp_path)

    reconcile("Film 1")
    with stopped_while_writing("malformed"):
        reconcile("Film 2", "Film 3")
    result = Reconciliation.load(spark, tmp_path)
    assert_same_rows(result.statuses.select("status"), [("same",)])


def test_rejects_join_keys_missing_from_column_mapping(spark, tmp_path):
    lines = make_df(spark, [], RECORD_SCHEMA)
    with pytest.raises(ValueError, match="no header: person_name, credit_role"):
        reconcile_records(lines, make_df(spark, []), tmp_path, {"title": "T"})


def test_unmatched_stored_rows_are_not_shuffled_for_large_batch(
    spark, tmp_path, monkeypatch
):
    # Simulate `possible_matches` when the incoming batch is too large to broadcast.
    monkeypatch.setattr(reconciliation, "possible_matches", lambda stored, *_: stored)
    title = F.col("id").cast("string").alias("title")
    stored = spark.range(2000).select(
        "id", title, incompressible_text(F.col("id")).alias("company")
    )
    lines = make_df(
        spark, records(delivery=["T,C", "7,Other", "Unknown,Other"]), RECORD_SCHEMA
    )
    column_mapping = {"title": "T", "company": "C"}
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: reconcile_records(
            lines, stored, tmp_path, column_mapping, ["title"], "id"
        ),
    )
    assert 0 < shuffle_bytes < 100_000
    statuses = Reconciliation.load(spark, tmp_path).statuses.drop(
        "line_id", "file_name"
    )
    assert_same_rows(statuses, [("changed", 7, ["company"]), ("new", None, None)])


@pytest.mark.parametrize(
    "ids, collide", [((1, 2, 3, 4), True), ((1, 1, 3, None), False)]
)
def test_compares_values_on_hash_collisions_or_ambiguous_ids(
    spark, tmp_path, monkeypatch, ids, collide
):
    if collide:
        monkeypatch.setattr(
            reconciliation, "fingerprint", lambda _: [F.lit(0).cast("long")]
        )
    rows = zip(ids, "ABCC", [5.0, 6.0, 7.0, 8.0], strict=True)
    stored = create_local_df(spark, rows, "row_id long, title string, rating double")
    lines = make_df(
        spark, records(sent=["T,R", "A,5", "B,6", "B,7", "C,9", "D,5"]), RECORD_SCHEMA
    )
    result = reconcile_records(
        lines, stored, tmp_path, {"title": "T", "rating": "R"}, ["title"]
    )
    assert [tuple(row)[2:] for row in sorted(result.statuses.collect())] == [
        ("same", ids[0], []),
        ("same", ids[1], []),
        ("changed", ids[1], ["rating"]),
        ("changed", 3 if collide else None, ["rating"]),
        ("new", None, None),
    ]
