import gzip
import os

import pytest

from creditroll.plans.ingest import Ingest, ingest_extract
from creditroll.queries import extracts
from creditroll.schema import RECORD_SCHEMA
from creditroll.sources.tables import read_extract_lines
from tests.support.catalogues import HEADER, make_df, records
from tests.support.compare import assert_same_rows, fetch_sql_rows
from tests.support.stops import list_success_markers, stopped_while_writing


def assert_extract_fully_ingested(ingest, data_dir):
    assert_same_rows(
        ingest.credits(), fetch_sql_rows(extracts.EXTRACT_INGEST_SQL, data_dir)
    )
    problems = ingest.problems.everything().drop("line_text")
    assert_same_rows(problems, fetch_sql_rows(extracts.EXTRACT_PROBLEMS_SQL, data_dir))


def test_loads_and_reports_malformed_record_and_rejects_unknown_header(spark, tmp_path):
    # Synthetic malformed record.
    malformed = '" A, ""B"" ",199?,7.5'
    lines = records(good=[HEADER, malformed], foreign=["x,y", "1,2"])
    ingest = Ingest(spark, tmp_path)
    ingest.load(make_df(spark, lines, RECORD_SCHEMA))
    assert_same_rows(ingest.credits(), [(6, 'A, "B"', None, 7.5, *[None] * 8, True)])
    assert_same_rows(
        ingest.problems.everything(),
        [
            (6, 0, "good", "field_count", "3", malformed),
            (6, 2, "good", "bad_number", "199?", malformed),
            (9, 0, "foreign", "header", "2", "x,y"),
        ],
    )
    files = ingest.files.everything().select("file_name", "is_accepted")
    assert_same_rows(files, [("good", True), ("foreign", False)])


@pytest.mark.parametrize("table_name", ["files", "rows", "problems"])
def test_restart_with_additional_files_ingests_records_exactly_once(
    spark, awkward_dir, tmp_path, table_name
):
    lines = read_extract_lines(spark, awkward_dir)
    with stopped_while_writing(table_name):
        ingest_extract(lines.filter("file_name = 'flawed.csv'"), tmp_path)
    ingest_extract(lines, tmp_path)
    assert_extract_fully_ingested(Ingest(spark, tmp_path), awkward_dir)


def test_reingesting_same_files_writes_nothing(spark, awkward_dir, tmp_path):
    lines = read_extract_lines(spark, awkward_dir)
    ingest_extract(lines, tmp_path)
    markers_before = list_success_markers(tmp_path)
    ingest_extract(lines, tmp_path)
    assert list_success_markers(tmp_path) == markers_before


def test_rejects_renumbered_records_to_prevent_id_collisions(spark, tmp_path):
    ingest_extract(make_df(spark, records(b=[HEADER, "B"]), RECORD_SCHEMA), tmp_path)
    renumbered = make_df(
        spark, records(a=[HEADER, "A"], b=[HEADER, "B"]), RECORD_SCHEMA
    )
    with pytest.raises(ValueError, match="records of b have other ids"):
        ingest_extract(renumbered, tmp_path)


def test_resuming_interrupted_load_requires_original_files(spark, tmp_path):
    with stopped_while_writing("rows"):
        ingest_extract(
            make_df(spark, records(a=[HEADER, "A"]), RECORD_SCHEMA), tmp_path
        )
    with pytest.raises(ValueError, match="still needs the records of a"):
        ingest_extract(
            make_df(spark, records(b=[HEADER, "B"]), RECORD_SCHEMA), tmp_path
        )


def test_load_files_ingests_each_file_once_in_arrival_order(spark, tmp_path):
    raw_dir = tmp_path / "raw files"
    raw_dir.mkdir()
    (raw_dir / "b.csv").write_text(f"{HEADER}\nB")
    (raw_dir / "empty.csv").touch()
    with stopped_while_writing("rows"):
        Ingest(spark, tmp_path).load_files(raw_dir)

    (raw_dir / "a [late].csv").write_text(f"{HEADER}\nA")
    ingest = Ingest(spark, tmp_path)
    assert ingest.load_files(raw_dir) == ingest.load_files(raw_dir) == 1
    assert_same_rows(ingest.credits().select("row_id", "title"), [(2, "B"), (4, "A")])


def test_incremental_load_skips_already_ingested_files(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    ingest = Ingest(spark, tmp_path / "out")
    raw_dir.mkdir()

    def write_file(name, content, mtime):
        (raw_dir / name).write_bytes(content)
        os.utime(raw_dir / name, (mtime, mtime))

    original_bytes = gzip.compress(f"{HEADER}\nB".encode())
    write_file("b.csv.gz", original_bytes, 1_000)
    write_file("c.csv", f"{HEADER}\nC".encode(), 3_000)
    ingest.load_files(raw_dir)
    # Corrupt the archive so the load fails if it opens a file older than all the new ones.
    write_file("b.csv.gz", bytes(len(original_bytes)), 1_000)
    write_file("a.csv", f"{HEADER}\nA".encode(), 2_000)
    write_file("d.csv", f"{HEADER}\nD".encode(), 4_000)
    assert ingest.load_files(raw_dir) == 1
    titles = ingest.credits().select("row_id", "title")
    assert_same_rows(titles, [(2, "B"), (4, "C"), (6, "A"), (8, "D")])


def test_preserves_rows_with_unescaped_quotes_and_rejects_appended_file(
    spark, tmp_path
):
    titles = ['12" single', "B", "C", '7" single', "E"]
    csv_path = tmp_path / "raw.csv"
    csv_path.write_text("\n".join([HEADER, *[title + "," * 10 for title in titles]]))
    ingest = Ingest(spark, tmp_path)
    ingest.load_files(csv_path)
    assert_same_rows(
        ingest.credits().select("title", "has_problem"), [(t, False) for t in titles]
    )
    csv_path.write_text(csv_path.read_text() + "\nF")
    with pytest.raises(ValueError, match="raw.csv has changed"):
        ingest.load_files(csv_path)


def test_rejects_new_records_in_already_ingested_file(spark, tmp_path):
    ingest_extract(make_df(spark, records(a=[HEADER, "A"]), RECORD_SCHEMA), tmp_path)
    with pytest.raises(ValueError, match="a has changed"):
        ingest_extract(
            make_df(spark, records(a=[HEADER, "A", "B"]), RECORD_SCHEMA), tmp_path
        )
