"""Tests for reading and writing CSV files. The malformed inputs are synthetic."""

import csv
import gzip

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from creditroll.frames import create_local_df
from creditroll.sources.csv_export import export_csv, read_csv_export
from creditroll.sources.csv_files import read_csv, read_records, scan_csv
from tests.support.catalogues import EDGE_CASE_TEXTS
from tests.support.compare import assert_same_rows
from tests.support.stops import stopped_before_rename

texts = st.one_of(st.none(), st.text(alphabet='a ,"\\\n\r\t#\0\ufeffNAé', max_size=6))
numbers = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False))


@given(st.lists(st.tuples(texts, numbers, texts), min_size=60))
@example(
    [
        (text, 0.1 + 0.2, text)
        for text in [*EDGE_CASE_TEXTS, "\r", "a\rb", '""', "\0", "\ufeffa"]
    ]
)
def test_export_round_trips(spark, tmp_path_factory, rows):
    df = create_local_df(spark, rows, "a string, x double, b string")
    path = tmp_path_factory.mktemp("csv")
    export_csv(df, path)
    expected = [
        tuple(None if value in ("", "NA") else value for value in row) for row in rows
    ]
    actual = [tuple(row) for row in read_csv_export(spark, path, df.schema).collect()]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_export_writes_standard_csv(spark, tmp_path):
    df = create_local_df(spark, [('say "when", then', None)], "a string, x double")
    export_csv(df, tmp_path)
    (file,) = tmp_path.rglob("*.csv")
    assert file.read_text() == 'a,x\n"say ""when"", then",NA\n'


def test_export_overwrites_previous_export(spark, tmp_path):
    for size in (5, 2):
        export_csv(spark.range(size), tmp_path)
    assert_same_rows(
        read_csv_export(spark, tmp_path, spark.range(0).schema), [(0,), (1,)]
    )
    assert_same_rows(
        spark.read.csv(f"{tmp_path}/current", header=True), [("0",), ("1",)]
    )


@pytest.mark.parametrize("renames_before", [0, 1])
def test_interrupted_export_leaves_complete_snapshot_for_next_read_and_export(
    spark, tmp_path, renames_before
):
    def count_exported_rows():
        return read_csv_export(spark, tmp_path, spark.range(0).schema).count()

    export_csv(spark.range(5), tmp_path)
    with stopped_before_rename(renames_before):
        export_csv(spark.range(2), tmp_path)
    assert count_exported_rows() == 5

    with pytest.raises(Exception, match="fails"):
        export_csv(
            spark.range(1).selectExpr("string(raise_error('fails')) AS id"), tmp_path
        )
    assert (tmp_path / "current").exists() and count_exported_rows() == [5, 2][
        renames_before
    ]
    export_csv(spark.range(3), tmp_path)
    assert count_exported_rows() == 3


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 150)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("line_ending", ["\n", "\r\n"])
def test_preserves_row_order_and_quoted_line_breaks(
    spark, tmp_path, tiny_splits, line_ending
):
    titles = ["plain", 'one\n"two"\n\nfour, five', "a\r\nb", 'quoted "once"']
    rows = [(number, titles[number % 4]) for number in range(90)]
    for name, file_rows in (("b.csv", rows[30:]), ("a.csv", rows[:30])):
        with open(tmp_path / name, "w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file, lineterminator=line_ending).writerows(
                [("n", "title"), *file_rows]
            )
    df = read_csv(
        spark, tmp_path, StructType.fromDDL("title string, n int"), multi_line=True
    )
    assert [(row.n, row.title) for row in sorted(df.collect())] == rows


def test_infers_schema_across_all_files(spark, tmp_path):
    header = "Viewer Rating,In Colour?,in colour?,,Notes\n"
    (tmp_path / "a.csv").write_text(header + "7,T,1,NA,\n\n")
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(f'{header}NA,false,T,""," x "'.encode())
    )
    df = read_csv(spark, tmp_path)
    assert df.dtypes[1:] == [
        ("Viewer.Rating", "double"),
        ("In.Colour.", "boolean"),
        ("in.colour..1", "string"),
        ("X", "boolean"),
        ("Notes", "string"),
    ]
    assert_same_rows(
        df, [(2, 7.0, True, "1", None, None), (4, None, False, "T", None, "x")]
    )


def test_handles_headers_that_collide_with_internal_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("row_id,line_id,file_name,problems\na,b,c,d\n")
    df = read_csv(spark, tmp_path)
    assert df.columns == ["row_id", "row_id.1", "line_id", "file_name", "problems"]
    assert_same_rows(df, [(2, "a", "b", "c", "d")])


@pytest.mark.parametrize(
    "second_file, schema, error",
    [
        ("y\n1\n", None, "b.csv has another header"),
        ("x\n1\n", "x int, z int", "lacks the headers: z"),
    ],
)
def test_raises_on_mismatched_or_missing_headers(
    spark, tmp_path, second_file, schema, error
):
    (tmp_path / "a.csv").write_text("x\n1\n")
    (tmp_path / "b.csv").write_text(second_file)
    with pytest.raises(ValueError, match=error):
        read_csv(spark, tmp_path, schema and StructType.fromDDL(schema))


def test_preserves_row_order_across_file_splits(spark, tmp_path, tiny_splits):
    (tmp_path / "a.csv").write_text("\n".join(["n", *map(str, range(500))]))
    df = read_csv(spark, tmp_path)
    assert_same_rows(df, [(number + 2, float(number)) for number in range(500)])


def test_unescaped_quotes_and_long_records_do_not_drop_rows(spark, tmp_path):
    titles = ['12" single', "B", "C", '7" single', "E"]
    long_title = "line\n" * 600_000 + "end"
    (tmp_path / "a.csv").write_text("\n".join(["title", *titles, f'"{long_title}"']))
    df = read_csv(spark, tmp_path, multi_line=True, strict=True)
    assert [row.title for row in sorted(df.collect())] == [*titles, long_title]


def test_read_records_assigns_ids_and_preserves_raw_text_for_any_field_count(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text('x,y\n"1\n2", "b"\n\n3\r\n"4",5,6')
    records = read_records(spark, tmp_path, multi_line=True).select(
        "line_id", "line_text"
    )
    assert_same_rows(
        records, [(1, "x,y"), (2, '"1\n2", "b"'), (3, "3"), (4, '"4",5,6')]
    )


@pytest.mark.parametrize("multi_line, n_rows", [(False, 5), (True, 2)])
def test_unclosed_quote_raises_on_read_and_is_reported_by_scan(
    spark, tmp_path, multi_line, n_rows
):
    (tmp_path / "a.csv").write_text('n,title\n1,A\n2,"B\n3,C\n4,D\n5,E\n')
    with pytest.raises(ValueError, match="a.csv: unclosed_quote at '2,"):
        read_csv(spark, tmp_path, multi_line=multi_line)
    scan = scan_csv(spark, tmp_path, multi_line=multi_line)
    assert (scan.counts, scan.rows.count()) == ({"unclosed_quote": 1}, n_rows)


def test_reports_field_count_mismatches_invalid_values_and_empty_files(
    spark, tmp_path, caplog
):
    (tmp_path / "a b.csv").write_text("n,title\n1\nx,B\n3,C,surplus\n")
    (tmp_path / "empty.csv").touch()
    schema = StructType.fromDDL("title string, n int")
    scan = scan_csv(spark, tmp_path, schema)
    assert_same_rows(scan.rows, [(2, None, 1), (3, "B", None), (4, "C", 3)])
    assert_same_rows(
        scan.problems.drop("file_name"),
        [
            (2, 0, "field_count", "1", "1"),
            (3, 1, "bad_number", "x", None),
            (4, 0, "field_count", "3", "3,C,surplus"),
            (None, None, "empty_file", None, None),
        ],
    )
    read_csv(spark, tmp_path, schema)
    assert "1 bad_number, 1 empty_file, 2 field_count" in caplog.text


@pytest.mark.parametrize("schema, multi_line", [(None, False), ("n int", True)])
def test_scan_returns_no_rows_when_all_files_are_empty(
    spark, tmp_path, schema, multi_line
):
    (tmp_path / "empty.csv").touch()
    scan = scan_csv(spark, tmp_path, schema and StructType.fromDDL(schema), multi_line)
    assert scan.rows.columns == ["row_id", "n"][: 1 + bool(schema)]
    assert scan.rows.isEmpty() and scan.counts == {"empty_file": 1}
