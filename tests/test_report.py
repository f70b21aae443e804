import inspect

from creditroll.plans.report import REPORTS, report_table, write_reports
from creditroll.queries import extracts
from creditroll.queries.index import all_queries
from creditroll.sources.tables import read_extract_lines
from tests.support.catalogues import write_data_dir
from tests.support.compare import assert_same_rows, fetch_sql_rows
from tests.support.stops import list_success_markers, stopped_while_writing


def test_resumed_run_matches_individual_query_results(spark, medium_dir, tmp_path):
    lines = read_extract_lines(spark, medium_dir)
    out_dir = tmp_path / "out"
    with stopped_while_writing("rows_per_year"):
        write_reports(lines, out_dir)
    markers_before = list_success_markers(out_dir)
    row_counts = dict(write_reports(lines, out_dir).collect())
    assert len(list_success_markers(out_dir)) == len(markers_before) + 1

    typed_dir = write_data_dir(
        tmp_path, credits=fetch_sql_rows(extracts.EXTRACT_INGEST_SQL, medium_dir)
    )
    assert len(row_counts) == 18
    for name in REPORTS:
        query = all_queries()[name]
        sql = getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
        expected = (
            fetch_sql_rows(sql, typed_dir) if sql else query(spark, typed_dir).collect()
        )
        assert_same_rows(report_table(spark, out_dir, name).latest(), expected)
        assert row_counts[name] == len(expected)


def test_reports_are_written_for_empty_input_and_refreshed_on_new_files(
    spark, small_dir, tmp_path
):
    lines = read_extract_lines(spark, small_dir)
    row_counts = dict(write_reports(lines.limit(0), tmp_path).collect())
    assert row_counts == dict.fromkeys(REPORTS, 0) | {
        "null_profile": 11,
        "schema_profile": 11,
        "rating_summary": 1,
        "rating_runtime_corr": 4,
    }
    assert_same_rows(
        write_reports(lines, tmp_path), extracts.catalogue_report(spark, small_dir)
    )
