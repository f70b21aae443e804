"""CSV queries: raw extract validation, ingestion and reporting, and credit exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditroll.plans.catalogue import sample_credits
from creditroll.plans.ingest import ingest_extract
from creditroll.plans.reconciliation import CREDIT_HEADERS, reconcile_records
from creditroll.plans.report import write_reports
from creditroll.queries.common_sql import CREDIT_ROWS_CTE, sanitise_name_sql
from creditroll.schema import CREDIT_COLUMNS, CREDIT_SCHEMA, EXTRACT_SCHEMA
from creditroll.scratch import create_scratch_dir
from creditroll.sources import csv_records
from creditroll.sources.csv_export import export_csv, read_csv_export
from creditroll.sources.tables import read_credits, read_extract_lines

_RECORDS = rf"""
    raw AS (
        SELECT *, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
            [trim(field, E' \t') FOR field IN regexp_extract_all(
                line_text || ',', '((?:[^,"]|"[^"]*")*),', 1)] AS raw_fields
        FROM extract_lines),
    records AS (
        SELECT *, [CASE WHEN field LIKE '"%' THEN trim(replace(field[2:-2], '""', '"'), E' \t')
            ELSE field END FOR field IN raw_fields] AS texts
        FROM raw),
    headers AS (
        SELECT *, texts = {[field.metadata["header"] for field in CREDIT_SCHEMA]} AS is_standard
        FROM records WHERE is_header),
    header_fields AS (
        SELECT file_name, generate_subscripts(texts, 1)::INT AS column_no,
            unnest(texts) AS header_text
        FROM headers),
    data_records AS (
        SELECT line_id, file_name, [nullif(nullif(text, ''), 'NA') FOR text IN texts] AS fields
        FROM records WHERE NOT is_header AND line_text <> '')"""


def _parse_number_sql(text: str) -> str:
    return rf"""CASE WHEN isfinite(try_cast({text} AS DOUBLE))
        AND regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast({text} AS DOUBLE) END"""


_TYPED_RECORDS = rf"""{_RECORDS},
    typed AS (
        SELECT *,
            CASE WHEN regexp_full_match(fields[2], '[+-]?\d+')
                THEN try_cast(fields[2] AS INT) END AS release_year,
            {_parse_number_sql("fields[3]")} AS rating,
            {_parse_number_sql("fields[4]")} AS runtime
        FROM data_records WHERE file_name IN (SELECT file_name FROM headers WHERE is_standard)),
    bad_numbers AS (
        SELECT line_id, column_no, file_name, fields[column_no] AS found_text
        FROM (SELECT *, unnest([2, 3, 4]) AS column_no FROM typed)
        WHERE fields[column_no] IS NOT NULL
            AND [release_year, rating, runtime][column_no - 1] IS NULL)"""


def extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw extract into a typed table, flagging malformed records with `has_problem`."""
    return ingest_extract(
        read_extract_lines(spark, data_dir), create_scratch_dir(spark, "ingest")
    )


EXTRACT_INGEST_SQL = f"""
    WITH {_TYPED_RECORDS}
    SELECT line_id AS row_id, fields[1] AS title, release_year, rating, runtime,
        fields[5] AS genre, fields[6] AS contains_genre, fields[7] AS country,
        fields[8] AS spoken_language, fields[9] AS company, fields[10] AS person_name,
        fields[11] AS credit_role,
        len(fields) <> 11 OR line_id IN (SELECT line_id FROM bad_numbers) AS has_problem
    FROM typed
"""


def extract_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid headers, field count mismatches and unparseable numbers in the raw extract."""
    return csv_records.find_problems(read_extract_lines(spark, data_dir), CREDIT_SCHEMA)


EXTRACT_PROBLEMS_SQL = f"""
    WITH {_TYPED_RECORDS}
    SELECT line_id, column_no, file_name, 'bad_number' AS problem, found_text FROM bad_numbers
    UNION ALL
    SELECT line_id, 0, file_name, 'field_count', len(fields)::VARCHAR
    FROM typed WHERE len(fields) <> 11
    UNION ALL
    SELECT line_id, 0, file_name, 'header', len(texts)::VARCHAR FROM headers WHERE NOT is_standard
"""


def extract_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw file's headers into valid column names."""
    return csv_records.normalize_column_names(read_extract_lines(spark, data_dir))


EXTRACT_COLUMN_NAMES_SQL = f"""
    WITH {_RECORDS},
    stems AS (
        SELECT *, list(stem) OVER (PARTITION BY file_name) AS taken,
            row_number() OVER (PARTITION BY file_name, stem ORDER BY column_no) AS occurrence
        FROM (SELECT *, {sanitise_name_sql("header_text")} AS stem FROM header_fields))
    SELECT file_name, column_no, header_text,
        list_prepend(stem, [stem || '.' || n FOR n IN range(1, len(taken))
            IF NOT list_contains(taken, stem || '.' || n)])[occurrence] AS clean_name
    FROM stems
"""


def extract_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw file's column types from all of its values."""
    return csv_records.infer_column_types(read_extract_lines(spark, data_dir))


EXTRACT_COLUMN_TYPES_SQL = f"""
    WITH {_RECORDS},
    cells AS (
        SELECT file_name, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS text
        FROM data_records)
    SELECT file_name, column_no, header_text, count(text) AS n_values,
        CASE WHEN count(text) = count(text) FILTER (
                text IN ('T', 'F', 'TRUE', 'FALSE', 'True', 'False', 'true', 'false'))
            THEN 'boolean'
            WHEN count(text) = count({_parse_number_sql("text")}) THEN 'double'
            ELSE 'string' END AS data_type
    FROM header_fields LEFT JOIN cells USING (file_name, column_no)
    GROUP BY file_name, column_no, header_text
"""


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw records of any layout with stored credits: same, changed, new or invalid."""
    raw_df = read_extract_lines(spark, data_dir)
    stored_df = read_credits(spark, data_dir)
    return reconcile_records(
        raw_df, stored_df, create_scratch_dir(spark, "reconciliation")
    ).statuses


# Values are compared as strings here; numbers are parsed and cast back to strings first.
EXTRACT_RECONCILIATION_SQL = rf"""
    WITH {_RECORDS}, {CREDIT_ROWS_CTE},
    layouts AS (
        SELECT file_name, len(texts) AS width,
            [list_position(texts, header) FOR header IN {list(CREDIT_HEADERS.values())}] AS places,
            [n FOR n IN range(1, 12) IF places[n] IS NOT NULL] AS present,
            [n FOR n IN [1, 10, 11]::BIGINT[] IF places[n] IS NOT NULL] AS keyed
        FROM headers),
    placed AS (
        SELECT *, [fields[place] FOR place IN places] AS given
        FROM data_records JOIN layouts USING (file_name)),
    delivered AS (
        SELECT *, [given[1],
            if(regexp_full_match(given[2], '[+-]?\d+'), try_cast(given[2] AS INT)::VARCHAR, NULL),
            (({_parse_number_sql("given[3]")}) + 0)::VARCHAR, (({_parse_number_sql("given[4]")}) + 0)::VARCHAR
        ] || given[5:] AS own
        FROM placed),
    kept AS (
        SELECT row_id, [nullif(nullif(trim(text, E' \t'), ''), 'NA')
            FOR text IN [{", ".join(f"{name}::VARCHAR" for name in CREDIT_COLUMNS)}]] AS known
        FROM credit_rows),
    firsts AS (
        SELECT chosen, list_select(known, chosen) AS probe, min(row_id) AS row_id
        FROM kept, (SELECT DISTINCT unnest([present, keyed]) AS chosen FROM layouts) GROUP BY ALL),
    judged AS (
        SELECT delivered.*, coalesce(whole.row_id, by_key.row_id) AS found_id,
            CASE WHEN len(fields) <> width OR list_count(own) < list_count(given) THEN 'malformed'
                WHEN keyed = [] THEN 'no_key' WHEN whole.row_id IS NOT NULL THEN 'same'
                WHEN by_key.row_id IS NOT NULL THEN 'changed' ELSE 'new' END AS status
        FROM delivered
        LEFT JOIN firsts whole ON whole.chosen = present AND whole.probe = list_select(own, present)
        LEFT JOIN firsts by_key ON by_key.chosen = keyed AND by_key.probe = list_select(own, keyed))
    SELECT line_id, file_name, status, row_id AS match_row_id,
        if(row_id IS NULL, NULL, list_select({list(CREDIT_COLUMNS)},
            [n FOR n IN present IF own[n] IS DISTINCT FROM known[n]])) AS changed_columns
    FROM judged LEFT JOIN kept ON row_id = if(status IN ('same', 'changed'), found_id, NULL)
"""


def catalogue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all reports on the raw extract, and return the number of rows in each."""
    return write_reports(
        read_extract_lines(spark, data_dir), create_scratch_dir(spark, "report")
    )


def sample_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export an exact, deterministic 1% sample of distinct credits as CSV, and read it back."""
    path = create_scratch_dir(spark, "sample")
    export_csv(sample_credits(read_credits(spark, data_dir)), path)
    return read_csv_export(spark, path, EXTRACT_SCHEMA)


def credits_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full extract as CSV, and read it back."""
    path = create_scratch_dir(spark, "export")
    export_csv(read_credits(spark, data_dir), path)
    return read_csv_export(spark, path, EXTRACT_SCHEMA)


CREDITS_CSV_ROUND_TRIP_SQL = rf"""
    WITH {CREDIT_ROWS_CTE}
    SELECT row_id, nullif(nullif(title, ''), 'NA') AS title, release_year, rating, runtime,
        nullif(nullif(COLUMNS(* EXCLUDE (row_id, title, release_year, rating, runtime)), ''), 'NA')
            AS "\0"
    FROM credit_rows
"""
