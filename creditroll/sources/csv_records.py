"""Profile, validate and parse raw CSV records stored in a `RECORD_SCHEMA` table.

Each record is a row, so even a single very large file is distributed across tasks. Only one row
per file, its header, is shuffled by file name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from creditroll.frames import column, columns, nested_literal
from creditroll.functions.csv_fields import (
    problem,
    split_record,
    check_record_structure,
    text_or_null,
    strict_cast,
    check_value_type,
)
from creditroll.functions.labels import sanitize_name
from creditroll.operators.cleaning import keep_first_per_key, with_unique_names
from creditroll.operators.joins import lookup_join
from creditroll.scratch import materialize


def get_header(field: StructField) -> str:
    """Return a field's CSV header from its `header` metadata, falling back to its name."""
    return field.metadata.get("header", field.name)


def with_headers(schema: StructType, headers: Mapping[str, str]) -> StructType:
    """Return a copy of the schema with CSV headers overridden for the fields in `headers`."""
    new_schema = StructType()
    for field in schema:
        header = headers.get(field.name, get_header(field))
        new_schema.add(field.name, field.dataType, metadata={"header": header})
    return new_schema


def extract_file_headers(records: DataFrame) -> DataFrame:
    """Return each file's first record as `file_name, header_id, line_text, headers`."""
    return keep_first_per_key(records, ["file_name"], ["line_id"]).select(
        "file_name",
        F.col("line_id").alias("header_id"),
        "line_text",
        split_record(F.col("line_text")).alias("headers"),
    )


def check_headers(records: DataFrame, schema: StructType) -> DataFrame:
    """Extract each file's headers and set `is_accepted` if they match the schema's, in order."""
    expected = [get_header(field) for field in schema]
    is_accepted = F.col("headers") == nested_literal(expected, "array<string>")
    return extract_file_headers(records).withColumn("is_accepted", is_accepted)


def extract_data_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return the non-empty, non-header records of `files`, split into `_fields`."""
    joined = lookup_join(records.filter(F.col("line_text") != ""), files, ["file_name"])
    data_records = joined.filter(F.col("line_id") != F.col("header_id"))
    return data_records.withColumn("_fields", split_record(F.col("line_text")))


def parse_records(
    records: DataFrame, files: DataFrame, schema: StructType
) -> DataFrame:
    """Parse the data records of the accepted `files`, mapping fields to the schema by position.

    Returns `row_id`, the schema's columns, `has_problem`, and `flaws`, which is null for a valid
    record and is used by `build_problem_report`. No record is dropped: invalid or missing fields
    become null.
    """
    accepted = files.filter("is_accepted").select("file_name", "header_id")
    casts = {}
    checks = [
        check_record_structure(F.col("line_text"), F.size("_fields"), len(schema))
    ]
    for column_no, field in enumerate(schema, start=1):
        text = text_or_null(F.get("_fields", column_no - 1))
        casts[field.name] = strict_cast(text, field.dataType)
        type_check = check_value_type(text, field.dataType, column_no)
        checks.append(F.when(column(field.name).isNull(), type_check))

    typed = extract_data_records(records, accepted).withColumns(casts)
    has_problem = F.size("problems") > 0
    return typed.withColumn("problems", F.array_compact(F.array(*checks))).select(
        F.col("line_id").alias("row_id"),
        *columns(schema.names),
        has_problem.alias("has_problem"),
        F.when(has_problem, F.struct("file_name", "line_text", "problems")).alias(
            "flaws"
        ),
    )


def build_problem_report(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per invalid header in `files` and invalid field count or value in `parsed`."""
    header_problems = files.filter(~F.col("is_accepted")).select(
        F.col("header_id").alias("line_id"),
        "file_name",
        "line_text",
        problem("header", 0, F.size("headers")).alias("found"),
    )
    # A plain explode would make Spark evaluate the checks twice, parsing each record twice.
    record_problems = parsed.select(
        F.col("row_id").alias("line_id"),
        "flaws.file_name",
        "flaws.line_text",
        F.explode_outer("flaws.problems").alias("found"),
    ).filter(F.col("found").isNotNull())
    return record_problems.unionByName(header_problems).select(
        "line_id",
        "found.column_no",
        "file_name",
        "found.problem",
        "found.found_text",
        "line_text",
    )


def find_problems(records: DataFrame, schema: StructType) -> DataFrame:
    """Validate records against a schema without loading them; see `build_problem_report`."""
    files = materialize(check_headers(records, schema))
    return build_problem_report(parse_records(records, files, schema), files).drop(
        "line_text"
    )


def _explode_headers(files: DataFrame) -> DataFrame:
    fields = files.select(
        "file_name", F.posexplode("headers").alias("position", "header_text")
    )
    return fields.select(
        "file_name", (F.col("position") + 1).alias("column_no"), "header_text"
    )


def normalize_column_names(records: DataFrame) -> DataFrame:
    """Return each file's header fields with a sanitized `clean_name`, unique within the file."""
    fields = _explode_headers(extract_file_headers(records))
    sanitized = fields.withColumn("clean_name", sanitize_name(F.col("header_text")))
    return with_unique_names(
        materialize(sanitized), "clean_name", "column_no", ["file_name"]
    )


def infer_column_types(records: DataFrame) -> DataFrame:
    """Return each file's header fields with a non-null count `n_values` and inferred `data_type`.

    The type is the first of `boolean`, `double` and `string` that fits all values, so a column
    with no values is `boolean`.
    """
    files = materialize(extract_file_headers(records))
    widths = files.select("file_name", "header_id", F.size("headers").alias("width"))
    fields = extract_data_records(records, widths).select(
        "file_name",
        F.posexplode(F.slice("_fields", 1, F.col("width"))).alias("position", "text"),
    )
    text = text_or_null(F.col("text"))
    counts = fields.groupBy(
        "file_name", (F.col("position") + 1).alias("column_no")
    ).agg(
        F.count(text).alias("n_values"),
        F.count(strict_cast(text, BooleanType())).alias("n_booleans"),
        F.count(strict_cast(text, DoubleType())).alias("n_numbers"),
    )
    data_type = (
        F.when(F.col("n_booleans") == F.col("n_values"), "boolean")
        .when(F.col("n_numbers") == F.col("n_values"), "double")
        .otherwise("string")
    )
    column_stats = (
        _explode_headers(files)
        .join(counts, ["file_name", "column_no"], "left")
        .fillna(0)
    )
    return column_stats.select(
        "file_name",
        "column_no",
        "header_text",
        "n_values",
        data_type.alias("data_type"),
    )
