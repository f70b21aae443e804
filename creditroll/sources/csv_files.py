"""Read CSV files with Spark's reader, preserving row order and reporting malformed records.

Every line is a record, so a large file is read in parallel splits. With `multi_line`, quoted fields
may contain line breaks and each file is read by one task. Blank lines are skipped.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, StringType, StructType

from creditroll.frames import distinct_names, create_local_df
from creditroll.functions.csv_fields import (
    FIELD_COUNT,
    UNCLOSED_QUOTE,
    has_unclosed_quote,
    is_valid_record,
    problem,
    split_record,
    text_or_null,
    strict_cast,
    check_value_type,
)
from creditroll.operators.cleaning import keep_first_per_key, sanitise_names
from creditroll.operators.joins import lookup_join
from creditroll.operators.ordering import with_running_totals
from creditroll.scratch import materialize, write_scratch
from creditroll.sources.csv_records import get_header, with_headers

log = logging.getLogger(__name__)

# Quotes are escaped by doubling and fields are trimmed. An explicit line separator preserves line
# breaks inside quotes, and the carriage return in a CRLF file is trimmed as trailing whitespace.
READ_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": True,
    "ignoreTrailingWhiteSpace": True,
}

EMPTY_FILE = "empty_file"

# Spark exposes a record's raw text only when the record does not match the schema. Pad the read
# schema with this many extra fields so that every record populates the corrupt record column.
_EXTRA_FIELDS = 1021


@dataclass(frozen=True)
class CsvScan:
    """The result of a CSV scan: typed `rows`, validation `problems`, and `counts` by problem type.

    Each problem row is `(file_name, row_id, column_no, problem, found_text, line_text)`.
    """

    rows: DataFrame
    problems: DataFrame
    counts: Mapping[str, int]


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List `file_name, file_size, modified_at` for each non-empty file, without reading it."""
    return (
        spark.read.format("binaryFile")
        .load(str(path))
        .select(*_file_metadata_columns())
    )


def _file_metadata_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
        F.unix_micros("_metadata.file_modification_time").alias("modified_at"),
    ]


def list_file_names(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file_name` of every file at `path`, using Spark's input file listing."""
    input_files = spark.read.format("binaryFile").load(str(path)).inputFiles()
    names = [(re.sub(r"^(\w+):///", r"\1:/", name),) for name in input_files]
    return create_local_df(spark, names, "file_name string")


def read_records(
    spark: SparkSession,
    path: str,
    only: DataFrame | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read the CSV files at `path` as raw records with `RECORD_SCHEMA` plus `file_size`.

    `only` restricts the read to a subset of `list_files`. Files may have different schemas. Records
    are left unparsed, and `line_id` numbers them across files in path order.
    """
    width_error = F.raise_error(
        F.concat(F.lit("Cannot read the record that begins "), "field_0")
    )
    records = _read_raw_records(spark, path, 1, multi_line)
    if only is not None:
        records = _filter_by_files(records, only)
    lines = records.withColumn("line_text", F.coalesce("record", width_error))
    numbered = _numbered(lines.drop("field_0", "record"))
    return numbered.select("line_id", "file_name", "line_text", "file_size")


def _filter_by_files(records: DataFrame, files: DataFrame) -> DataFrame:
    """Keep only the records from `files`, which may be arbitrarily large.

    Range filters on name and modification time let Spark prune files; a join does the exact match.
    """
    for name in ("file_name", "modified_at"):
        records = records.filter(
            F.col(name).between(*files.agg(F.min(name), F.max(name)).first())
        )
    return lookup_join(records, files.select("file_name"), ["file_name"])


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Return the rows from `scan_csv`, logging a warning if it found problems.

    An unclosed quote can merge or split rows, so it always raises `ValueError`. With `strict`, any
    problem does.
    """
    scan = scan_csv(spark, path, schema, multi_line)
    summary = ", ".join(
        f"{count} {kind}" for kind, count in sorted(scan.counts.items())
    )
    if fatal := [kind for kind in scan.counts if strict or kind == UNCLOSED_QUOTE]:
        first = (
            scan.problems.filter(F.col("problem").isin(fatal)).orderBy("row_id").first()
        )
        message = f"{first.file_name}: {first.problem} at {first.line_text!r:.80} (all: {summary})"
        if first.problem == UNCLOSED_QUOTE and not multi_line:
            message += "; fields with line breaks need the multi-line option"
        raise ValueError(message)
    if summary:
        log.warning("Problems in %s: %s. `scan_csv` lists them.", path, summary)
    return scan.rows


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = False,
) -> CsvScan:
    """Read CSV files that share a header in a single pass, assigning `row_id` in file order.

    The fields of `schema` are matched by name or header, in any order. Without a schema, every
    column is read, with its name normalized as in `sanitize_name` and its type inferred.

    No record is dropped: missing fields and values that fail to cast become null, and extra fields
    are ignored. Each is reported as a problem, as are unclosed quotes and completely empty files.
    If all files are empty, the result has no rows and only the requested columns.
    """
    width = (
        len(spark.read.csv(str(path), multiLine=multi_line, **READ_OPTIONS).columns)
        or 1
    )
    records, counts = _validate_records(
        _read_raw_records(spark, path, width, multi_line), width
    )
    fields = [F.btrim(f"field_{position}", F.lit(" \t")) for position in range(width)]
    header_rows = materialize(keep_first_per_key(records, ["file_name"], ["line_id"]))
    headers = _get_common_headers(header_rows, fields)
    header_ids = header_rows.select("file_name", F.col("line_id").alias("header_id"))
    records = lookup_join(records, header_ids, ["file_name"])
    is_data = F.col("line_id") > F.col("header_id")

    text_cols = [text_or_null(field) for field in fields]
    if schema is None:
        names, positions = sanitise_names(spark, headers), range(len(headers))
        types = _infer_column_types(records.filter(is_data), text_cols)[: len(headers)]
    else:
        names, types = schema.names, [field.dataType for field in schema]
        positions = (
            _get_column_positions(schema, headers, path)
            if headers
            else [0] * len(schema)
        )
    specs = [
        (text_cols[i], dtype, i + 1) for i, dtype in zip(positions, types, strict=True)
    ]
    rows = records.filter(is_data).select(
        "line_id", *[strict_cast(*spec[:2]) for spec in specs]
    )

    type_checks = [
        F.when(is_data, check_value_type(*spec)) for spec in specs if schema is not None
    ]
    empty_files = list_file_names(spark, path).join(
        header_rows, "file_name", "left_anti"
    )
    post_scan_problems = _build_problem_rows(records, type_checks).unionByName(
        empty_files.withColumn("problem", F.lit(EMPTY_FILE)), allowMissingColumns=True
    )
    return CsvScan(
        rows.toDF(*distinct_names(["row_id", *names])),
        _build_problem_rows(records, [F.col("flaw")]).unionByName(post_scan_problems),
        counts | dict(post_scan_problems.groupBy("problem").count().collect()),
    )


def _read_raw_records(
    spark: SparkSession, path: str, width: int, multi_line: bool
) -> DataFrame:
    """Read the first `width` fields, raw text and file metadata of all records, including headers."""
    names = [f"field_{position}" for position in range(width + _EXTRA_FIELDS)]
    reader = spark.read.schema(
        ", ".join(f"{name} string" for name in [*names, "record"])
    )
    reader.options(
        columnNameOfCorruptRecord="record", columnPruning=False, **READ_OPTIONS
    )
    return reader.csv(str(path), multiLine=multi_line).select(
        *names[:width],
        F.btrim("record", F.lit("\ufeff\r\n")).alias("record"),
        *_file_metadata_columns(),
        F.col("_metadata.file_block_start").alias("split"),
    )


def _numbered(records: DataFrame) -> DataFrame:
    """Materialize the records and add `line_id`. Only per-split row counts are shuffled."""
    # The generated IDs depend on how splits are packed into tasks; write them to keep them stable.
    rows = records.drop("modified_at").withColumn(
        "serial", F.monotonically_increasing_id()
    )
    rows = write_scratch(rows)
    split_keys = ["file_name", "split"]
    sizes = rows.groupBy(*split_keys).agg(
        F.count("*").alias("n"), F.max("serial").alias("last")
    )
    offsets = with_running_totals(sizes, ["n"], split_keys).select(
        *split_keys, (F.col("n_so_far") - F.col("last")).alias("shift")
    )
    return lookup_join(rows, offsets, split_keys).withColumn(
        "line_id", F.col("serial") + F.col("shift")
    )


def _validate_records(
    parsed: DataFrame, width: int
) -> tuple[DataFrame, dict[str, int]]:
    """Return numbered records with a `flaw` column, and problem counts from the same pass."""
    record = F.col("record")
    observation = Observation()
    structure_check = (
        F.when(is_valid_record(record, width), None)
        .when(has_unclosed_quote(record), problem(UNCLOSED_QUOTE, 0, F.lit(None)))
        .otherwise(problem(FIELD_COUNT, 0, F.size(split_record(record))))
    )
    problem_kind = F.col("flaw.problem")
    validated = parsed.withColumn("flaw", structure_check).withColumn(
        "record", F.when(~problem_kind.isNull(), record)
    )
    metrics = [
        F.count_if(problem_kind == kind).alias(kind)
        for kind in (UNCLOSED_QUOTE, FIELD_COUNT)
    ]
    numbered = _numbered(validated.observe(observation, *metrics))
    return numbered, {kind: count for kind, count in observation.get.items() if count}


def _build_problem_rows(records: DataFrame, checks: Sequence[Column]) -> DataFrame:
    typed_null = F.when(F.lit(False), problem("", 0, F.lit(None)))
    problem_fields = F.inline(F.array_compact(F.array(typed_null, *checks)))
    row_id = F.col("line_id").alias("row_id")
    line_text = F.col("record").alias("line_text")
    return records.select("file_name", row_id, problem_fields, line_text)


def _get_common_headers(header_rows: DataFrame, fields: Sequence[Column]) -> list[str]:
    """Return the header fields shared by all files. Raises `ValueError` if they differ."""
    # A byte-order mark prevents the reader from recognizing the first field's quotes.
    first = F.regexp_replace(fields[0], '(?s)^\ufeff\\s*"?(.*?)"?$', "$1")
    headers = F.transform(
        F.array(first, *fields[1:]), lambda text: F.coalesce(text, F.lit(""))
    )
    grouped = header_rows.groupBy(headers.alias("headers"), F.isnull("flaw"))
    variants = (
        grouped.agg(F.min("file_name").alias("file_name")).orderBy("file_name").take(2)
    )
    if len(variants) > 1:
        raise ValueError(
            f"{variants[1].file_name} has another header than the first file"
        )
    return variants[0].headers if variants else []


def _get_column_positions(
    schema: StructType, headers: Sequence[str], path: str
) -> list[int]:
    required = [
        get_header(field)
        for field in with_headers(schema, {name: name for name in headers})
    ]
    if missing := [header for header in required if header not in headers]:
        raise ValueError(f"{path} lacks the headers: {', '.join(missing)}")
    return [headers.index(header) for header in required]


def _infer_column_types(df: DataFrame, text_cols: Sequence[Column]) -> list[DataType]:
    """Infer each column's type: the first of boolean, double and string that fits all values."""
    dtypes = [BooleanType(), DoubleType(), StringType()]
    cast_counts = [
        F.array(*[F.count(strict_cast(col, dtype)) for dtype in dtypes])
        for col in text_cols
    ]
    return [dtypes[counts.index(counts[-1])] for counts in df.agg(*cast_counts).first()]
