"""Reconcile delivered CSV files of any layout with a stored table, giving every record a status.

A file's *layout* is a boolean mask of the stored columns it contains. A *join key* (`probe`) is a
row's values with the columns outside a layout set to null. Each record has two, one for all its
columns and one for its key columns. Each stored row has one per distinct layout, so additional
layouts need no additional scans.

Only join key hashes are shuffled. They identify one stored row as a record's *candidate*, whose
values are then fetched and compared. The rare record that fails this check is joined by value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from creditroll.frames import column, nested_literal, require_columns
from creditroll.functions.csv_fields import (
    UNCLOSED_QUOTE,
    has_unclosed_quote,
    check_record_structure,
    text_or_null,
    strict_cast,
    check_value_type,
)
from creditroll.functions.fingerprints import fingerprint
from creditroll.operators.bitmaps import to_bitmap_key, split_by_bitmap_filter
from creditroll.operators.cleaning import keep_first_per_key, min_nulls_first
from creditroll.operators.joins import lookup_join, possible_matches
from creditroll.schema import CREDIT_SCHEMA
from creditroll.scratch import materialize, eager_shuffle_cleanup, write_scratch
from creditroll.sources.commits import Table
from creditroll.sources.csv_files import list_file_names, read_records
from creditroll.sources.csv_records import (
    extract_data_records,
    extract_file_headers,
    get_header,
    with_headers,
)

# Maps each stored column to its header in a delivered file.
CREDIT_HEADERS = {field.name: get_header(field) for field in CREDIT_SCHEMA}
CREDIT_KEYS = ("title", "person_name", "credit_role")

STATUSES = MALFORMED, NO_KEY, SAME, CHANGED, NEW = (
    "malformed",
    "no_key",
    "same",
    "changed",
    "new",
)

_TABLES = ("statuses", "malformed", "files")

# The layout on which a record must match a stored row for each status, in order of precedence.
_MATCHED_ON = {SAME: "layout", CHANGED: "key_layout"}


@dataclass(frozen=True)
class Reconciliation:
    """The output tables of one reconciliation run.

    - `statuses`: `line_id, file_name, status, match_row_id, changed_columns` per data record;
    - `malformed`: `line_id, file_name, reasons, line_text` per record that could not be parsed;
    - `files`: per file, the stored `columns` it contains, `is_empty` (no data records),
      `n_unclosed_quotes`, `n_records`, and record counts by status, such as `n_same`.
    """

    statuses: DataFrame
    malformed: DataFrame
    files: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, out_dir: str) -> Reconciliation:
        """Load the latest completed run. `files` is committed last, so it marks completion."""
        version = Table(spark, f"{out_dir}/files").next_number() - 1
        return cls(
            *[Table(spark, f"{out_dir}/{name}").read(version) for name in _TABLES]
        )


def reconcile_files(
    csv_path: str,
    stored_df: DataFrame,
    out_dir: str,
    headers: Mapping[str, str] = CREDIT_HEADERS,
    keys: Sequence[str] = CREDIT_KEYS,
    row_id: str = "row_id",
    multi_line: bool = False,
) -> Reconciliation:
    """Run `reconcile_records` on the CSV files at `csv_path`, including zero-byte files."""
    records = read_records(stored_df.sparkSession, csv_path, multi_line=multi_line)
    file_names = list_file_names(stored_df.sparkSession, csv_path)
    return reconcile_records(
        records, stored_df, out_dir, headers, keys, row_id, file_names
    )


def reconcile_records(
    records: DataFrame,
    stored_df: DataFrame,
    out_dir: str,
    headers: Mapping[str, str] = CREDIT_HEADERS,
    keys: Sequence[str] = CREDIT_KEYS,
    row_id: str = "row_id",
    expected_files: DataFrame | None = None,
) -> Reconciliation:
    """Assign each data record the first status that applies and write the results to `out_dir`.

    `headers` maps stored columns to their CSV headers, and `keys` lists the columns that identify
    a row. Each file is compared on whichever of these columns and keys it contains.

    - `malformed`: an unclosed quote, a field count unlike the header's, or an unparseable value;
    - `no_key`: the file has none of the key columns;
    - `same`: a stored row matches the record on all the file's columns;
    - `changed`: a stored row matches on the file's keys; `changed_columns` lists the differences;
    - `new`: no stored row matches.

    If several stored rows match, the one with the lowest `row_id` is used. Stored strings get the
    same trimming and null handling as CSV fields, and comparisons are null-safe.
    """
    require_columns(stored_df, [row_id, *headers], "The stored table")
    if unmapped_keys := [key for key in keys if key not in headers]:
        raise ValueError(
            f"These keys are paired with no header: {', '.join(unmapped_keys)}"
        )
    schema = with_headers(
        StructType([f for f in stored_df.schema if f.name in headers]), headers
    )
    files = materialize(_resolve_file_layouts(records, schema, keys))
    parsed = write_scratch(_parse_records(records, files, schema))

    statuses, malformed, summary = tables = [
        Table(stored_df.sparkSession, f"{out_dir}/{name}") for name in _TABLES
    ]
    version = max(table.next_number() for table in tables)
    values = F.struct(*map(_as_csv_value, schema))
    stored_rows = stored_df.select(
        column(row_id).alias("row_id"), values.alias("values")
    )
    with eager_shuffle_cleanup(stored_df.sparkSession):
        statuses.commit(
            _classify_records(
                parsed, stored_rows, _collect_distinct_layouts(files), schema
            ),
            version,
        )
    invalid = parsed.filter(F.size("reasons") > 0)
    malformed.commit(
        invalid.select("line_id", "file_name", "reasons", "line_text"), version
    )
    if expected_files is not None:
        files = files.join(expected_files, "file_name", "full")
    summary.commit(
        _file_counts(files, statuses.read(version), malformed.read(version)), version
    )
    return Reconciliation(*[table.read(version) for table in tables])


def _resolve_file_layouts(
    records: DataFrame, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Return each file's 1-based field positions, column layout and key layout."""
    positions = [
        F.array_position("headers", get_header(field)).cast("int") for field in schema
    ]
    present = list(
        zip(schema.names, [position > 0 for position in positions], strict=True)
    )
    return extract_file_headers(records).select(
        "file_name",
        "header_id",
        F.size("headers").alias("width"),
        F.array(*positions).alias("places"),
        F.array(*[flag for _, flag in present]).alias("layout"),
        F.array(*[flag & F.lit(name in keys) for name, flag in present]).alias(
            "key_layout"
        ),
        F.array_compact(F.array(*[F.when(flag, name) for name, flag in present])).alias(
            "columns"
        ),
        has_unclosed_quote(F.col("line_text")).alias("is_header_unclosed"),
    )


def _parse_records(
    records: DataFrame, files: DataFrame, schema: StructType
) -> DataFrame:
    """Return each data record's typed `values`, layouts and validation errors (`reasons`)."""
    values = []
    reasons = [
        check_record_structure(F.col("line_text"), F.size("_fields"), F.col("width"))
    ]
    for index, field in enumerate(schema):
        position = F.col("places")[index]
        text = text_or_null(F.get("_fields", position - 1))
        values.append(strict_cast(text, field.dataType).alias(field.name))
        reasons.append(check_value_type(text, field.dataType, position))
    data_records = extract_data_records(
        records, files.drop("columns", "is_header_unclosed")
    )
    is_valid = F.size("reasons") == 0
    is_comparable = is_valid & F.array_contains("key_layout", True)
    return data_records.withColumn(
        "reasons", F.array_compact(F.array(*reasons))
    ).select(
        "line_id",
        "file_name",
        F.struct(*values).alias("values"),
        *[
            F.when(is_comparable, F.col(name)).alias(name)
            for name in ("layout", "key_layout")
        ],
        "reasons",
        F.when(~is_valid, F.col("line_text")).alias("line_text"),
    )


def _mask_by_layout(
    layout: str, schema: StructType, values: str = "values"
) -> list[Column]:
    return [
        F.when(F.col(layout)[i], F.col(values)[name])
        for i, name in enumerate(schema.names)
    ]


def _join_key(layout: str, schema: StructType, values: str = "values") -> Column:
    """Build the join key for the `values` column. A null layout matches no stored row."""
    masked = [
        value.alias(f"value_{i}")
        for i, value in enumerate(_mask_by_layout(layout, schema, values))
    ]
    return F.struct(*masked, F.col(layout).alias("layout"))


def _join_key_hash(layout: str, schema: StructType) -> Column:
    return fingerprint([*_mask_by_layout(layout, schema), F.col(layout)])[0]


def _as_csv_value(field: StructField) -> Column:
    """Normalise a stored column to the value it would have if read from a CSV file."""
    value = column(field.name)
    if isinstance(field.dataType, StringType):
        value = text_or_null(F.btrim(value, F.lit(" \t")))
    elif isinstance(field.dataType, DoubleType):
        value = F.nanvl(value, F.lit(None))
    return value.alias(field.name)


def _collect_distinct_layouts(files: DataFrame) -> Column:
    layout_pair = F.array("layout", "key_layout")
    layouts = files.filter(F.array_contains("key_layout", True)).select(
        F.explode(layout_pair)
    )
    # Layouts are subsets of the fields, so the collect is bounded regardless of the file count.
    return nested_literal(
        [row[0] for row in layouts.distinct().collect()], "array<array<boolean>>"
    )


def _classify_records(
    parsed: DataFrame, stored_rows: DataFrame, layouts: Column, schema: StructType
) -> DataFrame:
    """Classify each record by its hash candidate, falling back to a value join on a mismatch."""
    hashes = {
        f"{status}_hash": _join_key_hash(layout_col, schema)
        for status, layout_col in _MATCHED_ON.items()
    }
    comparable = parsed.filter(F.col("layout").isNotNull()).withColumns(hashes)
    stored_by_layout = stored_rows.withColumn("layout", F.explode(layouts))
    hash_pairs = write_scratch(comparable.select(*hashes).distinct())
    candidates = _join_stored_rows(
        _find_candidate_ids(hash_pairs, stored_by_layout, schema), stored_rows
    )

    rows = comparable.join(candidates.hint("merge"), list(hashes), "left")
    rows = rows.unionByName(
        parsed.filter(F.col("layout").isNull()), allowMissingColumns=True
    )
    is_resolved = F.col("presumed").isNull()
    for status, layout in _MATCHED_ON.items():
        rows = rows.withColumn(
            status, F.when(F.col("presumed") == status, F.col("match"))
        )
        is_equal = _join_key(layout, schema) == _join_key(
            layout, schema, "match.values"
        )
        is_resolved |= F.col(status).isNotNull() & is_equal
    unresolved_record = F.when(~is_resolved, F.struct(*parsed.columns)).alias("doubt")
    classified = write_scratch(rows.select(*_status_columns(schema), unresolved_record))

    resolved = classified.filter(F.col("doubt").isNull()).drop("doubt")
    unresolved = classified.filter(F.col("doubt").isNotNull()).select("doubt.*")
    if unresolved.isEmpty():
        return resolved
    return resolved.unionByName(
        _match_by_values(unresolved, stored_by_layout, schema).select(
            *_status_columns(schema)
        )
    )


def _find_candidate_ids(
    hash_pairs: DataFrame, stored_by_layout: DataFrame, schema: StructType
) -> DataFrame:
    """Return the hash pairs that match a stored row, with the `presumed` status and `row_id`."""
    stored_hashes = stored_by_layout.select(
        _join_key_hash("layout", schema).alias("hash"), "row_id"
    )
    prefiltered, _ = split_by_bitmap_filter(
        stored_hashes,
        F.col("hash"),
        hash_pairs.select(F.explode(F.array(*hash_pairs.columns))),
    )
    min_ids = write_scratch(
        prefiltered.groupBy("hash").agg(
            min_nulls_first(F.col("row_id")).alias("row_id")
        )
    )
    joined = hash_pairs
    for status in _MATCHED_ON:
        lookup = min_ids.select(
            F.col("hash").alias(f"{status}_hash"), F.struct("row_id").alias(status)
        )
        joined = joined.join(lookup.hint("merge"), f"{status}_hash", "left")
    match = F.coalesce(SAME, CHANGED)
    presumed_status = (
        F.when(F.col(SAME).isNotNull(), SAME).otherwise(CHANGED).alias("presumed")
    )
    joined = joined.filter(match.isNotNull())
    return write_scratch(
        joined.select(
            *hash_pairs.columns, presumed_status, match["row_id"].alias("row_id")
        )
    )


def _join_stored_rows(candidates: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Replace `row_id` with the stored row as `match`, which is null unless the ID is unique."""
    bitmap_key = to_bitmap_key(stored_rows, "row_id")
    rows, _ = split_by_bitmap_filter(
        stored_rows, bitmap_key, candidates.select(bitmap_key)
    )
    rows = write_scratch(rows)
    duplicate_ids = rows.groupBy("row_id").count().filter(F.col("count") > 1)
    _, unique_rows = split_by_bitmap_filter(
        rows, bitmap_key, duplicate_ids.select(bitmap_key)
    )
    matches = unique_rows.select("row_id", F.struct("row_id", "values").alias("match"))
    return write_scratch(
        candidates.join(matches.hint("merge"), "row_id", "left").drop("row_id")
    )


def _match_by_values(
    rows: DataFrame, stored_by_layout: DataFrame, schema: StructType
) -> DataFrame:
    """Add `same` and `changed`: the ID and values of the first stored row for each join key."""
    stored_by_layout = stored_by_layout.select(
        _join_key("layout", schema).alias("probe"), "row_id", "values"
    )
    join_keys = F.explode(
        F.array(_join_key("layout", schema), _join_key("key_layout", schema))
    )
    lookup_keys = rows.select(join_keys.alias("probe"))
    first_rows = keep_first_per_key(
        possible_matches(stored_by_layout, lookup_keys, ["probe"]), ["probe"]
    )
    first_rows = write_scratch(
        first_rows.select("probe", F.struct("row_id", "values").alias("match"))
    )
    for status, layout in _MATCHED_ON.items():
        keyed = rows.withColumn("own_probe", _join_key(layout, schema))
        matches = first_rows.withColumnRenamed("match", status)
        rows = lookup_join(keyed, matches, {"own_probe": "probe"}, "left").drop(
            "own_probe"
        )
    return rows


def _status_columns(schema: StructType) -> list[Column]:
    """Build the `statuses` columns from a record and its `same` and `changed` matches."""
    match = F.coalesce(SAME, CHANGED)
    diffs = [
        F.when(
            F.col("layout")[i]
            & ~F.col("values")[name].eqNullSafe(match["values"][name]),
            name,
        )
        for i, name in enumerate(schema.names)
    ]
    status = (
        F.when(F.size("reasons") > 0, MALFORMED)
        .when(F.col("layout").isNull(), NO_KEY)
        .when(F.col(SAME).isNotNull(), SAME)
        .when(F.col(CHANGED).isNotNull(), CHANGED)
        .otherwise(NEW)
    )
    return [
        F.col("line_id"),
        F.col("file_name"),
        status.alias("status"),
        match["row_id"].alias("match_row_id"),
        F.when(match.isNotNull(), F.array_compact(F.array(*diffs))).alias(
            "changed_columns"
        ),
    ]


def _file_counts(
    files: DataFrame, statuses: DataFrame, malformed: DataFrame
) -> DataFrame:
    by_status = [
        F.count_if(F.col("status") == status).alias(f"n_{status}")
        for status in STATUSES
    ]
    counts = statuses.groupBy("file_name").agg(
        F.count("*").alias("n_records"), *by_status
    )
    unclosed = malformed.filter(F.array_contains("reasons.problem", UNCLOSED_QUOTE))
    quote_counts = unclosed.groupBy("file_name").agg(F.count("*").alias("n_quotes"))
    joined = files.join(counts, "file_name", "left").join(
        quote_counts, "file_name", "left"
    )
    return (
        joined.fillna(0)
        .fillna(False)
        .select(
            "file_name",
            F.coalesce("columns", F.array()).alias("columns"),
            (F.col("n_records") == 0).alias("is_empty"),
            (F.col("n_quotes") + F.col("is_header_unclosed").cast("int")).alias(
                "n_unclosed_quotes"
            ),
            *counts.columns[1:],
        )
    )
