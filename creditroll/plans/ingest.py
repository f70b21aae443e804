"""Incremental ingestion of raw CSV records into a typed credits table.

An ingest directory holds three tables. Each load adds one commit, with the same ID, to all three:

- `files`: every file seen, with its headers and whether it was accepted or rejected;
- `rows`: the typed records from the accepted files;
- `problems`: every invalid header, field count mismatch, unclosed quote and malformed number, with
  its record.

`files` is written first as the load's manifest, so a restart completes exactly that load.
Each file is loaded once: later runs ingest files with new names and fail if a known file has
changed size. Files read from storage, rather than from a table of records, are first staged
in a fourth table, `records`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditroll.schema import CREDIT_SCHEMA
from creditroll.scratch import materialize
from creditroll.sources.commits import Table
from creditroll.sources.csv_files import list_files, read_records
from creditroll.sources.csv_records import (
    check_headers,
    parse_records,
    build_problem_report,
)


class Ingest:
    """The tables in an ingest directory."""

    def __init__(
        self, spark: SparkSession, ingest_dir: str, schema: StructType = CREDIT_SCHEMA
    ):
        self.spark = spark
        self.schema = schema
        self.records = Table(spark, f"{ingest_dir}/records")
        self.files = Table(spark, f"{ingest_dir}/files")
        self.rows = Table(spark, f"{ingest_dir}/rows")
        self.problems = Table(spark, f"{ingest_dir}/problems")

    def load(self, records_df: DataFrame) -> int:
        """Load new files, resume any interrupted load, and return the latest commit ID."""
        self._register_new_files(records_df)
        commit_ids = list(self.files.commits())
        completed_commits = self.problems.commits()
        for commit_id in commit_ids:
            if commit_id not in completed_commits:
                files_df = self.files.read(commit_id)
                self.rows.commit(
                    parse_records(records_df, files_df, self.schema), commit_id
                )
                invalid_df = self.rows.read(commit_id).filter("has_problem")
                self.problems.commit(
                    build_problem_report(invalid_df, files_df), commit_id
                )
        return commit_ids[-1]

    def load_files(self, path: str, multi_line: bool = False) -> int:
        """Run `load` on CSV files in storage, appending rows from new files only."""
        read = partial(read_records, self.spark, path, multi_line=multi_line)
        if not self.records.commits():
            self.records.commit(read())
        commit_id = self.load(self.records.latest())
        known_df = self.records.everything().selectExpr(
            "file_name", "file_size AS known_size"
        )
        listing_df = list_files(self.spark, path)
        listing_df = materialize(
            listing_df.join(known_df.distinct(), "file_name", "left")
        )
        _require_unchanged_files(listing_df.filter("file_size <> known_size"))
        new_files_df = listing_df.filter("known_size IS NULL AND file_size > 0")
        if new_files_df.isEmpty():
            return commit_id
        max_line_id = self.records.everything().agg(F.max("line_id")).first()[0] or 0
        records_df = read(only=new_files_df)
        self.records.commit(
            records_df.withColumn("line_id", F.col("line_id") + max_line_id)
        )
        return self.load(self.records.latest())

    def credits(self) -> DataFrame:
        """Return all loaded rows with `row_id`, the schema's columns and `has_problem`."""
        return self.rows.everything().drop("flaws")

    def _register_new_files(self, records_df: DataFrame) -> None:
        record_counts_df = records_df.groupBy("file_name").agg(
            F.count("*").alias("n_records")
        )
        files_df = check_headers(records_df, self.schema).join(
            record_counts_df, "file_name"
        )
        if self.files.commits():
            files_df = materialize(files_df)
            self._require_agreement(files_df)
            files_df = files_df.join(self.files.everything(), "file_name", "left_anti")
            if files_df.isEmpty():
                return
        self.files.commit(files_df)

    def _require_agreement(self, incoming_df: DataFrame) -> None:
        """Reject input that would cause data loss or duplicate row IDs on a rerun."""
        known_df = self.files.everything().selectExpr(
            "file_name", "header_id AS known_id", "n_records AS known_records"
        )
        _require_unchanged_files(
            incoming_df.join(known_df, "file_name").filter("n_records <> known_records")
        )
        if (
            mismatch := incoming_df.join(known_df, "file_name")
            .filter("header_id <> known_id")
            .first()
        ):
            raise ValueError(
                f"The records of {mismatch.file_name} have other ids than before"
            )
        for commit_id in self.files.commits().keys() - self.rows.commits().keys():
            if (
                missing := self.files.read(commit_id)
                .join(incoming_df, "file_name", "left_anti")
                .first()
            ):
                raise ValueError(
                    f"A stopped load still needs the records of {missing.file_name}"
                )


def _require_unchanged_files(changed_files_df: DataFrame) -> None:
    if changed := changed_files_df.first():
        raise ValueError(
            f"{changed.file_name} has changed since it was loaded; use a new name"
        )


def ingest_extract(records_df: DataFrame, out_dir: str) -> DataFrame:
    """Load raw records into the ingest directory `out_dir` and return the stored credits."""
    tables = Ingest(records_df.sparkSession, out_dir)
    tables.load(records_df)
    return tables.credits()
