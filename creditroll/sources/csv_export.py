"""CSV exports that round-trip losslessly, except that empty strings and `NA` become null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from creditroll.frames import column
from creditroll.functions.csv_fields import text_or_null
from creditroll.functions.labels import MISSING_TEXT
from creditroll.operators.cleaning import nan_to_null
from creditroll.sources import storage
from creditroll.sources.commits import Table
from creditroll.sources.exports import get_current_export, publish

# Use a header row, NA for null, doubled quotes for escaping and no whitespace trimming. An explicit
# line separator stops the reader from normalising line breaks inside quoted fields.
CSV_OPTIONS = {
    "header": True,
    "nullValue": MISSING_TEXT,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
RECORDS_PER_FILE = 1_000_000


def _with_missing_as_null(df: DataFrame) -> DataFrame:
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return nan_to_null(df).withColumns(
        {name: text_or_null(column(name)) for name in string_cols}
    )


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    writer = _with_missing_as_null(df).write.format("csv")
    return writer.options(maxRecordsPerFile=RECORDS_PER_FILE, **CSV_OPTIONS)


def _read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    reader = spark.read.schema(schema).options(
        multiLine=True, enforceSchema=False, mode="FAILFAST", **CSV_OPTIONS
    )
    return _with_missing_as_null(reader.csv(list(paths)))


class CsvTable(Table):
    """A table that stores each commit as a directory of CSV files. Reads require a schema."""

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return _csv_writer(df)

    def _load(self, paths: Sequence[str]) -> DataFrame:
        return _read_folders(self.spark, paths, self.schema)


def export_csv(df: DataFrame, path: str) -> str:
    """Export `df` to `path/current` as plain CSV for external tools, and return that directory.

    The previous export stays in place until the new one is complete. If the job is interrupted at
    any point, the next read or export sees a complete copy of either the old or the new data.
    """
    return publish(df.sparkSession, path, _csv_writer(df).save)


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the current export at `path`, failing if headers or values do not match `schema`."""
    return _read_folders(
        spark, [storage.escape_glob(get_current_export(spark, path))], schema
    )
