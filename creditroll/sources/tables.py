"""Readers for the catalogue's input tables, each stored as a `NAME.parquet` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditroll.frames import require_columns
from creditroll.operators.cleaning import nan_to_null
from creditroll.schema import (
    EXTRACT_SCHEMA,
    FEED_SCHEMA,
    MODEL_EXTRACT_SCHEMA,
    RECORD_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, path: str, schema: StructType, keep_nan: bool = False
) -> DataFrame:
    """Read the schema's columns from a Parquet table, converting NaN to null unless `keep_nan`.

    The stored schema is read and validated because, given an explicit schema, Spark would fill
    missing columns with nulls. Predicate pushdown on double columns only works with `keep_nan`.
    """
    df = spark.read.parquet(path)
    require_columns(df, schema.names, path)
    return df.to(schema) if keep_nan else nan_to_null(df.to(schema))


def read_credits(
    spark: SparkSession, data_dir: str, keep_nan: bool = False
) -> DataFrame:
    """Read the main extract: one row per credit, typed but not cleaned."""
    return read_table(spark, table_path(data_dir, "credits"), EXTRACT_SCHEMA, keep_nan)


def read_model_credits(
    spark: SparkSession, data_dir: str, schema: StructType = MODEL_EXTRACT_SCHEMA
) -> DataFrame:
    """Read the extract used to train the rating model."""
    return read_table(spark, table_path(data_dir, "model_credits"), schema)


def read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an extract stored as raw CSV text, one row per record."""
    return read_table(spark, table_path(data_dir, "extract_lines"), RECORD_SCHEMA)


def read_credit_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the credits delivered since the main extract as a batch DataFrame."""
    return read_table(spark, table_path(data_dir, "credit_feed"), FEED_SCHEMA)
