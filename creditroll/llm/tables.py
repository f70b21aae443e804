"""Readers for the corpus tables in a data directory, and tokenizer path resolution."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from creditroll.frames import require_columns
from creditroll.sources.storage import exists, get_size_bytes
from creditroll.sources.tables import table_path

# Text processing is expensive, so tables below this size per core are worth repartitioning to use all cores.
SMALL_BYTES_PER_CORE = 4 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text` and metadata such as `lang`, `source` and `n_chars`."""
    return _read(spark, table_path(data_dir, "documents"), ["doc_id", "text"])


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages."""
    return _read(spark, table_path(data_dir, "pages"), ["page_id", "url", "html"])


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items, which must not leak into training data."""
    return _read(spark, table_path(data_dir, "benchmark"), ["item_id", "text"])


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the toxicity labels for a subset of documents, or return None if the table is missing."""
    path = table_path(data_dir, "labels")
    return _read(spark, path, ["doc_id", "toxic"]) if exists(spark, path) else None


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fixed-length embedding vectors and their class labels."""
    return _read(
        spark, table_path(data_dir, "embeddings"), ["vec_id", "embedding", "label"]
    )


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chat conversations, with one row per turn."""
    return _read(
        spark,
        table_path(data_dir, "conversations"),
        ["conv_id", "turn", "role", "text"],
    )


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)


def _read(spark: SparkSession, path: str, required_columns: list[str]) -> DataFrame:
    df = spark.read.parquet(path)
    require_columns(df, required_columns, path)
    n_cores = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) < n_cores
        and get_size_bytes(spark, path) < n_cores * SMALL_BYTES_PER_CORE
    ):
        return df.repartition(n_cores)
    return df
