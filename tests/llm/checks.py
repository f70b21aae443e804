"""Shared assertions and test data helpers for the corpus tests."""

import hashlib
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.compare import physical_plan


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def _to_tuples(value):
    return tuple(map(_to_tuples, value)) if isinstance(value, (list, tuple)) else value


def assert_rows(df, expected):
    """Assert that the rows equal `expected` in any order; arrays and structs compare as tuples."""
    assert Counter(map(_to_tuples, df.collect())) == Counter(map(_to_tuples, expected))


def assert_plan_lacks(df, pattern):
    assert not re.search(pattern, physical_plan(df))


def write_corpus(data_dir, documents, benchmark_items=()):
    """Write documents `(doc_id, text)` and benchmark items `(item_id, text)` to `data_dir`."""

    def build_columns(id_col, rows):
        ids = [row_id for row_id, _ in rows]
        texts = [text for _, text in rows]
        return {id_col: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}

    labels = pa.array(
        [("a", "b", None)[i % 3] for i in range(len(documents))], pa.string()
    )
    n_chars = pa.array(
        [text and len(text) or None for _, text in documents], pa.int64()
    )
    metadata = {"lang": labels, "source": labels, "n_chars": n_chars}
    pq.write_table(
        pa.table(build_columns("doc_id", documents) | metadata),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table(build_columns("item_id", benchmark_items)),
        data_dir / "benchmark.parquet",
    )
    empty_labels = dict.fromkeys(["doc_id", "toxic"], pa.array([], pa.int64()))
    pq.write_table(pa.table(empty_labels), data_dir / "labels.parquet")
    return str(data_dir)


def fetch_sql_rows(sql, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
            )
        return connection.execute(sql).fetchall()
