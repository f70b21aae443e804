import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_rows(small_dir):
    """Return the `(doc_id, text)` rows of the smallest corpus."""
    table = pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
    return [tuple(row.values()) for row in table.to_pylist()]
