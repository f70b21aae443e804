"""Helpers for running Python UDFs on size-bounded chunks of Arrow data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from creditroll.llm.arrays import slice_by_size

# Maximum chunk size, exceeded only by a single oversized value. Working memory is tens of times
# this size.
PIECE_BYTES = 5 * 2**20
_BYTES_PER_ROW = 16

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one chunk, unless the session already sets a limit.

    Spark keeps several off-heap copies of each batch, and the default limit is 64 MB.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "4m")


def chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Return chunk slices for numeric lists or non-null strings/binaries, keeping values whole."""
    if pa.types.is_list(values.type):
        sizes = 4 * pc.list_value_length(values).fill_null(0).to_numpy()
    else:
        sizes = pc.binary_length(values).to_numpy()
    return slice_by_size(sizes + _BYTES_PER_ROW, PIECE_BYTES)


def pieces(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    return (
        batch[chunk_slice] for batch in batches for chunk_slice in chunk_slices(batch)
    )


def make_batch_udf(
    make_chunk_fn: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that calls `make_chunk_fn` once per task and applies the result per chunk."""
    configure_arrow_batch_size(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(make_chunk_fn(), pieces(batches))
        # The Python worker outlives the task, and Arrow's pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, return_type)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as Python tuples, converting one batch at a time."""
    for batch in batches:
        yield from zip(*[values.to_pylist() for values in batch.columns], strict=True)


def rows_to_batches(
    rows: Iterable[Sequence], schema: pa.Schema, size_fn: Callable[[Sequence], int]
) -> Iterator[pa.RecordBatch]:
    """Group rows into batches of about `PIECE_BYTES`.

    `size_fn` returns the size in bytes of a row's large values.
    """

    def to_batch(buffer: list[Sequence]) -> pa.RecordBatch:
        columns = map(pa.array, zip(*buffer, strict=True), schema.types)
        return pa.record_batch(list(columns), schema=schema)

    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += size_fn(row) + _BYTES_PER_ROW * len(row)
        if buffer_bytes >= PIECE_BYTES:
            yield to_batch(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield to_batch(buffer)
