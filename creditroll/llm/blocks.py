"""Pack large numbers of small records into compressed blocks for shuffling.

A suffix or an n-gram is smaller than the overhead of a Spark row, and there is one for every few
bytes of a corpus. Each task therefore emits all its records for a bucket as a single row. Records
are NumPy structured arrays. A `text` field must come first and is stored as is. Numeric fields are
split into byte planes, because each byte position has its own distribution, and most are zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from creditroll.llm.arrays import find_runs

BLOCK_SCHEMA = "bucket long, block binary"


def pack(buckets: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Compress records into one row per non-empty bucket, preserving order within each bucket."""
    if (buckets[1:] < buckets[:-1]).any():
        order = np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max())), kind="stable"
        )
        buckets = buckets[order]
        records = records.take(order)
    text_bytes = _text_bytes(records.dtype)
    matrix = records.view(np.uint8).reshape(-1, records.itemsize)
    is_stored = np.bitwise_or.reduce(matrix[:, text_bytes:], axis=0) > 0
    stored_cols = text_bytes + np.flatnonzero(is_stored)

    # Only text is repetitive enough to benefit from a higher compression level.
    compressor = zstandard.ZstdCompressor(level=3 if text_bytes else 1)
    starts, lengths = find_runs(buckets)
    blocks = []
    for rows in map(slice, starts, starts + lengths):
        planes = np.ascontiguousarray(matrix[rows, stored_cols].T)
        parts = [matrix[rows, :text_bytes].tobytes(), *planes]
        stream = compressor.compressobj(size=sum(map(len, parts)))
        body = [
            stream.compress(p) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for p in parts
        ]
        blocks.append(b"".join([np.packbits(is_stored), *body, stream.flush()]))
    return pa.record_batch(
        {
            "bucket": pa.array(buckets[starts], pa.int64()),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def unpack(blocks: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> Iterator[np.ndarray]:
    """Decompress each block and yield its records as a structured array."""
    text_bytes = _text_bytes(dtype)
    header_bytes = -(-(dtype.itemsize - text_bytes) // 8)
    decompressor = zstandard.ZstdDecompressor()
    for block in blocks:
        block = np.frombuffer(block.as_buffer(), np.uint8)
        stored_cols = text_bytes + np.flatnonzero(np.unpackbits(block[:header_bytes]))
        body = np.frombuffer(decompressor.decompress(block[header_bytes:]), np.uint8)
        count = len(body) // (text_bytes + len(stored_cols))
        matrix = np.zeros((count, dtype.itemsize), np.uint8)
        matrix[:, :text_bytes] = body[: count * text_bytes].reshape(count, text_bytes)
        matrix[:, stored_cols] = (
            body[count * text_bytes :].reshape(len(stored_cols), count).T
        )
        yield matrix.ravel().view(dtype)


def _text_bytes(dtype: np.dtype) -> int:
    return dtype["text"].itemsize if "text" in dtype.names else 0
