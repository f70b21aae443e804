"""Read-only lookup tables from 64-bit hashes to integer rows, backed by memory-mapped sorted arrays.

A table is a directory of shard files, partitioned by hash modulo the shard count. Lookups read only
the pages they touch, and those pages are shared by all workers on a machine. Shards in remote
storage are memory-mapped from a size-limited local cache.
"""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
from pyspark import SparkFiles

from creditroll.llm.arrays import sort_by_prefix, find_runs, search_hashes

# Maximum shards a task keeps memory-mapped per table. Well below typical OS limits.
MAPPED_SHARDS = 8192

# Per-executor cache limit for remote shards. Once it is reached, other shards are read on demand.
CACHE_BYTES = 16 * 2**30


@dataclass(frozen=True)
class Shard:
    """Sorted `keys` and the `rows` they map to.

    If `row_bits` is nonzero, rows are deduplicated and the low bits of each key hold its row index.
    Each entry then takes eight bytes and retains about 50 hash bits, in addition to those that
    selected the shard. Otherwise, keys are full hashes and there is one row per key.
    """

    keys: np.ndarray
    rows: np.ndarray
    row_bits: int
    is_mapped: bool

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row for each hash, or zeros if the hash is not in the shard."""
        if not len(self.keys):
            return np.zeros((len(hashes), self.rows.shape[1]), np.int64)
        lookup_keys = hashes >> self.row_bits << self.row_bits
        positions = search_hashes(self.keys, lookup_keys)
        diff_bits = self.keys.take(positions, mode="clip") ^ lookup_keys
        row_indices = diff_bits.view(np.int64) if self.row_bits else positions
        rows = self.rows.take(row_indices, axis=0, mode="clip")
        rows[diff_bits >> self.row_bits != 0] = 0
        return rows


@dataclass(frozen=True)
class ShardedHashTable:
    """A table stored as `shards` files under `uri`, with `width` integers per row."""

    uri: str
    shards: int
    width: int

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) % self.shards

    def by_shard(self, hashes: np.ndarray, secondary_keys: np.ndarray) -> np.ndarray:
        """Build sort keys that order hashes by shard, then by the high bits of `secondary_keys`."""
        shard_bits = self.shards.bit_length()
        return (
            self.shard_of(hashes).view(np.uint64) << 64 - shard_bits
            | secondary_keys >> shard_bits
        )

    def write(
        self, number: int, hashes: np.ndarray, rows: np.ndarray, share_rows: bool
    ) -> None:
        """Write a shard atomically so that its task can be retried safely."""
        if share_rows:
            row_indices = (
                pa.array(hash_rows(rows)).dictionary_encode().indices.to_numpy()
            )
            unique_indices = np.zeros(row_indices.max(initial=-1) + 1, np.int64)
            unique_indices[row_indices] = np.arange(len(rows))
            rows = rows[unique_indices]
            row_bits = len(unique_indices).bit_length()
            keys = np.sort(
                hashes >> row_bits << row_bits | row_indices.astype(np.uint64)
            )
        else:
            order = np.argsort(hashes)
            keys = hashes[order]
            rows = rows[order]
            row_bits = 0
        file_system, path = self._locate(number)
        file_system.create_dir(path.rpartition("/")[0])
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            for part in (np.array([len(keys), row_bits]), keys, rows):
                stream.write(part.astype("<i8").tobytes())
        file_system.move(temp_path, path)

    def open(self, number: int) -> Shard:
        """Memory-map a shard, or read it into memory if it is remote and the cache is full."""
        file_system, path = self._locate(number)
        local_path = self._mappable_path(file_system, path)
        with (
            pa.memory_map(local_path)
            if local_path
            else file_system.open_input_file(path)
        ) as source:
            data = np.frombuffer(source.read_buffer(), "<i8")
        num_keys, row_bits = data[:2].tolist()
        keys = data[2 : 2 + num_keys]
        rows = data[2 + num_keys :]
        return Shard(
            keys.view("<u8"), rows.reshape(-1, self.width), row_bits, bool(local_path)
        )

    def reader(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that looks up rows by hash, with zeros for missing hashes."""
        mapped_shards: dict[int, Shard] = {}

        def open_shard(number: int) -> Shard:
            shard = mapped_shards.get(number) or self.open(number)
            if shard.is_mapped and len(mapped_shards) < MAPPED_SHARDS:
                mapped_shards[number] = shard
            return shard

        def lookup(hashes: np.ndarray) -> np.ndarray:
            # Sort by shard, then by hash, so that each file is read sequentially.
            order, _ = sort_by_prefix(self.by_shard(hashes, hashes))
            hashes = hashes[order]
            run_starts, run_lengths = find_runs(hashes)
            unique_hashes = hashes[run_starts]
            shard_ids = self.shard_of(unique_hashes)
            rows = np.empty((len(unique_hashes), self.width), np.int64)
            for start, count in zip(*find_runs(shard_ids), strict=True):
                shard_slice = slice(start, start + count)
                rows[shard_slice] = open_shard(int(shard_ids[start])).find(
                    unique_hashes[shard_slice]
                )
            inverse_indices = np.empty_like(order)
            inverse_indices[order] = np.repeat(
                np.arange(len(unique_hashes)), run_lengths
            )
            return rows.take(inverse_indices, axis=0)

        return lookup

    def _locate(self, number: int) -> tuple[pafs.FileSystem, str]:
        file_system, directory = pafs.FileSystem.from_uri(
            self.uri.replace("s3a://", "s3://", 1)
        )
        return file_system, f"{directory}/shard-{number:08d}"

    def _mappable_path(self, file_system: pafs.FileSystem, path: str) -> str | None:
        """Return a local path to the file, caching remote files in the executor's SparkFiles directory.

        The cache is disposable: a replacement executor downloads the file again. Once the cache
        reaches `CACHE_BYTES`, this returns None for uncached files. There is no eviction, because
        lookups scan all shards in order and would evict each one before its next use.
        """
        if isinstance(file_system, pafs.LocalFileSystem):
            return path
        cache_dir = Path(SparkFiles.getRootDirectory()).absolute() / "hash-arrays"
        cached_path = cache_dir / xxhash.xxh128_hexdigest(f"{self.uri} {path}".encode())
        if not cached_path.exists():
            cache_dir.mkdir(exist_ok=True)
            if sum(file.stat().st_size for file in cache_dir.iterdir()) >= CACHE_BYTES:
                return None
            temp_path = f"{cache_dir}.{uuid.uuid4().hex}"
            pafs.copy_files(path, temp_path, source_filesystem=file_system)
            os.replace(temp_path, cached_path)
        return str(cached_path)


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each sequence hash with one more integer, using SplitMix64 mixing."""
    mixed = (values + 1).view(np.uint64)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed += hashes
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 31
    return mixed


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hash each row of an integer matrix."""
    return functools.reduce(extend_hashes, rows.T, np.zeros(len(rows), np.uint64))
