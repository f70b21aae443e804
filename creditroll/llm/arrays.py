"""NumPy helpers for ragged arrays: variable-length sequences stored in one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each integer sequence, or 0 for an empty one."""
    prefix_sums = np.cumulative_sum(values, dtype=np.int64, include_initial=True)
    return np.diff(prefix_sums[np.cumulative_sum(lengths, include_initial=True)])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal values (or equal rows, for a matrix)."""
    differs = values[1:] != values[:-1]
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = differs if differs.ndim == 1 else differs.any(axis=1)
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def sort_by_prefix(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort uint64 keys by their high bits, returning the sort indices and sorted prefixes.

    Each key's index replaces its low bits, because `sort` is several times faster than `argsort`.
    """
    index_bits = len(keys).bit_length()
    packed = keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & 2**index_bits - 1).view(np.int64), packed >> index_bits


def group_hashes(hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key prefix with equal hashes adjacent, returning the indices and reordered hashes.

    Equal hashes must have equal keys.
    """
    order, prefixes = sort_by_prefix(keys)
    hashes = hashes[order]
    collisions = np.unique(
        prefixes[1:][(prefixes[1:] == prefixes[:-1]) & (hashes[1:] != hashes[:-1])]
    )
    starts = np.searchsorted(prefixes, collisions)
    indices = concat_ranges(
        starts, np.searchsorted(prefixes, collisions, side="right") - starts
    )
    source_indices = indices[np.lexsort((hashes[indices], prefixes[indices]))]
    order[indices], hashes[indices] = order[source_indices], hashes[source_indices]
    return order, hashes


def search_hashes(hashes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Like `np.searchsorted` on a non-empty, sorted uint64 hash array, but touches fewer pages.

    Hashes are uniformly distributed, so a few interpolation search steps get close to each target
    and a short binary search locates it. Rare misses fall back to a full binary search.
    """
    density = len(hashes) / 2**64
    float_targets = targets.astype(np.float64)
    estimates = float_targets * density
    for _ in range(3):
        estimates += (
            float_targets - hashes.take(estimates.astype(np.int64), mode="clip")
        ) * density
    low = estimates.astype(np.int64) - 8
    for step in (8, 4, 2, 1):
        low += step * (hashes.take(low + step, mode="clip") < targets)
    indices = low + 1
    missed = (hashes.take(low, mode="clip") >= targets) | (
        hashes.take(indices, mode="clip") < targets
    )
    indices[missed] = np.searchsorted(hashes, targets[missed])
    return indices


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`. An oversized item gets its own."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        max_end = ends[start] - sizes[start] + max_size
        stop = max(int(np.searchsorted(ends, max_end, side="right")), start + 1)
        yield slice(start, stop)
        start = stop


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of an Arrow string array and its n + 1 offsets."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
