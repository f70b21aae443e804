"""Vectorized byte-pair encoding (BPE) merges, applied in rounds to a ragged array of sequences.

The sequences are concatenated. In each round, every sequence merges its lowest-rank pair, taking
the leftmost on ties. Sequences with no remaining merges are dropped from the array.

The cost is quadratic in sequence length, so sequences are split into overlapping windows; nearly
all fit in one. Windows are spliced where both have the same token at the same position. This is
exact: a token sequence is the encoding of its text if every adjacent pair of tokens is the encoding
of that pair's text.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import lru_cache

import numpy as np

from creditroll.llm.arrays import slice_by_size, concat_ranges, start_offsets

# Sentinel for a symbol that has been merged into the preceding token.
ABSORBED = -1

WINDOW_SYMBOLS = 96
WINDOW_STRIDE = 64

# Limit the batch size so that each round's arrays fit in the CPU cache.
_SYMBOLS_PER_BATCH = 2**17

_SLOT_BITS = 19
_COLLISION_SLOT = -1
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# A rule packs the merge rank into its high 32 bits and the merged symbol into its low 32 bits.
_LOW_32_MASK = 2**32 - 1
_NO_MERGE = 2**62


class PairMerger:
    """Applies BPE merge rules to batches of symbol sequences.

    `merges` maps a symbol pair to `(rank, merged symbol)`, and lower ranks are applied first. All
    symbol ids must be less than `sentinel_id`, which never merges.
    """

    def __init__(
        self, merges: Mapping[tuple[int, int], tuple[int, int]], sentinel_id: int
    ):
        self.inert = sentinel_id
        table = sorted(
            (a << 32 | b, rank << 32 | new_symbol)
            for (a, b), (rank, new_symbol) in merges.items()
        )
        table.append((sentinel_id << 32 | sentinel_id, _NO_MERGE))
        self._pairs, self._rules = np.ascontiguousarray(np.array(table, np.int64).T)
        slots = _hash_to_slots(self._pairs)
        self._rows = np.zeros(2**_SLOT_BITS, np.int32)
        self._rows[slots] = np.arange(len(slots))
        self._rows[np.flatnonzero(np.bincount(slots) > 1)] = _COLLISION_SLOT

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges to concatenated sequences, placing each token at its first symbol's index."""
        window_counts = 1 + np.maximum(
            0, -(-(lengths - WINDOW_SYMBOLS) // WINDOW_STRIDE)
        )
        offsets = WINDOW_STRIDE * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        starts = np.repeat(start_offsets(lengths), window_counts) + offsets
        sizes = np.minimum(np.repeat(lengths, window_counts) - offsets, WINDOW_SYMBOLS)

        @lru_cache(maxsize=4096)
        def merge_window(window_bytes: bytes) -> np.ndarray:
            window_symbols = np.frombuffer(window_bytes, symbols.dtype)
            return self._in_rounds(window_symbols, np.array([len(window_symbols)]))

        merged = np.full_like(symbols, ABSORBED)
        for batch in slice_by_size(sizes, _SYMBOLS_PER_BATCH):
            positions = concat_ranges(starts[batch], sizes[batch])
            is_first = offsets[batch] == 0
            tokens = self._in_rounds(symbols[positions], sizes[batch])
            in_first_window = np.repeat(is_first, sizes[batch])
            merged[positions[in_first_window]] = tokens[in_first_window]
            windows = np.stack(
                [
                    starts[batch],
                    offsets[batch],
                    sizes[batch],
                    start_offsets(sizes[batch]),
                ]
            )
            for start, offset, size, batch_offset in windows.T[~is_first].tolist():
                prefix = slice(start - offset, start + size)
                _splice(
                    merged[prefix],
                    symbols[prefix],
                    tokens[batch_offset : batch_offset + size],
                    merge_window,
                )
        return merged

    def _in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        merged = symbols.copy()
        ends = np.cumsum(lengths)
        sizes = lengths + 1
        positions = np.insert(np.arange(len(symbols), dtype=np.int32), ends, 0)
        symbols = np.insert(symbols, ends, self.inert)
        rules = self._rules_for(symbols, np.roll(symbols, -1))
        indices = np.arange(len(rules))
        while sizes.size:
            rank_keys = rules & ~_LOW_32_MASK | indices[: len(rules)]
            min_keys = np.minimum.reduceat(rank_keys, start_offsets(sizes))
            has_merge = min_keys < _NO_MERGE
            merge_indices = min_keys[has_merge] & _LOW_32_MASK
            symbols[merge_indices] = new_symbols = rules[merge_indices] & _LOW_32_MASK
            merged[positions[merge_indices]], merged[positions[merge_indices + 1]] = (
                new_symbols,
                ABSORBED,
            )
            rules[merge_indices - 1] = self._rules_for(
                symbols[merge_indices - 1], new_symbols
            )
            rules[merge_indices] = self._rules_for(
                new_symbols, symbols[merge_indices + 2]
            )
            is_active = np.repeat(has_merge, sizes)
            is_active[merge_indices + 1] = False
            active_indices = np.flatnonzero(is_active)
            symbols = symbols[active_indices]
            rules = rules[active_indices]
            positions = positions[active_indices]
            sizes = sizes[has_merge] - 1
        return merged

    def _rules_for(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rule by hash, falling back to binary search on collisions."""
        pairs = left.astype(np.int64) << 32 | right
        rows = self._rows[_hash_to_slots(pairs)].astype(np.int64)
        collisions = np.flatnonzero(rows == _COLLISION_SLOT)
        rows[collisions] = np.searchsorted(self._pairs, pairs[collisions])
        return np.where(self._pairs[rows] == pairs, self._rules[rows], _NO_MERGE)


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - _SLOT_BITS)).view(
        np.int64
    )


def _splice(
    merged: np.ndarray,
    symbols: np.ndarray,
    window: np.ndarray,
    merge_window: Callable[[bytes], np.ndarray],
) -> None:
    """Splice the tokens of `window` into the end of `merged`, in place, at the first shared token.

    In a repeating pattern their token boundaries can be misaligned. In that case, backtrack to an
    earlier token and re-merge the window from there.
    """
    start = len(merged) - len(window)
    backtrack_step = 1
    while start > 0:
        matches = np.flatnonzero((window == merged[start:]) & (window != ABSORBED))
        if matches.size:
            start = start + matches[0]
            window = window[matches[0] :]
            break
        start = max(start - backtrack_step, 0)
        backtrack_step = 4 * backtrack_step
        while merged[start] == ABSORBED:
            start -= 1
        window = merge_window(symbols[start:].tobytes())
    merged[start:] = window
