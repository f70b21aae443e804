"""Blocks of integer vectors, dictionary-encoded per dimension.

Quantised components have far fewer distinct values than a block has rows. The squared difference
between each distinct value and every codebook entry is therefore precomputed once, and the distances
for all rows are obtained by gathering and summing rows of these lookup tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

VALUE_TYPE = np.dtype("<i4")
CODE_TYPE = np.dtype("<u2")

# Maximum rows per block, so that dictionary codes fit in `CODE_TYPE`.
MAX_ROWS = 2**16

# Distances are accumulated in batches of this many rows to keep them in the CPU cache.
_ROWS_PER_BATCH = 2048


class ValueDictionaries(NamedTuple):
    """Stores each dimension's distinct `values`, and each row's index into them in `codes`."""

    n_rows: int
    values: Sequence[np.ndarray]
    codes: Sequence[np.ndarray]

    @classmethod
    def of(cls, vectors: np.ndarray) -> ValueDictionaries:
        """Dictionary-encode a matrix of at most `MAX_ROWS` vectors, one per row."""
        dimensions = np.ascontiguousarray(vectors.T, VALUE_TYPE)
        encoded = [
            pa.array(components).dictionary_encode() for components in dimensions
        ]
        return cls(
            len(vectors),
            [array.dictionary.to_numpy() for array in encoded],
            [array.indices.to_numpy().astype(CODE_TYPE) for array in encoded],
        )

    @classmethod
    def from_row(
        cls, n_rows: int, values: list[bytes], codes: list[bytes]
    ) -> ValueDictionaries:
        return cls(
            n_rows,
            [np.frombuffer(buffer, VALUE_TYPE) for buffer in values],
            [np.frombuffer(buffer, CODE_TYPE) for buffer in codes],
        )

    def to_row(self) -> tuple[int, list[bytes], list[bytes]]:
        return (
            self.n_rows,
            [v.tobytes() for v in self.values],
            [c.tobytes() for c in self.codes],
        )

    def nearest(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's nearest codebook index (lowest on ties) and its squared distance."""
        lookup_tables = [
            (values[:, None].astype(np.int64) - components) ** 2
            for values, components in zip(self.values, codebook.T, strict=True)
        ]
        nearest_indices, min_distances = np.empty((2, self.n_rows), np.int64)
        for start in range(0, self.n_rows, _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            distances = np.zeros((len(nearest_indices[batch]), len(codebook)), np.int64)
            for table, codes in zip(lookup_tables, self.codes, strict=True):
                distances += table.take(codes[batch], axis=0)
            nearest_indices[batch] = distances.argmin(axis=1)
            min_distances[batch] = distances[
                np.arange(len(distances)), nearest_indices[batch]
            ]
        return nearest_indices, min_distances

    def sums_by(self, group_ids: np.ndarray, n_groups: int) -> np.ndarray:
        """Sum the vectors by group, one row per group. Per-block sums are exact in float64."""
        sums = np.empty((n_groups, len(self.values)), np.int64)
        for dimension, (values, codes) in enumerate(
            zip(self.values, self.codes, strict=True)
        ):
            sums[:, dimension] = np.bincount(group_ids, values.take(codes), n_groups)
        return sums
