"""Per-task operations on a sparse suffix array: selecting, sorting and comparing suffixes.

A *window* is the first `length` bytes of a suffix, which alone determine whether it is a duplicate.
Sorting every window would shuffle fifty times the corpus size. Instead, each window selects an
*anchor* in its first half based only on its content (the mod-minimizer of Groot Koerkamp and
Pibiri, 2024). Adjacent windows usually share an anchor, so one record, the suffix at the anchor plus
the bytes just before it, represents all of them. Identical windows select the same anchor, so their
records share a key prefix, the *lead*, and sort together. No duplicates are missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from creditroll.llm.arrays import concat_ranges, find_runs, start_offsets

_HASHED_BYTES = 5
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_WINDOWS_PER_STEP = 2**16


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows lexicographically (Bentley and Sedgewick, 1997).

    Each partition is split three ways around a pivot on its current column, and only the equal
    partition advances to the next column. All partitions at one recursion level are split together.
    """
    n_rows, n_cols = keys.shape
    column_major = keys.T.ravel()
    rng = np.random.default_rng(0)
    order = np.empty(n_rows, np.int64)
    # Index into `column_major` of each unsorted row's current value, grouped by partition.
    cursors = np.arange(n_rows)
    output_starts, sizes, depths = np.array([[0], [n_rows], [0]])
    while cursors.size:
        starts, current = start_offsets(sizes), column_major[cursors]
        pivots = np.repeat(current[starts + rng.integers(sizes)], sizes)
        is_less, is_equal = current < pivots, current == pivots
        n_less, n_equal = (
            np.add.reduceat(mask, starts, dtype=np.int64)
            for mask in (is_less, is_equal)
        )
        less, equal, greater = map(
            cursors.compress, (is_less, is_equal, ~(is_less | is_equal))
        )
        cursors = np.concatenate([less, equal + n_rows, greater])
        output_starts = np.concatenate(
            [output_starts, output_starts + n_less, output_starts + n_less + n_equal]
        )
        sizes = np.concatenate([n_less, n_equal, sizes - n_less - n_equal])
        depths = np.concatenate([depths, depths + 1, depths])

        is_active = (sizes > 1) & (depths < n_cols)
        is_active_row = np.repeat(is_active, sizes)
        order[concat_ranges(output_starts[~is_active], sizes[~is_active])] = (
            cursors[~is_active_row] % n_rows
        )
        cursors = cursors[is_active_row]
        output_starts = output_starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
    return order


class SuffixRecords:
    """Builds and compares the records that represent windows of `length` bytes.

    A record's `text` starts `reach` bytes before byte offset `anchor` in its document. Its windows
    start at offsets `first` through `last` within `text`, and bytes outside them are zeroed.
    """

    def __init__(self, length: int):
        self.length = length
        self.hashed = min(_HASHED_BYTES, length)
        self.reach = (length - self.hashed) // 2
        self.lead = length - self.reach
        self.dtype = np.dtype(
            [
                ("text", "u1", (self.reach + length,)),
                ("doc_id", "<i8"),
                ("version", "<i8"),
                ("anchor", "<i4"),
                ("first", "<i2"),
                ("last", "<i2"),
            ]
        )

    def of_texts(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        doc_id: np.ndarray,
        version: np.ndarray,
        origin: np.ndarray | int = 0,
    ) -> Iterator[np.ndarray]:
        """Yield batches of records covering every window of the texts concatenated in `data`.

        If the texts are excerpts, `origin` gives their start offsets within their documents.
        """
        document_starts = offsets[:-1] - origin
        padded = np.pad(data, (self.reach, self.length + 8))
        texts = sliding_window_view(padded, self.reach + self.length)
        positions = np.arange(self.reach + self.length, dtype=np.int16)
        is_window_start = np.ones(len(data), bool)
        tail_lengths = np.minimum(np.diff(offsets), self.length - 1)
        is_window_start[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False

        for chunk_start in range(0, len(data), _WINDOWS_PER_STEP):
            chunk_mask = is_window_start[chunk_start : chunk_start + _WINDOWS_PER_STEP]
            window_starts = chunk_start + np.flatnonzero(chunk_mask)
            anchors = (
                chunk_start
                + self._anchors(padded[self.reach + chunk_start :], len(chunk_mask))[
                    chunk_mask
                ]
            )
            run_starts, run_lengths = find_runs(anchors)
            anchors = anchors[run_starts]
            text_indices = np.searchsorted(offsets, anchors, side="right") - 1

            records = np.empty(len(anchors), self.dtype)
            records["doc_id"], records["version"] = (
                doc_id[text_indices],
                version[text_indices],
            )
            records["anchor"] = anchors - document_starts[text_indices]
            records["first"] = window_starts[run_starts] - anchors + self.reach
            records["last"] = records["first"] + run_lengths - 1
            first = records["first"][:, None]
            last = records["last"][:, None]
            records["text"] = texts[anchors] * (
                (positions >= first) & (positions < last + self.length)
            )
            yield records

    def range_keys(self, records: np.ndarray) -> np.ndarray:
        """Return binary range-partitioning keys: the lead, then id and anchor to split hot leads."""
        keys = np.empty(
            len(records), [("lead", "u1", (self.lead,)), ("id", ">i8"), ("at", ">i4")]
        )
        keys["lead"] = records["text"][:, self.reach : self.length]
        keys["id"], keys["at"] = records["doc_id"], records["anchor"]
        return keys.view(f"S{keys.itemsize}")

    def repeats(self, records: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
        """Sort a bucket and yield, as columns, the spans that also occur in it under a smaller id.

        The first and last leads may continue in other buckets. The earliest local occurrences of
        their windows are also yielded, with their bytes in `window`, for cross-bucket comparison.
        """
        keys = self._sort_keys(records)
        order = multikey_quicksort(keys)
        keys = keys[order]

        is_duplicate = _has_earlier_duplicate(keys, records["doc_id"][order])
        duplicates = records.take(order[is_duplicate])
        yield self._spans(duplicates, duplicates["first"], duplicates["last"])

        # Non-identical records with the same lead may still share some of their windows.
        _, group_sizes = find_runs(keys[~is_duplicate, : -(-self.lead // 8)])
        group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
        on_boundary = (group_ids == 0) | (group_ids == len(group_sizes) - 1)
        is_candidate = on_boundary | (group_sizes[group_ids] > 1)
        yield from self._repeated_windows(
            records.take(order[~is_duplicate][is_candidate]), on_boundary[is_candidate]
        )

    def _sort_keys(self, records: np.ndarray) -> np.ndarray:
        """Build sort keys from the lead, followed by the remaining text and the window bounds."""
        text = records["text"]
        padding = np.zeros((len(records), -self.lead % 8), np.uint8)
        window_bounds = np.stack([records["first"], records["last"]], axis=1).view(
            np.uint8
        )
        before, lead, after = np.hsplit(text, [self.reach, self.length])
        return np.asfortranarray(
            _to_sort_keys(lead, padding, after, before, window_bounds)
        )

    def _repeated_windows(
        self, records: np.ndarray, on_boundary: np.ndarray
    ) -> Iterator[dict[str, np.ndarray]]:
        # Identical windows have the same offset from their anchors.
        for start in range(self.reach + 1):
            rows = np.flatnonzero(
                (records["first"] <= start) & (start <= records["last"])
            )
            windows = records["text"][:, start : start + self.length]
            keys = _to_sort_keys(windows[rows])
            order = multikey_quicksort(keys)
            rows = rows[order]
            is_duplicate = _has_earlier_duplicate(keys[order], records["doc_id"][rows])
            yield self._spans(records[rows[is_duplicate]], start, start)
            boundary_rows = rows[~is_duplicate & on_boundary[rows]]
            _, group_sizes = find_runs(keys[order])
            group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)[
                ~is_duplicate & on_boundary[rows]
            ]
            first_indices, spans = self._joined_spans(
                records[boundary_rows], start, start, group_ids
            )
            yield spans | {"window": windows[boundary_rows[first_indices]]}

    def _spans(
        self, records: np.ndarray, first: np.ndarray | int, last: np.ndarray | int
    ) -> dict[str, np.ndarray]:
        return self._joined_spans(
            records, first, last, np.zeros(len(records), np.int64)
        )[1]

    def _joined_spans(
        self,
        records: np.ndarray,
        first: np.ndarray | int,
        last: np.ndarray | int,
        group_ids: np.ndarray,
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Merge overlapping or adjacent window spans within the same text and group.

        A run of one repeated byte has a record at every position, and these merge into one span.
        Returns the index of each merged span's first record, and the spans as columns.
        """
        origin = records["anchor"].astype(np.int64) - self.reach
        group_keys = np.stack([group_ids, records["doc_id"], records["version"]])
        order = np.lexsort([origin + first, *group_keys])
        _, group_sizes = find_runs(group_keys.T[order])
        # Shift the groups into disjoint ranges so that one running maximum works for all of them.
        shift = np.repeat(np.arange(len(group_sizes)) << 32, group_sizes)
        starts = (origin + first)[order]
        max_stops = np.maximum.accumulate((origin + last + self.length)[order] + shift)
        run_starts, run_lengths = find_runs(
            np.cumsum(starts + shift > np.roll(max_stops, 1))
        )
        return order[run_starts], {
            "doc_id": group_keys[1, order[run_starts]],
            "version": group_keys[2, order[run_starts]],
            "start": starts[run_starts].astype(np.int32),
            "stop": (max_stops - shift)[run_starts + run_lengths - 1].astype(np.int32),
        }

    def _anchors(self, data: np.ndarray, n_windows: int) -> np.ndarray:
        """Return the anchor position of each of the first `n_windows` windows."""
        ngrams_per_window = self.length - self.hashed + 1
        ngrams = np.ndarray(n_windows + ngrams_per_window - 1, "<u8", data, strides=1)
        hashes = (ngrams << np.uint64(64 - 8 * self.hashed)) * _GOLDEN_RATIO
        rolling_min = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
        n_covered = 1
        while n_covered < ngrams_per_window:
            shift = min(n_covered, ngrams_per_window - n_covered)
            rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
            n_covered += shift
        min_positions = (rolling_min & _LOW_32_MASK).view(np.int64)
        return min_positions - (self.reach + 1) * (
            min_positions - np.arange(n_windows) > self.reach
        )


def _to_sort_keys(*parts: np.ndarray) -> np.ndarray:
    """Pack rows of bytes into rows of 64-bit integers with the same sort order."""
    padding = np.zeros(
        (len(parts[0]), -sum(part.shape[1] for part in parts) % 8), np.uint8
    )
    return (
        np.ascontiguousarray(np.hstack([*parts, padding]))
        .view("<u8")
        .byteswap(inplace=True)
    )


def _has_earlier_duplicate(sorted_keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose key also occurs with a smaller document id."""
    run_starts, run_lengths = find_runs(sorted_keys)
    return doc_ids > np.repeat(np.minimum.reduceat(doc_ids, run_starts), run_lengths)
