"""Pack documents into training sequences with bounded-space best fit (Csirik and Johnson, 2001).

Each task streams its documents through a fixed number of open windows (bins). A document goes into
the fullest window it fits in. If it fits in none, the fullest is emitted and a new one is opened.
Only windows still open at the end of a task are shuffled, then merged using the same policy.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from creditroll.frames import column, nested_literal
from creditroll.llm.arrays import start_offsets
from creditroll.llm.batches import (
    rows_to_batches,
    chunk_slices,
    configure_arrow_batch_size,
    iter_rows,
)
from creditroll.llm.bulk_encoding import BulkEncoder, IdLists
from creditroll.llm.expressions import sanitize_utf8
from creditroll.operators.joins import union_all
from creditroll.scratch import eager_shuffle_cleanup, write_scratch

OPEN_WINDOWS = 256

# Maximum padding fraction of an emitted window. Above it, a document is split to fill the window.
MOST_PADDING = 1 / 128

# Approximate number of upstream tasks whose leftover windows are merged by one task.
MERGE_FAN_IN = 16

TOKEN_TYPE = np.dtype("<u4")

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_WINDOW_SCHEMA = pa.schema(
    {
        "tokens": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
        "is_leftover": pa.bool_(),
        "lane": pa.int32(),
        "serial": pa.int64(),
    }
)


def pack_texts(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    sequence_length: int,
    max_open_windows: int = OPEN_WINDOWS,
    most_padding: float = MOST_PADDING,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize and pack documents in one pass into `(sequence_id, tokens, pieces)` rows.

    `eos_token_id` is appended to each document, so null or empty text yields only that token.
    Sequence ids are consecutive from 0. `tokens` holds up to `sequence_length` unpadded ids of
    `TOKEN_TYPE`. `pieces` lists their sources in order: `(doc_id, start, length, doc_tokens, offset)`.

    A document is split only if it exceeds the sequence length, or to fill a window whose padding
    fraction would otherwise exceed `most_padding`. At most one sequence exceeds that limit.
    Ties between equally full windows go to the one that reached that size first.

    All rows are packed, including those with null or duplicate integer ids. Other columns are
    ignored, and empty input yields no sequences. Which documents share a sequence depends on the
    input partitioning. A task needs memory for its windows plus about 30 times its longest text.
    """
    rows = docs.select(column(doc_id).cast("long"), sanitize_utf8(column(text)))
    policy = _PackingPolicy(sequence_length, max_open_windows, most_padding)
    return _pack(
        rows.toDF("doc_id", "content"),
        BulkEncoder(tokenizer_path),
        eos_token_id,
        policy,
    )


def pack_token_ids(
    docs: DataFrame,
    eos_token_id: int,
    sequence_length: int,
    max_open_windows: int = OPEN_WINDOWS,
    most_padding: float = MOST_PADDING,
    doc_id: str = "doc_id",
    token_ids: str = "token_ids",
) -> DataFrame:
    """Pack already tokenized documents as in `pack_texts`. Null token ids are dropped."""

    def flatten_ids(id_lists: pa.Array) -> IdLists:
        return IdLists(
            id_lists.flatten().to_numpy(), id_lists.value_lengths().to_numpy()
        )

    ids = F.array_compact(F.coalesce(column(token_ids), F.array())).cast("array<long>")
    rows = docs.select(column(doc_id).cast("long"), ids)
    policy = _PackingPolicy(sequence_length, max_open_windows, most_padding)
    return _pack(rows.toDF("doc_id", "content"), flatten_ids, eos_token_id, policy)


def piece_tokens(tokens: Column, piece: Column) -> Column:
    """Return the slice of a sequence's `tokens` that belongs to `piece`."""
    start, length = (TOKEN_TYPE.itemsize * piece[name] for name in ("offset", "length"))
    return F.substring(tokens, start.cast("int") + 1, length.cast("int"))


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass(slots=True)
class _PackingWindow:
    room: int
    pieces: list[_Piece] = field(default_factory=list)

    def take(self, piece: _Piece) -> _Piece:
        """Append as much of the piece as fits and return the remainder."""
        # Copy, because a view would keep the whole batch's ids in memory while the window is open.
        packed_ids = piece.ids[: self.room].copy()
        self.pieces.append(piece._replace(ids=packed_ids))
        self.room -= len(packed_ids)
        return piece._replace(
            start=piece.start + len(packed_ids), ids=piece.ids[len(packed_ids) :]
        )


@dataclass(frozen=True)
class _PackingPolicy:
    capacity: int
    open_windows: int
    most_padding: float

    def __post_init__(self):
        if min(self.capacity, self.open_windows) < 1 or not 0 <= self.most_padding <= 1:
            raise ValueError(
                "Packing needs a window, room for a token, and padding from 0 to 1"
            )

    def is_full(self, window: _PackingWindow) -> bool:
        return window.room <= self.most_padding * self.capacity

    def windows(self, pieces: Iterable[_Piece]) -> Iterator[_PackingWindow]:
        """Yield full windows as they close, then the remaining open windows, fullest first."""
        active_windows = []
        free_space = attrgetter("room")
        for piece in pieces:
            while size := len(piece.ids):
                best_fit_index = bisect_left(active_windows, size, key=free_space)
                if best_fit_index < len(active_windows):
                    window = active_windows.pop(best_fit_index)
                elif size >= self.capacity or len(active_windows) < self.open_windows:
                    window = _PackingWindow(self.capacity)
                elif self.is_full(window := active_windows.pop(0)):
                    yield window
                    window = _PackingWindow(self.capacity)
                piece = window.take(piece)
                if window.room:
                    insort(active_windows, window, key=free_space)
                else:
                    yield window
        yield from active_windows

    def last_windows(self, pieces: Iterable[_Piece]) -> Iterator[_PackingWindow]:
        """Like `windows`, but repack underfilled windows sequentially with a single open window."""
        leftover_pieces = []
        for window in self.windows(pieces):
            if self.is_full(window):
                yield window
            else:
                leftover_pieces += window.pieces
        yield from _PackingPolicy(self.capacity, 1, self.most_padding).windows(
            leftover_pieces
        )


def _pack(
    rows: DataFrame,
    encode: Callable[[pa.Array], IdLists],
    eos_token_id: int,
    policy: _PackingPolicy,
) -> DataFrame:
    def pack_partition(batches):
        windows = policy.windows(_encode_documents(batches, encode, eos_token_id))
        return _windows_to_batches(
            windows, TaskContext.get().partitionId(), policy.is_full
        )

    configure_arrow_batch_size(rows.sparkSession)
    packed = rows.mapInArrow(pack_partition, from_arrow_schema(_WINDOW_SCHEMA))
    finished_dfs = []
    n_finished = 0
    windows_per_lane = MERGE_FAN_IN * policy.open_windows
    with eager_shuffle_cleanup(rows.sparkSession):
        while True:
            materialized = write_scratch(packed)
            counts = materialized.groupBy("is_leftover", "lane").count().collect()
            full_windows, n_full = _numbered(
                materialized, counts, is_leftover=False, first=n_finished
            )
            finished_dfs.append(full_windows.withColumnRenamed("number", "sequence_id"))
            n_finished += n_full
            leftovers, n_leftovers = _numbered(
                materialized, counts, is_leftover=True, first=0
            )
            if not n_leftovers:
                return union_all(finished_dfs)
            grouped = leftovers.withColumn(
                "lane", F.expr(f"number div {windows_per_lane}")
            ).groupBy("lane")
            merge = _merger(policy, is_last=n_leftovers <= windows_per_lane)
            packed = grouped.applyInArrow(merge, from_arrow_schema(_WINDOW_SCHEMA))


def _encode_documents(
    batches: Iterable[pa.RecordBatch],
    encode: Callable[[pa.Array], IdLists],
    eos_token_id: int,
) -> Iterator[_Piece]:
    for batch in batches:
        for chunk in map(batch.__getitem__, chunk_slices(batch["content"])):
            ids, lengths = encode(chunk["content"])
            ids = np.insert(ids.astype(TOKEN_TYPE), np.cumsum(lengths), eos_token_id)
            lengths = lengths + 1
            span_columns = (
                chunk["doc_id"].to_pylist(),
                start_offsets(lengths).tolist(),
                lengths.tolist(),
            )
            for doc_id, start, length in zip(*span_columns, strict=True):
                yield _Piece(doc_id, 0, length, ids[start : start + length])


def _merger(policy: _PackingPolicy, is_last: bool) -> Callable[[pa.Table], pa.Table]:
    """Build a function that repacks one `lane` group of leftovers. The final merge leaves none."""

    def iter_pieces(leftovers: pa.Table) -> Iterator[_Piece]:
        sorted_windows = leftovers.sort_by("number").select(["tokens", "pieces"])
        for tokens, pieces in iter_rows(sorted_windows.to_batches()):
            ids = np.frombuffer(tokens, TOKEN_TYPE)
            for doc_id, start, length, doc_tokens, offset in map(dict.values, pieces):
                yield _Piece(doc_id, start, doc_tokens, ids[offset : offset + length])

    def merge(leftovers):
        windows = (policy.last_windows if is_last else policy.windows)(
            iter_pieces(leftovers)
        )
        lane = leftovers["lane"][0].as_py()
        batches = _windows_to_batches(
            windows, lane, lambda window: is_last or policy.is_full(window)
        )
        return pa.Table.from_batches(batches, _WINDOW_SCHEMA)

    return merge


def _windows_to_batches(
    windows: Iterable[_PackingWindow],
    lane: int,
    is_finished: Callable[[_PackingWindow], bool],
) -> Iterator[pa.RecordBatch]:
    """Serialize to `_WINDOW_SCHEMA`, numbering finished and leftover windows separately from 0."""
    window_counts = Counter()

    def to_row(window: _PackingWindow) -> tuple:
        pieces = []
        offset = 0
        is_leftover = not is_finished(window)
        for doc_id, start, doc_tokens, ids in window.pieces:
            pieces.append((doc_id, start, len(ids), doc_tokens, offset))
            offset += len(ids)
        window_counts[is_leftover] += 1
        tokens = b"".join(piece.ids for piece in window.pieces)
        return tokens, pieces, is_leftover, lane, window_counts[is_leftover] - 1

    return rows_to_batches(
        map(to_row, windows), _WINDOW_SCHEMA, lambda row: len(row[0])
    )


def _numbered(
    packed: DataFrame,
    counts: Iterable[tuple[bool, int, int]],
    is_leftover: bool,
    first: int,
) -> tuple[DataFrame, int]:
    """Return windows matching `is_leftover`, numbered consecutively from `first`, and their count."""
    lane_counts = {
        lane: count
        for leftover_flag, lane, count in counts
        if leftover_flag == is_leftover
    }
    sizes = np.array(
        [lane_counts.get(lane, 0) for lane in range(max(lane_counts, default=0) + 1)]
    )
    lane_offset = nested_literal(
        (first + start_offsets(sizes)).tolist(), "array<long>"
    )[F.col("lane")]
    windows = packed.filter(F.col("is_leftover") == is_leftover)
    numbered = windows.select(
        (lane_offset + F.col("serial")).alias("number"), "tokens", "pieces"
    )
    return numbered, int(sizes.sum())
