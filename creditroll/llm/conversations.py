"""Repair conversation structure: remove blank and duplicate turns, and make roles alternate.

A conversation's rows are shuffled to one task, which finds the minimum-cost edits (see
`edit_lattice`). Oversized conversations are split into segments. Each segment is searched for every
pair of entry and exit states, small per-segment summaries determine the boundary states, and the
segments are then repaired independently. The edits match those of an unsegmented search.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from creditroll.frames import column
from creditroll.llm import edit_lattice as lattice
from creditroll.llm.batches import (
    rows_to_batches,
    configure_arrow_batch_size,
    iter_rows,
)
from creditroll.llm.edit_lattice import EditCosts, RowKind, cheapest_path
from creditroll.llm.expressions import sanitize_utf8
from creditroll.operators.joins import balanced_join, lookup_join
from creditroll.operators.ordering import with_running_totals
from creditroll.scratch import materialize, write_scratch

# A task holds one segment at a time: at most this many rows, and this many bytes plus one row.
SEGMENT_ROWS = 1024
SEGMENT_BYTES = 16 * 2**20

DEFAULT_COSTS = EditCosts()

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"

# Allowed (previous, next) pairs of role initials.
VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}

_MAX_LONG = 2**63 - 1
_COUNT_FIELDS = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
_BOUNDARY_TYPE = (
    "struct<entry: int, goal: int, initial_before: string, turn_before: long>"
)
_SEGMENT_PATHS_TYPE = "array<struct<entry: int, goal: int, cost: long>>"
_SORT_COLUMNS = ["turn", "role", "text"]


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = DEFAULT_COSTS,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Repair each conversation with the minimum-cost sequence of edits.

    Returns `(conv_id, segment, is_whole, *COUNT_COLUMNS, audit, messages)`: one row per
    conversation or, for a very large one, one row per segment, numbered in order.
    `build_repair_report` combines the segments.

    Rows are ordered by turn (nulls first), then by role and text. Only a row's first fault is
    counted: `blank` is whitespace only, `duplicate` repeats the role and text of an earlier row,
    and `truncated` lacks sentence-ending punctuation. `gaps` counts missing turn numbers, capped
    at the maximum long, and `illegal` counts invalid role transitions between adjacent rows. Roles
    are identified by their first letter.

    Blank and duplicate rows are deleted. Other rows are kept, reassigned the expected role, or
    deleted, and empty turns are inserted, to minimize `cost`. `audit` holds the initial of each
    edit, with ties going to the lexicographically smallest string, and `messages` holds the
    resulting `(role, text)` pairs.

    A null role or text is treated as empty, rows with a null id form one conversation, and other
    columns are ignored. Empty input returns no rows. `segment_rows` does not affect the edits.
    """
    if (
        min(costs.rerole, costs.delete, costs.insert, segment_rows) < 1
        or costs.truncated < 0
    ):
        raise ValueError(
            "Edits need positive costs, and a segment needs room for a row"
        )
    rows = turns.select(
        column(conv_id),
        column(turn).cast("long"),
        sanitize_utf8(column(role)),
        sanitize_utf8(column(text)),
    ).toDF("conv_id", *_SORT_COLUMNS)
    configure_arrow_batch_size(turns.sparkSession)

    min_weight = F.lit(SEGMENT_BYTES // segment_rows).cast("long")
    weight = F.greatest(F.octet_length("role") + F.octet_length("text"), min_weight)
    size_flags = rows.groupBy("conv_id").agg(
        (F.sum(weight) > SEGMENT_BYTES).alias("is_large")
    )
    large_convs = materialize(size_flags.filter("is_large"))
    if large_convs.isEmpty():
        return _repair_unsegmented(rows, costs)
    flagged = lookup_join(rows, large_convs, ["conv_id"], "left")
    unsegmented = _repair_unsegmented(flagged.filter("is_large IS NULL"), costs)
    segments = _with_boundaries(
        _with_segments(flagged.filter("is_large"), weight), costs
    )
    return unsegmented.unionByName(_repair(segments, costs, is_whole=False))


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Return one `(conv_id, *COUNT_COLUMNS, audit, repaired_sha256)` row per conversation.

    The digest is computed over the `role:text` lines. Segments are hashed incrementally, so only
    the audit (one letter per edit) grows with conversation size.
    """
    lines = F.transform(
        "messages", lambda msg: F.concat(msg["role"], F.lit(":"), msg["text"])
    )
    rows = repaired.withColumn("transcript", F.array_join(lines, "\n").cast("binary"))
    digest = F.sha2("transcript", 256).alias("repaired_sha256")
    unsegmented = rows.filter("is_whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", digest
    )
    arrow_schema = to_arrow_schema(unsegmented.schema)

    def merge_segments(conv_id, segments: Iterable[tuple]) -> tuple:
        totals, audits, sha256, separator = (
            [0] * len(COUNT_COLUMNS),
            [],
            hashlib.sha256(),
            b"",
        )
        for _, *counts, audit, transcript in segments:
            totals = [
                min(sum(pair), _MAX_LONG) for pair in zip(totals, counts, strict=True)
            ]
            audits.append(audit)
            if transcript:
                sha256.update(separator + transcript)
                separator = b"\n"
        return conv_id, *totals, "".join(audits), sha256.hexdigest()

    def summarize_partition(batches):
        summaries = (
            merge_segments(*group)
            for group in groupby(iter_rows(batches), itemgetter(0))
        )
        return rows_to_batches(summaries, arrow_schema, lambda row: len(row[-2]))

    ordered = rows.filter("NOT is_whole").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "segment")
    segmented = ordered.select("conv_id", *COUNT_COLUMNS, "audit", "transcript")
    return unsegmented.unionByName(
        segmented.mapInArrow(summarize_partition, unsegmented.schema)
    )


class _SegmentBoundary(NamedTuple):
    """A segment's entry and exit states, plus the previous row's role initial and turn number.

    The defaults describe an unsegmented conversation.
    """

    entry: int = lattice.START
    goal: int = lattice.END
    initial_before: str | None = None
    turn_before: int | None = None


class _Segment:
    """Consecutive rows of a conversation, each with its first fault or None."""

    def __init__(self, rows: Iterable[tuple]):
        ids, indices, self.turns, self.roles, self.texts, is_old, bounds = zip(
            *rows, strict=True
        )
        self.key = (ids[0], indices[0])
        self.border = _SegmentBoundary(**bounds[0] or {})
        self.faults = list(self._faults(is_old))
        self.kinds = tuple(
            RowKind(role[:1], fault in (BLANK, DUPLICATE), fault == TRUNCATED)
            for role, fault in zip(self.roles, self.faults, strict=True)
        )

    def counts(self) -> tuple[int, ...]:
        """Return `COUNT_COLUMNS` values except cost, continuing from the previous segment's end."""
        turns = [
            turn for turn in (self.border.turn_before, *self.turns) if turn is not None
        ]
        gaps = turns[-1] - turns[0] + 1 - len(set(turns)) if turns else 0
        initials = [self.border.initial_before, *(kind.initial for kind in self.kinds)]
        transitions = pairwise(initial for initial in initials if initial is not None)
        illegal = sum(pair not in VALID_ROLE_TRANSITIONS for pair in transitions)
        return (
            min(gaps, _MAX_LONG),
            *map(Counter(self.faults).__getitem__, FAULTS),
            illegal,
        )

    def edited(self, audit: str) -> Iterator[tuple[str, str]]:
        state = self.border.entry
        rows = zip(self.roles, self.texts, strict=True)
        for edit in audit:
            role, text = (None, "") if edit == lattice.INSERT else next(rows)
            if edit != lattice.DELETE:
                role = (
                    role if edit == lattice.KEEP else lattice.EXPECTED_TURNS[state][0]
                )
                state = lattice.next_state(state, role[0])
                yield role, text

    def _faults(self, is_old: Sequence[bool]) -> Iterator[str | None]:
        seen = set()
        for role, text, in_earlier_segment in zip(
            self.roles, self.texts, is_old, strict=True
        ):
            if not (last_char := text.rstrip(WHITE_SPACE)[-1:]):
                yield BLANK
            elif in_earlier_segment or (role, text) in seen:
                yield DUPLICATE
            else:
                yield None if last_char in SENTENCE_ENDS else TRUNCATED
            seen.add((role, text))


def _iter_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[_Segment]:
    return (_Segment(rows) for _, rows in groupby(iter_rows(batches), itemgetter(0, 1)))


def _partition_by_segment(rows: DataFrame) -> DataFrame:
    """Select, repartition and sort rows into the layout that `_iter_segments` expects."""
    selected = rows.select("conv_id", "segment", *_SORT_COLUMNS, "is_old", "border")
    partitioned = selected.repartition("conv_id", "segment")
    return partitioned.sortWithinPartitions("conv_id", "segment", *_SORT_COLUMNS)


def _keyed_schema(rows: DataFrame, fields: str) -> StructType:
    conv_id = StructField("conv_id", rows.schema["conv_id"].dataType)
    return StructType([conv_id, *StructType.fromDDL(f"segment long, {fields}")])


def _repair_unsegmented(rows: DataFrame, costs: EditCosts) -> DataFrame:
    segment_defaults = {
        "segment": F.lit(0).cast("long"),
        "is_old": F.lit(False),
        "border": F.lit(None).cast(_BOUNDARY_TYPE),
    }
    return _repair(rows.withColumns(segment_defaults), costs, is_whole=True)


def _repair(rows: DataFrame, costs: EditCosts, is_whole: bool) -> DataFrame:
    messages_field = "messages array<struct<role: string, text: string>>"
    schema = _keyed_schema(rows, f"{_COUNT_FIELDS}, audit string, {messages_field}")
    arrow_schema = to_arrow_schema(schema)

    def repair_partition(batches):
        # Cache the search, since most conversations share one of a few role and fault patterns.
        search = lru_cache(maxsize=1024)(cheapest_path)

        def repair_segment(segment: _Segment) -> tuple:
            cost, audit = search(
                segment.kinds, costs, segment.border.entry, segment.border.goal
            )
            return (
                *segment.key,
                *segment.counts(),
                cost,
                audit,
                list(segment.edited(audit)),
            )

        def row_size(row: tuple) -> int:
            return sum(len(role) + len(text) for role, text in row[-1])

        return rows_to_batches(
            map(repair_segment, _iter_segments(batches)), arrow_schema, row_size
        )

    result = _partition_by_segment(rows).mapInArrow(repair_partition, schema)
    return result.select(
        "conv_id", "segment", F.lit(is_whole).alias("is_whole"), *schema.names[2:]
    )


def _with_segments(rows: DataFrame, weight: Column) -> DataFrame:
    """Add `segment` and `is_old`, which flags a role and text seen in an earlier segment."""
    weighted = rows.withColumns(
        {"weight": weight, "serial": F.monotonically_increasing_id()}
    )
    totals = with_running_totals(
        weighted, ["weight"], [*_SORT_COLUMNS, "serial"], ["conv_id"], 0
    )
    segment = F.expr(f"(weight_so_far - weight) div {SEGMENT_BYTES}").alias("segment")
    message_hash = F.sha2(F.concat(F.sha2("role", 256), "text"), 256).alias("said")
    segmented = write_scratch(
        totals.select("conv_id", segment, message_hash, *_SORT_COLUMNS)
    )
    first_seen = segmented.groupBy("conv_id", "said").agg(
        F.min("segment").alias("first_segment")
    )
    joined = balanced_join(segmented, first_seen, ["conv_id", "said"])
    is_old = (F.col("first_segment") < F.col("segment")).alias("is_old")
    return write_scratch(joined.select("conv_id", "segment", *_SORT_COLUMNS, is_old))


def _with_boundaries(rows: DataFrame, costs: EditCosts) -> DataFrame:
    """Add `border`, each segment's boundary on its conversation's minimum-cost path."""
    fields = f"last_initial string, last_turn long, crossings {_SEGMENT_PATHS_TYPE}"
    summary_schema = _keyed_schema(rows, fields)
    boundary_schema = _keyed_schema(rows, f"border {_BOUNDARY_TYPE}")
    summary_arrow = to_arrow_schema(summary_schema)
    boundary_arrow = to_arrow_schema(boundary_schema)

    def summarize(batches):
        summaries = (
            (
                *segment.key,
                segment.kinds[-1].initial,
                segment.turns[-1],
                _find_segment_paths(segment, costs),
            )
            for segment in _iter_segments(batches)
        )
        return rows_to_batches(summaries, summary_arrow, lambda row: 16 * len(row[-1]))

    def resolve(conversation):
        chosen = _choose_boundaries(conversation.sort_by("segment"))
        return pa.Table.from_batches(
            rows_to_batches(chosen, boundary_arrow, len), boundary_arrow
        )

    partitioned = _partition_by_segment(
        rows.withColumn("border", F.lit(None).cast(_BOUNDARY_TYPE))
    )
    boundaries = (
        partitioned.mapInArrow(summarize, summary_schema)
        .groupBy("conv_id")
        .applyInArrow(resolve, boundary_schema)
    )
    return lookup_join(rows, boundaries, ["conv_id", "segment"])


def _find_segment_paths(
    segment: _Segment, costs: EditCosts
) -> list[tuple[int, int, int]]:
    """Return the cheapest `(entry, goal, cost)` for each feasible state pair, sorted by audit."""
    pairs = [
        (entry, goal)
        for entry in lattice.STATES
        for goal in (*lattice.STATES, lattice.END)
    ]
    paths = [(cheapest_path(segment.kinds, costs, *pair), pair) for pair in pairs]
    ranked = sorted((path.audit, *pair, path.cost) for path, pair in paths if path)
    return [candidate[1:] for candidate in ranked]


def _choose_boundaries(summaries: pa.Table) -> Iterator[tuple]:
    """Yield `(conv_id, segment, border)` along the minimum-cost path through a conversation.

    A backward pass picks the cheapest path from each state. Ties go to the first path listed,
    which has the lexicographically smallest audit.
    """
    remaining_cost, choices = {lattice.END: 0}, []
    for i in reversed(range(len(summaries))):
        cheapest = {}
        for entry, goal, cost in map(dict.values, summaries["crossings"][i].as_py()):
            if goal in remaining_cost:
                candidate = cost + remaining_cost[goal], goal
                cheapest[entry] = min(
                    cheapest.get(entry, candidate), candidate, key=itemgetter(0)
                )
        remaining_cost = {entry: cost for entry, (cost, _) in cheapest.items()}
        choices.append({entry: goal for entry, (_, goal) in cheapest.items()})

    entry, prev_row = lattice.START, (None, None)
    for conv_id, segment, *last_row, _ in iter_rows(summaries.to_batches(SEGMENT_ROWS)):
        goal = choices.pop()[entry]
        yield conv_id, segment, (entry, goal, *prev_row)
        entry, prev_row = goal, last_row
