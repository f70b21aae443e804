"""Minimum-cost edits that make conversation roles alternate, using bidirectional Dijkstra search.

Each lattice node pairs a position between rows with a state of the role state machine, which accepts
an empty conversation, or an optional system turn followed by user/assistant pairs. Each edge is an
edit. A path's `audit` string records its edits as one-letter operation codes.

Ties are broken by the lexicographically smallest audit string. Two minimum-cost paths to a node
consume the same rows, so neither string is a prefix of the other. Extending the paths therefore
preserves their order, and each node only needs to store the smallest one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "KRDI"

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

# Sentinel goal that matches any state in which a conversation may end.
END = -1

# Maps each state to its expected role and the next state.
EXPECTED_TURNS = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}

Node = tuple[int, int]


class EditCosts(NamedTuple):
    """The cost of each edit (must be positive) and the penalty for keeping truncated text."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class RowKind(NamedTuple):
    """The row properties used by the search."""

    initial: str
    must_go: bool
    is_truncated: bool


class Path(NamedTuple):
    cost: int
    audit: str


def next_state(state: int, role_initial: str) -> int | None:
    """Return the state after a turn with this role initial, or None if the transition is invalid."""
    if (state, role_initial) == (START, "s"):
        return AFTER_SYSTEM
    expected_role, to_state = EXPECTED_TURNS[state]
    return to_state if role_initial == expected_role[0] else None


def cheapest_path(
    rows: Sequence[RowKind], costs: EditCosts, entry: int = START, goal: int = END
) -> Path | None:
    """Return the minimum-cost path from state `entry` to `goal`, or None if it is unreachable.

    Ties are broken by the smallest audit string. Unless the goal is `END`, more rows follow, so
    insertions after the last row are deferred to the search over those rows.
    """
    num_rows = len(rows)
    goal_states = (START, AFTER_ASSISTANT) if goal == END else (goal,)
    edges_by_kind = {kind: list(_edit_edges(kind, costs)) for kind in set(rows)}
    lattice = _Lattice(
        [edges_by_kind[kind] for kind in rows], costs, num_rows + (goal == END)
    )
    forward = _DijkstraSearch(lattice, [(0, entry)], direction=1)
    backward = _DijkstraSearch(
        lattice, [(num_rows, state) for state in goal_states], direction=-1
    )

    def join_paths(nodes: Iterable[Node]) -> Iterator[Path]:
        for node in nodes:
            if (prefix := forward.paths.get(node)) and (
                suffix := backward.paths.get(node)
            ):
                yield Path(prefix.cost + suffix.cost, prefix.audit + suffix.audit)

    best = min(join_paths([(0, entry)]), default=Path(math.inf, ""))
    # Continue while the frontiers can still tie the best cost, so equal-cost paths are compared.
    while (
        forward.heap and backward.heap and forward.radius + backward.radius <= best.cost
    ):
        search = forward if forward.radius <= backward.radius else backward
        best = min([best, *join_paths(search.settle_next())])
    return best if best.cost < math.inf else None


def _edit_edges(row: RowKind, costs: EditCosts) -> Iterator[tuple[int, int, int, str]]:
    """Yield the edges that consume a row, as (from_state, to_state, cost, edit) tuples."""
    penalty = costs.truncated * row.is_truncated
    for state in STATES:
        yield state, state, costs.delete, DELETE
        if not row.must_go:
            yield state, EXPECTED_TURNS[state][1], costs.rerole + penalty, REROLE
            if (to_state := next_state(state, row.initial)) is not None:
                yield state, to_state, penalty, KEEP


class _Lattice:
    """Edit graph with edges for each row and insertion edges at the first `num_gaps` positions."""

    def __init__(self, edges_by_row: Sequence[list], costs: EditCosts, num_gaps: int):
        self._across, self._gaps = edges_by_row, num_gaps
        self._insertions = [
            (state, EXPECTED_TURNS[state][1], costs.insert, INSERT) for state in STATES
        ]

    def neighbours(self, node: Node, direction: int) -> Iterator[tuple[Node, int, str]]:
        position, state = node
        row_index = min(position, position + direction)
        row_edges = (
            self._across[row_index] if 0 <= row_index < len(self._across) else ()
        )
        insertion_edges = self._insertions if position < self._gaps else ()
        for next_position, edges in (
            (position + direction, row_edges),
            (position, insertion_edges),
        ):
            for from_state, to_state, cost, edit in edges:
                source, target = (from_state, to_state)[::direction]
                if source == state:
                    yield (next_position, target), cost, edit


class _DijkstraSearch:
    """Dijkstra's algorithm in one direction.

    Keeping a row can have zero cost, so equal-cost nodes are settled in position order. This ensures
    that all minimum-cost paths to a node have been compared before it is settled.
    """

    def __init__(self, lattice: _Lattice, sources: Sequence[Node], direction: int):
        self._lattice = lattice
        self._direction = direction
        self.paths = dict.fromkeys(sources, Path(0, ""))
        self.heap = sorted((0, direction * node[0], node) for node in sources)

    @property
    def radius(self) -> int:
        """The minimum cost in the heap. All nodes with a lower cost are settled."""
        return self.heap[0][0]

    def settle_next(self) -> Iterator[Node]:
        """Pop the lowest-cost node, relax its edges and yield the neighbours whose paths improve."""
        cost, _, node = heappop(self.heap)
        best_cost, audit = self.paths[node]
        if cost > best_cost:
            return
        for neighbour, edge_cost, edit in self._lattice.neighbours(
            node, self._direction
        ):
            path = Path(
                cost + edge_cost, audit + edit if self._direction > 0 else edit + audit
            )
            best_path = self.paths.get(neighbour)
            if not best_path or path.cost < best_path.cost:
                heappush(
                    self.heap, (path.cost, self._direction * neighbour[0], neighbour)
                )
            if not best_path or path < best_path:
                self.paths[neighbour] = path
                yield neighbour
