"""Route rows to selected destination nodes in multiple trees at once.

Each row starts at the root and evaluates one split condition per level until it reaches a
destination or leaves all routed paths. The cost per row scales with path length rather than node
count. Conditions are stored as array literals, so Spark generates the same code for every pass, and
no routed rows are persisted between passes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditroll.frames import sql_literal
from creditroll.models.tree import ROOT, Split
from creditroll.models.tree_sums import NodeRef

# Sentinel destination ID for rows that reach none of the selected nodes.
UNROUTED_ID = 0


class EncodedSplitCondition(NamedTuple):
    """Match rows where `codes[predictor] - value` has this `sign` (0: equal, -1: less than)."""

    predictor: int = 0
    value: float = 0.0
    sign: int = 0


class RoutingTable:
    """Paths to selected nodes in `n_trees` trees, with common prefixes merged.

    Destination nodes (`_stops`) and their ancestors (`_forks`) are each numbered from 1. During
    traversal, a row's state is its current ancestor ID or its negated destination ID.
    """

    def __init__(
        self, n_trees: int, encode_split: Callable[[Split], EncodedSplitCondition]
    ):
        self._coded = cache(encode_split)
        self._roots: list[list[int]] = [[] for _ in range(n_trees)]
        self._stops: dict[tuple, int] = {}
        self._forks: dict[tuple, dict[int, int]] = defaultdict(dict)
        self._tests = [EncodedSplitCondition()]
        # Transition table: each ancestor's next state when its condition is false, then when true.
        self._onward = [UNROUTED_ID, UNROUTED_ID]
        self._depth = 0

    def add(self, ref: NodeRef) -> int:
        """Register a node and return its destination ID.

        Within a tree variant (`walk`), no destination may be an ancestor of another.
        """
        if existing_id := self._stops.get(ref.key):
            return existing_id
        dest_id = self._stops[ref.key] = len(self._stops) + 1
        self._depth = max(self._depth, ref.node_id.bit_length() - 1)
        self._connect(ref, -dest_id)
        return dest_id

    def with_stops(self, df: DataFrame) -> DataFrame:
        """Explode each row into one per variant of its tree and add its destination ID as `stop`.

        `df` must have `tree_no` and `codes` columns.
        """
        predictors, values, signs = zip(*self._tests, strict=True)
        predictor = f"{sql_literal(predictors, 'array<int>')}[at]"
        value, sign = (
            f"{sql_literal(items, 'array<double>')}[at]" for items in (values, signs)
        )
        transitions = sql_literal(self._onward, "array<int>")
        step = f"{transitions}[2 * at + int(signum(codes[{predictor}] - {value}) = {sign})]"
        traversal = f"aggregate(array_repeat(0, {self._depth}), stop, (at, _) -> if(at > 0, {step}, at))"
        root = (
            f"explode({sql_literal(self._roots, 'array<array<int>>')}[tree_no]) AS stop"
        )
        # Keep `stop` non-nullable, or a join on it would repeat the traversal for its null check.
        return df.selectExpr("*", root).withColumn(
            "stop", F.expr(f"nvl(-{traversal}, {UNROUTED_ID})")
        )

    def _connect(self, ref: NodeRef, next_state: int) -> None:
        """Add transitions for a node's ancestors, stopping at the first one already registered."""
        node_id = ref.node_id
        ancestor_ids = self._forks[ref.tree_no, ref.walk]
        while node_id != ROOT:
            node_id, is_left = node_id // 2, node_id % 2 == 0
            if node_id in ancestor_ids:
                self._onward[2 * ancestor_ids[node_id] + is_left] = next_state
                return
            self._onward += (
                [UNROUTED_ID, next_state] if is_left else [next_state, UNROUTED_ID]
            )
            next_state = ancestor_ids[node_id] = len(self._tests)
            self._tests.append(self._coded(ref.tree.nodes[node_id].split))
        self._roots[ref.tree_no].append(next_state)
