"""Regression tree model: node structure, cost-complexity pruning and scoring."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from heapq import heappop, heappush
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.frames import (
    create_local_df,
    sql_literal,
    quote_identifier,
    sql_string_literal,
    unique_column_name,
)

ROOT = 1
NODE_SCHEMA = (
    "node_id bigint, n_rows bigint, mean double, squared_error double, "
    "split_column string, split_level string, split_threshold double"
)

# Above this node count, the generated code is too large for the JVM to compile efficiently.
MOST_COMPILED_NODES = 127

Complexity = float | Fraction


def children(node_id: int) -> tuple[int, int]:
    """Return the left and right child IDs. Rows that satisfy the split condition go left."""
    return 2 * node_id, 2 * node_id + 1


class Split(NamedTuple):
    """A split condition: `column = level` if categorical, or `column < threshold` if numeric."""

    column: str
    level: str | None = None
    threshold: float | None = None

    def sql(self) -> str:
        if self.threshold is None:
            return f"{quote_identifier(self.column)} = {sql_string_literal(self.level)}"
        return f"{quote_identifier(self.column)} < double('{self.threshold!r}')"


@dataclass(frozen=True)
class Node:
    """A node's training statistics. The error is exact, so rounding cannot affect pruning ties."""

    n_rows: int
    mean: float
    squared_error: Fraction
    split: Split | None = None


class PruningStep(NamedTuple):
    """A step of the pruning path: the minimum `cp` at which pruning retains `n_splits` splits."""

    n_splits: int
    cp: Fraction
    relative_error: Fraction


class _Branch(NamedTuple):
    """Splits pruned as a unit, because the ancestors are justified only by their descendants' gain.

    Branches sort by descending gain per split. Rounding preserves that order, so exact values are
    compared only when the rounded ones are equal.
    """

    rounded_change: float
    change_per_split: Fraction
    gain: Fraction
    n_splits: int

    @classmethod
    def of(cls, gain: Fraction, n_splits: int) -> _Branch:
        change_per_split = gain / -n_splits
        return cls(float(change_per_split), change_per_split, gain, n_splits)

    def gain_per_split(self) -> Fraction:
        return -self.change_per_split


@dataclass(frozen=True)
class RegressionTree:
    """A fitted tree with nodes keyed by binary heap index. It is empty if trained on no rows."""

    nodes: Mapping[int, Node]

    @property
    def leaves(self) -> dict[int, Node]:
        return {
            node_id: node for node_id, node in self.nodes.items() if node.split is None
        }

    def gain(self, node_id: int) -> Fraction:
        """Return the reduction in squared error from an internal node's split."""
        left_error, right_error = (
            self.nodes[child].squared_error for child in children(node_id)
        )
        return self.nodes[node_id].squared_error - left_error - right_error

    def split_cost(self, cp: Complexity) -> Fraction:
        """Return the complexity penalty per split: `cp` times the root's squared error."""
        return Fraction(str(cp)) * self.nodes[ROOT].squared_error

    def truncated(self, depth: int) -> RegressionTree:
        """Return the tree truncated to at most `depth` splits from the root to any leaf."""
        return RegressionTree(
            {
                node_id: replace(node, split=None) if node_id >> depth else node
                for node_id, node in self.nodes.items()
                if node_id >> depth <= 1
            }
        )

    def pruned(self, cp: Complexity) -> RegressionTree:
        """Return the smallest subtree minimising error + `split_cost` per leaf (Breiman 1984)."""
        if not self.nodes:
            return self
        cost = self.split_cost(cp)
        retained_split_ids = set()

        def minimise_cost(node_id: int) -> Fraction:
            node = self.nodes[node_id]
            if node.split:
                subtree_cost = sum(map(minimise_cost, children(node_id)), cost)
                if subtree_cost < node.squared_error:
                    retained_split_ids.add(node_id)
                    return subtree_cost
            return node.squared_error

        minimise_cost(ROOT)
        retained_nodes, stack = {}, [ROOT]
        while stack:
            node_id = stack.pop()
            if node_id in retained_split_ids:
                retained_nodes[node_id] = self.nodes[node_id]
                stack += reversed(children(node_id))
            else:
                retained_nodes[node_id] = replace(self.nodes[node_id], split=None)
        return RegressionTree(retained_nodes)

    def pruning_path(self, least_cp: Complexity = 0) -> list[PruningStep]:
        """Return one step per distinct pruned tree for cp >= `least_cp`, root-only tree first."""
        if not self.nodes:
            return []
        root_error = self.nodes[ROOT].squared_error
        cost = self.split_cost(least_cp)
        path = []
        n_splits = 0
        relative_error = Fraction(1)
        branches = sorted(b for b in self._branches(ROOT) if b.gain_per_split() > cost)
        for gain_per_split, tied_branches in groupby(
            branches, key=_Branch.gain_per_split
        ):
            path.append(
                PruningStep(n_splits, gain_per_split / root_error, relative_error)
            )
            for branch in tied_branches:
                n_splits += branch.n_splits
                relative_error -= branch.gain / root_error
        return [*path, PruningStep(n_splits, Fraction(str(least_cp)), relative_error)]

    def _branches(self, node_id: int) -> list[_Branch]:
        """Return the branches of a node's subtree as a heap, with the last to be pruned on top."""
        if self.nodes[node_id].split is None:
            return []
        smaller_heap, heap = sorted(map(self._branches, children(node_id)), key=len)
        for branch in smaller_heap:
            heappush(heap, branch)
        merged = _Branch.of(self.gain(node_id), 1)
        while heap and heap[0].change_per_split <= merged.change_per_split:
            best = heappop(heap)
            merged = _Branch.of(
                merged.gain + best.gain, merged.n_splits + best.n_splits
            )
        heappush(heap, merged)
        return heap

    def predict(
        self,
        df: DataFrame,
        leaf_id_col: str = "leaf_id",
        prediction_col: str = "prediction",
    ) -> DataFrame:
        """Add leaf ID and prediction (leaf mean) columns to a batch or streaming DataFrame.

        Nulls never satisfy a split condition, so they go to the right child.
        """
        index_col = unique_column_name(df, "_leaf_no")
        id_expr, mean_expr = map(F.expr, self.outcome_sql(index_col))
        outputs = {leaf_id_col: id_expr, prediction_col: mean_expr}
        return (
            df.withColumn(index_col, F.expr(self.leaf_sql()))
            .withColumns(outputs)
            .drop(index_col)
        )

    def leaf_sql(self) -> str:
        """Build SQL for the index of a row's leaf among the nodes sorted by ID.

        Small trees use nested `CASE` expressions, which Spark compiles. Large trees are traversed
        through array literals, so that the query plan size is independent of the tree size.
        """
        node_indices = {
            node_id: index for index, node_id in enumerate(sorted(self.nodes))
        }

        def build_case_sql(node_id: int) -> str:
            if not (split := self.nodes[node_id].split):
                return str(node_indices[node_id])
            left_sql, right_sql = map(build_case_sql, children(node_id))
            return f"CASE WHEN {split.sql()} THEN {left_sql} ELSE {right_sql} END"

        if len(node_indices) > MOST_COMPILED_NODES:
            return self._walk_sql(node_indices)
        return build_case_sql(ROOT) if node_indices else "int(NULL)"

    def outcome_sql(self, leaf: str) -> tuple[str, str]:
        """Build SQL to look up the node ID and mean at the index computed by `leaf_sql`."""
        ids = sorted(self.nodes)
        means = sql_literal(
            [self.nodes[node_id].mean for node_id in ids], "array<double>"
        )
        return f"{sql_literal(ids, 'array<bigint>')}[{leaf}]", f"{means}[{leaf}]"

    def _walk_sql(self, numbers: Mapping[int, int]) -> str:
        def lookup_by_node(values: Iterable, data_type: str) -> str:
            return f"{sql_literal(list(values), f'array<{data_type}>')}[_node]"

        splits = [self.nodes[node_id].split or Split(None) for node_id in numbers]
        level = lookup_by_node((split.level for split in splits), "string")
        threshold = lookup_by_node((split.threshold for split in splits), "double")
        is_numeric = {
            split.column: split.level is None for split in splits if split.column
        }
        names = list(is_numeric)
        col_idx = lookup_by_node(
            (names.index(s.column) if s.column else -1 for s in splits), "int"
        )

        def build_value_sql(numeric: bool, data_type: str) -> str:
            exprs = [
                quote_identifier(n) if is_numeric[n] == numeric else "NULL"
                for n in names
            ]
            return f"get(array({', '.join(f'{data_type}({expr})' for expr in exprs)}), {col_idx})"

        # Each right child directly follows its left sibling. Leaves never match and self-loop.
        right_idx = lookup_by_node(
            (numbers.get(children(node_id)[1], i) for node_id, i in numbers.items()),
            "int",
        )
        condition = f"{build_value_sql(False, 'string')} = {level} OR {build_value_sql(True, 'double')} < {threshold}"
        steps = f"array_repeat(0, {max(numbers).bit_length() - 1})"
        return f"aggregate({steps}, 0, (_node, _step) -> {right_idx} - if({condition}, 1, 0))"

    def to_rows(self) -> list[tuple]:
        """Serialise the tree to one `NODE_SCHEMA` row per node."""
        no_split = (None, None, None)
        return [
            (
                node_id,
                node.n_rows,
                node.mean,
                float(node.squared_error),
                *(node.split or no_split),
            )
            for node_id, node in sorted(self.nodes.items())
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, self.to_rows(), NODE_SCHEMA)

    @classmethod
    def from_rows(cls, rows: Iterable[Sequence]) -> RegressionTree:
        """Deserialise a tree from the output of `to_rows`."""
        return cls(
            {
                node_id: Node(
                    n_rows, mean, Fraction(error), Split(*split) if split[0] else None
                )
                for node_id, n_rows, mean, error, *split in rows
            }
        )
