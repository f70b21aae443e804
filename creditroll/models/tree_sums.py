"""Exact per-node target statistics and related types used in tree fitting."""

from __future__ import annotations

from collections.abc import Hashable
from fractions import Fraction
from typing import NamedTuple

from creditroll.models.tree import Node, RegressionTree, Split

# Targets are summed as fixed-point integers (billionths), with a scale independent of the data.
# These sums are exact, so tree fitting is deterministic.
DECIMALS = 9
SCALE = 10**DECIMALS


class TargetStats(NamedTuple):
    """Sufficient statistics of the scaled target.

    `cell_squares` is an upper bound on the sum of each row's squared cell mean.
    """

    n: int
    total: int
    squares: int
    cell_squares: float

    @classmethod
    def of_units(
        cls, unit: int, n: int, total: int, squares: int, cell_squares: int
    ) -> TargetStats:
        """Create statistics from sums of targets expressed in multiples of `unit` billionths."""
        return cls(n, total * unit, squares * unit**2, cell_squares * unit**2)

    def without(self, other: TargetStats) -> TargetStats:
        return TargetStats(
            *[total - subtotal for total, subtotal in zip(self, other, strict=True)]
        )

    def to_node(self) -> Node:
        sse = Fraction(self.squares * self.n - self.total**2, self.n * SCALE**2)
        return Node(self.n, self.total / (self.n * SCALE), sse)

    def removable_error(self) -> float:
        """Return an upper bound on any subtree's gain: between-cell error, padded for rounding."""
        return (self.cell_squares * (1 + 1e-9) - self.total**2 / self.n) / SCALE**2


class Finding(NamedTuple):
    """A split with target statistics for its left (`passing`) and right (`failing`) children."""

    split: Split
    passing: TargetStats
    failing: TargetStats

    def gain(self) -> Fraction:
        """Return the reduction in squared error from the split."""
        (n_left, total_left, *_), (n_right, total_right, *_) = (
            self.passing,
            self.failing,
        )
        denominator = n_left * n_right * (n_left + n_right) * SCALE**2
        return Fraction((total_left * n_right - total_right * n_left) ** 2, denominator)


class NodeRef(NamedTuple):
    """Reference to a node in a `tree` trained on resample `tree_no`.

    `walk` distinguishes tree variants trained on the same resample.
    """

    tree_no: int
    walk: Hashable
    node_id: int
    tree: RegressionTree

    @property
    def key(self) -> tuple:
        return self[:3]

    def at(self, node_id: int) -> NodeRef:
        return NodeRef(self.tree_no, self.walk, node_id, self.tree)


class SplitRequest(NamedTuple):
    """A request to find a node's best split with at least `least_rows` rows in each child."""

    place: NodeRef
    sums: TargetStats
    least_rows: int
