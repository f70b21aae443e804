"""Grow trees level by level, skipping branches that are guaranteed to be pruned.

The result is equivalent to growing the full tree and then pruning it. A fixed minimum gain would
not guarantee this, because a low-gain split can lead to high-gain ones.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from creditroll.models.split_search import ALL_ROWS, SplitSearch, TreeSpec
from creditroll.models.tree import ROOT, Complexity, Node, RegressionTree, children
from creditroll.models.tree_sums import Finding, SplitRequest, NodeRef, TargetStats

log = logging.getLogger(__name__)

DEFAULT_CP = 0.01


class _TreeBuilder:
    """Build a tree incrementally, tracking splittable leaves that have not been searched yet."""

    def __init__(
        self, spec: TreeSpec, tree_no: int, variant: int, root_stats: TargetStats | None
    ):
        self._spec = spec
        self._nodes: dict[int, Node] = {}
        self._unsearched: dict[int, TargetStats] = {}
        # Actual gain for internal nodes, or an upper bound on the gain for unsearched leaves.
        self._gains: dict[int, float] = {}
        self.tree = RegressionTree(self._nodes)
        self._root = NodeRef(tree_no, variant, ROOT, self.tree)
        if root_stats:
            self._add_leaf(ROOT, root_stats)

    def take_for_search(self, node_id: int) -> SplitRequest:
        del self._gains[node_id]
        min_rows = max(self._spec.least_rows_per_leaf, 1)
        return SplitRequest(
            self._root.at(node_id), self._unsearched.pop(node_id), min_rows
        )

    def split(self, node_id: int, result: Finding) -> None:
        leaf = self._nodes[node_id]
        self._nodes[node_id] = Node(
            leaf.n_rows, leaf.mean, leaf.squared_error, result.split
        )
        for child, stats in zip(
            children(node_id), (result.passing, result.failing), strict=True
        ):
            self._add_leaf(child, stats)
        self._gains[node_id] = float(result.gain())

    def _add_leaf(self, node_id: int, stats: TargetStats) -> None:
        leaf = self._nodes[node_id] = stats.to_node()
        within_max_depth = node_id.bit_length() <= self._spec.greatest_depth
        min_rows = max(
            self._spec.least_rows_to_split, 2 * self._spec.least_rows_per_leaf
        )
        if within_max_depth and stats.n >= min_rows and leaf.squared_error:
            self._unsearched[node_id] = stats
            self._gains[node_id] = stats.removable_error()

    def leaves_worth_searching(self, cp: Complexity) -> list[int]:
        """Return the unsearched leaves that can still affect the tree pruned at `cp` or above.

        Optimistically assume that a single split achieves each leaf's maximum error reduction. A
        branch whose gain still does not exceed its complexity penalty is guaranteed to be pruned.
        """
        if not (self._unsearched and cp):
            return list(self._unsearched)
        cost, leaves = float(self.tree.split_cost(cp)), []

        def compute_max_net_gain(node_id: int) -> float:
            net_gain = self._gains[node_id] - cost
            subtree_start = len(leaves)
            if node_id in self._unsearched:
                leaves.append(node_id)
            for child in children(node_id):
                if child in self._gains:
                    net_gain += compute_max_net_gain(child)
            if net_gain > 0:
                return net_gain
            del leaves[subtree_start:]
            return 0.0

        compute_max_net_gain(ROOT)
        return leaves


def grow_forests(
    search: SplitSearch,
    specs: Sequence[TreeSpec],
    get_min_cp: Callable[[RegressionTree], Complexity],
) -> list[list[RegressionTree]]:
    """Return the `grow_trees` result for each spec's stopping criteria, sharing data passes."""
    forests = [
        [
            _TreeBuilder(spec, i, variant, search.roots.get(i))
            for i in range(search.n_trees)
        ]
        for variant, spec in enumerate(specs)
    ]
    while True:
        leaves = []
        for forest in forests:
            cp = get_min_cp(forest[ALL_ROWS].tree)
            leaves += [
                (builder, leaf)
                for builder in forest
                for leaf in builder.leaves_worth_searching(cp)
            ]
        if not leaves:
            return [[builder.tree for builder in forest] for forest in forests]
        batch = leaves[: search.nodes_per_pass]
        log.info(
            "Searching %d leaves of %d trees", len(batch), len(specs) * search.n_trees
        )
        results = search.best_splits(
            [builder.take_for_search(leaf) for builder, leaf in batch]
        )
        for (builder, leaf), result in zip(batch, results, strict=True):
            if result:
                builder.split(leaf, result)


def grow_trees(
    search: SplitSearch, get_min_cp: Callable[[RegressionTree], Complexity]
) -> list[RegressionTree]:
    """Grow the full-dataset tree and one tree per resample together, and return them in that order.

    `get_min_cp` takes the partially grown full-dataset tree and returns the minimum cp at which
    the trees will be pruned.
    """
    return grow_forests(search, [search.spec], get_min_cp)[0]


def fit_tree(
    df: DataFrame, spec: TreeSpec, cp: Complexity = DEFAULT_CP
) -> RegressionTree:
    """Fit a regression tree on the complete rows and prune it at `cp`."""
    return grow_trees(SplitSearch(df, spec), lambda tree: cp)[ALL_ROWS].pruned(cp)
