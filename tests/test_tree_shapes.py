"""Test pruning and routing on randomly generated trees with small, frequently tied split gains."""

import random
from fractions import Fraction

import pytest

from creditroll.frames import create_local_df
from creditroll.models.tree import ROOT, Node, RegressionTree, Split, children
from creditroll.models.tree_routing import (
    UNROUTED_ID,
    EncodedSplitCondition,
    RoutingTable,
)
from creditroll.models.tree_sums import NodeRef
from tests.support.compare import assert_same_rows

# The last two gains are indistinguishable at double precision.
GAINS = [Fraction(0), Fraction(1), Fraction(3), Fraction(2), 2 + Fraction(1, 10**30)]


def random_tree(seed, max_depth):
    """Build a random tree whose splits at depth `d` test whether the predictor named `d` is below 0.5."""
    rng, nodes = random.Random(seed), {}

    def grow_subtree(node_id, depth):
        error, split = Fraction(1), None
        if depth < max_depth and rng.random() < 0.8:
            error = rng.choice(GAINS) + sum(
                grow_subtree(child, depth + 1) for child in children(node_id)
            )
            split = Split(str(depth), threshold=0.5)
        nodes[node_id] = Node(1, 0.0, error, split)
        return error

    grow_subtree(ROOT, 0)
    return RegressionTree(nodes)


def all_subtrees(tree, node_id=ROOT):
    """Return the set of leaf IDs for each possible pruning of the subtree rooted at `node_id`."""
    if not tree.nodes[node_id].split:
        return [{node_id}]
    left_subtrees, right_subtrees = (
        all_subtrees(tree, child) for child in children(node_id)
    )
    return [
        {node_id},
        *(left | right for left in left_subtrees for right in right_subtrees),
    ]


@pytest.mark.parametrize("seed", range(12))
def test_pruning_path_has_optimal_subtrees_and_exact_cp_breakpoints(seed):
    tree = random_tree(seed, 4)
    root_error = tree.nodes[ROOT].squared_error
    subtrees = [
        (sum(tree.nodes[leaf].squared_error for leaf in leaves) / root_error, leaves)
        for leaves in all_subtrees(tree)
    ]

    def find_best_subtree(cp):
        return min(
            subtrees,
            key=lambda subtree: (subtree[0] + cp * len(subtree[1]), len(subtree[1])),
        )

    path = tree.pruning_path()
    for index, (n_splits, cp, relative_error) in enumerate(path):
        leaves = set(tree.pruned(cp).leaves)
        assert (relative_error, leaves) == find_best_subtree(cp) and len(
            leaves
        ) == n_splits + 1
        assert tree.pruning_path(cp) == path[: index + 1]
        if cp:
            assert (
                find_best_subtree(cp - Fraction(1, 10**40))[0]
                == path[index + 1].relative_error
            )


def test_routes_rows_to_registered_leaves_at_any_depth_and_marks_others_unrouted(spark):
    max_depth, rng = 6, random.Random(0)
    trees = {
        (i, walk): random_tree(i + walk, walk)
        for i in range(3)
        for walk in (0, 3, max_depth)
    }
    routes = RoutingTable(
        3,
        lambda split: EncodedSplitCondition(
            int(split.column), split.threshold, sign=-1
        ),
    )
    destination_ids = {}
    for (tree_no, walk), tree in trees.items():
        for leaf in rng.sample(list(tree.leaves), len(tree.leaves) // 2 + 1):
            node_ref = NodeRef(tree_no, walk, leaf, tree)
            destination_ids[node_ref.key] = routes.add(node_ref)
            assert routes.add(node_ref) == destination_ids[node_ref.key]
    assert len(set(destination_ids.values()) - {UNROUTED_ID}) == len(destination_ids)

    def find_leaf_id(tree, codes, node_id=ROOT):
        while split := tree.nodes[node_id].split:
            node_id = children(node_id)[codes[int(split.column)] >= split.threshold]
        return node_id

    points = {
        n: [float(n >> bit & 1) for bit in range(max_depth)]
        for n in range(2**max_depth)
    }
    rows = [(tree_no, n, codes) for tree_no in range(3) for n, codes in points.items()]
    points_df = create_local_df(
        spark, rows, "tree_no int, point int, codes array<double>"
    )
    expected = [
        (
            tree_no,
            n,
            destination_ids.get(
                (tree_no, walk, find_leaf_id(tree, codes)), UNROUTED_ID
            ),
        )
        for (tree_no, walk), tree in trees.items()
        for n, codes in points.items()
    ]
    assert_same_rows(
        routes.with_stops(points_df).select("tree_no", "point", "stop"), expected
    )
