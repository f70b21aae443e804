"""Cross-validated grid search over maximum tree depth and minimum leaf size.

A shallower tree is a truncation of a deeper one, so only one tree is grown per leaf size and fold.
All trees share the same passes over the data, regardless of the number of cross-validation repeats.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditroll.models.split_search import ALL_ROWS, Resamples, SplitSearch, TreeSpec
from creditroll.models.tree import ROOT, RegressionTree
from creditroll.models.tree_growth import grow_forests
from creditroll.models.tree_tuning import evaluate_candidates


class Trial(NamedTuple):
    """One grid point, with its unpruned full-dataset `tree` and mean held-out RMSE per repeat."""

    greatest_depth: int
    least_rows_per_leaf: int
    tree: RegressionTree
    held_out_rmses: Sequence[float | None]

    @property
    def train_rmse(self) -> float:
        sse = math.fsum(leaf.squared_error for leaf in self.tree.leaves.values())
        return math.sqrt(sse / self.tree.nodes[ROOT].n_rows)


def cross_validate_tree_limits(
    df: DataFrame,
    spec: TreeSpec,
    depths: Sequence[int],
    leaf_sizes: Sequence[int],
    fold_cols: Sequence[Column],
    n_folds: int,
) -> list[Trial]:
    """Return one trial per depth and leaf size in ascending order, or [] if no rows are complete.

    Each column in `fold_cols` assigns rows to 1-based folds for one repeat. Each fold is scored by
    a tree trained on the other folds, and is skipped if it is empty or contains every row. If all
    folds of a repeat are skipped, its RMSE is None.
    """
    depths, leaf_sizes = sorted(set(depths)), sorted(set(leaf_sizes))
    if (
        not (depths and leaf_sizes)
        or depths[0] < 0
        or depths[-1] > 62
        or leaf_sizes[0] < 1
    ):
        raise ValueError(
            "The grid needs depths from 0 to 62 and leaves of at least one row"
        )
    train_flags = [
        (fold != i + 1).cast("int") for fold in fold_cols for i in range(n_folds)
    ]
    search = SplitSearch(df, spec, Resamples(len(train_flags), F.array(*train_flags)))
    if ALL_ROWS not in search.roots:
        return []
    specs = [
        replace(spec, greatest_depth=depths[-1], least_rows_per_leaf=n)
        for n in leaf_sizes
    ]
    forests = dict(
        zip(leaf_sizes, grow_forests(search, specs, lambda tree: 0), strict=True)
    )

    grid = list(product(depths, leaf_sizes))
    candidates = [
        [tree.truncated(depth) for tree in forests[size]] for depth, size in grid
    ]
    rmses = {key: [] for key in product(range(len(grid)), range(len(fold_cols)))}
    for row in evaluate_candidates(search, [trees[1:] for trees in candidates]):
        rmses[row.candidate_no, (row.tree_no - 1) // n_folds].append(row.rmse)
    mean_rmses = {
        key: fmean(scores) if scores else None for key, scores in rmses.items()
    }
    return [
        Trial(
            *params,
            trees[ALL_ROWS],
            [mean_rmses[i, repeat] for repeat in range(len(fold_cols))],
        )
        for i, (params, trees) in enumerate(zip(grid, candidates, strict=True))
    ]
