"""Tune a regression tree's complexity parameter (cp) using held-out error.

All resamples and candidates share the same passes: one over the rows, one over the cells for each
tree level, and one to compute the error metrics.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from creditroll.frames import column, create_local_df
from creditroll.functions.randomness import bootstrap_counts, assign_fold
from creditroll.models.split_search import (
    NODES_PER_PASS,
    Resamples,
    SplitSearch,
    TreeSpec,
)
from creditroll.models.tree import Complexity, RegressionTree
from creditroll.models.tree_growth import grow_trees
from creditroll.models.tree_sums import NodeRef
from creditroll.operators.joins import union_all
from creditroll.operators.metrics import error_metrics
from creditroll.operators.sampling import SEED

CP_GRID = (0.1, 0.05, 0.01)


class Candidate(NamedTuple):
    """A cp value and its mean held-out errors, which are None if there were no held-out rows."""

    cp: Complexity
    rmse: float | None
    mae: float | None


@dataclass(frozen=True)
class TunedTree:
    """Tuning result: candidates by descending cp, the best cp, and the pruned full-data tree."""

    candidates: Sequence[Candidate]
    cp: Complexity
    tree: RegressionTree

    def candidate_table(self, spark: SparkSession) -> DataFrame:
        return create_local_df(
            spark,
            [
                (candidate_no, float(cp), rmse, mae, cp == self.cp)
                for candidate_no, (cp, rmse, mae) in enumerate(self.candidates, start=1)
            ],
            "candidate_no int, cp double, rmse double, mae double, is_chosen boolean",
        )


def tune_by_bootstrap(
    df: DataFrame,
    spec: TreeSpec,
    resamples: int = 25,
    candidates: int = 3,
    seed: int = SEED,
    row_id: str = "row_id",
) -> TunedTree:
    """Tune cp by out-of-bag error over the largest values on the full-data tree's pruning path."""

    def largest_complexities(tree: RegressionTree) -> list[Complexity]:
        return [subtree.cp for subtree in tree.pruning_path()[:candidates]] or [0]

    bootstrap_samples = Resamples(
        resamples, bootstrap_counts(column(row_id), resamples, seed)
    )
    return _tune(SplitSearch(df, spec, bootstrap_samples), largest_complexities)


def tune_by_cross_validation(
    df: DataFrame,
    spec: TreeSpec,
    grid: Sequence[float] = CP_GRID,
    folds: int = 5,
    seed: int = SEED,
    row_id: str = "row_id",
) -> TunedTree:
    """Tune cp by grid search with k-fold cross-validation."""
    fold = assign_fold(column(row_id), folds, seed)
    weights = F.array(
        *[(fold != fold_no).cast("int") for fold_no in range(1, folds + 1)]
    )
    search = SplitSearch(df, spec, Resamples(folds, weights))
    return _tune(search, lambda tree: sorted(set(grid), reverse=True))


def evaluate_complexities(
    search: SplitSearch,
    trees: Sequence[RegressionTree],
    complexities: Sequence[Complexity],
) -> list[Row]:
    """Compute held-out `error_metrics` for each resample's tree, pruned at each complexity.

    `tree_no` is the 1-based resample index, and `candidate_no` is the 0-based complexity index.
    """
    return evaluate_candidates(
        search, [[t.pruned(cp) for t in trees] for cp in complexities]
    )


def evaluate_candidates(
    search: SplitSearch, candidates: Sequence[Sequence[RegressionTree]]
) -> list[Row]:
    """Like `evaluate_complexities`, for arbitrary candidates given as one tree per resample."""
    leaves = [
        NodeRef(tree_no, candidate_no, leaf_id, tree)
        for tree_no, trees in enumerate(zip(*candidates, strict=True), start=1)
        for candidate_no, tree in enumerate(trees)
        for leaf_id in tree.leaves
    ]
    # Each batch of leaves is broadcast, so apply the same size limit as the tree-growing passes.
    batches = [
        leaves[i : i + NODES_PER_PASS]
        for i in range(0, len(leaves) or 1, NODES_PER_PASS)
    ]
    predictions = union_all(map(search.held_out_predictions, batches))
    keys = ["candidate_no", "tree_no"]
    return error_metrics(predictions, "actual", by=keys, weight="n").collect()


def _tune(
    search: SplitSearch, get_complexities: Callable[[RegressionTree], list[Complexity]]
) -> TunedTree:
    full_tree, *resampled_trees = grow_trees(
        search, lambda tree: get_complexities(tree)[-1]
    )
    complexities = get_complexities(full_tree)
    errors = evaluate_complexities(search, resampled_trees, complexities)

    def mean_error(candidate_no: int, metric: str) -> float | None:
        values = [row[metric] for row in errors if row.candidate_no == candidate_no]
        return fmean(values) if values else None

    candidates = [
        Candidate(cp, mean_error(candidate_no, "rmse"), mean_error(candidate_no, "mae"))
        for candidate_no, cp in enumerate(complexities)
    ]
    scored = [candidate for candidate in candidates if candidate.rmse is not None]
    best = min(scored, key=lambda candidate: candidate.rmse, default=candidates[0])
    return TunedTree(candidates, best.cp, full_tree.pruned(best.cp))
