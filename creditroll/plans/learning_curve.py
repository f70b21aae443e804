"""Learning curves that show whether the rating model needs more data or is overfitting.

Each training percentage is a resample of the same rows, so all trees are grown in the same passes
over the data. Each tree is grown once at the smallest complexity parameter (cp) and pruned for the
other values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditroll.frames import create_local_df
from creditroll.models.split_search import ALL_ROWS, Resamples, SplitSearch
from creditroll.models.tree import ROOT
from creditroll.models.tree_growth import grow_trees
from creditroll.models.tree_tuning import CP_GRID, evaluate_complexities
from creditroll.operators.sampling import SEED, training_filters
from creditroll.plans.rating_model import (
    SPEC,
    VOCABULARY_SIZE,
    rating_features,
    fit_rating_vocabularies,
)

TRAIN_PERCENTS = range(10, 100, 10)

CURVE_SCHEMA = (
    "train_percent int, candidate_no int, cp double, n_train bigint, n_test bigint, n_leaves int, "
    "train_rmse double, test_rmse double, baseline_rmse double"
)


def rating_learning_curve(
    credits: DataFrame,
    model_credits: DataFrame,
    train_percents: Sequence[int] = TRAIN_PERCENTS,
    grid: Sequence[float] = CP_GRID,
    vocabulary_size: int = VOCABULARY_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return one `CURVE_SCHEMA` row per training percentage and cp value.

    Candidates are numbered by descending cp. Rows are split as in `with_train_test_split`, so each
    training set contains all smaller ones. `baseline_rmse` is the training error of predicting the
    mean. Percentages with no training rows are skipped; those with no test rows have a null
    `test_rmse`.
    """
    percents = sorted(set(train_percents))
    cp_values = sorted(set(grid), reverse=True)
    if not percents or not cp_values:
        raise ValueError(
            "A learning curve needs at least one training share and one complexity"
        )
    features = rating_features(
        model_credits, fit_rating_vocabularies(credits, vocabulary_size)
    )
    filters = training_filters(features, [percent / 100 for percent in percents], seed)
    sample_weights = F.array(*filters).cast("array<int>")
    search = SplitSearch(features, SPEC, Resamples(len(percents), sample_weights))
    _, *trees = grow_trees(search, lambda tree: cp_values[-1])
    errors = evaluate_complexities(search, trees, cp_values)
    test_rmses = {(row.tree_no, row.candidate_no): row.rmse for row in errors}

    rows = []
    for tree_no, (percent, tree) in enumerate(
        zip(percents, trees, strict=True), start=1
    ):
        if not (root := tree.nodes.get(ROOT)):
            continue
        split_sizes = root.n_rows, search.roots[ALL_ROWS].n - root.n_rows
        baseline_rmse = math.sqrt(root.squared_error / root.n_rows)
        for index, cp in enumerate(cp_values):
            leaves = tree.pruned(cp).leaves.values()
            train_rmse = math.sqrt(
                sum(leaf.squared_error for leaf in leaves) / root.n_rows
            )
            rmses = train_rmse, test_rmses.get((tree_no, index)), baseline_rmse
            rows.append(
                (percent, index + 1, float(cp), *split_sizes, len(leaves), *rmses)
            )
    return create_local_df(credits.sparkSession, rows, CURVE_SCHEMA)
