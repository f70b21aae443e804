"""Select the rating tree's depth and leaf size using cross-validation grouped by title.

All credits of a film share its rating. Row-level folds leak that rating to a deep tree through the
film's other credits, which underestimates the error. Title-level folds measure the error on unseen
films.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditroll.frames import create_local_df, require_columns
from creditroll.functions.randomness import assign_fold
from creditroll.models.tree_selection import Trial, cross_validate_tree_limits
from creditroll.operators.encoding import lump_rare_categories
from creditroll.operators.joins import lookup_join
from creditroll.operators.sampling import SEED
from creditroll.plans.rating_model import (
    SPEC,
    VOCABULARY_SIZE,
    RatingModel,
    filter_usable_rows,
    fit_rating_vocabularies,
)
from creditroll.schema import EXTRACT_SCHEMA, TITLED_MODEL_EXTRACT_SCHEMA

DEPTHS = (4, 8, 16)
LEAF_SIZES = (7, 50, 250)
FOLDS = 5

# Errors within this tolerance of the minimum are treated as ties.
ERROR_TOLERANCE = 1e-9

SELECTION_SCHEMA = (
    "max_depth int, min_leaf_rows int, n_leaves int, train_rmse double, row_cv_rmse double, "
    "title_cv_rmse double, is_chosen boolean"
)


def select_rating_model(
    credits: DataFrame,
    model_credits: DataFrame,
    model_path: str,
    depths: Sequence[int] = DEPTHS,
    leaf_sizes: Sequence[int] = LEAF_SIZES,
    n_folds: int = FOLDS,
    seed: int = SEED,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Run a grid search over unpruned trees and return one `SELECTION_SCHEMA` row per candidate.

    All rows of a title are assigned to the fold of its first row. The tree with the lowest error on
    those folds is selected, with ties broken by smaller depth, then larger leaf size. Fitted on all
    rows, it is saved at `model_path` for this library's jobs and exported there as a pipeline for
    external use. The result is empty if there are no usable rows.
    """
    require_columns(credits, EXTRACT_SCHEMA.names, "The main extract")
    require_columns(
        model_credits, TITLED_MODEL_EXTRACT_SCHEMA.names, "The model extract"
    )
    spark = credits.sparkSession
    vocabularies = fit_rating_vocabularies(credits, vocabulary_size)
    usable_rows = filter_usable_rows(model_credits).select(
        "row_id", "title", SPEC.target, *SPEC.predictors
    )
    first_row_ids = usable_rows.groupBy("title").agg(
        F.min("row_id").alias("first_row_id")
    )
    features = lookup_join(
        lump_rare_categories(usable_rows, vocabularies), first_row_ids, ["title"]
    )
    fold_cols = [
        assign_fold(F.col(name), n_folds, seed) for name in ("row_id", "first_row_id")
    ]

    trials = cross_validate_tree_limits(
        features, SPEC, depths, leaf_sizes, fold_cols, n_folds
    )
    if best := _select_best_trial(trials):
        model = RatingModel(vocabularies, best.tree)
        model.save(spark, model_path)
        model.export(spark, model_path)
    results = [
        (
            *trial[:2],
            len(trial.tree.leaves),
            trial.train_rmse,
            *trial.held_out_rmses,
            trial is best,
        )
        for trial in trials
    ]
    return create_local_df(spark, results, SELECTION_SCHEMA)


def _select_best_trial(trials: Sequence[Trial]) -> Trial | None:
    def get_cv_rmse(trial: Trial) -> float:
        return (
            math.inf if trial.held_out_rmses[-1] is None else trial.held_out_rmses[-1]
        )

    min_rmse = min(map(get_cv_rmse, trials), default=math.inf)
    tied = [
        trial for trial in trials if get_cv_rmse(trial) <= min_rmse + ERROR_TOLERANCE
    ]
    return min(
        tied, key=lambda t: (t.greatest_depth, -t.least_rows_per_leaf), default=None
    )
