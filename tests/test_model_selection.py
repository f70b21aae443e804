import math
from dataclasses import replace
from itertools import product

import pytest
from pyspark.ml import PipelineModel

from creditroll.plans.model_selection import select_rating_model
from creditroll.plans.rating_model import SPEC, RatingModel
from creditroll.queries import rating_model
from creditroll.schema import TITLED_MODEL_EXTRACT_SCHEMA
from creditroll.sources.tables import read_credits, read_model_credits
from tests.support import brute_force
from tests.support.catalogues import credit, make_df
from tests.support.compare import assert_same_rows, fetch_sql_rows


def test_grid_search_matches_brute_force_and_saves_best_model(
    spark, awkward_dir, tmp_path
):
    rows = fetch_sql_rows(
        f"{rating_model.RATING_FEATURES_SQL} ORDER BY row_id", awkward_dir
    )
    titles = {
        row["row_id"]: row["title"]
        for row in fetch_sql_rows("FROM model_credits", awkward_dir)
    }
    folds = {
        row.row_id: row.fold_no
        for row in rating_model.cv_folds(spark, awkward_dir).collect()
    }
    title_folds, trials = {}, []
    for row in rows:
        row["row_fold"] = folds[row["row_id"]]
        row["title_fold"] = title_folds.setdefault(
            titles[row["row_id"]], row["row_fold"]
        )
    for depth, min_leaf_rows in product((4, 8, 16), (250, 50, 7)):
        spec = replace(SPEC, greatest_depth=depth, least_rows_per_leaf=min_leaf_rows)
        nodes = brute_force.grow_full_tree(rows, spec)
        leaf_errors = [error for _, _, error, split in nodes.values() if not split]
        rmses = [math.sqrt(sum(leaf_errors) / len(rows))] + [
            brute_force.cross_validated_rmse(rows, spec, f"{by}_fold")
            for by in ("row", "title")
        ]
        trials.append((nodes, depth, min_leaf_rows, len(leaf_errors), *rmses))
    best_trial = min(trials, key=lambda trial: round(trial[-1], 9))

    model_credits = read_model_credits(spark, awkward_dir, TITLED_MODEL_EXTRACT_SCHEMA)
    actual = select_rating_model(
        read_credits(spark, awkward_dir), model_credits, tmp_path
    )
    assert_same_rows(actual, [(*trial[1:], trial is best_trial) for trial in trials])

    expected = [
        (row["row_id"], *brute_force.predict(best_trial[0], row)) for row in rows
    ]
    raw_features = model_credits.filter(model_credits.row_id.isin(list(folds)))
    pipeline = PipelineModel.load(str(tmp_path / "current"))
    for scored in (
        pipeline.transform(raw_features),
        RatingModel.load(spark, tmp_path).score(raw_features),
    ):
        assert_same_rows(scored.select("row_id", "leaf_id", "prediction"), expected)


def test_row_level_cross_validation_underestimates_error_of_overfit_tree(
    spark, tmp_path
):
    films = [(f"Film {n}", 1950 + n, float(n * n * 7 % 10)) for n in range(16)] * 30
    rows = [
        credit(n, title=t, release_year=y, rating=r)
        for n, (t, y, r) in enumerate(films)
    ]
    trials = select_rating_model(
        make_df(spark, rows), make_df(spark, rows), tmp_path, [0, 12], [7]
    )
    baseline, deep = sorted(trials.collect())
    assert (
        deep.row_cv_rmse < baseline.row_cv_rmse / 2
        and deep.title_cv_rmse > baseline.title_cv_rmse
    )
    assert baseline.is_chosen and not deep.is_chosen


def test_single_title_yields_null_title_cv_rmse_and_selects_simplest_tree(
    spark, tmp_path
):
    df = make_df(spark, [credit(n, title=None) for n in range(30)])
    trials = select_rating_model(df, df, tmp_path).collect()
    assert {(trial.row_cv_rmse, trial.title_cv_rmse) for trial in trials} == {(0, None)}
    assert [trial[:2] for trial in trials if trial.is_chosen] == [(4, 250)]


def test_empty_input_returns_no_trials_and_empty_grid_raises(
    spark, empty_dir, tmp_path
):
    assert rating_model.rating_model_selection(spark, empty_dir).collect() == []
    with pytest.raises(ValueError, match="grid needs"):
        select_rating_model(make_df(spark, []), make_df(spark, []), tmp_path, depths=[])
