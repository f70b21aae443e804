"""Integration tests for the library's stages with `pyspark.ml` pipelines and tuning."""

import json
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

import creditroll
from creditroll.frames import create_local_df
from creditroll.ml.clustering import CategoryKMeans
from creditroll.ml.feature import DesignMatrix, CategoryLumper
from creditroll.ml.regression import TreeRegressor
from creditroll.ml.stages import portable
from creditroll.models import tree
from creditroll.operators.sampling import with_folds
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_dicts
from tests.test_tree import SPEC, make_noisy_rows, table

COLUMNS = {"labelCol": "score", "categoryCols": ["a", "b"], "numberCols": ["year"]}

# Category values that could be misinterpreted as SQL syntax or placeholders.
EDGE_CASE_LEVELS = {
    "q": "it's \\n ${env:HOME}",
    "r": "__THIS__ \U0001f3ac\n",
    "y": '`"',
}

SCORING_SCRIPT = """
import json, sys
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", False).getOrCreate()
rows, found = spark.read.parquet("rows"), {}
for name in ("portable", "whole"):
    found[name] = sorted(PipelineModel.load(name).transform(rows).toJSON().collect())
    found[f"{name} needs the library"] = "creditroll" in sys.modules
    sys.path.append(sys.argv[1])
json.dump(found, open("found.json", "w"))
"""


@pytest.fixture(scope="module")
def rows(spark):
    relabelled = [
        (EDGE_CASE_LEVELS.get(a, a), EDGE_CASE_LEVELS.get(b, b), *rest)
        for a, b, *rest in make_noisy_rows(1, 300)
    ]
    return table(spark, [*relabelled, (None, "x", None, 1.0)]).coalesce(1)


@pytest.fixture(scope="module")
def fitted(rows):
    stages = [
        CategoryLumper(inputCols=["a", "b"], numValues=4),
        TreeRegressor(**COLUMNS, cp=0.005),
        CategoryKMeans(inputCols=["a", "b"], k=3, numStarts=2, maxIter=2),
        DesignMatrix(inputCols=["year", "a", "cluster_id"]),
    ]
    return Pipeline(stages=stages).fit(rows)


def test_saved_pipeline_gives_same_predictions_in_new_session(rows, fitted, tmp_path):
    models = {"portable": portable(PipelineModel(fitted.stages[:2])), "whole": fitted}
    rows.write.parquet(str(tmp_path / "rows"))
    expected = {"portable needs the library": False, "whole needs the library": True}
    for name, model in models.items():
        model.save(str(tmp_path / name))
        expected[name] = sorted(model.transform(rows).toJSON().collect())

    library_path = str(Path(creditroll.__file__).parents[1])
    subprocess.run(
        [sys.executable, "-c", SCORING_SCRIPT, library_path], cwd=tmp_path, check=True
    )
    assert json.loads((tmp_path / "found.json").read_text()) == expected


@pytest.mark.parametrize("most_compiled", [0, 1000])
def test_sql_predictions_match_brute_force_tree(
    rows, fitted, monkeypatch, most_compiled
):
    monkeypatch.setattr(tree, "MOST_COMPILED_NODES", most_compiled)
    *lumped_rows, incomplete_row = collect_dicts(fitted.stages[0].transform(rows))
    nodes = brute_force.pruned(brute_force.grow_full_tree(lumped_rows, SPEC), 0.005)
    lumped_rows.append(incomplete_row | {"year": float("nan")})
    expected = [
        (row["row_id"], row["a"], *brute_force.predict(nodes, row))
        for row in lumped_rows
    ]
    scored = portable(PipelineModel(fitted.stages[:2])).transform(rows)
    assert_same_rows(scored.select("row_id", "a", "leaf_id", "prediction"), expected)


def test_cross_validator_matches_brute_force_search_over_depth_and_leaf_size(spark):
    folds_df = with_folds(table(spark, make_noisy_rows(2, 200))).coalesce(1)
    regressor = TreeRegressor(**COLUMNS, cp=0)
    grid = ParamGridBuilder().addGrid(regressor.maxDepth, [1, 2])
    grid = grid.addGrid(regressor.minLeafRows, [7, 40]).build()
    cv_model = CrossValidator(
        estimator=regressor,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(labelCol="score"),
        numFolds=5,
        foldCol="fold",
    ).fit(folds_df.withColumn("fold", F.col("fold_no") - 1))

    specs = [
        replace(SPEC, greatest_depth=depth, least_rows_per_leaf=min_leaf_rows)
        for depth, min_leaf_rows in map(dict.values, grid)
    ]
    rmses = [
        brute_force.cross_validated_rmse(collect_dicts(folds_df), spec, "fold_no")
        for spec in specs
    ]
    assert cv_model.avgMetrics == pytest.approx(rmses)
    best_tree = brute_force.grow_full_tree(
        collect_dicts(folds_df), specs[rmses.index(min(rmses))]
    )
    assert_same_rows(
        cv_model.bestModel.tree.to_rows(), brute_force.node_rows(best_tree)
    )


def test_sql_predictions_are_null_for_tree_fitted_on_empty_input(spark):
    model = Pipeline(stages=[TreeRegressor(**COLUMNS)]).fit(table(spark, []))
    scored = portable(model).transform(create_local_df(spark, [(1,)], "year int"))
    assert_same_rows(scored, [(1, None, None)])


def test_rejects_unknown_params_and_stages_without_sql_export(fitted):
    with pytest.raises(TypeError, match="no parameter depth"):
        TreeRegressor(depth=3)
    with pytest.raises(ValueError, match="CategoryKMeansModel cannot"):
        portable(fitted)
