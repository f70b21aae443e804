from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from creditroll.models.tree import Node, RegressionTree
from creditroll.plans.rating_model import (
    SPEC,
    RatingModel,
    train_rating_model,
    tune_rating_model,
)
from creditroll.queries import rating_model, streams
from creditroll.queries.catalogue import DISTINCT_CREDITS_SQL, FILM_TABLE_SQL
from creditroll.queries.common_sql import FEED_ROWS_CTE
from creditroll.sources.tables import read_credits, read_model_credits
from tests.support import brute_force
from tests.support.catalogues import credit, make_df
from tests.support.compare import assert_same_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def full_tree(awkward_dir):
    return brute_force.grow_full_tree(
        fetch_sql_rows(rating_model.RATING_FEATURES_SQL, awkward_dir), SPEC
    )


@pytest.fixture(scope="module")
def scored(awkward_dir, full_tree):
    """Return a function that scores SQL results with the brute-force tree, skipping null years."""
    tree = brute_force.pruned(full_tree, 0.01)
    vocabularies = fetch_sql_rows(rating_model.MODEL_VOCABULARIES_SQL, awkward_dir)
    known_levels = {(row["column_name"], row["level_value"]) for row in vocabularies}

    def score_query(sql):
        rows = [
            row
            for row in fetch_sql_rows(sql, awkward_dir)
            if row["release_year"] is not None
        ]
        for row in rows:
            row.update(
                {
                    name: "Other"
                    for name in SPEC.categories
                    if (name, row[name]) not in known_levels
                }
            )
            row["leaf_id"], row["prediction"] = brute_force.predict(tree, row)
            row["residual"] = (
                None if row["rating"] is None else row["rating"] - row["prediction"]
            )
        return rows

    return score_query


def assert_column_values_match(df, rows):
    assert_same_rows(df, [[row[name] for name in df.columns] for row in rows])


def compute_errors_by_group(rows, key):
    residuals = defaultdict(list)
    for row in rows:
        if row["residual"] is not None:
            residuals[row[key]].append(row["residual"])
    return [
        (group, *brute_force.compute_error_metrics(values))
        for group, values in residuals.items()
    ]


def test_rating_tree_matches_brute_force_tree(spark, medium_dir):
    features = fetch_sql_rows(rating_model.RATING_FEATURES_SQL, medium_dir)
    unpruned_tree = brute_force.grow_full_tree(features, SPEC, least_cp=0.01)
    expected = brute_force.node_rows(brute_force.pruned(unpruned_tree, 0.01))
    assert_same_rows(rating_model.rating_tree(spark, medium_dir), expected)


def test_pruning_path_lists_weakest_link_subtrees(spark, awkward_dir, full_tree):
    steps = [
        step for step in brute_force.compute_pruning_path(full_tree) if step[0] > 0.01
    ]
    expected = []
    for cp, nodes in [(0.01, brute_force.pruned(full_tree, 0.01)), *steps]:
        leaf_errors = [error for _, _, error, split in nodes.values() if not split]
        expected.append(
            (len(leaf_errors) - 1, float(cp), float(sum(leaf_errors) / nodes[1][2]))
        )
    assert len(expected) > 1
    assert_same_rows(
        rating_model.rating_tree_pruning_path(spark, awkward_dir), expected
    )


def test_saved_model_scores_unrated_films(spark, awkward_dir, scored):
    unrated = [film for film in scored(FILM_TABLE_SQL) if film["rating"] is None]
    assert_column_values_match(
        rating_model.saved_model_scoring(spark, awkward_dir), unrated
    )


def test_error_metrics_by_country_use_distinct_rated_credits(
    spark, awkward_dir, scored
):
    expected = compute_errors_by_group(scored(DISTINCT_CREDITS_SQL), "country")
    assert_same_rows(rating_model.rating_error_by_country(spark, awkward_dir), expected)


def test_stream_scores_each_message_once(spark, awkward_dir, scored):
    expected = scored(f"WITH {FEED_ROWS_CTE} FROM feed_rows")
    assert_column_values_match(
        streams.stream_rating_scores(spark, awkward_dir), expected
    )


def test_report_predictions_and_tuned_tree_use_same_model(spark, small_dir):
    rows = [
        row.asDict()
        for row in rating_model.rating_predictions(spark, small_dir).collect()
    ]
    report = rating_model.rating_model_report(spark, small_dir).collect()
    assert_same_rows(
        [row[:5] for row in report], compute_errors_by_group(rows, "split_name")
    )

    unpruned_tree = brute_force.grow_full_tree(
        [row for row in rows if row["split_name"] == "train"], SPEC
    )
    tree = brute_force.pruned(unpruned_tree, report[0].cp * (1 + 1e-12))
    assert {row.n_leaves for row in report} == {(len(tree) + 1) // 2}
    assert_same_rows(
        rating_model.tuned_rating_tree(spark, small_dir), brute_force.node_rows(tree)
    )
    for row in rows:
        assert (row["leaf_id"], row["prediction"]) == pytest.approx(
            brute_force.predict(tree, row)
        )

    baseline_residuals = [
        row["rating"] - tree[1][1] for row in rows if row["split_name"] == "test"
    ]
    (test_rmse,) = [row.rmse for row in report if row.split_name == "test"]
    assert test_rmse < 0.97 * brute_force.compute_error_metrics(baseline_residuals)[3]


def test_held_out_ratings_do_not_affect_model(spark, small_dir):
    credits = read_credits(spark, small_dir)
    model_credits = read_model_credits(spark, small_dir)
    training = train_rating_model(credits, model_credits)
    held_out_ids = [
        row.row_id for row in training.rows.filter("split_name = 'test'").collect()
    ]
    rating = F.when(F.col("row_id").isin(held_out_ids), 1.0).otherwise(F.col("rating"))
    retrained = train_rating_model(
        credits, model_credits.withColumn("rating", rating).repartition(3)
    )
    assert retrained.tuning == training.tuning


@pytest.mark.parametrize("n_rows, sizes", [(0, []), (1, []), (2, [1, 1])])
def test_report_is_empty_without_training_rows(spark, tmp_path, n_rows, sizes):
    df = make_df(spark, map(credit, range(n_rows)))
    report = train_rating_model(df, df, str(tmp_path)).report()
    assert [row.n_rows for row in report.collect()] == sizes


def test_training_error_lists_missing_input_columns(spark):
    df = make_df(spark, [credit(1)])
    with pytest.raises(
        ValueError, match="The model extract lacks the columns: rating, genre"
    ):
        train_rating_model(df, df.drop("genre", "rating"))


def test_load_returns_latest_saved_model(spark, tmp_path):
    for mean in (1.0, 2.0):
        model = RatingModel(
            {"genre": [str(mean)]}, RegressionTree({1: Node(1, mean, 0)})
        )
        model.save(spark, str(tmp_path))
    assert RatingModel.load(spark, str(tmp_path)) == model


def test_tuning_saves_best_tree_fitted_on_all_rows(spark, tmp_path):
    df = make_df(
        spark, [credit(i, genre="AB"[i % 2], rating=1.0 + i % 2) for i in range(60)]
    )
    tuning = tune_rating_model(df, df, tmp_path)
    saved_tree = RatingModel.load(spark, tmp_path).tree
    assert saved_tree == tuning.tree and [
        leaf.n_rows for leaf in saved_tree.leaves.values()
    ] == [30, 30]


@pytest.mark.parametrize("name", ["rating_tree_tune_bootstrap", "rating_tree_tune_cv"])
def test_tuning_selects_candidate_with_lowest_rmse(spark, small_dir, name):
    rows = sorted(getattr(rating_model, name)(spark, small_dir).collect())
    assert [row.candidate_no for row in rows] == [1, 2, 3]
    assert rows[0].cp > rows[1].cp > rows[2].cp and all(
        row.mae <= row.rmse for row in rows
    )
    assert [row for row in rows if row.is_chosen] == [
        min(rows, key=lambda row: row.rmse)
    ]
