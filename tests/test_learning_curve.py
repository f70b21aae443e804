from statistics import pstdev

from creditroll.operators.sampling import TEST, TRAIN, with_train_test_split
from creditroll.plans.learning_curve import rating_learning_curve
from creditroll.plans.rating_model import SPEC
from creditroll.queries import rating_model
from creditroll.sources.tables import read_credits, read_model_credits
from tests.support import brute_force
from tests.support.catalogues import credit, make_df
from tests.support.compare import assert_same_rows, collect_dicts


def rmse(tree, rows):
    residuals = [row["rating"] - brute_force.predict(tree, row)[1] for row in rows]
    return brute_force.compute_error_metrics(residuals)[3]


def test_learning_curve_matches_independent_fit_per_training_fraction(spark, small_dir):
    features = rating_model.rating_features(spark, small_dir)
    expected = []
    for percent in (30, 70):
        rows = collect_dicts(with_train_test_split(features, percent / 100))
        train, test = (
            [row for row in rows if row["split_name"] == split]
            for split in (TRAIN, TEST)
        )
        full_tree = brute_force.grow_full_tree(train, SPEC)
        for candidate_no, cp in enumerate((0.1, 0.05, 0.01), start=1):
            tree = brute_force.pruned(full_tree, cp)
            sizes = len(train), len(test), (len(tree) + 1) // 2
            errors = (
                rmse(tree, train),
                rmse(tree, test),
                pstdev(row["rating"] for row in train),
            )
            expected.append((percent, candidate_no, cp, *sizes, *errors))
    extracts = read_credits(spark, small_dir), read_model_credits(
        spark, small_dir
    ).repartition(3)
    assert_same_rows(
        rating_learning_curve(*extracts, train_percents=[70, 30]), expected
    )


def test_skips_empty_training_split_but_allows_empty_test_split(spark):
    df = make_df(spark, map(credit, range(3)))
    assert_same_rows(
        rating_learning_curve(df, df, [10, 50, 100], grid=[0]),
        [(50, 1, 0.0, 1, 2, 1, 0.0, 0.0, 0.0), (100, 1, 0.0, 3, 0, 1, 0.0, None, 0.0)],
    )


def test_empty_catalogue_returns_empty_learning_curve(spark, empty_dir):
    assert rating_model.rating_learning_curve(spark, empty_dir).isEmpty()
