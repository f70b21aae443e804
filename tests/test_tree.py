import random
from dataclasses import replace
from fractions import Fraction
from statistics import fmean
from unittest import mock

import pytest

from creditroll.frames import create_local_df
from creditroll.models import split_search
from creditroll.models.split_histograms import HistogramSplitSearch
from creditroll.models.split_search import TreeSpec
from creditroll.models.tree import RegressionTree, Split
from creditroll.models.tree_growth import fit_tree
from creditroll.models.tree_tuning import tune_by_bootstrap, tune_by_cross_validation
from creditroll.operators.sampling import with_bootstrap_draws, with_folds
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_dicts

SPEC = TreeSpec("score", categories=("a", "b"), numbers=("year",))


def table(spark, rows):
    """Create a DataFrame from `(a, b, year, score)` tuples, adding a sequential `row_id`."""
    indexed_rows = [(row_id, *row) for row_id, row in enumerate(rows)]
    return create_local_df(
        spark, indexed_rows, "row_id long, a string, b string, year int, score double"
    )


def make_noisy_rows(seed, n_rows):
    rng = random.Random(seed)
    rows = [
        (rng.choice("pqrsé"), rng.choice("xxyz"), rng.randrange(-3, 30, 3))
        for _ in range(n_rows)
    ]
    return [
        (
            a,
            b,
            year,
            round((a == "q") + (b == "y") * (year > 10) * 2 + rng.gauss(5, 1), 1),
        )
        for a, b, year in rows
    ]


def test_cp_is_relative_to_root_error(spark):
    rows = [("p", "x", 1, 2.0), ("q", "x", 1, 5.0), ("r", "x", 1, 8.0)] * 20
    tree = fit_tree(table(spark, rows), SPEC)
    assert tree.nodes[1].squared_error == 360
    assert [len(tree.pruned(cp).leaves) for cp in (0.1, 0.25, 0.3, 0.75, 0.8)] == [
        3,
        2,
        2,
        1,
        1,
    ]
    assert tree.pruning_path(0.1) == [
        (0, 0.75, 1),
        (1, 0.25, 0.25),
        (2, Fraction(1, 10), 0),
    ]


@pytest.mark.parametrize("seed, cp", [(1, 0.01), (2, 0.003), (3, 0)])
def test_fit_matches_brute_force_cost_complexity_pruning(spark, seed, cp):
    df = table(spark, make_noisy_rows(seed, 400))
    full_tree = brute_force.grow_full_tree(collect_dicts(df), SPEC)
    tree = fit_tree(df, SPEC, cp)
    assert_same_rows(
        tree.to_rows(), brute_force.node_rows(brute_force.pruned(full_tree, cp))
    )

    expected_cps = [
        min_cp
        for min_cp, _ in brute_force.compute_pruning_path(full_tree)
        if min_cp > cp
    ]
    assert [subtree.cp for subtree in tree.pruning_path(cp)[:-1]] == expected_cps[::-1]


def test_fit_is_independent_of_partitioning_and_batch_size(
    spark, many_partitions, monkeypatch
):
    df = table(spark, make_noisy_rows(4, 200))
    monkeypatch.setattr(split_search, "CELLS_PER_TASK", 10)
    monkeypatch.setattr(split_search, "NODES_PER_PASS", 2)
    expected = brute_force.pruned(
        brute_force.grow_full_tree(collect_dicts(df), SPEC), 0.02
    )
    actual = fit_tree(df.repartition(5), SPEC, 0.02)
    assert_same_rows(actual.to_rows(), brute_force.node_rows(expected))


def test_histogram_search_aggregates_only_smaller_sibling(spark):
    with mock.patch.object(
        HistogramSplitSearch,
        "_sum",
        autospec=True,
        side_effect=HistogramSplitSearch._sum,
    ) as sum_spy:
        nodes = fit_tree(table(spark, make_noisy_rows(8, 150)), SPEC, 0).nodes
    _, *aggregated_ids = [
        node_ref.node_id for call in sum_spy.call_args_list for node_ref in call.args[1]
    ]
    assert len(aggregated_ids) > 5 and not {
        node_id ^ 1 for node_id in aggregated_ids
    } & set(aggregated_ids)
    assert all(
        nodes[node_id].n_rows <= nodes[node_id ^ 1].n_rows for node_id in aggregated_ids
    )


def test_fit_matches_brute_force_when_histograms_exceed_collect_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(split_search, "MOST_NUMBERS", 3)
    df = table(spark, make_noisy_rows(9, 120))
    expected = brute_force.node_rows(
        brute_force.grow_full_tree(collect_dicts(df), SPEC)
    )
    assert_same_rows(fit_tree(df, SPEC, 0).to_rows(), expected)


def test_pruning_keeps_low_gain_split_with_high_gain_children(spark):
    rows = [
        ("p", "x", 1, 1.0),
        ("p", "y", 1, 9.0),
        ("q", "x", 1, 9.0),
        ("q", "y", 1, 1.1),
    ] * 10
    tree = fit_tree(table(spark, rows), SPEC, 0.1)
    assert tree.gain(1) < tree.split_cost(0.001)
    assert [subtree.n_splits for subtree in tree.pruning_path(0.1)] == [0, 3]


def test_split_ties_break_by_column_order_then_smallest_value(spark):
    column_tie_rows = [("p", "y", 1, 0.1), ("q", "x", 2, 0.7)] * 10
    assert fit_tree(table(spark, column_tie_rows), SPEC).nodes[1].split == Split(
        "a", "q"
    )
    threshold_tie_rows = [
        ("p", "x", 1, 0.1),
        ("p", "x", 2, 0.7),
        ("p", "x", 5, 0.1),
    ] * 10
    assert fit_tree(table(spark, threshold_tie_rows), SPEC).nodes[1].split == Split(
        "year", threshold=1.5
    )


@pytest.mark.parametrize("few, many, leaves", [(7, 13, 2), (7, 12, 1), (6, 50, 1)])
def test_split_requires_minimum_node_and_leaf_sizes(spark, few, many, leaves):
    rows = [("p", "x", 1, 1.0)] * few + [("q", "x", 1, 9.0)] * many
    assert len(fit_tree(table(spark, rows), SPEC).leaves) == leaves


def test_fit_respects_max_depth_with_only_numeric_or_only_categorical_predictors(spark):
    df = table(spark, make_noisy_rows(5, 300))
    for spec in (replace(SPEC, categories=()), replace(SPEC, numbers=())):
        spec = replace(spec, greatest_depth=2)
        expected = brute_force.node_rows(
            brute_force.grow_full_tree(collect_dicts(df), spec)
        )
        assert_same_rows(fit_tree(df, spec, 0).to_rows(), expected)


def test_large_targets_do_not_overflow(spark):
    rows = [("p", "x", 1, -3e15), ("q", "x", 1, 4e15)] * 10
    leaves = fit_tree(table(spark, rows), SPEC).leaves.values()
    assert sorted(leaf.mean for leaf in leaves) == [-3e15, 4e15]


@pytest.mark.parametrize("rows, beside", [(40, 1e8), (2_000_000, 9.0)])
def test_leaf_mean_is_independent_of_rows_in_other_leaves(spark, rows, beside):
    score_expr = f"if(id % 2 = 0, 6.400000123D, {beside}D) AS score"
    df = spark.range(rows).selectExpr(
        "string(id % 2) AS a", "'x' AS b", "1 AS year", score_expr
    )
    leaves = fit_tree(df, SPEC).leaves.values()
    actual = sorted((leaf.mean, leaf.squared_error) for leaf in leaves)
    assert actual == [(6.400000123, 0), (beside, 0)]


def test_zero_gain_split_is_rejected(spark):
    rows = [
        ("p", "x", 1, 1.0),
        ("p", "y", 1, 9.0),
        ("q", "x", 1, 9.0),
        ("q", "y", 1, 1.0),
    ] * 10
    assert len(fit_tree(table(spark, rows), SPEC).leaves) == 1


def test_incomplete_rows_produce_empty_tree_and_null_predictions(spark):
    df = table(spark, [(None, "x", 1, 1.0), ("p", "x", 1, float("nan"))])
    tree = fit_tree(df, SPEC)
    assert tree == RegressionTree({}) and tree.pruning_path() == []
    assert_same_rows(
        tree.predict(df).select("leaf_id", "prediction"), [(None, None)] * 2
    )


def assert_tuning_matches_separate_fits(tuned, rows, resample_counts, candidate_cps):
    """Assert that tuning matches a separate brute-force fit on each resample.

    `resample_counts` holds the number of times each row appears in each resample.
    """
    reference_levels = {
        name: min(row[name] for row in rows) for name in SPEC.categories
    }
    metrics_by_cp = {cp: [] for cp in candidate_cps}
    for counts in resample_counts:
        train_rows = [
            row for row, count in zip(rows, counts, strict=True) for _ in range(count)
        ]
        holdout_rows = [
            row for row, count in zip(rows, counts, strict=True) if not count
        ]
        full_tree = brute_force.grow_full_tree(train_rows, SPEC, reference_levels)
        for cp in candidate_cps:
            tree = brute_force.pruned(full_tree, cp)
            residuals = [
                row["score"] - brute_force.predict(tree, row)[1] for row in holdout_rows
            ]
            metrics_by_cp[cp].append(brute_force.compute_error_metrics(residuals))

    expected = [
        (
            cp,
            fmean(metrics[3] for metrics in cp_metrics),
            fmean(metrics[1] for metrics in cp_metrics),
        )
        for cp, cp_metrics in metrics_by_cp.items()
    ]
    assert_same_rows(tuned.candidates, expected)
    assert tuned.cp == min(expected, key=lambda candidate: candidate[1])[0]
    best_tree = brute_force.pruned(brute_force.grow_full_tree(rows, SPEC), tuned.cp)
    assert_same_rows(tuned.tree.to_rows(), brute_force.node_rows(best_tree))


def test_bootstrap_tuning_matches_fitting_each_resample_separately(spark):
    df = table(spark, make_noisy_rows(6, 250))
    rows = collect_dicts(with_bootstrap_draws(df))
    pruning_path = brute_force.compute_pruning_path(
        brute_force.grow_full_tree(rows, SPEC)
    )
    resample_counts = zip(*[row["draws"] for row in rows], strict=True)
    candidate_cps = [cp for cp, _ in pruning_path[:-4:-1]]
    assert_tuning_matches_separate_fits(
        tune_by_bootstrap(df, SPEC), rows, resample_counts, candidate_cps
    )


def test_cross_validation_matches_fitting_each_fold_separately(spark):
    df = table(spark, make_noisy_rows(7, 250))
    rows = collect_dicts(with_folds(df))
    train_masks = [
        [row["fold_no"] != fold_no for row in rows] for fold_no in range(1, 6)
    ]
    tuned = tune_by_cross_validation(df, SPEC)
    assert_tuning_matches_separate_fits(tuned, rows, train_masks, [0.1, 0.05, 0.01])


def test_tuning_breaks_rmse_ties_by_largest_cp(spark):
    df = table(spark, [("p", "x", 1, 1.1), ("p", "x", 1, 1.4), ("q", "x", 1, 9.3)] * 40)
    tuned = tune_by_cross_validation(df, SPEC)
    assert len({candidate.rmse for candidate in tuned.candidates}) == 1
    assert [row.is_chosen for row in tuned.candidate_table(spark).collect()] == [
        True,
        False,
        False,
    ]


def test_tuning_includes_zero_cp_when_pruning_path_is_short(spark):
    tuned = tune_by_bootstrap(
        table(spark, [("p", "x", 1, 1.0), ("q", "x", 1, 9.0)] * 40), SPEC
    )
    assert [candidate.cp for candidate in tuned.candidates] == [1, 0]
    assert tuned.cp == 0 and len(tuned.tree.leaves) == 2
