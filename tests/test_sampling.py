import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditroll.functions.randomness import random_key
from creditroll.operators import sampling
from creditroll.queries import extracts, rating_model, runtimes
from creditroll.queries.catalogue import DISTINCT_CREDITS_SQL, FILM_TABLE_SQL
from tests.support.compare import (
    assert_binomial,
    assert_same_rows,
    collect_dicts,
    fetch_sql_rows,
)


def ids(spark, n, partitions=3):
    return spark.range(0, 7 * n, 7, partitions).toDF("row_id")


@pytest.mark.parametrize(
    "n, fraction, size",
    [
        (0, 0.5, 0),
        (49, 0.01, 0),
        (250, 0.01, 2),
        (350, 0.01, 4),
        (1000, 0.01, 10),
        (30, 1.0, 30),
    ],
)
def test_sample_sizes_are_rounded_half_to_even(spark, n, fraction, size):
    assert sampling.sample_fraction(ids(spark, n), fraction).distinct().count() == size


@pytest.mark.parametrize("n, size", [(1, 0), (10, 7), (90, 62)])
def test_training_sizes_are_rounded_down(spark, n, size):
    split_names = [
        row.split_name
        for row in sampling.with_train_test_split(ids(spark, n)).collect()
    ]
    assert sorted(split_names) == ["test"] * (n - size) + ["train"] * size


def test_sample_rejects_fraction_above_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.sample_fraction(ids(spark, 3), 1.5)


def test_multi_pass_sampling_selects_smallest_keys(spark, monkeypatch):
    monkeypatch.setattr(sampling, "BITS_PER_PASS", 3)
    monkeypatch.setattr(sampling, "SORTED_KEYS", 2)
    df = ids(spark, 5000)
    expected_df = df.orderBy(random_key(F.col("row_id"), 1, "sample")).limit(1650)
    assert_same_rows(sampling.sample_fraction(df, 0.33, seed=1), expected_df)


def test_sample_size_is_exact_when_all_keys_are_large(spark):
    df = ids(spark, 1000).filter(random_key(F.col("row_id"), 1, "sample") > 0)
    sampled_ids = [
        row.row_id for row in sampling.sample_fraction(df, 0.1, seed=1).collect()
    ]
    assert len(set(sampled_ids) - {None}) == round(df.count() * 0.1)


def test_sampling_with_among_matches_sampling_subset_directly(spark):
    df = ids(spark, 1000).selectExpr("row_id % 3 AS x", "row_id")
    subset_df = df.filter("x = 0")
    sampled_df = sampling.sample_fraction(df, 0.1, among=subset_df)
    assert_same_rows(sampled_df, sampling.sample_fraction(subset_df, 0.1))


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sampling.sample_fraction(df, 0.1, seed),
        lambda df, seed: sampling.with_train_test_split(df, seed=seed),
        lambda df, seed: sampling.with_folds(df, seed=seed),
        lambda df, seed: sampling.with_bootstrap_draws(df, seed=seed),
    ],
    ids=["sample", "split", "folds", "bootstrap"],
)
def test_sampling_depends_on_seed_but_not_partitioning(spark, draw):
    baseline = sorted(draw(ids(spark, 500, 1), 1).collect())
    assert sorted(draw(ids(spark, 500).repartition(5), 1).collect()) == baseline
    assert sorted(draw(ids(spark, 500, 1), 2).collect()) != baseline


def test_samples_splits_and_folds_are_uniform_and_independent(spark):
    n = 50_000
    assigned_df = sampling.with_folds(sampling.with_train_test_split(ids(spark, n)))
    decile = F.floor(F.col("row_id") / (7 * n / 10))
    for df, fraction in (
        (assigned_df, 1),
        (sampling.sample_fraction(assigned_df, 0.2), 0.2),
    ):
        counts = df.groupBy(decile, "fold_no", "split_name").count().collect()
        assert len(counts) == 100
        for _, _, split_name, count in counts:
            assert_binomial(
                count, n / 10, fraction * 0.2 * (0.7 if split_name == "train" else 0.3)
            )


def test_bootstrap_resamples_approximate_sampling_with_replacement(spark, medium_dir):
    rows = rating_model.bootstrap_resamples(spark, medium_dir).collect()
    features = fetch_sql_rows(rating_model.RATING_FEATURES_SQL, medium_dir)
    assert sorted(row.row_id for row in rows) == sorted(
        row["row_id"] for row in features
    )

    draws = np.array([row.draws for row in rows])
    n = len(rows)
    out_of_bag = (draws == 0).astype(int)
    assert out_of_bag.sum(axis=1).tolist() == [row.n_out_of_bag for row in rows]
    assert draws.sum(axis=0) == pytest.approx(np.full(25, n), abs=5 * math.sqrt(n))
    joint_probs = np.where(np.eye(25), math.exp(-1), math.exp(-2))
    assert out_of_bag.T @ out_of_bag == pytest.approx(
        n * joint_probs, abs=2.5 * math.sqrt(n)
    )


def test_folds_are_balanced_across_ratings(spark, medium_dir):
    rows = (
        rating_model.cv_folds(spark, medium_dir).orderBy("rating", "row_id").collect()
    )
    assert len(rows) == len(
        fetch_sql_rows(rating_model.RATING_FEATURES_SQL, medium_dir)
    )
    for quartile_folds in np.array_split([row.fold_no for row in rows], 4):
        for fold_no in range(1, 6):
            assert_binomial((quartile_folds == fold_no).sum(), len(quartile_folds), 0.2)


def test_train_test_split_covers_all_rows_and_matches_held_out_counts(
    spark, awkward_dir
):
    split_df = rating_model.train_test_split(spark, awkward_dir)
    features = fetch_sql_rows(rating_model.RATING_FEATURES_SQL, awkward_dir)
    assert_same_rows(split_df.drop("split_name"), features)

    held_out = Counter(
        row.country for row in split_df.collect() if row.split_name == "test"
    )
    assert held_out.total() == len(features) - math.floor(len(features) * 0.7)
    assert_same_rows(
        rating_model.held_out_rows_by_country(spark, awkward_dir), held_out.items()
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_sample_export_contains_one_percent_of_distinct_credits(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exported_rows = collect_dicts(extracts.sample_export(spark, data_dir))
    sampled_ids = {row["row_id"] for row in exported_rows}
    distinct_ids = {
        row["row_id"] for row in fetch_sql_rows(DISTINCT_CREDITS_SQL, data_dir)
    }
    assert sampled_ids <= distinct_ids and len(sampled_ids) == round(
        len(distinct_ids) * 0.01
    )
    round_trip_rows = fetch_sql_rows(extracts.CREDITS_CSV_ROUND_TRIP_SQL, data_dir)
    assert_same_rows(
        exported_rows, [row for row in round_trip_rows if row["row_id"] in sampled_ids]
    )


def test_rating_runtime_sample_is_taken_before_filtering_invalid_points(
    spark, medium_dir
):
    dramas = {
        f["row_id"]: f
        for f in fetch_sql_rows(FILM_TABLE_SQL, medium_dir)
        if f["genre"] == "Drama"
    }
    sampled_rows = runtimes.rating_runtime_sample(spark, medium_dir).collect()
    assert len(sampled_rows) == round(len(dramas) * 0.01)
    for row_id, title, rating, runtime, is_point in sampled_rows:
        film = dramas[row_id]
        assert (title, rating, runtime) == (
            film["title"],
            film["rating"],
            film["runtime"],
        )
        assert is_point is (None not in (rating, runtime) and runtime < 500)
