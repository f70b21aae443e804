import random

import numpy as np
import pytest

from creditroll.plans.segment_counts import choose_segment_count
from creditroll.plans.segments import CATEGORIES, SegmentInput, fit_segments
from creditroll.sources.commits import Table
from tests.support import brute_force
from tests.support.catalogues import credit, make_df
from tests.support.compare import assert_same_rows, collect_dicts


def make_director_credits(spark, categories):
    """Build a DataFrame with one director credit per (country, genre, director) triple."""
    rows = [
        credit(i, country=c, genre=g, person_name=d)
        for i, (c, g, d) in enumerate(categories)
    ]
    return make_df(spark, rows)


def mean_silhouette(points, labels):
    distances = ((points[:, None] - points) ** 2).sum(axis=2)
    scores = []
    for row, label in zip(distances, labels, strict=True):
        if n_others := (labels == label).sum() - 1:
            intra_dist = row[labels == label].sum() / n_others
            inter_dist = min(
                row[labels == other].mean() for other in set(labels) - {label}
            )
            scores.append((inter_dist - intra_dist) / max(intra_dist, inter_dist))
    return sum(scores) / len(points)


def test_scores_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    credits_df = make_director_credits(
        spark, [rng.choices("aaabbc", k=3) for _ in range(120)]
    )
    candidates = collect_dicts(
        choose_segment_count(credits_df, tmp_path, [2, 3, 6], starts=3)
    )
    scores = {}
    for k in (2, 3, 6):
        rows = [
            row
            for row in candidates
            if row["n_clusters"] == k
            for _ in range(row["n_rows"])
        ]
        points = brute_force.indicator_matrix(
            rows, brute_force.get_indicator_slots(rows, CATEGORIES)
        )
        labels = np.array([row["cluster_id"] for row in rows])
        assert len(rows) == 120 and set(labels) == set(range(1, k + 1))
        scores[k] = mean_silhouette(points, labels)
        within_ss = sum(
            brute_force.sum_of_squares(points[labels == label]) for label in set(labels)
        )
        (actual,) = {(row["within_ss"], row["mean_silhouette"]) for row in rows}
        assert actual == pytest.approx((within_ss, scores[k]))

    best_k = max(scores, key=scores.get)
    assert {row["n_clusters"] for row in candidates if row["is_chosen"]} == {best_k}
    expected_df = fit_segments(SegmentInput.of(credits_df), best_k, starts=3).labelled
    assert_same_rows(Table(spark, tmp_path / "labelled").latest(), expected_df)


@pytest.mark.parametrize("wide_levels", [2, 1000])
def test_skips_infeasible_counts_and_scores_singleton_clusters_as_zero(
    spark, tmp_path, monkeypatch, wide_levels
):
    monkeypatch.setattr("creditroll.models.centres.WIDE_LEVELS", wide_levels)
    credits_df = make_director_credits(spark, ["aaa", "aaa", "aba", "aba", "aca"])
    candidates_df = choose_segment_count(credits_df, tmp_path, starts=2)
    assert {row.n_clusters for row in candidates_df.collect()} == {2, 3}
    assert_same_rows(
        candidates_df.filter("is_chosen").drop("country", "director_name", "is_chosen"),
        [(3, "a", 2, 1, 0.0, 0.8), (3, "b", 2, 2, 0.0, 0.8), (3, "c", 1, 3, 0.0, 0.8)],
    )

    empty_df = choose_segment_count(make_director_credits(spark, ["aaa"]), tmp_path)
    assert empty_df.isEmpty() and empty_df.dtypes == candidates_df.dtypes
    assert Table(spark, tmp_path / "labelled").latest().isEmpty()


def test_rejects_fewer_than_two_clusters(spark, tmp_path):
    with pytest.raises(ValueError, match="at least two clusters"):
        choose_segment_count(make_director_credits(spark, ["aaa"]), tmp_path, [1, 2])
