"""Test the analyses against hand-computed results on small catalogues."""

import math

import pytest

from creditroll.models.tree_growth import fit_tree
from creditroll.models.tree_tuning import tune_by_cross_validation
from creditroll.operators.profiling import glance
from creditroll.plans import profiles, rankings, rating_model, segments, trends
from creditroll.plans.catalogue import distinct_credits, film_table
from creditroll.plans.rating_model import SPEC, train_rating_model
from creditroll.queries.rating_model import rating_features
from creditroll.sources.tables import read_credits, read_model_credits
from tests.support.catalogues import credit, make_df
from tests.support.compare import assert_same_rows


def make_credits_df(spark, *rows):
    return make_df(
        spark, [credit(row_id, **values) for row_id, values in enumerate(rows)]
    )


def test_top_companies_require_more_than_five_rated_films_per_decade(spark):
    five_rated = [{"company": "Five", "rating": 9.0}] * 5 + [
        {"company": "Five", "rating": None}
    ]
    six_rated = [
        {"company": "Six", "rating": float(n), "release_year": 2003 + n}
        for n in range(1, 8)
    ]
    ranking = rankings.top_companies_per_decade(
        film_table(make_credits_df(spark, *five_rated, *six_rated))
    )
    assert_same_rows(ranking, [("2000s", 1, "Six", 3.5, 6)])


def test_director_rankings_require_more_than_twenty_films_and_depend_on_filter_order(
    spark,
):
    actor_first_rows = [
        {"title": "T", "credit_role": "actor"},
        {"title": "T", "person_name": "Twenty"},
    ]
    credits = make_credits_df(
        spark, *actor_first_rows, *[{"person_name": "Twenty"}] * 20, *[{}] * 21
    )
    columns = ("director_name", "films", "place")
    assert_same_rows(
        rankings.top_directors(film_table(credits)).select(*columns), [("Pat", 21, 1)]
    )
    ranking = rankings.director_ranking(credits).select(*columns)
    assert_same_rows(ranking, [("Pat", 21, 1), ("Twenty", 21, 2)])


def test_genre_trend_filters_genres_before_and_years_after_deduplication(spark):
    credits = make_credits_df(
        spark,
        {"title": "A", "genre": "Western", "release_year": 2015, "rating": 1.0},
        {"title": "A", "release_year": 2015, "rating": 8.0},
        {"title": "B", "release_year": 2014, "rating": 2.0},
        {"title": "B", "release_year": 2015, "rating": 2.0},
        {"title": "C", "release_year": 2015, "rating": 7.0},
    )
    assert_same_rows(trends.genre_rating_trend(credits), [(2015, "Drama", 7.5)])


def test_low_rated_titles_apply_exclusive_threshold_before_deduplication(spark):
    ratings = [
        ("A", 5.65),
        ("B", 9.0),
        ("B", 5.6),
        ("B", 1.0),
        ("C", 3.0),
        ("D", float("nan")),
    ]
    rows = [
        {"title": t, "rating": r, "genre": "Crime", "release_year": 2020}
        for t, r in ratings
    ]
    low_rated_df = trends.low_rated_titles(make_credits_df(spark, *rows))
    assert_same_rows(low_rated_df, [("C", 3.0, 1), ("B", 5.6, 2)])


def test_country_shares_count_films_and_group_rare_and_null_countries_as_other(spark):
    countries = [("A", 1999), ("A", 1990), ("B", 1995), (None, 1991), ("B", None)]
    rows = [{"country": country, "release_year": year} for country, year in countries]
    films = film_table(
        make_credits_df(spark, *rows, {"title": "Film 0", "country": "B"})
    )
    assert_same_rows(
        profiles.country_share_by_decade(films, countries=1),
        [("1990s", "A", 2, 0.5), ("1990s", "Other", 2, 0.5), ("NAs", "Other", 1, 1.0)],
    )


def test_title_conflicts_ignore_duplicate_and_null_values(spark):
    ratings = [
        ("A", 6.0),
        ("A", 6.0),
        ("A", None),
        (None, 1.0),
        (None, 1.0),
        (None, 2.0),
    ]
    credits = make_credits_df(
        spark, *[{"title": title, "rating": rating} for title, rating in ratings]
    )
    assert_same_rows(profiles.title_conflicts(credits), [(None, 3, 2, 1, 2, 1, 1)])


def test_glance_shows_first_five_distinct_credits(spark):
    credits = make_credits_df(
        spark, *[{"title": "A", "rating": r} for r in (9, 9, None, 7.5, 1, 2, 3)]
    )
    ratings = distinct_credits(credits).select("row_id", "rating")
    first_values = ["9.0", "NA", "7.5", "1.0", "2.0"]
    assert_same_rows(glance(ratings), [("rating", 1, "double", 6, first_values)])


def test_design_matrix_drops_reference_levels_and_puts_year_last(spark):
    df = make_credits_df(
        spark, {"genre": "b"}, {"genre": "a"}, {"genre": "B", "release_year": 1980}
    )
    assert_same_rows(
        rating_model.design_matrix(df).select("row_id", "features"),
        [(0, [0.0, 1.0, 2000.0]), (1, [1.0, 0.0, 2000.0]), (2, [0.0, 0.0, 1980.0])],
    )


def test_split_gain_is_relative_reduction_in_squared_error(spark):
    samples = [("a", 2000, 2.0), ("b", 2000, 5.0), ("a", 2003, 8.0)] * 7
    df = make_credits_df(
        spark, *[{"genre": g, "release_year": y, "rating": r} for g, y, r in samples]
    )
    genre_split = ("genre", "b", None, 7, 5.0, 14, 5.0, 0.0)
    year_split = ("release_year", None, 2001.5, 14, 3.5, 7, 8.0, 0.75)
    assert_same_rows(rating_model.split_gains(df), [genre_split, year_split])


def test_baselines_skip_rows_without_a_training_group_mean(spark):
    train_df = make_credits_df(
        spark, {"genre": "a", "rating": 2.0}, {"genre": "b", "rating": 6.0}
    )
    test_rows = [
        {"genre": "a", "rating": 3.0},
        {"genre": "c", "rating": 7.0, "country": None},
    ]
    test_df = make_credits_df(spark, *[{**row, "company": "New"} for row in test_rows])
    assert_same_rows(
        rating_model.baseline_errors(train_df, test_df),
        [
            ("overall", 2, 2.0, 5.0, math.sqrt(5)),
            ("genre", 1, 1.0, 1.0, 1.0),
            ("country", 1, 1.0, 1.0, 1.0),
            ("company", 0, None, None, None),
        ],
    )


def test_join_fanout_squares_row_count_of_duplicate_keys_excluding_other(spark):
    same_key_rows = [
        {"title": "A"},
        {"title": "A"},
        {"title": "A", "runtime": 1.0},
        {"title": None},
    ]
    credits = make_credits_df(
        spark, *same_key_rows, {"rating": 1.0}, {"genre": "Other"}, {"genre": "Other"}
    )
    fanout = segments.join_fanout(segments.SegmentInput.of(credits, ["title"]).features)
    assert_same_rows(fanout, [("Aland", "Drama", "Pat", 6.0, 2000, 3, 2, 9)])


def test_cross_validation_rmse_is_within_ten_percent_of_training_rmse(
    spark, medium_dir
):
    features = rating_features(spark, medium_dir)
    tree = fit_tree(features, SPEC)
    for cp, rmse, _ in tune_by_cross_validation(features, SPEC).candidates:
        sse = sum(leaf.squared_error for leaf in tree.pruned(cp).leaves.values())
        assert rmse == pytest.approx(math.sqrt(sse / tree.nodes[1].n_rows), rel=0.1)


def test_holdout_rmse_is_within_ten_percent_of_training_rmse(spark, medium_dir):
    extracts = read_credits(spark, medium_dir), read_model_credits(spark, medium_dir)
    training = train_rating_model(*extracts)
    rmse_by_split = {row.split_name: row.rmse for row in training.report().collect()}
    oob_rmse = min(candidate.rmse for candidate in training.tuning.candidates)
    assert [rmse_by_split["test"], oob_rmse] == pytest.approx(
        [rmse_by_split["train"]] * 2, rel=0.1
    )
