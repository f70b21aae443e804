import pytest
from hypothesis import given
from hypothesis import strategies as st

from creditroll.frames import create_local_df
from creditroll.operators import ranking
from creditroll.plans import rankings, trends
from tests.support.catalogues import credit, make_df
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    "scores, ranks",
    [
        ([9, 8, 7, 7, 6], [1, 2, 3.5, 3.5]),
        ([9, 8, 7, 7, 7], [1, 2]),
        ([5] * 6, [3.5] * 6),
        ([5] * 7, []),
        ([9] + [5] * 500, [1]),
    ],
)
def test_tied_rows_get_average_rank(spark, scores, ranks):
    df = create_local_df(
        spark, [(None, score) for score in scores], "key string, score int"
    )
    top_ranked = ranking.top_by_average_rank(df, ["key"], "score", 3, "rank")
    assert sorted(row["rank"] for row in top_ranked.collect()) == ranks


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 6)), min_size=60),
    st.integers(1, 4),
)
def test_top_k_matches_filtered_full_ranking(spark, rows, k):
    expected = []
    for key, score in rows:
        group_scores = [other for other_key, other in rows if other_key == key]
        rank = (
            sum(other > score for other in group_scores)
            + (group_scores.count(score) + 1) / 2
        )
        if rank < k + 1:
            expected.append((key, score, rank))
    df = create_local_df(spark, rows, "key int, score int")
    assert_same_rows(
        ranking.top_by_average_rank(df, ["key"], "score", k, "rank"), expected
    )


def test_period_change_uses_previous_available_period(spark):
    series = create_local_df(
        spark, [(2015, 5.0), (2016, 6.0), (2018, 3.0)], "year int, mean double"
    )
    assert_same_rows(
        ranking.with_period_change(series, [], "year", "mean"),
        [
            (2015, 5.0, None, None, None, None),
            (2016, 6.0, 2015, 5.0, 20.0, True),
            (2018, 3.0, 2016, 6.0, -50.0, False),
        ],
    )


def make_films_df(spark, ratings):
    """Build a films DataFrame from a mapping of (genre, year) to a list of ratings."""
    films = [(*group, rating) for group, values in ratings.items() for rating in values]
    return make_df(
        spark,
        [
            credit(row_id, genre=genre, release_year=year, rating=rating)
            for row_id, (genre, year, rating) in enumerate(films)
        ],
    )


def test_equal_means_give_no_growth(spark):
    films = make_films_df(spark, {("Crime", 2015): [0.15], ("Crime", 2016): [0.1, 0.2]})
    (change,) = trends.genre_yoy_change(films).collect()
    assert (change.percent_change, change.is_growth) == (0.0, False)


def test_largest_rating_drop_breaks_ties_by_earliest_year(spark):
    ratings = {
        2015: [8.1],
        2016: [2.6, 2.8],
        2017: [0.8, 1.0],
        2018: [0.2, 0.4],
        2019: [0.0, 0.2],
    }
    films = make_films_df(
        spark, {("Crime", year): values for year, values in ratings.items()}
    )
    actual = trends.rating_drop_titles(films)
    assert_same_rows(actual.select("release_year", "rating"), [(2016, 2.6)])


def test_genres_with_tied_mean_scores_are_ordered_by_name(spark):
    ratings = {("B", 2018): [5.5], ("A", 2021): [6.0]}
    ratings |= {("A", year): [5.0, 5.0, 6.0] for year in (2018, 2019, 2020)}
    order = rankings.recent_top_genres(make_films_df(spark, ratings)).select(
        "genre", "genre_order"
    )
    assert_same_rows(order.distinct(), [("A", 1), ("B", 2)])
