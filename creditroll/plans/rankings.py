"""Rank genres, companies, directors and titles. Means are compared as exact decimals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditroll.functions.labels import decade_label
from creditroll.operators.cleaning import drop_incomplete_rows
from creditroll.operators.ordering import sort_order, with_position
from creditroll.operators.ranking import (
    group_means,
    top_by_average_rank,
    top_rows,
    top_rows_per_group,
    with_level_order,
)
from creditroll.plans.catalogue import film_table

DIRECTOR = "director"

# Years up to and including this one have too few films to rank genres.
LAST_SPARSE_YEAR = 1904


def filter_rankable_films(
    films: DataFrame, after_year: int = LAST_SPARSE_YEAR
) -> DataFrame:
    """Return the films eligible for the yearly genre ranking."""
    return drop_incomplete_rows(films, ["rating", "genre"]).filter(
        F.col("release_year") > after_year
    )


def _genre_means(films: DataFrame, after_year: int) -> DataFrame:
    rated = filter_rankable_films(films, after_year)
    return group_means(rated, ["release_year", "genre"], "rating", "avg_score", "films")


def _top_genres(means: DataFrame, k: int) -> DataFrame:
    scores = means.select("release_year", "genre", "avg_score")
    return top_by_average_rank(scores, ["release_year"], "avg_score", k, "genre_rank")


def _with_double_score(ranking: DataFrame) -> DataFrame:
    return ranking.withColumn("avg_score", F.col("avg_score").cast("double"))


def rank_genres(means: DataFrame, k: int = 3) -> DataFrame:
    """Compute `top_genres_per_year` from an exact `avg_score` per `release_year` and `genre`."""
    return _with_double_score(_top_genres(means, k))


def top_genres_per_year(
    films: DataFrame, after_year: int = LAST_SPARSE_YEAR, k: int = 3
) -> DataFrame:
    """Return the `k` top-rated genres per year. Ties share a rank, so a year has 0 to 2k rows."""
    return rank_genres(_genre_means(films, after_year), k)


def recent_top_genres(
    films: DataFrame, after_year: int = 2017, k: int = 3
) -> DataFrame:
    """Return recent years of `top_genres_per_year`, numbering genres by their mean score in it."""
    top_genres = _top_genres(_genre_means(films, after_year), k)
    return _with_double_score(
        with_level_order(top_genres, "genre", "avg_score", "genre_order")
    )


def top_genres_by_count(credits: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` genres by film count, using each title's first non-null genre."""
    films = film_table(drop_incomplete_rows(credits, ["genre"]))
    counts = films.groupBy("genre").agg(F.count("*").alias("films"))
    return top_rows(counts, sort_order("-films", "genre"), k)


def top_companies_per_decade(
    films: DataFrame, more_than: int = 5, k: int = 3
) -> DataFrame:
    """Return each decade's `k` top-rated companies with more than `more_than` rated films.

    Films with a null company are ranked as one group; those with a null year fall in decade `NAs`.
    """
    rated = drop_incomplete_rows(films, ["rating"]).withColumn(
        "decade_label", decade_label(F.col("release_year"))
    )
    group_cols = ["decade_label", "company"]
    means = group_means(rated, group_cols, "rating", "avg_rating", "films", more_than)
    order = sort_order("-avg_rating", "company")
    return top_rows_per_group(means, ["decade_label"], order, k, "ranking").select(
        "decade_label",
        "ranking",
        "company",
        F.col("avg_rating").cast("double"),
        "films",
    )


def _rated_director_rows(df: DataFrame) -> DataFrame:
    return drop_incomplete_rows(df, ["rating"]).filter(F.col("credit_role") == DIRECTOR)


def _director_means(films: DataFrame, more_than: int) -> DataFrame:
    director_films = films.withColumnRenamed("person_name", "director_name")
    return group_means(
        director_films, ["director_name"], "rating", "avg_score", "films", more_than
    )


def top_directors(films: DataFrame, more_than: int = 20, k: int = 5) -> DataFrame:
    """Return the `k` top-rated directors with more than `more_than` films.

    Only films whose first credit is a director credit are counted; `director_ranking` counts all.
    """
    means = _director_means(_rated_director_rows(films), more_than)
    return _with_double_score(
        top_rows(means, sort_order("-avg_score", "director_name"), k)
    )


def _first_rating_per_person_and_title(credits: DataFrame) -> DataFrame:
    rated = drop_incomplete_rows(credits, ["person_name", "rating"])
    return rated.groupBy("person_name", "title").agg(
        F.min_by("rating", "row_id").alias("rating")
    )


def director_ranking(credits: DataFrame, more_than: int = 20) -> DataFrame:
    """Rank all directors with more than `more_than` rated films, including co-directed films."""
    films = _first_rating_per_person_and_title(_rated_director_rows(credits))
    order = sort_order("-avg_score", "director_name")
    ranking = _with_double_score(
        with_position(_director_means(films, more_than), order)
    )
    return ranking.select("director_name", "films", "avg_score", "place")


def top_titles_per_person(credits: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` top-rated titles per person, across all roles. Ties share a rank."""
    titles = _first_rating_per_person_and_title(
        drop_incomplete_rows(credits, ["title"])
    )
    return top_by_average_rank(titles, ["person_name"], "rating", k, "title_rank")
