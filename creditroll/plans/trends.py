"""Year-over-year rating trends by genre, and the films that drive them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditroll.functions.arithmetic import ROUNDING_TOLERANCE, to_decimal
from creditroll.operators.cleaning import drop_incomplete_rows, keep_first_per_key
from creditroll.operators.joins import lookup_join
from creditroll.operators.ordering import with_position
from creditroll.operators.ranking import group_means, with_period_change
from creditroll.plans.catalogue import film_table
from creditroll.scratch import write_scratch

# The five genres whose ratings are tracked over time.
LEADING_GENRES = ("Drama", "Documentary", "Comedy", "Action", "Crime")


def _yearly_means(films: DataFrame, output_col: str) -> DataFrame:
    return group_means(films, ["genre", "release_year"], "rating", output_col, "films")


def _yearly_changes(films: DataFrame) -> DataFrame:
    means = _yearly_means(films, "exact_mean")
    return with_period_change(means, ["genre"], "release_year", "exact_mean").select(
        "genre",
        "release_year",
        "films",
        "exact_mean",
        F.col("exact_mean").cast("double").alias("mean_score"),
        F.col("previous_period").alias("previous_year"),
        F.col("previous_value").cast("double").alias("score_last_year"),
        "percent_change",
        "is_growth",
    )


def _filter_dated_and_rated(films: DataFrame) -> DataFrame:
    return drop_incomplete_rows(films, ["genre", "release_year", "rating"])


def genre_rating_trend(
    credits: DataFrame, genres: Sequence[str] = LEADING_GENRES, after_year: int = 2014
) -> DataFrame:
    """Return yearly mean ratings for `genres`, using each title's first rated row among them."""
    rated = drop_incomplete_rows(credits, ["rating"]).filter(
        F.col("genre").isin(list(genres))
    )
    recent = film_table(rated).filter(F.col("release_year") > after_year)
    return _yearly_means(recent, "avg_score").select(
        "release_year", "genre", F.col("avg_score").cast("double")
    )


def genre_yoy_change(
    credits: DataFrame,
    genre: str = "Crime",
    first_year: int = 2015,
    last_year: int = 2020,
) -> DataFrame:
    """Return one genre's percentage change in mean rating for the years where it is defined."""
    in_scope = (F.col("genre") == genre) & F.col("release_year").between(
        first_year, last_year
    )
    changes = _yearly_changes(film_table(credits.filter(in_scope)))
    return changes.filter(F.col("percent_change").isNotNull()).select(
        "release_year", "mean_score", "score_last_year", "percent_change", "is_growth"
    )


def all_genres_yoy_change(films: DataFrame) -> DataFrame:
    """Return each genre's yearly mean rating and its change from the previous year with data."""
    return _yearly_changes(_filter_dated_and_rated(films)).drop("exact_mean")


def low_rated_titles(
    credits: DataFrame, genre: str = "Crime", year: int = 2020, below: float = 5.65
) -> DataFrame:
    """Rank the films of one genre and year rated under `below`, with the lowest at `place` 1."""
    in_scope = (F.col("genre") == genre) & (F.col("release_year") == year)
    films = film_table(credits.filter(in_scope & (F.col("rating") < below)))
    ranked = with_position(
        films.select("row_id", "title", "rating"), ["rating", "row_id"]
    )
    return ranked.drop("row_id")


def rating_drop_titles(
    films: DataFrame, first_year: int = 2016, last_year: int = 2020
) -> DataFrame:
    """Return below-average films from the year of each genre's largest percentage rating drop."""
    rated = write_scratch(
        _filter_dated_and_rated(films).select(
            "row_id", "title", "genre", "release_year", "rating"
        )
    )
    change = F.col("percent_change")
    drops = _yearly_changes(rated).filter(
        F.col("release_year").between(first_year, last_year) & (change < 0)
    )
    largest_drop = F.min(change).over(Window.partitionBy("genre"))
    flagged = drops.withColumn(
        "is_sharpest", change <= largest_drop * (1 - ROUNDING_TOLERANCE)
    )
    worst_years = keep_first_per_key(
        flagged, ["genre"], [F.desc("is_sharpest"), "release_year"]
    )
    return (
        lookup_join(rated, worst_years, ["genre", "release_year"])
        .filter(to_decimal(F.col("rating")) < F.col("exact_mean"))
        .select(*rated.columns, "mean_score", "percent_change")
    )
