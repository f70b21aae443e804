"""Queries for year-over-year genre rating trends and the films that drive them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditroll.plans import trends
from creditroll.queries.catalogue import film_table
from creditroll.queries.common_sql import (
    CREDIT_ROWS_CTE,
    FILMS_CTE,
    FIRST_ROW_PER_TITLE_SQL,
    MEAN_RATING_SQL,
)
from creditroll.sources.tables import read_credits

# Requires a preceding CTE named `kept`.
_CHANGES = f"""means AS (
        SELECT genre, release_year, count(*) AS films, {MEAN_RATING_SQL} AS mean_score
        FROM kept GROUP BY 1, 2),
    lagged AS (
        SELECT *, lag(release_year) OVER years AS previous_year,
            lag(mean_score) OVER years AS score_last_year
        FROM means WINDOW years AS (PARTITION BY genre ORDER BY release_year)),
    changes AS (
        SELECT *,
            (mean_score - score_last_year) / nullif(score_last_year, 0) * 100 AS percent_change,
            percent_change > 0 AS is_growth
        FROM lagged)"""

_ALL_CHANGES = f"""{FILMS_CTE},
    kept AS (
        SELECT * FROM films
        WHERE genre IS NOT NULL AND release_year IS NOT NULL AND rating IS NOT NULL),
    {_CHANGES}"""


def genre_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly mean rating of five leading genres after 2014."""
    return trends.genre_rating_trend(read_credits(spark, data_dir))


GENRE_RATING_TREND_SQL = f"""
    WITH {CREDIT_ROWS_CTE},
    kept AS (
        SELECT * FROM credit_rows WHERE rating IS NOT NULL AND genre IN {trends.LEADING_GENRES}
        {FIRST_ROW_PER_TITLE_SQL})
    SELECT release_year, genre, {MEAN_RATING_SQL} AS avg_score
    FROM kept WHERE release_year > 2014 GROUP BY 1, 2
"""


def genre_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year percentage change in mean Crime film rating, 2015 to 2020."""
    return trends.genre_yoy_change(read_credits(spark, data_dir))


GENRE_YOY_CHANGE_SQL = f"""
    WITH {CREDIT_ROWS_CTE},
    kept AS (
        SELECT * FROM credit_rows WHERE genre = 'Crime' AND release_year BETWEEN 2015 AND 2020
        {FIRST_ROW_PER_TITLE_SQL}),
    {_CHANGES}
    SELECT release_year, mean_score, score_last_year, percent_change, is_growth
    FROM changes WHERE percent_change IS NOT NULL
"""


def all_genres_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year change in mean rating for every genre, across all years."""
    return trends.all_genres_yoy_change(film_table(spark, data_dir))


ALL_GENRES_YOY_CHANGE_SQL = f"WITH {_ALL_CHANGES} SELECT * FROM changes"


def low_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the low-rated 2020 Crime films that reduced the genre's mean, lowest rating first."""
    # NaN never compares less than a number, so there is no need to convert it to null first.
    return trends.low_rated_titles(read_credits(spark, data_dir, keep_nan=True))


LOW_RATED_TITLES_SQL = f"""
    WITH {CREDIT_ROWS_CTE},
    kept AS (
        SELECT * FROM credit_rows WHERE genre = 'Crime' AND release_year = 2020 AND rating < 5.65
        {FIRST_ROW_PER_TITLE_SQL})
    SELECT title, rating, row_number() OVER (ORDER BY rating, row_id) AS place FROM kept
"""


def rating_drop_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return below-average films from the year of each genre's largest rating drop in 2016-2020."""
    return trends.rating_drop_titles(film_table(spark, data_dir))


RATING_DROP_TITLES_SQL = f"""
    WITH {_ALL_CHANGES},
    worst AS (
        SELECT * FROM changes WHERE release_year BETWEEN 2016 AND 2020 AND percent_change < 0
        QUALIFY row_number() OVER (
            PARTITION BY genre ORDER BY round(percent_change, 9), release_year) = 1)
    SELECT row_id, title, genre, release_year, rating, mean_score, percent_change
    FROM kept JOIN worst USING (genre, release_year) WHERE rating < mean_score
"""
