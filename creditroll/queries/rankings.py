"""Ranking queries for genres, companies, directors and titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditroll.plans import rankings
from creditroll.queries.catalogue import film_table
from creditroll.queries.common_sql import (
    CREDIT_ROWS_CTE,
    DECADE_LABEL_SQL,
    FILMS_CTE,
    FIRST_ROW_PER_TITLE_SQL,
    MEAN_RATING_SQL,
    TOP_GENRES_CTE,
    average_rank_sql,
)
from creditroll.sources.tables import read_credits


def top_genres_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-rated genres per release year, using average rank for ties."""
    return rankings.top_genres_per_year(film_table(spark, data_dir))


TOP_GENRES_PER_YEAR_SQL = f"WITH {FILMS_CTE}, {TOP_GENRES_CTE} SELECT * FROM top_genres"


def recent_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-rated genres per year after 2017, with genres ordered by mean score."""
    return rankings.recent_top_genres(film_table(spark, data_dir))


RECENT_TOP_GENRES_SQL = f"""
    WITH {FILMS_CTE}, {TOP_GENRES_CTE}
    SELECT * EXCLUDE (mean), (dense_rank() OVER (ORDER BY mean DESC, genre))::INT AS genre_order
    FROM (
        SELECT *, round(avg(avg_score) OVER (PARTITION BY genre), 11) AS mean
        FROM top_genres WHERE release_year > 2017)
"""


def top_genres_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five genres by film count."""
    return rankings.top_genres_by_count(read_credits(spark, data_dir))


TOP_GENRES_BY_COUNT_SQL = f"""
    SELECT genre, count(*) AS films,
        (row_number() OVER (ORDER BY count(*) DESC, genre))::INT AS place
    FROM (SELECT * FROM credits WHERE genre IS NOT NULL {FIRST_ROW_PER_TITLE_SQL})
    GROUP BY genre QUALIFY place <= 5
"""


def top_companies_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decade's three highest-rated companies with more than five rated films."""
    return rankings.top_companies_per_decade(film_table(spark, data_dir))


TOP_COMPANIES_PER_DECADE_SQL = f"""
    WITH {FILMS_CTE},
    means AS (
        SELECT {DECADE_LABEL_SQL} AS decade_label, company, {MEAN_RATING_SQL} AS avg_rating,
            count(*) AS films
        FROM films WHERE rating IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 5)
    SELECT decade_label,
        (row_number() OVER (PARTITION BY decade_label ORDER BY avg_rating DESC, company))::INT
            AS ranking,
        company, avg_rating, films
    FROM means QUALIFY ranking <= 3
"""


def top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-rated directors credited first on more than 20 rated films."""
    return rankings.top_directors(film_table(spark, data_dir))


TOP_DIRECTORS_SQL = f"""
    WITH {FILMS_CTE},
    means AS (
        SELECT person_name AS director_name, {MEAN_RATING_SQL} AS avg_score, count(*) AS films
        FROM films WHERE credit_role = 'director' AND rating IS NOT NULL
        GROUP BY 1 HAVING count(*) > 20)
    SELECT *, (row_number() OVER (ORDER BY avg_score DESC, director_name))::INT AS place
    FROM means QUALIFY place <= 5
"""


def director_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank directors of more than 20 rated films, including co-directed ones, highest-rated first."""
    return rankings.director_ranking(read_credits(spark, data_dir))


DIRECTOR_RANKING_SQL = f"""
    WITH {CREDIT_ROWS_CTE},
    directed AS (
        SELECT * FROM credit_rows
        WHERE credit_role = 'director' AND person_name IS NOT NULL AND rating IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY title, person_name ORDER BY row_id) = 1),
    means AS (
        SELECT person_name AS director_name, count(*) AS films, {MEAN_RATING_SQL} AS avg_score
        FROM directed GROUP BY 1 HAVING count(*) > 20)
    SELECT *, row_number() OVER (ORDER BY avg_score DESC, director_name) AS place FROM means
"""


def top_titles_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-rated titles per credited person, using average rank for ties."""
    return rankings.top_titles_per_person(read_credits(spark, data_dir))


TOP_TITLES_PER_PERSON_SQL = f"""
    WITH {CREDIT_ROWS_CTE},
    titles AS (
        SELECT * FROM credit_rows
        WHERE person_name IS NOT NULL AND title IS NOT NULL AND rating IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY title, person_name ORDER BY row_id) = 1)
    SELECT person_name, title, rating, {average_rank_sql("person_name", "rating")} AS title_rank
    FROM titles QUALIFY title_rank < 4
"""
