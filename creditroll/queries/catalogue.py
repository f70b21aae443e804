"""Queries for the base tables, incremental merges of deliveries, row ordering and encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.operators.joins import anti_join_by_id
from creditroll.operators.ordering import sort_order, with_level_codes, with_position
from creditroll.operators.profiling import values_by_first_appearance
from creditroll.plans import catalogue
from creditroll.plans.deliveries import CreditStore, merge_deliveries
from creditroll.queries.common_sql import (
    CREDIT_COLUMNS_SQL,
    CREDIT_ROWS_CTE,
    DISTINCT_CREDITS_CTE,
    FEED_ROWS_CTE,
    FILMS_CTE,
)
from creditroll.scratch import create_scratch_dir
from creditroll.sources.tables import read_credit_feed, read_credits

_MERGED_CREDITS = f"""{CREDIT_ROWS_CTE}, {FEED_ROWS_CTE},
    arrivals AS (
        SELECT 'extract' AS origin, NULL AS received_at, row_id AS first_id, {CREDIT_COLUMNS_SQL}
        FROM credit_rows
        UNION ALL
        SELECT 'feed', received_at, feed_id, {CREDIT_COLUMNS_SQL} FROM feed_rows),
    merged AS (
        SELECT * FROM arrivals
        QUALIFY row_number() OVER (
            PARTITION BY {CREDIT_COLUMNS_SQL} ORDER BY origin, received_at, first_id) = 1)"""


def _merged_store(spark: SparkSession, data_dir: str) -> CreditStore:
    credits = read_credits(spark, data_dir)
    feed = read_credit_feed(spark, data_dir)
    return merge_deliveries(credits, feed, create_scratch_dir(spark, "store"))


def distinct_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the extract, keeping each credit's first occurrence."""
    return catalogue.distinct_credits(read_credits(spark, data_dir))


DISTINCT_CREDITS_SQL = f"WITH {DISTINCT_CREDITS_CTE} SELECT * FROM distinct_credits"


def repeated_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicates that `distinct_credits` removes, for reporting to the data supplier."""
    credits = read_credits(spark, data_dir)
    return anti_join_by_id(credits, catalogue.distinct_credit_values(credits))


REPEATED_CREDITS_SQL = f"""
    WITH {CREDIT_ROWS_CTE}
    SELECT * FROM credit_rows
    QUALIFY row_number() OVER (PARTITION BY {CREDIT_COLUMNS_SQL} ORDER BY row_id) > 1
"""


def film_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per film: each title's first row, with all its columns."""
    return catalogue.film_table(read_credits(spark, data_dir))


FILM_TABLE_SQL = f"WITH {FILMS_CTE} SELECT * FROM films"


def credits_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's deliveries into the stored distinct credits and return the result."""
    return _merged_store(spark, data_dir).credits()


CREDITS_MERGE_SQL = f"WITH {_MERGED_CREDITS} SELECT * EXCLUDE (received_at) FROM merged"


def film_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored film table after upserting new titles and credit counts from the feed."""
    store = _merged_store(spark, data_dir)
    store.update_films()
    return store.films()


FILM_TABLE_UPSERT_SQL = f"""
    WITH {_MERGED_CREDITS}
    SELECT title, origin, release_year, rating, genre, company,
        count(*) OVER (PARTITION BY title) AS n_credits
    FROM merged
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY origin, received_at, first_id) = 1
"""


def sorted_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank credits by year, descending rating and title, breaking ties by file order."""
    credits = read_credits(spark, data_dir).select(
        "row_id", "release_year", "rating", "title"
    )
    return with_position(
        credits, sort_order("release_year", "-rating", "title", "row_id")
    )


SORTED_CREDITS_SQL = f"""
    WITH {CREDIT_ROWS_CTE}
    SELECT row_id, release_year, rating, title,
        row_number() OVER (ORDER BY release_year, rating DESC, title, row_id) AS place
    FROM credit_rows
"""


def first_seen_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct genres, companies and people, each numbered by first appearance."""
    credits = read_credits(spark, data_dir)
    return values_by_first_appearance(credits, ["genre", "company", "person_name"])


FIRST_SEEN_VALUES_SQL = """
    SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY min(row_id)) AS place,
        level_value, min(row_id) AS first_row_id
    FROM (
        SELECT row_id, unnest(['genre', 'company', 'person_name']) AS column_name,
            unnest([genre, company, person_name]) AS level_value
        FROM credits)
    GROUP BY column_name, level_value
"""


def year_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each credit's release year as a string label and an ordinal code in numeric order."""
    encoded = with_level_codes(read_credits(spark, data_dir), "release_year")
    label = F.col("release_year").cast("string").alias("year_label")
    return encoded.select("row_id", label, "level_no")


YEAR_LEVELS_SQL = """
    SELECT row_id, release_year::VARCHAR AS year_label,
        CASE WHEN release_year IS NOT NULL
            THEN (dense_rank() OVER (ORDER BY release_year))::INT END AS level_no
    FROM credits
"""
