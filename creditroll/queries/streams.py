"""Streaming queries, each run until all available credit feed data has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditroll.plans.rating_model import fit_rating_model
from creditroll.plans.segments import SegmentInput, SegmentModel, fit_from_first_points
from creditroll.queries.common_sql import (
    CREDIT_COLUMNS_SQL,
    FEED_ROWS_CTE,
    TOP_GENRES_CTE,
)
from creditroll.schema import CREDIT_COLUMNS
from creditroll.scratch import create_scratch_dir
from creditroll.sources.tables import read_credits, read_model_credits, table_path
from creditroll.streaming import arrivals, films
from creditroll.streaming.feed import FeedJob, read_feed

_FEED_FILMS = f"""{FEED_ROWS_CTE},
    films AS (
        SELECT * FROM feed_rows
        QUALIFY row_number() OVER (PARTITION BY title ORDER BY exported_at, feed_id) = 1)"""


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, job: type[FeedJob], *paths: str
) -> DataFrame:
    feed_df = read_feed(spark, table_path(data_dir, "credit_feed"))
    return job(spark, create_scratch_dir(spark, "stream"), *paths).catch_up(feed_df)


def stream_distinct_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, appending each distinct credit to a table once."""
    return _run_stream_to_completion(spark, data_dir, arrivals.DistinctCredits)


STREAM_DISTINCT_CREDITS_SQL = (
    f"WITH {FEED_ROWS_CTE} SELECT DISTINCT {CREDIT_COLUMNS_SQL} FROM feed_rows"
)


def stream_rows_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain yearly counts of distinct credits and those missing both genre flag and country."""
    return _run_stream_to_completion(spark, data_dir, arrivals.RowsPerYear)


STREAM_ROWS_PER_YEAR_SQL = f"""
    SELECT release_year, count(*) AS n_rows,
        count(*) FILTER (contains_genre IS NULL AND country IS NULL) AS n_missing
    FROM ({STREAM_DISTINCT_CREDITS_SQL}) GROUP BY release_year
"""


def stream_daily_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain null counts per export day and column to monitor upstream data quality."""
    return _run_stream_to_completion(spark, data_dir, arrivals.DailyNullProfile)


STREAM_DAILY_NULL_PROFILE_SQL = f"WITH {FEED_ROWS_CTE}" + " UNION ALL ".join(f"""
    SELECT exported_at::DATE AS export_day, '{name}' AS column_name, count(*) AS n_rows,
        count(*) - count({name}) AS n_missing
    FROM feed_rows GROUP BY 1
    """ for name in CREDIT_COLUMNS)


def stream_film_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one row per film, keeping the earliest exported record even if it arrives late."""
    return _run_stream_to_completion(spark, data_dir, films.FilmTable)


STREAM_FILM_TABLE_SQL = (
    f"WITH {_FEED_FILMS} SELECT feed_id, {CREDIT_COLUMNS_SQL} FROM films"
)


def stream_top_genres_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the three highest-rated genres per year as films are upserted."""
    return _run_stream_to_completion(spark, data_dir, films.TopGenresPerYear)


STREAM_TOP_GENRES_PER_YEAR_SQL = (
    f"WITH {_FEED_FILMS}, {TOP_GENRES_CTE} SELECT * FROM top_genres"
)


def stream_rating_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the rating tree, then use it to predict a rating for each incoming credit."""
    model_path = create_scratch_dir(spark, "rating-model")
    model = fit_rating_model(
        read_credits(spark, data_dir), read_model_credits(spark, data_dir)
    )
    model.save(spark, model_path)
    return _run_stream_to_completion(spark, data_dir, arrivals.RatingScores, model_path)


def stream_segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the `segment_refinement` centroids and assign incoming director credits to segments."""
    model_path = create_scratch_dir(spark, "segment-model")
    clustering = fit_from_first_points(
        SegmentInput.of(read_credits(spark, data_dir)).points()
    )
    SegmentModel(clustering.means).save(spark, model_path)
    return _run_stream_to_completion(
        spark, data_dir, arrivals.SegmentLabels, model_path
    )
