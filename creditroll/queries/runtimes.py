"""Queries on the relationship between film runtime and rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditroll.plans import runtimes
from creditroll.plans.catalogue import distinct_credit_values
from creditroll.queries.catalogue import film_table
from creditroll.queries.common_sql import FILMS_CTE
from creditroll.scratch import create_scratch_dir
from creditroll.sources.tables import read_credits

_CORRELATION = (
    "CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation"
)


def _pairs(columns: list[str]) -> str:
    """Build a CTE with one row per film and ordered pair of `columns`, holding both values."""
    pair_structs = [
        f"{{col_a: '{a}', col_b: '{b}', a: {a}, b: {b}}}"
        for a in columns
        for b in columns
    ]
    not_null_predicate = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    return f"""pairs AS (
        SELECT genre, unnest([{", ".join(pair_structs)}], recursive := true)
        FROM films WHERE {not_null_predicate})"""


def rating_runtime_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of rating and runtime for Drama films."""
    return runtimes.rating_runtime_corr(film_table(spark, data_dir))


RATING_RUNTIME_CORR_SQL = f"""
    WITH {FILMS_CTE}, {_pairs(["rating", "runtime"])},
    cells(col_a, col_b) AS (VALUES
        ('rating', 'rating'), ('rating', 'runtime'), ('runtime', 'rating'), ('runtime', 'runtime'))
    SELECT col_a, col_b, {_CORRELATION}
    FROM cells LEFT JOIN (FROM pairs WHERE genre = 'Drama') USING (col_a, col_b)
    GROUP BY col_a, col_b
"""


def genre_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of rating, runtime and release year for each genre."""
    return runtimes.genre_corr_matrix(film_table(spark, data_dir))


GENRE_CORR_MATRIX_SQL = f"""
    WITH {FILMS_CTE}, {_pairs(["rating", "runtime", "release_year"])}
    SELECT genre, col_a, col_b, count(*) AS films, {_CORRELATION}
    FROM pairs GROUP BY genre, col_a, col_b
"""


def rating_runtime_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a local regression of runtime on rating for all Drama films, with a 95% confidence band."""
    return runtimes.rating_runtime_trend(film_table(spark, data_dir))


def rating_runtime_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a penalised spline of runtime on rating for all Drama films, with a 95% confidence band."""
    return runtimes.rating_runtime_spline(film_table(spark, data_dir))


def rating_runtime_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an exact, deterministic 1% sample of Drama films along with its trend curve."""
    out_dir = create_scratch_dir(spark, "runtime-sample")
    return runtimes.write_runtime_sample(read_credits(spark, data_dir), out_dir)


def rating_runtime_sample_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a curve to `rating_runtime_sample`, using local regression regardless of sample size."""
    sample_df = runtimes.rating_runtime_sample(read_credits(spark, data_dir))
    return runtimes.runtime_curve(sample_df)


def approx_runtime_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of runtimes under 500 minutes with a method suited to continuous columns."""
    distinct_df = distinct_credit_values(read_credits(spark, data_dir), "runtime")
    return runtimes.approx_runtime_density(distinct_df)
