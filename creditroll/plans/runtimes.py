"""Analyses of the relationship between film runtime and rating."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditroll.operators.density import binned_density
from creditroll.operators.sampling import SEED, sample_fraction
from creditroll.operators.smoothing import local_regression, penalised_spline
from creditroll.operators.statistics import correlation_matrix
from creditroll.plans.catalogue import SAMPLE_FRACTION, film_table
from creditroll.sources.commits import Table

GENRE = "Drama"

# Runtimes of at least this many minutes are outliers and are excluded from curves.
RUNTIME_OUTLIER_THRESHOLD = 500


def _is_plottable() -> Column:
    return F.col("rating").isNotNull() & (F.col("runtime") < RUNTIME_OUTLIER_THRESHOLD)


def _filter_by_genre(films: DataFrame, genre: str) -> DataFrame:
    return films.filter(F.col("genre") == genre).select(
        "row_id", "title", "rating", "runtime"
    )


def runtime_curve(
    films: DataFrame,
    smoother: Callable[[DataFrame, str, str], DataFrame] = local_regression,
) -> DataFrame:
    """Fit a smoothed curve of runtime against rating, excluding runtime outliers."""
    curve = smoother(films.filter(_is_plottable()), "rating", "runtime")
    return curve.withColumnRenamed("grid_value", "grid_rating")


def rating_runtime_corr(films: DataFrame, genre: str = GENRE) -> DataFrame:
    """Return the correlation matrix of rating and runtime for one genre, including outliers."""
    return correlation_matrix(
        _filter_by_genre(films, genre), ["rating", "runtime"]
    ).drop("n_rows")


def genre_corr_matrix(films: DataFrame) -> DataFrame:
    """Return the correlation matrix of rating, runtime and release year for each genre."""
    matrices = correlation_matrix(
        films, ["rating", "runtime", "release_year"], ["genre"]
    )
    return matrices.withColumnRenamed("n_rows", "films")


def rating_runtime_trend(films: DataFrame, genre: str = GENRE) -> DataFrame:
    """Fit runtime against rating for one genre using local quadratic regression."""
    return runtime_curve(_filter_by_genre(films, genre))


def rating_runtime_spline(films: DataFrame, genre: str = GENRE) -> DataFrame:
    """Fit runtime against rating for one genre using an automatically tuned penalised spline."""
    return runtime_curve(_filter_by_genre(films, genre), penalised_spline)


def rating_runtime_sample(
    credits: DataFrame,
    genre: str = GENRE,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Sample an exact fraction of one genre's films. `is_point` flags the plottable rows."""
    films = _filter_by_genre(film_table(credits), genre)
    sampled = sample_fraction(
        _filter_by_genre(credits, genre), fraction, seed, among=films
    )
    return sampled.withColumn("is_point", F.coalesce(_is_plottable(), F.lit(False)))


def write_runtime_sample(
    credits: DataFrame, out_dir: str, genre: str = GENRE
) -> DataFrame:
    """Write the `films` and `trend` tables for a scatter plot and return the sampled films."""
    films = Table(credits.sparkSession, f"{out_dir}/films")
    films.commit(rating_runtime_sample(credits, genre))
    Table(credits.sparkSession, f"{out_dir}/trend").commit(
        runtime_curve(films.latest())
    )
    return films.latest()


def approx_runtime_density(distinct_credits: DataFrame) -> DataFrame:
    """Estimate the runtime density curve from narrow bins, excluding outliers."""
    curve = binned_density(
        distinct_credits.filter(F.col("runtime") < RUNTIME_OUTLIER_THRESHOLD), "runtime"
    )
    return curve.select(
        "point_no", F.col("grid_value").alias("grid_runtime"), "density"
    )
