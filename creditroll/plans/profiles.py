"""Data profiling for the catalogue: missing values, row counts and rating distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditroll.functions.labels import decade_label
from creditroll.operators.density import density
from creditroll.operators.encoding import fit_vocabularies, lump_rare_categories
from creditroll.operators.ordering import sort_order
from creditroll.operators.profiling import find_key_conflicts, null_counts
from creditroll.operators.ranking import with_row_number, with_group_share
from creditroll.operators.statistics import summarise
from creditroll.schema import CREDIT_COLUMNS
from creditroll.scratch import materialize


def null_profile(distinct: DataFrame) -> DataFrame:
    """Count the missing values in each credit column."""
    return null_counts(distinct, CREDIT_COLUMNS)


def rows_per_year(distinct: DataFrame) -> DataFrame:
    """Count credits per release year and rank the years by descending count."""
    counts = distinct.groupBy("release_year").agg(F.count("*").alias("n_rows"))
    return with_row_number(counts, sort_order("-n_rows", "release_year"))


def lacks_flag_and_country() -> Column:
    """Return a predicate for missing film metadata: both the genre flag and country are null."""
    return F.col("contains_genre").isNull() & F.col("country").isNull()


def missing_by_year(distinct: DataFrame) -> DataFrame:
    """Compute `rows_per_year` for credits missing both the genre flag and the country."""
    return rows_per_year(distinct.filter(lacks_flag_and_country()))


def _rating_statistics() -> list[Column]:
    return [
        F.col(name).alias(f"{name}_rating")
        for name in ("mean", "median", "sd", "min", "max")
    ]


def rating_summary(distinct: DataFrame) -> DataFrame:
    """Return one row with the mean, median, standard deviation, min and max of the ratings."""
    return summarise(distinct, "rating").select(*_rating_statistics())


def genre_decade_summary(films: DataFrame) -> DataFrame:
    """Compute film counts and the `rating_summary` statistics per genre and decade."""
    with_decade = films.withColumn("decade_label", decade_label(F.col("release_year")))
    return summarise(with_decade, "rating", ["genre", "decade_label"]).select(
        "genre",
        "decade_label",
        F.col("n_rows").alias("films"),
        F.col("n_values").alias("rated_films"),
        *_rating_statistics(),
    )


def rating_density(distinct: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate the rating density, either overall or per group over a shared range."""
    return density(distinct, "rating", by).withColumnRenamed(
        "grid_value", "grid_rating"
    )


def country_share_by_decade(films: DataFrame, countries: int = 10) -> DataFrame:
    """Compute the top countries' shares of films per decade, grouping the rest as `Other`."""
    decade = decade_label(F.col("release_year")).alias("decade_label")
    counts = materialize(
        films.groupBy(decade, "country").agg(F.count("*").alias("films"))
    )
    top_countries = fit_vocabularies(counts, {"country": countries}, weight="films")
    grouped = lump_rare_categories(counts, top_countries).groupBy(
        "decade_label", "country"
    )
    totals = grouped.agg(F.sum("films").alias("films"))
    return with_group_share(totals, ["decade_label"], "films", "film_share")


def title_conflicts(credits: DataFrame) -> DataFrame:
    """Find titles with conflicting film attributes, where deduplicating by title loses data."""
    count_aliases = {
        "release_year": "n_years",
        "rating": "n_ratings",
        "genre": "n_genres",
        "company": "n_companies",
    }
    return find_key_conflicts(credits, "title", count_aliases)
