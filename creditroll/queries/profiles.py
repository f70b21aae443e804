"""Exact and approximate data profiling queries for the extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.operators import sketches
from creditroll.operators.profiling import distinct_counts, glance
from creditroll.plans import profiles
from creditroll.plans.catalogue import distinct_credit_values
from creditroll.plans.rankings import DIRECTOR
from creditroll.queries.catalogue import film_table
from creditroll.queries.common_sql import (
    CREDIT_ROWS_CTE,
    DECADE_LABEL_SQL,
    DISTINCT_CREDITS_CTE,
    FILMS_CTE,
    lump_categories_sql,
)
from creditroll.schema import CREDIT_COLUMNS, CREDIT_SCHEMA
from creditroll.sources.tables import read_credits

_RATING_STATISTICS = """avg(rating) AS mean_rating, median(rating) AS median_rating,
        stddev_samp(rating) AS sd_rating, min(rating) AS min_rating, max(rating) AS max_rating"""


def _union_per_column_sql(template: str) -> str:
    return " UNION ALL ".join(
        template.format(
            name=field.name, number=position, data_type=field.dataType.simpleString()
        )
        for position, field in enumerate(CREDIT_SCHEMA, start=1)
    )


def _density_curves_sql(group_expr: str) -> str:
    return f"""{DISTINCT_CREDITS_CTE},
    rated AS (SELECT {group_expr} AS curve, rating FROM distinct_credits WHERE rating IS NOT NULL),
    spreads AS (
        SELECT curve, count(*) AS n, stddev_samp(rating) AS sd, abs(min(rating)) AS magnitude,
            quantile_cont(rating, 0.75) - quantile_cont(rating, 0.25) AS iqr,
            min(min(rating)) OVER () AS low, max(max(rating)) OVER () AS high
        FROM rated GROUP BY curve),
    grid AS (
        SELECT curve, n, point_no::INT AS point_no,
            low + (high - low) * (point_no - 1) / 511 AS grid_rating,
            0.9 * pow(n, -0.2) * coalesce(nullif(round(least(sd, iqr / 1.34), 14), 0),
                nullif(sd, 0), nullif(magnitude, 0), 1) AS bandwidth
        FROM (SELECT *, unnest(range(1, 513)) AS point_no FROM spreads WHERE n >= 2)),
    counts AS (SELECT curve, rating, count(*) AS times FROM rated GROUP BY ALL),
    sums AS (
        SELECT grid.curve, point_no, grid_rating, bandwidth,
            sum(times / n * exp(-pow((grid_rating - rating) / bandwidth, 2) / 2))
                / (sqrt(2 * pi()) * bandwidth) AS density
        FROM grid JOIN counts ON grid.curve IS NOT DISTINCT FROM counts.curve
        GROUP BY 1, 2, 3, 4),
    curves AS (SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM sums)"""


def _read_distinct_credits(
    spark: SparkSession, data_dir: str, *selected: Column | str
) -> DataFrame:
    return distinct_credit_values(read_credits(spark, data_dir), *selected)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the distinct credits."""
    not_null_flags = [
        F.when(F.isnotnull(name), True).alias(name) for name in CREDIT_COLUMNS
    ]
    return profiles.null_profile(
        _read_distinct_credits(spark, data_dir, *not_null_flags)
    )


NULL_PROFILE_SQL = f"WITH {DISTINCT_CREDITS_CTE}" + _union_per_column_sql("""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS n_missing FROM distinct_credits
""")


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's position, type and first five values for the distinct credits."""
    credits_df = read_credits(spark, data_dir)
    return glance(credits_df, among=distinct_credit_values(credits_df))


SCHEMA_PROFILE_SQL = f"WITH {DISTINCT_CREDITS_CTE}" + _union_per_column_sql("""
    SELECT '{name}' AS column_name, {number} AS column_no, '{data_type}' AS data_type,
        count(*) AS n_rows,
        coalesce(list(coalesce({name}::VARCHAR, 'NA') ORDER BY row_id)[:5], []) AS leading_values
    FROM distinct_credits
""")


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each column, counting null as a value."""
    return distinct_counts(read_credits(spark, data_dir), CREDIT_COLUMNS)


CARDINALITY_PROFILE_SQL = f"WITH {CREDIT_ROWS_CTE}" + _union_per_column_sql("""
    SELECT '{name}' AS column_name, count(*) AS n_distinct
    FROM (SELECT DISTINCT {name} FROM credit_rows)
""")


def rows_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct credits per release year, highest count first."""
    return profiles.rows_per_year(
        _read_distinct_credits(spark, data_dir, "release_year")
    )


ROWS_PER_YEAR_SQL = f"""
    WITH {DISTINCT_CREDITS_CTE}
    SELECT release_year, count(*) AS n_rows,
        (row_number() OVER (ORDER BY count(*) DESC, release_year))::INT AS place
    FROM distinct_credits GROUP BY release_year
"""


def missing_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count credits missing both genre flag and country per release year, highest count first."""
    distinct_df = _read_distinct_credits(
        spark, data_dir, "release_year", "contains_genre", "country"
    )
    return profiles.missing_by_year(distinct_df)


MISSING_BY_YEAR_SQL = f"""
    WITH {DISTINCT_CREDITS_CTE}
    SELECT release_year, count(*) AS n_rows,
        (row_number() OVER (ORDER BY count(*) DESC, release_year))::INT AS place
    FROM distinct_credits WHERE contains_genre IS NULL AND country IS NULL GROUP BY release_year
"""


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median, standard deviation and range of distinct credits' ratings."""
    return profiles.rating_summary(_read_distinct_credits(spark, data_dir, "rating"))


RATING_SUMMARY_SQL = (
    f"WITH {DISTINCT_CREDITS_CTE} SELECT {_RATING_STATISTICS} FROM distinct_credits"
)


def genre_decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute film counts and rating statistics by genre and decade."""
    return profiles.genre_decade_summary(film_table(spark, data_dir))


GENRE_DECADE_SUMMARY_SQL = f"""
    WITH {FILMS_CTE}
    SELECT genre, {DECADE_LABEL_SQL} AS decade_label, count(*) AS films, count(rating) AS rated_films,
        {_RATING_STATISTICS}
    FROM films GROUP BY 1, 2
"""


def rating_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of the distinct credits' ratings on a 512-point grid."""
    return profiles.rating_density(_read_distinct_credits(spark, data_dir, "rating"))


RATING_DENSITY_SQL = (
    f"WITH {_density_curves_sql('0')} SELECT * EXCLUDE (curve) FROM curves"
)


def rating_density_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one rating density curve per genre on a shared grid."""
    return profiles.rating_density(
        _read_distinct_credits(spark, data_dir, "genre", "rating"), by=["genre"]
    )


RATING_DENSITY_BY_GENRE_SQL = f"""
    WITH {_density_curves_sql("genre")} SELECT curve AS genre, * EXCLUDE (curve) FROM curves
"""


def country_share_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of films per decade for the top ten countries and an `Other` bucket."""
    return profiles.country_share_by_decade(film_table(spark, data_dir))


COUNTRY_SHARE_BY_DECADE_SQL = f"""
    WITH {FILMS_CTE}
    SELECT decade_label, country, count(*) AS films,
        count(*) / sum(count(*)) OVER (PARTITION BY decade_label) AS film_share
    FROM (
        SELECT {DECADE_LABEL_SQL} AS decade_label, {lump_categories_sql("country", "films", 10)} AS country
        FROM films)
    GROUP BY decade_label, country
"""


def title_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit `title` as the film key by finding titles with conflicting film attributes."""
    return profiles.title_conflicts(read_credits(spark, data_dir))


TITLE_CONFLICTS_SQL = f"""
    WITH {DISTINCT_CREDITS_CTE}
    SELECT title, min(row_id) AS first_row_id, count(*) AS n_rows,
        count(DISTINCT release_year) AS n_years, count(DISTINCT rating) AS n_ratings,
        count(DISTINCT genre) AS n_genres, count(DISTINCT company) AS n_companies
    FROM distinct_credits GROUP BY title
    HAVING greatest(n_years, n_ratings, n_genres, n_companies) > 1
"""


def approx_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct titles, people and companies per genre."""
    credits_df = read_credits(spark, data_dir)
    return sketches.approx_distinct_counts(
        credits_df, ["title", "person_name", "company"], ["genre"]
    )


def approx_genre_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rating and runtime quartiles over each genre's distinct credits."""
    distinct_df = _read_distinct_credits(spark, data_dir, "genre", "rating", "runtime")
    return sketches.approx_quartiles(distinct_df, ["rating", "runtime"], ["genre"])


def approx_frequent_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 30 directors by credit count without shuffling the names."""
    directors_df = read_credits(spark, data_dir).filter(
        F.col("credit_role") == DIRECTOR
    )
    top_directors_df = sketches.approx_most_frequent_values(
        directors_df, "person_name", 30
    )
    return top_directors_df.withColumnsRenamed(
        {"level_value": "director_name", "n_rows": "approx_rows"}
    )
