"""Film segmentation queries: input features, encoding, clustering and cluster profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.operators.design import DesignEncoder
from creditroll.operators.encoding import (
    build_level_table,
    with_indicator_array,
    with_indicator_names,
)
from creditroll.plans import recommendations, segments
from creditroll.plans.segment_counts import choose_segment_count
from creditroll.plans.segments import CATEGORIES, SegmentInput, fit_segments
from creditroll.queries.common_sql import (
    DISTINCT_CREDITS_CTE,
    lump_categories_sql,
    suffix_duplicates_sql,
    sanitise_name_sql,
)
from creditroll.scratch import create_scratch_dir
from creditroll.sources.tables import read_credits

_FEATURES = f"""{DISTINCT_CREDITS_CTE},
    directed AS (
        SELECT row_id, country, genre, person_name AS director_name, rating, release_year, title
        FROM distinct_credits
        WHERE credit_role = 'director' AND release_year >= 1970 AND country IS NOT NULL
            AND genre IS NOT NULL AND rating IS NOT NULL AND person_name IS NOT NULL),
    feature_rows AS (
        SELECT * REPLACE (
            {lump_categories_sql("country", "directed", 10)} AS country,
            {lump_categories_sql("director_name", "directed", 30)} AS director_name)
        FROM directed)"""


def _load_segment_input(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> SegmentInput:
    return SegmentInput.of(read_credits(spark, data_dir), extra_columns)


def segment_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values per segmentation column to show which columns need lumping."""
    return segments.feature_cardinalities(read_credits(spark, data_dir))


SEGMENT_CARDINALITIES_SQL = f"WITH {_FEATURES} " + " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(DISTINCT {name}) AS n_distinct FROM directed"
    for name in segments.FEATURES
)


def segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete director credits since 1970, lumping rare countries and directors."""
    return _load_segment_input(spark, data_dir).features


SEGMENT_FEATURES_SQL = f"WITH {_FEATURES} SELECT * EXCLUDE (title) FROM feature_rows"


def indicator_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and indicator name of each country, genre and director level."""
    return with_indicator_names(
        build_level_table(_load_segment_input(spark, data_dir).features, CATEGORIES)
    )


INDICATOR_LABELS_SQL = f"""
    WITH {_FEATURES},
    levels AS (
        SELECT DISTINCT unnest([1, 2, 3]) AS column_no, unnest({list(CATEGORIES)}) AS column_name,
            unnest([country, genre, director_name]) AS level_value
        FROM feature_rows),
    slots AS (
        SELECT *, (row_number() OVER (ORDER BY column_no, level_value))::INT AS slot_no,
            {sanitise_name_sql("(column_name || level_value)")} AS stem
        FROM levels)
    SELECT slot_no, column_name, level_value,
        {suffix_duplicates_sql("stem", "stem", "slot_no")} AS indicator_name
    FROM slots
"""


def segment_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each credit's country, genre and director, in `indicator_labels` order.

    Use `operators.encoding.with_decoded_array` to recover the three original values.
    """
    encoded_df = with_indicator_array(
        _load_segment_input(spark, data_dir).features, CATEGORIES, "indicators"
    )
    return encoded_df.select("row_id", "rating", "release_year", "indicators")


_INDICATORS = ", ".join(
    f"[({name} = level)::INT FOR level IN list_sort(list(DISTINCT {name}) OVER ())]"
    for name in CATEGORIES
)

SEGMENT_ONE_HOT_SQL = f"""
    WITH {_FEATURES}
    SELECT row_id, rating, release_year, list_concat({_INDICATORS}) AS indicators FROM feature_rows
"""


def sparse_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each credit's unlumped country, genre and director through a sparse vector.

    Every director gets a separate vector index, but each row stores only three entries.
    """
    categories_df = _load_segment_input(spark, data_dir).unlumped.select(
        "row_id", *CATEGORIES
    )
    encoder = DesignEncoder.fit(categories_df, CATEGORIES, all_levels=True)
    vector = F.unwrap_udt(F.col("features"))
    return encoder.decode(
        encoder.encode(categories_df).select("row_id", "features")
    ).select(
        "row_id",
        vector["size"].alias("n_features"),
        vector["indices"].alias("positions"),
        *CATEGORIES,
    )


SPARSE_ONE_HOT_SQL = f"""
    WITH {_FEATURES},
    stacked AS (
        SELECT *, unnest([1, 2, 3]) AS column_no, unnest([country, genre, director_name]) AS level
        FROM directed),
    placed AS (SELECT *, dense_rank() OVER (ORDER BY column_no, level)::INT AS place FROM stacked)
    SELECT row_id, max(max(place)) OVER () AS n_features,
        list(place - 1 ORDER BY place) AS positions, country, genre, director_name
    FROM placed GROUP BY row_id, country, genre, director_name
"""


def nearest_centre_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each credit to the nearest of the ten most frequent combinations, as a baseline."""
    labelled_df = segments.label_by_most_frequent(_load_segment_input(spark, data_dir))
    return labelled_df.select("row_id", "cluster_id", "squared_distance")


NEAREST_CENTRE_LABELS_SQL = f"""
    WITH {_FEATURES},
    points AS (SELECT row_id, [country, genre, director_name] AS point FROM feature_rows),
    commonest AS (SELECT point, count(*) AS n FROM points GROUP BY 1 ORDER BY n DESC, 1 LIMIT 10),
    measured AS (
        SELECT row_id,
            [2 * len([i FOR i IN [1, 2, 3] IF centre[i] <> point[i]]) FOR centre IN centres]
                AS distances
        FROM (
            SELECT *, (SELECT list(c.point ORDER BY n DESC, c.point) FROM commonest c) AS centres
            FROM points))
    SELECT row_id, list_position(distances, list_min(distances))::INT AS cluster_id,
        list_min(distances)::DOUBLE AS squared_distance
    FROM measured
"""


def segment_refinement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten k-means iterations, initialised deterministically from the first ten combinations."""
    labelled_df = segments.label_by_refinement(_load_segment_input(spark, data_dir))
    return labelled_df.select("row_id", *CATEGORIES, "cluster_id")


def segment_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the credits into ten segments, write them with their profiles, and return them."""
    return segments.write_segments(
        read_credits(spark, data_dir), create_scratch_dir(spark, "segments")
    )


def segment_count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and score segments for each k from 2 to 20, and select the k with the best separation."""
    output_dir = create_scratch_dir(spark, "segment-counts")
    return choose_segment_count(read_credits(spark, data_dir), output_dir)


def segment_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster compactness for each of ten random initialisations, marking the chosen one."""
    return fit_segments(_load_segment_input(spark, data_dir)).starts()


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and compactness of each segment."""
    return fit_segments(_load_segment_input(spark, data_dir)).sizes()


def segment_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's centroid: the share of its rows per country, genre and director."""
    return fit_segments(_load_segment_input(spark, data_dir)).centres()


def segment_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the segments by mean rating."""
    return segments.mean_ratings(
        fit_segments(_load_segment_input(spark, data_dir)).labelled
    )


def segment_country_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each named country's share of segments 1, 4 and 5."""
    return segments.country_mix(
        fit_segments(_load_segment_input(spark, data_dir)).labelled
    )


def segment_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-rated titles per segment as recommendations."""
    return segments.top_titles(
        fit_segments(_load_segment_input(spark, data_dir, "title")).labelled
    )


def segment_join_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join segment labels to credits on the five feature columns; duplicate join keys fan out."""
    return fit_segments(_load_segment_input(spark, data_dir)).joined_back()


def segment_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys that make `segment_join_back` many-to-many, with their fan-out."""
    return segments.join_fanout(_load_segment_input(spark, data_dir, "title").features)


SEGMENT_JOIN_FANOUT_SQL = f"""
    WITH {_FEATURES}
    SELECT country, genre, director_name, rating, release_year, count(*) AS n_rows,
        count(DISTINCT [title]) AS n_titles, count(*) * count(*) AS joined_rows
    FROM feature_rows WHERE 'Other' NOT IN (country, genre, director_name)
    GROUP BY 1, 2, 3, 4, 5 HAVING count(*) > 1
"""


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each film since 1970, return the three most similar by country, genre and director."""
    return recommendations.similar_titles(read_credits(spark, data_dir))


SIMILAR_TITLES_SQL = """
    WITH films AS (
        SELECT * FROM credits
        WHERE credit_role = 'director' AND release_year >= 1970 AND NOT isnan(rating)
            AND COLUMNS(['title', 'country', 'genre', 'person_name']) IS NOT NULL
        QUALIFY row_id = min(row_id) OVER (PARTITION BY title)),
    pairs AS (
        SELECT a.row_id, b.row_id AS similar_row_id, b.rating AS similar_rating,
            (a.country = b.country)::INT + (a.genre = b.genre)::INT
                + (a.person_name = b.person_name)::INT AS n_shared
        FROM films a JOIN films b ON a.row_id <> b.row_id),
    best AS (
        SELECT *, row_number() OVER (PARTITION BY row_id
            ORDER BY n_shared DESC, similar_rating DESC, similar_row_id) AS place
        FROM pairs WHERE n_shared > 0 QUALIFY place <= 3)
    SELECT a.row_id, a.title, place::INT AS place, similar_row_id, b.title AS similar_title,
        similar_rating, n_shared
    FROM best JOIN films a USING (row_id) JOIN films b ON b.row_id = similar_row_id
"""
