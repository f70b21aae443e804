"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import functions as F

from creditroll.operators.joins import possible_matches
from creditroll.plans import profiles, rankings
from creditroll.plans.catalogue import (
    distinct_credit_values,
    distinct_credits,
    film_table,
)
from creditroll.queries.index import all_queries
from creditroll.scratch import materialize
from creditroll.sources.tables import read_credits
from tests.support.catalogues import credit
from tests.support.compare import physical_plan
from tests.support.traffic import measure_sort_rows

ROWS = 30_000


@pytest.fixture
def plan_of(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    yield lambda name: physical_plan(all_queries()[name](spark, small_dir))
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_film_analysis_prunes_unused_columns(plan_of):
    read_schema = re.search(
        r"ReadSchema: struct<(.*)>", plan_of("top_genres_per_year")
    )[1]
    columns = re.findall(r"(\w+):", read_schema)
    assert columns == ["row_id", "title", "release_year", "rating", "genre"]


@pytest.mark.parametrize(
    "name, predicate",
    [
        ("genre_yoy_change", "EqualTo(genre,Crime)"),
        ("missing_by_year", "IsNull(contains_genre)"),
        ("segment_cardinalities", "GreaterThanOrEqual(release_year,1970)"),
        ("cv_folds", "IsNotNull(spoken_language)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, predicate):
    assert predicate in plan_of(name)


def test_rating_filter_is_pushed_down_to_scan(plan_of, monkeypatch):
    monkeypatch.setattr("creditroll.plans.trends.with_position", lambda films, _: films)
    assert "LessThan(rating,5.65)" in plan_of("low_rated_titles")


def test_repeated_credits_uses_single_join(plan_of):
    assert len(re.findall(r"\w+Join ", plan_of("repeated_credits"))) == 1


def test_validation_parses_each_record_once(plan_of):
    assert plan_of("extract_problems").count("regexp_extract_all") == 1


def test_prefiltering_stored_table_avoids_shuffle(spark, small_dir):
    stored = read_credits(spark, small_dir)
    filtered = possible_matches(stored, stored.filter("genre = 'Crime'"), ["title"])
    assert "Exchange hashpartitioning" not in physical_plan(filtered)


def measure_shuffle_rows(df):
    """Execute `df` and return the number of rows written by each shuffle."""
    df.collect()
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return counts


def duplicate_credits(spark):
    """Return duplicate credits, materialized so the optimizer cannot constant-fold the columns."""
    values = {
        name: F.lit(value) for name, value in credit(0).items() if name != "row_id"
    }
    return materialize(
        spark.range(0, ROWS, numPartitions=4).toDF("row_id").withColumns(values)
    )


@pytest.mark.parametrize(
    "analysis",
    [distinct_credits, distinct_credit_values, film_table, profiles.rows_per_year],
)
def test_duplicates_and_skewed_titles_are_reduced_before_shuffle(spark, analysis):
    assert max(measure_shuffle_rows(analysis(duplicate_credits(spark)))) == 4


def test_film_table_sorts_one_row_per_title(spark):
    title = (F.col("row_id") % 100).cast("string")
    films = film_table(duplicate_credits(spark).withColumn("title", title))
    assert max(measure_sort_rows(films)) == 100
    assert sorted(row.row_id for row in films.collect()) == list(range(100))


def test_top_titles_are_limited_before_shuffle_on_skewed_person_key(spark):
    credits = duplicate_credits(spark).withColumn(
        "title", F.col("row_id").cast("string")
    )
    by_person, by_person_and_title = measure_shuffle_rows(
        rankings.top_titles_per_person(credits)
    )
    assert by_person_and_title == ROWS and by_person <= 7 * 8
