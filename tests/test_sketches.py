from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from creditroll.operators.sketches import (
    approx_most_frequent_values,
    approx_distinct_counts,
)
from creditroll.queries import profiles
from creditroll.queries.catalogue import DISTINCT_CREDITS_SQL
from tests.support.compare import assert_same_rows, fetch_sql_rows


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_per_genre_are_within_three_percent(spark, data_dir):
    distinct_values = defaultdict(set)
    for row in fetch_sql_rows("FROM credits", data_dir):
        for column in ("title", "person_name", "company"):
            distinct_values[row["genre"], column].add(row[column])
    rows = profiles.approx_cardinality_profile(spark, data_dir).collect()
    estimates = {(genre, column): estimate for genre, column, estimate in rows}
    assert estimates == pytest.approx(
        {key: len(values) for key, values in distinct_values.items()}, rel=0.03
    )


def test_large_distinct_count_is_within_three_percent(spark):
    estimate = (
        approx_distinct_counts(spark.range(2_000_000), ["id"]).first().approx_distinct
    )
    assert estimate == pytest.approx(2_000_000, rel=0.03)


def test_approx_quartiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    values = defaultdict(list)
    for row in fetch_sql_rows(DISTINCT_CREDITS_SQL, data_dir):
        for column in ("rating", "runtime"):
            if row[column] is not None:
                values[row["genre"], column].append(row[column])
    rows = profiles.approx_genre_quartiles(spark, data_dir).collect()
    assert len(rows) == len(values)
    for genre, column, n, *quartiles in rows:
        sorted_values = sorted(values[genre, column])
        assert n == len(sorted_values)
        for p, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            min_rank = bisect_left(sorted_values, estimate) + 1
            max_rank = bisect_right(sorted_values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - 0.001 * n - 1 <= p * n <= max_rank + 0.001 * n + 1
            )


def test_approx_frequent_directors_match_exact_top_counts(spark, data_dir):
    sql = "FROM credits WHERE credit_role = 'director' AND person_name IS NOT NULL"
    counts = Counter(row["person_name"] for row in fetch_sql_rows(sql, data_dir))
    rows = sorted(profiles.approx_frequent_directors(spark, data_dir).collect())
    assert [row.place for row in rows] == list(range(1, min(30, len(counts)) + 1))
    assert rows == sorted(rows, key=lambda row: (-row.approx_rows, row.director_name))
    for row, (_, count) in zip(rows, counts.most_common(30), strict=True):
        assert row.approx_rows == counts[row.director_name] == count


def test_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark):
    value_col = (
        F.when(F.col("id") % 3 == 0, F.col("id") % 5)
        .otherwise(F.col("id") + 5)
        .cast("string")
    )
    heavy_hitters_df = approx_most_frequent_values(
        spark.range(300_000).select(value_col.alias("x")), "x", 5
    )
    estimates = {row.level_value: row.n_rows for row in heavy_hitters_df.collect()}
    assert estimates == pytest.approx(
        dict.fromkeys("01234", 20_000), abs=0.0005 * 300_000
    )


def test_returns_k_values_when_there_are_no_heavy_hitters(spark):
    df = spark.range(100_000, 200_000).select(F.col("id").cast("string"))
    assert_same_rows(
        approx_most_frequent_values(df, "id", 2), [(1, "100000", 1), (2, "100001", 1)]
    )
