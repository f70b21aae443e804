import pytest
from pyspark.sql import functions as F

from creditroll.frames import create_local_df
from creditroll.operators import joins
from tests.support.compare import assert_same_rows, max_partition_size, physical_plan
from tests.support.traffic import incompressible_text, measure_shuffle_bytes


@pytest.fixture
def sides(spark):
    left = create_local_df(
        spark, [("a", 1), ("a", 2), (None, 3), ("b", 4)], "key string, x int"
    )
    right = create_local_df(
        spark, [("a", 10), (None, 30), ("c", 50)], "key string, y int"
    )
    return left, right


@pytest.mark.parametrize(
    "limit, is_broadcast", [(joins.BROADCAST_BYTES, True), (10, False)]
)
def test_lookup_join_broadcasts_only_within_size_limit(sides, limit, is_broadcast):
    joined = joins.lookup_join(*sides, ["key"], "left", broadcast_bytes=limit)
    assert ("BroadcastHashJoin" in physical_plan(joined)) == is_broadcast
    assert_same_rows(
        joined, [("a", 1, 10), ("a", 2, 10), (None, 3, 30), ("b", 4, None)]
    )


@pytest.mark.parametrize(
    "join", [joins.null_safe_join, joins.lookup_join, joins.balanced_join]
)
def test_supports_differently_named_join_keys(sides, join):
    left, right = sides
    joined = join(left, right.toDF("code", "key"), {"key": "code"})
    assert joined.columns == ["key", "x", "key_"]
    assert_same_rows(joined, [("a", 1, 10), ("a", 2, 10), (None, 3, 30)])


def test_size_in_bytes_counts_strings_and_string_arrays(spark):
    df = create_local_df(
        spark, [("x" * 1000, ["y" * 2000]), (None, None)], "a string, b array<string>"
    )
    assert 3000 < joins.size_in_bytes(df) < 3200


def test_balanced_join_spreads_skewed_many_to_many_key_across_partitions(spark):
    key = F.when(F.col("id") >= 300, F.col("id")).alias("key")
    left = spark.range(900).select(key, F.col("id").alias("x"))
    joined = joins.balanced_join(
        left, left.toDF("key", "y"), ["key"], hot_key_rows=1000
    )

    hot_key_pairs = [(None, x, y) for x in range(300) for y in range(300)]
    assert_same_rows(joined, hot_key_pairs + [(x, x, x) for x in range(300, 900)])
    assert max_partition_size(joined) < len(hot_key_pairs) / 3


def test_balanced_left_join_preserves_unmatched_hot_key(sides):
    left, right = sides
    joined = joins.balanced_join(
        left, right.filter("key = 'c'"), ["key"], "left", hot_key_rows=1
    )
    assert_same_rows(joined, [(*row, None) for row in left.collect()])


def test_balanced_join_rejects_join_types_incompatible_with_row_replication(sides):
    with pytest.raises(ValueError, match="'full'"):
        joins.balanced_join(*sides, ["key"], "full")


def test_possible_matches_prefilters_only_when_batch_can_be_broadcast(sides):
    stored, batch = sides
    assert_same_rows(
        joins.possible_matches(stored, batch, ["key"]), stored.filter("x < 4")
    )
    assert_same_rows(
        joins.possible_matches(stored, batch, ["key"], broadcast_bytes=10), stored
    )


def test_anti_join_matches_on_row_id(spark):
    df = create_local_df(spark, [("a", 1), ("a", 2), ("b", 3)], "x string, row_id long")
    assert_same_rows(
        joins.anti_join_by_id(df, df.filter("row_id = 1")), [("a", 2), ("b", 3)]
    )


def test_anti_join_with_many_ids_avoids_shuffling_full_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = session.range(2000).withColumn("text", incompressible_text(F.col("id")))
    remaining = []
    excluded = df.filter("id % 500 > 0")
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: remaining.extend(joins.anti_join_by_id(df, excluded, "id").collect()),
    )
    assert shuffle_bytes < 100_000
    assert sorted(row.id for row in remaining) == [0, 500, 1000, 1500]


@pytest.mark.parametrize(
    "id_type, limit", [("long", 2**20), ("long", 0), ("string", 0)]
)
def test_anti_join_handles_null_duplicate_and_boundary_ids(spark, id_type, limit):
    ids = [
        None,
        None,
        -(2**63),
        -1025,
        -1024,
        -1,
        0,
        63,
        64,
        1023,
        1024,
        2**40,
        2**63 - 1,
    ]
    df, excluded = (
        create_local_df(spark, zip(values * 2), "n long").select(
            F.col("n").cast(id_type)
        )
        for values in (ids, ids[::2])
    )
    remaining = joins.anti_join_by_id(df, excluded, "n", broadcast_bytes=limit)
    assert_same_rows(
        remaining.select(F.col("n").cast("long")), zip([None, *ids[1::2]] * 2)
    )
