import re

import pytest
from pyspark.sql import functions as F

from creditroll.frames import create_local_df
from creditroll.functions.fingerprints import FINGERPRINT_COLUMNS
from creditroll.plans.deliveries import (
    CreditStore,
    merge_deliveries,
    split_into_deliveries,
)
from creditroll.queries.catalogue import CREDITS_MERGE_SQL, FILM_TABLE_UPSERT_SQL
from creditroll.schema import FEED_SCHEMA
from creditroll.sources import bucketed_table
from creditroll.sources.bucketed_table import BucketedTable
from creditroll.sources.tables import read_credit_feed, read_credits
from tests.support.catalogues import credit, make_df, make_feed_message
from tests.support.compare import (
    assert_same_rows,
    max_partition_size,
    physical_plan,
    fetch_sql_rows,
)
from tests.support.stops import stopped_while_writing
from tests.support.traffic import (
    incompressible_text,
    measure_shuffle_bytes,
    measure_sort_rows,
)


@pytest.fixture
def inputs(spark, awkward_dir):
    return read_credits(spark, awkward_dir), read_credit_feed(spark, awkward_dir)


def assert_is_current(store, data_dir):
    store.update_films()
    assert_same_rows(store.credits(), fetch_sql_rows(CREDITS_MERGE_SQL, data_dir))
    assert_same_rows(store.films(), fetch_sql_rows(FILM_TABLE_UPSERT_SQL, data_dir))


def test_deliveries_contain_whole_days_in_chronological_order(spark):
    days = [0.5, 1.999, 2, 2.5]
    feed = make_df(
        spark,
        [make_feed_message(feed_id, day) for feed_id, day in enumerate(days)],
        FEED_SCHEMA,
    )
    for max_deliveries, expected in ((2, [[0, 1], [2, 3]]), (10, [[0], [1], [2, 3]])):
        deliveries = split_into_deliveries(feed, max_deliveries)
        assert [
            sorted(row.feed_id for row in df.collect()) for df in deliveries
        ] == expected


def test_merge_is_idempotent_and_independent_of_batching(
    spark, inputs, awkward_dir, tmp_path
):
    credits, feed = inputs
    store = CreditStore(spark, tmp_path)
    store.start(credits)
    first, second, third = split_into_deliveries(feed, 3)
    for delivery in (first, second, first, third):
        store.merge(delivery)
    assert_is_current(store, awkward_dir)


@pytest.mark.parametrize(
    "table_name, writes", [("credits", 0), ("credits", 2), ("films", 1)]
)
def test_restart_does_not_lose_or_duplicate_rows(
    inputs, awkward_dir, tmp_path, table_name, writes
):
    with stopped_while_writing(table_name, writes):
        merge_deliveries(*inputs, tmp_path).update_films()
    assert_is_current(merge_deliveries(*inputs, tmp_path), awkward_dir)


def test_next_run_merges_remainder_of_partial_day(inputs, awkward_dir, tmp_path):
    credits, feed = inputs
    partial_feed = feed.filter("received_at < TIMESTAMP_NTZ '2023-01-03 12:00:00'")
    merge_deliveries(credits, partial_feed, tmp_path).update_films()
    assert_is_current(merge_deliveries(credits, feed, tmp_path), awkward_dir)


def test_merges_late_arriving_day(spark, tmp_path):
    messages = [make_feed_message(day, day, title=f"day {day}") for day in (1, 2, 3)]
    for received in (messages[::2], messages):
        store = merge_deliveries(
            make_df(spark, []), make_df(spark, received, FEED_SCHEMA), tmp_path
        )
    assert_same_rows(store.credits().select("first_id"), [(1,), (2,), (3,)])


def test_inserts_new_credit_despite_fingerprint_collision(
    inputs, awkward_dir, tmp_path, monkeypatch
):
    constant_fingerprint = [
        F.lit(0).cast("long").alias(name) for name in FINGERPRINT_COLUMNS
    ]
    monkeypatch.setattr(bucketed_table, "fingerprint", lambda _: constant_fingerprint)
    assert_is_current(merge_deliveries(*inputs, tmp_path), awkward_dir)


@pytest.mark.parametrize(
    "hashed_bytes, join", [(2**20, "ShuffledHashJoin"), (0, "SortMergeJoin")]
)
def test_bucketed_lookup_shuffles_only_the_delivery(
    spark, tmp_path, monkeypatch, hashed_bytes, join
):
    monkeypatch.setattr(bucketed_table, "HASHED_BYTES_PER_BUCKET", hashed_bytes)
    session = spark.newSession()
    path = tmp_path / "störe [1] 5% it's"
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for rows in ([("a", 1), (None, 2)], [("a", None), ("b", 1)]):
        table = BucketedTable(spark, path, ["x", "y"], buckets=3)
        table.commit(create_local_df(spark, rows, "x string, y int"))

    table = BucketedTable(session, path, ["x", "y"], buckets=5)
    result_df = table.look_up(
        create_local_df(session, [(None, 2), ("b", 1), ("b", 2)], "x string, y int")
    )
    plan = physical_plan(result_df)
    assert table.buckets == 3 and join in plan and "Bucketed: true" in plan
    assert len(re.findall("Exchange", plan)) == 1 and plan.index(
        "Exchange"
    ) < plan.index("RDD")
    assert ("Sort " in plan) == (join == "SortMergeJoin")
    expected = [(None, 2, 0), ("b", 1, 1), ("b", 2, None)]
    assert_same_rows(result_df.select("x", "y", "stored.commit_no"), expected)


def test_film_table_is_read_without_shuffle(spark, tmp_path):
    feed = make_df(
        spark,
        [make_feed_message(n, n, title="A", rating=6.0 + n) for n in (0, 1)],
        FEED_SCHEMA,
    )
    merge_deliveries(make_df(spark, []), feed, tmp_path, buckets=2).update_films()
    films = CreditStore(spark, tmp_path).films()
    assert "Exchange" not in physical_plan(films)
    assert_same_rows(films.select("title", "rating", "n_credits"), [("A", 6.0, 2)])


def make_long_title_credits(spark, n_films=20, credits_per_film=100):
    title = incompressible_text(F.floor(F.col("id") / credits_per_film))
    person = F.col("id").cast("string")
    df = spark.range(n_films * credits_per_film).crossJoin(make_df(spark, [credit(0)]))
    return df.withColumns(
        {"row_id": df.id, "title": title, "person_name": person}
    ).drop("id")


def test_shared_credit_values_are_shuffled_about_once_per_film(spark, tmp_path):
    store = CreditStore(spark, tmp_path, buckets=16)
    credits = make_long_title_credits(spark, 200, 10)
    assert measure_shuffle_bytes(spark, lambda: store.start(credits)) < 3 * 200 * 1024
    delivery = make_df(spark, [make_feed_message(1, 1)], FEED_SCHEMA)
    assert measure_shuffle_bytes(spark, lambda: store.merge(delivery)) < 20_000
    assert store.credits().count() == 2001


def test_skewed_group_is_spread_across_buckets_and_found_by_lookup(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(bucketed_table, "ROWS_PER_WRITER", 500)
    df = spark.range(4000).withColumn(
        "film", F.when(F.col("id") < 500, F.col("id") % 100)
    )
    table = BucketedTable(spark, tmp_path, ["film", "id"], buckets=4, together=["film"])
    table.prepare(df)
    table.commit(df.filter("id % 1000 > 0"))
    assert len(list(tmp_path.glob("commit-*/*.parquet"))) == 8

    table = BucketedTable(spark, tmp_path, ["film", "id"])
    assert (
        max_partition_size(table.by_bucket().repartition(4, bucketed_table.KEY_HASH))
        < 1500
    )
    unmatched_df = table.look_up(df).filter("stored IS NULL").select("id")
    assert_same_rows(unmatched_df, zip(range(0, 4000, 1000)))


def test_table_created_without_colocation_keeps_original_bucketing(spark, tmp_path):
    df = spark.range(20).withColumn("film", F.col("id") % 3)
    BucketedTable(spark, tmp_path, ["film", "id"], buckets=4).commit(df)
    table = BucketedTable(spark, tmp_path, ["film", "id"], together=["film"])
    assert table.look_up(df).filter("stored IS NULL").isEmpty()


def test_film_update_sorts_films_instead_of_credits(spark, tmp_path):
    store = CreditStore(spark, tmp_path, buckets=4)
    store.start(make_long_title_credits(spark))
    assert max(measure_sort_rows(store._changed_films(0))) == 20
    store.update_films()
    assert_same_rows(store.films().select("n_credits"), [(100,)] * 20)
