import random
from unittest import mock

import pyarrow.parquet as pq
import pytest

from creditroll.plans.rating_model import fit_rating_model
from creditroll.plans.segments import SegmentInput, SegmentModel
from creditroll.queries import streams
from creditroll.schema import FEED_SCHEMA
from creditroll.sources.tables import read_credits, read_model_credits
from creditroll.streaming import arrivals, films
from creditroll.streaming.feed import STATE_SETTINGS, read_feed
from tests.support.catalogues import make_arrow_table, make_feed_message
from tests.support.compare import assert_same_rows, fetch_sql_rows
from tests.support.stops import stopped_while_writing


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes one Parquet file per batch and returns the feed stream."""
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def write_batches(*batches):
        for messages in batches:
            file_name = f"{len(list(feed_dir.iterdir()))}.parquet"
            pq.write_table(
                make_arrow_table(messages, FEED_SCHEMA), feed_dir / file_name
            )
        return read_feed(spark, feed_dir, files_per_batch=1)

    return write_batches


@pytest.fixture
def shuffled_batches(awkward_dir):
    messages = fetch_sql_rows("FROM credit_feed", awkward_dir)
    random.Random(1).shuffle(messages)
    return [messages[start::3] for start in range(3)]


@pytest.mark.parametrize(
    "job, table_name, sql",
    [
        (arrivals.DistinctCredits, "table", streams.STREAM_DISTINCT_CREDITS_SQL),
        (arrivals.RowsPerYear, "table", streams.STREAM_ROWS_PER_YEAR_SQL),
        (arrivals.DailyNullProfile, "table", streams.STREAM_DAILY_NULL_PROFILE_SQL),
        (films.FilmTable, "table", streams.STREAM_FILM_TABLE_SQL),
        (films.TopGenresPerYear, "totals", streams.STREAM_TOP_GENRES_PER_YEAR_SQL),
        (films.TopGenresPerYear, "ranking", streams.STREAM_TOP_GENRES_PER_YEAR_SQL),
    ],
    ids=["distinct", "years", "nulls", "films", "genre totals", "genre ranking"],
)
def test_result_is_independent_of_arrival_order_batching_and_restarts(
    spark, deliver, shuffled_batches, awkward_dir, tmp_path, job, table_name, sql
):
    with stopped_while_writing(table_name, writes_before=1):
        job(spark, tmp_path / "job").catch_up(deliver(*shuffled_batches[:2]))
    result_df = job(spark, tmp_path / "job").catch_up(deliver(shuffled_batches[2]))
    assert_same_rows(result_df, fetch_sql_rows(sql, awkward_dir))


def test_replaying_committed_batch_does_not_append_duplicates(spark, deliver, tmp_path):
    job = arrivals.DistinctCredits(spark, tmp_path / "job")
    with mock.patch.object(
        job, "derive", side_effect=RuntimeError("stopped for the test")
    ):
        with pytest.raises(Exception, match="stopped for the test"):
            job.catch_up(deliver([make_feed_message(1, 0, title="A")]))
    result_df = job.catch_up(
        deliver(
            [make_feed_message(2, 900, title="A"), make_feed_message(3, 900, title="B")]
        )
    )
    assert_same_rows(result_df.select("title"), [("A",), ("B",)])


def test_late_arriving_earlier_export_replaces_film_and_retracts_old_totals(
    spark, deliver, tmp_path
):
    job = films.TopGenresPerYear(spark, tmp_path / "job")
    first_message = make_feed_message(
        1, 5, exported_day=5, title="A", genre="Drama", rating=9.0
    )
    assert_same_rows(
        job.catch_up(deliver([first_message])), [(2000, "Drama", 9.0, 1.0)]
    )
    late_message = make_feed_message(
        2, 400, exported_day=1, title="A", genre="Crime", rating=4.0
    )
    assert_same_rows(
        job.catch_up(deliver([late_message], [first_message])),
        [(2000, "Crime", 4.0, 1.0)],
    )


def test_no_op_messages_write_no_film_rows(spark, deliver, tmp_path):
    job = films.FilmTable(spark, tmp_path / "job")
    first_message, later_message = (
        make_feed_message(day, day, exported_day=day, title="A") for day in (1, 2)
    )
    job.catch_up(deliver([first_message], [first_message], [later_message]))
    assert job.table.everything().count() == 1


@pytest.mark.parametrize("job", [arrivals.RatingScores, arrivals.SegmentLabels])
def test_model_scoring_streams_recover_from_interrupted_write(
    spark, deliver, shuffled_batches, awkward_dir, tmp_path, job
):
    credits_df = read_credits(spark, awkward_dir)
    model_path = tmp_path / "model"
    if job is arrivals.RatingScores:
        fit_rating_model(credits_df, read_model_credits(spark, awkward_dir)).save(
            spark, model_path
        )
    else:
        SegmentModel(SegmentInput.of(credits_df).points().first(4)).save(
            spark, model_path
        )
    with stopped_while_writing("table", writes_before=1):
        job(spark, tmp_path / "job", model_path).catch_up(
            deliver(*shuffled_batches[:2])
        )
    resumed_df = job(spark, tmp_path / "job", model_path).catch_up(
        deliver(shuffled_batches[2])
    )
    expected_df = job(spark, tmp_path / "whole", model_path).catch_up(
        read_feed(spark, tmp_path / "feed")
    )
    assert not expected_df.isEmpty()
    assert_same_rows(resumed_df, expected_df)


def test_running_job_processes_new_files_and_leaves_session_config_unchanged(
    spark, deliver, tmp_path
):
    job = arrivals.RowsPerYear(spark, tmp_path / "job")
    query = job.start(deliver(), interval="100 milliseconds")
    try:
        for feed_id in (1, 2):
            deliver([make_feed_message(feed_id, 0)])
            query.processAllAvailable()
            assert_same_rows(job.result(), [(2000, feed_id, 0)])
    finally:
        query.stop()
    assert list((tmp_path / "job").rglob("*.changelog"))
    assert not [key for key in STATE_SETTINGS if spark.conf.get(key, None)]
