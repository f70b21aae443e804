"""Incrementally update the deduplicated credits table and the film table from daily deliveries.

Both tables are bucketed: credits by their film columns, films by title. Each delivery (a batch of
feed rows) is partitioned into the same buckets and joined against a scan of the stored rows, so
only the delivery is shuffled, regardless of the size of either side. Only changed rows are written.
"""

from __future__ import annotations

import datetime
import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.operators.cleaning import keep_first_per_key, min_nulls_first
from creditroll.operators.joins import union_all
from creditroll.plans.catalogue import distinct_credits
from creditroll.schema import CREDIT_COLUMNS
from creditroll.sources.bucketed_table import KEY_HASH, BucketedTable

FILM_ATTRIBUTES = ("origin", "release_year", "rating", "genre", "company")

# Columns whose values are shared by all credits of a film.
FILM_COLUMNS = ("title", "release_year", "rating", "runtime", "genre", "company")

# Every delivery scans the stored table, so a multi-day backlog is batched into a few deliveries.
DELIVERIES_PER_RUN = 2

# Each task scans one bucket, initially about 100 MB. MAX_BUCKETS is Spark's default limit.
CREDITS_PER_BUCKET = 2_500_000
MAX_BUCKETS = 100_000


def split_into_deliveries(
    feed: DataFrame, max_deliveries: int = DELIVERIES_PER_RUN
) -> list[DataFrame]:
    """Split the feed by `received_at` date into at most `max_deliveries` batches, oldest first."""
    received_at = F.col("received_at")
    min_date, max_date = feed.agg(
        F.to_date(F.min(received_at)), F.to_date(F.max(received_at))
    ).first()
    if min_date is None:
        return []
    n_days = (max_date - min_date).days + 1
    batch_days = math.ceil(n_days / max_deliveries)
    bounds = [
        _midnight(min_date, offset)
        for offset in range(0, n_days + batch_days, batch_days)
    ]
    return [
        feed.filter((received_at >= start) & (received_at < end))
        for start, end in pairwise(bounds)
    ]


def _midnight(date: datetime.date, offset_days: int) -> Column:
    return F.date_add(F.lit(date), offset_days).cast("timestamp_ntz")


class CreditStore:
    """Stores the deduplicated credits from an extract and later deliveries, plus their film table.

    `origin` and `first_id` record where a credit was first seen. The credits table is append-only.
    """

    def __init__(self, spark: SparkSession, base_dir: str, buckets: int = 1):
        """Open the store. `buckets` is fixed at creation and ignored for an existing store."""
        self._credits = BucketedTable(
            spark, f"{base_dir}/credits", CREDIT_COLUMNS, buckets, together=FILM_COLUMNS
        )
        self._films = BucketedTable(
            spark, f"{base_dir}/films", ["title"], self._credits.buckets
        )

    def credits(self) -> DataFrame:
        return self._credits.everything().select("origin", "first_id", *CREDIT_COLUMNS)

    def films(self) -> DataFrame:
        """Return the latest row per title. A title's versions share a bucket, avoiding a shuffle."""
        latest = keep_first_per_key(
            self._films.by_bucket(), [KEY_HASH, "title"], [F.desc("commit_no")]
        )
        return latest.select("title", *FILM_ATTRIBUTES, "n_credits")

    def start(self, credits: DataFrame, feed: DataFrame | None = None) -> None:
        """Write the initial credits table if it does not already exist.

        Films that would cause bucket skew, in `credits` or once `feed` is merged, are distributed
        across all buckets.
        """
        if self._credits.has(0):
            return
        bucket_keys = [
            df.select(*FILM_COLUMNS) for df in (credits, feed) if df is not None
        ]
        self._credits.prepare(union_all(bucket_keys))
        initial_credits = distinct_credits(credits).select(
            F.lit("extract").alias("origin"),
            F.col("row_id").alias("first_id"),
            F.lit(None).cast("timestamp_ntz").alias("received_at"),
            *CREDIT_COLUMNS,
        )
        self._credits.commit(initial_credits, 0)

    def merge(self, delivery: DataFrame) -> None:
        """Deduplicate the delivery and insert the credits that are not yet stored. Idempotent."""
        incoming = keep_first_per_key(
            delivery, CREDIT_COLUMNS, ["received_at", "feed_id"]
        ).select(
            F.lit("feed").alias("origin"),
            F.col("feed_id").alias("first_id"),
            "received_at",
            *CREDIT_COLUMNS,
        )
        self._credits.commit(
            self._credits.look_up(incoming).filter("stored IS NULL").drop("stored")
        )

    def merge_feed(
        self, feed: DataFrame, max_deliveries: int = DELIVERIES_PER_RUN
    ) -> None:
        """Merge the entire feed, since any past day may have late-arriving rows."""
        for delivery in split_into_deliveries(feed, max_deliveries):
            self.merge(delivery)

    def update_films(self) -> None:
        """Upsert pending credit commits into the film table: insert new titles, update counts."""
        applied_commits = self._films.commits()
        for commit_no in self._credits.commits():
            if commit_no not in applied_commits:
                self._films.commit(self._changed_films(commit_no), commit_no)

    def _film_versions(self, commit_no: int) -> DataFrame:
        """Pre-aggregate a commit's credits by title and film attributes within each bucket.

        This keeps most rows out of the sort needed to select each title's first row.
        """
        new_credits = self._credits.by_bucket().filter(F.col("commit_no") == commit_no)
        return new_credits.groupBy(
            KEY_HASH, "title", *FILM_ATTRIBUTES, "received_at"
        ).agg(
            min_nulls_first(F.col("first_id")).alias("first_id"),
            F.count("*").alias("n_credits"),
        )

    def _changed_films(self, commit_no: int) -> DataFrame:
        first_version = F.min_by(
            F.struct(*FILM_ATTRIBUTES), F.struct("received_at", "first_id")
        )
        by_title = self._film_versions(commit_no).groupBy("title")
        changes = by_title.agg(
            first_version.alias("film"), F.sum("n_credits").alias("n_credits")
        )
        if commit_no > 0:
            versions = self._films.look_up(changes)
            stored = F.col("stored")
            stored_film = F.struct(
                *[stored[name].alias(name) for name in FILM_ATTRIBUTES]
            )
            latest = keep_first_per_key(
                versions, [KEY_HASH, "title"], [F.desc("stored.commit_no")]
            )
            changes = latest.withColumns(
                {
                    "film": F.when(stored.isNull(), F.col("film")).otherwise(
                        stored_film
                    ),
                    "n_credits": F.col("n_credits")
                    + F.coalesce(stored["n_credits"], F.lit(0)),
                }
            )
        return changes.select("title", "film.*", "n_credits")


def estimate_bucket_count(credits: DataFrame) -> int:
    """Estimate the bucket count from the initial extract's size, with at least one per core."""
    n_cores = credits.sparkSession.sparkContext.defaultParallelism
    return min(
        max(math.ceil(credits.count() / CREDITS_PER_BUCKET), n_cores), MAX_BUCKETS
    )


def merge_deliveries(
    credits: DataFrame,
    feed: DataFrame,
    out_dir: str,
    max_deliveries: int = DELIVERIES_PER_RUN,
    buckets: int | None = None,
) -> CreditStore:
    """Create the store in `out_dir` from an extract, or reopen it, and merge the feed into it.

    Set `buckets` explicitly if the store will grow much larger than the extract.
    """
    store = CreditStore(
        credits.sparkSession, out_dir, buckets or estimate_bucket_count(credits)
    )
    store.start(credits, feed)
    store.merge_feed(feed, max_deliveries)
    return store
