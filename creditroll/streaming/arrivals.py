"""Streaming deduplication jobs that process each distinct row once, in the batch it first arrives.

A streaming `dropDuplicates` shuffles all duplicates of a row to one task. These jobs aggregate
instead, so duplicates are combined before the shuffle. The state holds the timestamps of the first
and last batch containing each row, and the row is new when the two are equal.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.frames import columns
from creditroll.functions.fingerprints import fingerprint
from creditroll.operators.metrics import with_errors
from creditroll.plans.profiles import lacks_flag_and_country
from creditroll.plans.rating_model import RatingModel
from creditroll.plans.segments import CATEGORIES, SegmentModel
from creditroll.schema import CREDIT_COLUMNS
from creditroll.streaming.feed import FeedJob


class DeduplicationJob(FeedJob):
    """Appends each distinct row of `rows` to a table once, however late its duplicates arrive."""

    @abstractmethod
    def rows(self, feed: DataFrame) -> DataFrame:
        """Return the rows to deduplicate. Include `feed_id` to keep one row per message."""

    def changes(self, feed: DataFrame) -> DataFrame:
        rows = self.rows(feed)
        # In a stream this is the batch's checkpointed start time, so it is stable on replay.
        timestamped = rows.withColumn("_batch_time", F.current_timestamp())
        is_new = F.min("_batch_time") == F.max("_batch_time")
        return timestamped.groupBy(*columns(rows.columns)).agg(is_new.alias("_is_new"))

    def store(self, changes: DataFrame, batch_id: int) -> None:
        self.store_new(changes.filter("_is_new").drop("_is_new"), batch_id)

    def store_new(self, new_rows: DataFrame, batch_id: int) -> None:
        self.table.commit(new_rows, batch_id)

    def result(self) -> DataFrame:
        return self.table.everything()


class DistinctCredits(DeduplicationJob):
    """Deduplicates credits, including those redelivered with a different `feed_id`."""

    def rows(self, feed: DataFrame) -> DataFrame:
        return feed.select(*CREDIT_COLUMNS)


class RatingScores(DeduplicationJob):
    """Scores each message that has a release year using the saved rating model."""

    def __init__(self, spark: SparkSession, job_dir: str, model_path: str):
        super().__init__(spark, job_dir)
        self.model = RatingModel.load(spark, model_path)

    def rows(self, feed: DataFrame) -> DataFrame:
        scored = with_errors(self.model.score(feed), "rating")
        return scored.select("feed_id", "leaf_id", "prediction", "residual")


class SegmentLabels(DeduplicationJob):
    """Assigns the nearest saved segment to each message with a recent, complete director credit."""

    def __init__(self, spark: SparkSession, job_dir: str, model_path: str):
        super().__init__(spark, job_dir)
        self.model = SegmentModel.load(spark, model_path)

    def rows(self, feed: DataFrame) -> DataFrame:
        return self.model.label(feed).select("feed_id", *CATEGORIES, "cluster_id")


class RunningCounts(DeduplicationJob):
    """Maintains running counts of the distinct rows instead of storing the rows themselves."""

    @abstractmethod
    def counts(self, new_rows: DataFrame) -> DataFrame:
        """Aggregate `new_rows` into one key column followed by count columns."""

    def store_new(self, new_rows: DataFrame, batch_id: int) -> None:
        counts = self.counts(new_rows)
        if batch_id > 0:
            key, *count_cols = counts.columns
            combined = counts.unionByName(self.table.read(batch_id - 1))
            counts = combined.groupBy(key).agg(
                *[F.sum(name).alias(name) for name in count_cols]
            )
        self.table.commit(counts, batch_id)

    def result(self) -> DataFrame:
        return self.table.latest()


class RowsPerYear(RunningCounts):
    """Counts distinct credits per release year, and those missing both genre flag and country."""

    def rows(self, feed: DataFrame) -> DataFrame:
        is_missing = lacks_flag_and_country().alias("is_missing")
        return feed.select(
            "release_year", is_missing, *fingerprint(columns(CREDIT_COLUMNS))
        )

    def counts(self, new_rows: DataFrame) -> DataFrame:
        return new_rows.groupBy("release_year").agg(
            F.count("*").alias("n_rows"), F.count_if("is_missing").alias("n_missing")
        )


class DailyNullProfile(RunningCounts):
    """Counts messages and null values per export day and credit column."""

    def rows(self, feed: DataFrame) -> DataFrame:
        null_flags = [F.col(name).isNull().alias(name) for name in CREDIT_COLUMNS]
        return feed.select(
            "feed_id", F.to_date("exported_at").alias("export_day"), *null_flags
        )

    def counts(self, new_rows: DataFrame) -> DataFrame:
        null_counts = [F.count_if(name).alias(name) for name in CREDIT_COLUMNS]
        return new_rows.groupBy("export_day").agg(
            F.count("*").alias("n_rows"), *null_counts
        )

    def result(self) -> DataFrame:
        wide_df = super().result()
        long_df = wide_df.unpivot(
            ["export_day", "n_rows"], CREDIT_COLUMNS, "column_name", "n_missing"
        )
        return long_df.select("export_day", "column_name", "n_rows", "n_missing")
