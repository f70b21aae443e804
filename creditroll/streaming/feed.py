"""The streaming source for the credit feed and the base class for jobs that consume it."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditroll.operators.cleaning import nan_to_null
from creditroll.schema import FEED_SCHEMA
from creditroll.sources.commits import Table

# Rows may be arbitrarily late, so no watermark can expire state. RocksDB keeps state off-heap,
# and changelog checkpointing makes checkpoint size scale with the batch rather than the state.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Process a backlog in batches of this size to limit the work lost to an interruption.
BYTES_PER_BATCH = 64 * 2**30


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a directory of incoming Parquet files, or a single Parquet file."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    # The file source requires a directory or a glob, so use a glob to also support a single file.
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    return nan_to_null(reader.parquet(f"{parent}{separator}{{{name}}}"))


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a stream copies at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class FeedJob(ABC):
    """A streaming job that stores its checkpoint and tables under one directory.

    On restart, Spark replays the unfinished batch with the same batch ID. Table commits are
    idempotent per batch ID, which gives exactly-once results.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        self.folder = job_dir
        self.table = Table(spark, f"{job_dir}/table")

    @abstractmethod
    def changes(self, feed: DataFrame) -> DataFrame:
        """Return a streaming aggregation of the feed, whose updated rows are passed to `store`."""

    @abstractmethod
    def store(self, changes: DataFrame, batch_id: int) -> None:
        """Commit one batch's changes to `table` under `batch_id`, evaluating them only once."""

    def derive(self, batch_id: int) -> None:
        """Update derived tables from a committed batch. May be called twice for the same batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger every `interval` (e.g. `10 minutes`), or process all available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _default_settings(feed.sparkSession, STATE_SETTINGS):
            return (
                self.changes(feed)
                .writeStream.outputMode("update")
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .foreachBatch(self._run_batch)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(feed).awaitTermination()
        return self.result()

    def _run_batch(self, changes: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # A replayed batch must still be fully consumed, or its state is not committed.
            changes.write.format("noop").mode("append").save()
        else:
            self.store(changes, batch_id)
        self.derive(batch_id)
