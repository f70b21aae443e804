"""Film-level streaming jobs. A film is its title's earliest export, so late data can replace it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.functions.arithmetic import to_decimal, exact_mean_from_sum
from creditroll.plans.rankings import rank_genres, filter_rankable_films
from creditroll.schema import CREDIT_COLUMNS
from creditroll.sources.commits import Table
from creditroll.sources.keyed_table import KeyedTable
from creditroll.streaming.feed import FeedJob


class FilmTable(FeedJob):
    """Keeps the earliest row per title, ordered by `exported_at` (nulls last), then `feed_id`."""

    kept_columns = ("feed_id", *CREDIT_COLUMNS)

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.films = KeyedTable(self.table, ["title"])

    def changes(self, feed: DataFrame) -> DataFrame:
        sort_key = F.struct(
            F.col("exported_at").isNull(), "exported_at", "feed_id", "batch_time"
        )
        film = F.struct(*[name for name in self.kept_columns if name != "title"])
        # In a stream this is the batch's checkpointed start time, so it is stable on replay.
        by_title = feed.withColumn("batch_time", F.current_timestamp()).groupBy("title")
        is_new = F.min_by("batch_time", sort_key) == F.max("batch_time")
        earliest = by_title.agg(
            F.min_by(film, sort_key).alias("film"), is_new.alias("is_new")
        )
        return earliest.select("title", "film.*", "is_new")

    def store(self, changes: DataFrame, batch_id: int) -> None:
        self.films.upsert(changes.filter("is_new").select(*self.kept_columns), batch_id)

    def result(self) -> DataFrame:
        return self.films.current()


class TopGenresPerYear(FilmTable):
    """Maintains the three highest-rated genres per year.

    Each batch adds its films to running totals per year and genre, and retracts the rows they
    replace. The totals are decimals, so retractions are exact and leave no rounding error.
    """

    kept_columns = ("title", "release_year", "genre", "rating")

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.totals = Table(spark, f"{job_dir}/totals")
        self.ranking = Table(spark, f"{job_dir}/ranking")

    def derive(self, batch_id: int) -> None:
        changes = self.table.read(batch_id)
        deltas = _to_rating_deltas(changes, 1)
        if batch_id > 0:
            retractions = _to_rating_deltas(
                self.films.replaced_by(changes, batch_id), -1
            )
            deltas = deltas.unionByName(retractions).unionByName(
                self.totals.read(batch_id - 1)
            )
        totals = deltas.groupBy("release_year", "genre").agg(
            F.sum("rating_sum").alias("rating_sum"), F.sum("films").alias("films")
        )
        self.totals.commit(totals.filter(F.col("films") > 0), batch_id)

        mean = exact_mean_from_sum(F.col("rating_sum"), F.col("films"))
        genre_means = self.totals.read(batch_id).withColumn("avg_score", mean)
        self.ranking.commit(rank_genres(genre_means), batch_id)

    def result(self) -> DataFrame:
        return self.ranking.latest()


def _to_rating_deltas(films: DataFrame, sign: int) -> DataFrame:
    return filter_rankable_films(films).select(
        "release_year",
        "genre",
        to_decimal(F.col("rating") * sign).alias("rating_sum"),
        F.lit(sign).alias("films"),
    )
