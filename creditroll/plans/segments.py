"""Film segmentation: k-means clustering of director credits by country, genre and director.

Rating and year are used to profile the segments, but not for clustering.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.frames import nested_literal, create_local_df
from creditroll.functions.labels import OTHER
from creditroll.models.centres import Centroids
from creditroll.models.kmeans import KMeansRun, KMeansFit, WeightedPoints, fit_kmeans
from creditroll.operators.cleaning import (
    drop_incomplete_rows,
    drop_rows_with_value,
    keep_first_per_key,
)
from creditroll.operators.encoding import Levels, fit_vocabularies, lump_rare_categories
from creditroll.operators.joins import balanced_join
from creditroll.operators.ordering import sort_order
from creditroll.operators.profiling import distinct_counts
from creditroll.operators.ranking import (
    group_means,
    top_rows_per_group,
    with_row_number,
    with_group_share,
)
from creditroll.plans.catalogue import distinct_credit_values
from creditroll.plans.rankings import DIRECTOR
from creditroll.scratch import write_scratch
from creditroll.sources.commits import Table

CATEGORIES = ("country", "genre", "director_name")
FEATURES = (*CATEGORIES, "rating", "release_year")

# Genre has low cardinality, so it needs no vocabulary limit.
VOCABULARY_SIZES = {"country": 10, "director_name": 30}

FIRST_YEAR = 1970
CLUSTERS = 10
STARTS = 10
ITERATIONS = 10
SEED = 123

# The segments whose country distribution is reported by default.
PROFILED_CLUSTERS = (1, 4, 5)


def filter_director_credits(
    credits: DataFrame, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Filter a batch or stream to director credits since `first_year` with no missing features."""
    in_scope = (F.col("credit_role") == DIRECTOR) & (
        F.col("release_year") >= first_year
    )
    director_credits = credits.filter(in_scope).withColumnRenamed(
        "person_name", "director_name"
    )
    return drop_incomplete_rows(director_credits, FEATURES)


def feature_cardinalities(credits: DataFrame) -> DataFrame:
    """Count each feature's distinct values before lumping. Duplicates do not affect the result."""
    return distinct_counts(filter_director_credits(credits), FEATURES)


@dataclass(frozen=True)
class SegmentInput:
    """Deduplicated director credits, materialised once, and the vocabularies fitted on them."""

    unlumped: DataFrame
    vocabularies: Levels

    @classmethod
    def of(
        cls,
        credits: DataFrame,
        extra_columns: Sequence[str] = (),
        first_year: int = FIRST_YEAR,
        vocabulary_sizes: Mapping[str, int] = VOCABULARY_SIZES,
    ) -> SegmentInput:
        director_credits = filter_director_credits(credits, first_year)
        unlumped = write_scratch(
            distinct_credit_values(director_credits, *FEATURES, *extra_columns)
        )
        return cls(unlumped, fit_vocabularies(unlumped, vocabulary_sizes))

    @property
    def features(self) -> DataFrame:
        """The credits with rare countries and directors replaced by `Other`."""
        return lump_rare_categories(self.unlumped, self.vocabularies)

    def points(self) -> WeightedPoints:
        return WeightedPoints(self.features, CATEGORIES)


@dataclass(frozen=True)
class Segmentation:
    """Fitted segments, numbered from 1 in descending order of size."""

    source: SegmentInput
    fit: KMeansFit

    @property
    def labelled(self) -> DataFrame:
        """The lumped credits with their `cluster_id`."""
        return self.fit.label(self.source.features)

    def sizes(self) -> DataFrame:
        """Return each segment's row count and within-cluster sum of squares."""
        sizes = self.fit.best.sizes.tolist()
        within_ss = self.fit.best.within_ss
        rows = [
            (cluster_id, sizes[i], float(within_ss[i]))
            for cluster_id, i in self._numbered()
        ]
        return self._frame(rows, "cluster_id int, n_rows bigint, within_ss double")

    def centres(self) -> DataFrame:
        """Return the centroids: the fraction of each segment's rows with each category level."""
        centroids = self.fit.means.to_frame(self.source.unlumped.sparkSession)
        sizes = nested_literal(
            self.fit.best.sizes[self.fit.order].tolist(), "array<bigint>"
        )
        return centroids.select(
            "*", F.posexplode("shares").alias("index", "centre")
        ).select(
            (F.col("index") + 1).alias("cluster_id"),
            "column_name",
            "level_value",
            "centre",
            sizes[F.col("index")].alias("cluster_rows"),
        )

    def starts(self) -> DataFrame:
        """Return the metrics for each random initialisation, flagging the selected run."""
        best = self.fit.best
        total_ss = float(self.fit.best.total_ss)
        rows = [
            (
                run_number,
                run.iterations,
                float(sum(run.within_ss)),
                total_ss,
                run is best,
            )
            for run_number, run in enumerate(self.fit.starts, start=1)
        ]
        return self._frame(
            rows,
            "start_no int, n_rounds int, within_ss double, total_ss double, is_chosen boolean",
        )

    def joined_back(self) -> DataFrame:
        """Join the unlumped credits to the labelled ones on all five features, excluding `Other`.

        The join key is not unique: m identical rows produce m * m matches, which `join_fanout`
        counts without running the join. For one label per credit, use `labelled`.
        """
        # Only rows unchanged by lumping can match, so use them for both sides of the join.
        in_vocab = drop_rows_with_value(self.source.features, OTHER, CATEGORIES)
        in_vocab = in_vocab.select("row_id", *FEATURES)
        matches = self.fit.label(in_vocab).withColumnRenamed("row_id", "match_row_id")
        joined = balanced_join(in_vocab, matches, FEATURES)
        return joined.select("row_id", "match_row_id", *FEATURES, "cluster_id")

    def _numbered(self) -> enumerate[int]:
        return enumerate(self.fit.order, start=1)

    def _frame(self, rows: list[tuple], schema: str) -> DataFrame:
        return create_local_df(self.source.unlumped.sparkSession, rows, schema)


def fit_segments(
    source: SegmentInput,
    clusters: int = CLUSTERS,
    starts: int = STARTS,
    iterations: int = ITERATIONS,
    seed: int = SEED,
) -> Segmentation:
    """Fit k-means, keeping the best random start. Fails with fewer combinations than clusters."""
    return Segmentation(
        source, fit_kmeans(source.points(), clusters, starts, iterations, seed)
    )


def fit_from_first_points(
    points: WeightedPoints, clusters: int = CLUSTERS, iterations: int = ITERATIONS
) -> KMeansRun:
    """Fit k-means deterministically, initialising from the extract's first combinations."""
    return points.refine([points.first(clusters)], iterations)[0]


def label_by_refinement(source: SegmentInput) -> DataFrame:
    """Label each credit with its segment from the last iteration of `fit_from_first_points`."""
    points = source.points()
    return points.assign(source.features, fit_from_first_points(points).centres)


def label_by_most_frequent(source: SegmentInput, clusters: int = CLUSTERS) -> DataFrame:
    """Assign each credit to the nearest of the most frequent combinations, as a baseline."""
    points = source.points()
    return points.assign(source.features, points.commonest(clusters))


def mean_ratings(labelled: DataFrame) -> DataFrame:
    """Rank segments by mean rating, with the highest at `place` 1."""
    means = group_means(labelled, ["cluster_id"], "rating", "mean_rating", "n_rows")
    return with_row_number(means, sort_order("-mean_rating", "cluster_id")).select(
        "cluster_id", "n_rows", F.col("mean_rating").cast("double"), "place"
    )


def country_mix(
    labelled: DataFrame, clusters: Sequence[int] = PROFILED_CLUSTERS
) -> DataFrame:
    """Return each country's share of each given segment, excluding `Other` from the totals."""
    filtered = labelled.filter(
        F.col("cluster_id").isin(list(clusters)) & (F.col("country") != OTHER)
    )
    counts = filtered.groupBy("cluster_id", "country").agg(F.count("*").alias("n_rows"))
    return with_group_share(counts, ["cluster_id"], "n_rows", "row_share")


def top_titles(labelled: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` highest-rated titles in each segment. Requires a `title` column."""
    titles = keep_first_per_key(
        drop_incomplete_rows(labelled, ["title"]), ["title", "cluster_id"]
    )
    top_rated = top_rows_per_group(
        titles, ["cluster_id"], sort_order("-rating", "row_id"), k
    )
    return top_rated.select("cluster_id", "place", "row_id", "title", "rating")


def join_fanout(features: DataFrame) -> DataFrame:
    """Count the fan-out per duplicate key in `Segmentation.joined_back`. Requires `title`."""
    counts = (
        drop_rows_with_value(features, OTHER, CATEGORIES)
        .groupBy(*FEATURES)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(F.struct("title")).alias("n_titles"),
        )
    )
    n_rows = F.col("n_rows")
    return counts.filter(n_rows > 1).withColumn("joined_rows", n_rows * n_rows)


def write_segments(
    credits: DataFrame,
    out_dir: str,
    profiled_clusters: Sequence[int] = PROFILED_CLUSTERS,
    clusters: int = CLUSTERS,
    starts: int = STARTS,
    seed: int = SEED,
    first_year: int = FIRST_YEAR,
    vocabulary_sizes: Mapping[str, int] = VOCABULARY_SIZES,
) -> DataFrame:
    """Segment an extract, write the labelled rows, profiles and model, and return the rows.

    Each output is a table under `out_dir` whose latest commit supersedes those of earlier runs.
    """
    spark = credits.sparkSession
    source = SegmentInput.of(credits, (), first_year, vocabulary_sizes)
    segmentation = fit_segments(source, clusters, starts, seed=seed)
    labelled_table = Table(spark, f"{out_dir}/labelled")
    labelled_table.commit(segmentation.labelled)
    labelled = labelled_table.latest()
    profiles = {
        "sizes": segmentation.sizes(),
        "mean_ratings": mean_ratings(labelled),
        "country_mix": country_mix(labelled, profiled_clusters),
    }
    for name, profile in profiles.items():
        Table(spark, f"{out_dir}/{name}").commit(profile)
    SegmentModel(segmentation.fit.means).save(spark, f"{out_dir}/model")
    return labelled


@dataclass(frozen=True)
class SegmentModel:
    """The centroids and category levels needed to assign new credits to segments."""

    centres: Centroids

    def label(self, credits: DataFrame) -> DataFrame:
        """Return the lumped director credits of a batch or stream with the nearest `cluster_id`."""
        vocabularies = self._vocabularies(credits.sparkSession)
        return self.centres.assign(
            lump_rare_categories(filter_director_credits(credits), vocabularies)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Replace the model at `path`, storing one row per level with its share of each segment."""
        Table(spark, path).commit(self.centres.to_frame(spark))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel:
        """Load the latest model saved at `path`."""
        return cls(Centroids.from_frame(Table(spark, path).latest(), CATEGORIES))

    def _vocabularies(self, spark: SparkSession) -> Levels:
        """Collect the levels of the lumped columns, bounded by the fitted vocabulary sizes."""
        vocabularies = {name: [] for name in VOCABULARY_SIZES}
        levels = self.centres.to_frame(spark).select("column_name", "level_value")
        for name, value in levels.filter(
            F.col("column_name").isin(list(vocabularies))
        ).collect():
            vocabularies[name].append(value)
        return vocabularies
