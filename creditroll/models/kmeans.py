"""K-means on one-hot encoded categorical columns.

Rows with identical categories are first aggregated into weighted points. Each Lloyd iteration runs
one Spark aggregation shared by all starts, plus a second if any column is wide (high-cardinality).
Both aggregate integer counts, so a fit does not depend on how the rows are partitioned.

The k-means in `pyspark.ml` is not used: it supports neither custom initial centroids nor a
tie-breaking rule, and distance ties are very common with one-hot encoded points.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from creditroll.frames import column, columns, nested_literal
from creditroll.functions.randomness import uniform
from creditroll.models.centres import (
    Centroids,
    WideCentroidCoordinates,
    collect_low_cardinality_levels,
    slot_columns,
    with_distances,
    with_nearest_centroid,
    with_shares,
)
from creditroll.operators.cleaning import drop_incomplete_rows
from creditroll.operators.encoding import distinct_levels, indicator_slots
from creditroll.operators.joins import lookup_join, union_all
from creditroll.operators.ranking import top_rows_per_group
from creditroll.scratch import materialize

# Target partition size. Each point is counted once per start.
POINTS_PER_TASK = 50_000


class WideColumnStats(NamedTuple):
    """Statistics for the wide columns from one iteration. `squares` holds the sum of squared
    level counts per cluster, and `total_squares` the same sum for the whole dataset."""

    means: WideCentroidCoordinates | None
    has_moved: bool
    squares: Sequence[int]
    total_squares: int


@dataclass(frozen=True, eq=False)
class KMeansRun:
    """The result of one k-means start: the clusters assigned in its last iteration."""

    centres: Centroids
    sizes: np.ndarray
    level_counts: np.ndarray
    first_row_ids: np.ndarray
    wide: WideColumnStats
    iterations: int

    @cached_property
    def means(self) -> Centroids:
        """The centroids updated to their cluster means. Empty clusters keep their centroid."""
        sizes = self.sizes[:, None]
        cluster_means = self.level_counts / np.maximum(sizes, 1)
        coordinates = np.where(sizes > 0, cluster_means, self.centres.coordinates)
        return Centroids(self.centres.levels, coordinates, self.wide.means)

    @property
    def is_settled(self) -> bool:
        """Whether the run has converged, i.e. every centroid equals its cluster mean."""
        is_unchanged = np.array_equal(self.means.coordinates, self.centres.coordinates)
        return is_unchanged and not self.wide.has_moved

    @cached_property
    def within_ss(self) -> list[Fraction]:
        """The within-cluster sum of squares for each cluster."""
        clusters = zip(
            self.sizes.tolist(), self.level_counts, self.wide.squares, strict=True
        )
        return [self._sum_of_squares(*cluster) for cluster in clusters]

    @property
    def total_ss(self) -> Fraction:
        """The total sum of squared distances from all rows to the overall mean."""
        size = int(self.sizes.sum())
        level_counts = self.level_counts.sum(axis=0)
        return self._sum_of_squares(size, level_counts, self.wide.total_squares)

    def _sum_of_squares(
        self, size: int, level_counts: np.ndarray, wide_squares: int
    ) -> Fraction:
        squared_norm_sum = size * (
            len(self.centres.levels) + len(self.centres.share_names)
        )
        squared_count_sum = wide_squares + sum(
            count * count for count in level_counts.tolist()
        )
        return squared_norm_sum - Fraction(squared_count_sum, max(size, 1))


class WeightedPoints:
    """Distinct combinations of categorical values, each weighted by its row count.

    `levels` covers only the narrow (low-cardinality) columns.
    """

    def __init__(self, df: DataFrame, names: Sequence[str], row_id: str = "row_id"):
        points_df = (
            drop_incomplete_rows(df, names)
            .groupBy(*columns(names))
            .agg(F.count("*").alias("_n"), F.min(column(row_id)).alias("_first_row_id"))
        )
        self.names = list(names)
        self._stored = materialize(points_df)
        self.count = self._stored.count()
        self.levels, _ = collect_low_cardinality_levels(
            distinct_levels(self._stored, names), names
        )
        self._slots = slot_columns(self.levels)
        self._wide_names = [name for name in names if name not in self.levels]

    def first(self, k: int) -> Centroids:
        """Return the first `k` distinct points in row order as centroids, or all if fewer exist."""
        return self._leading(["_first_row_id"], k)

    def commonest(self, k: int) -> Centroids:
        """Return the `k` most frequent points as centroids, breaking ties by ascending value."""
        return self._leading([F.desc("_n"), *columns(self.names)], k)

    def random(self, k: int, starts: int, seed: int) -> list[Centroids]:
        """Sample `k` initial centroids per start, without replacement and weighted by row count.

        Sampling keeps the smallest exponential keys (Efraimidis and Spirakis 2006), so the
        centroids for a smaller `k` are a prefix of those for a larger one.
        """
        features = columns(self.names)
        draw = uniform(F.xxhash64(F.lit(seed), "_start", *features))
        keyed_df = self._once_per_start(starts).withColumn(
            "_key", -F.log(draw) / F.col("_n")
        )
        sampled_df = top_rows_per_group(
            keyed_df, ["_start"], ["_key", *features], k, "_place"
        )
        rows = sorted(sampled_df.select("_start", "_place", *features).collect())
        if len(rows) < k * starts:
            raise ValueError(
                f"{k} clusters need at least {k} distinct combinations of "
                f"{', '.join(self.names)}, but there are {len(rows) // starts}"
            )
        return [
            self._at(rows[offset : offset + k]) for offset in range(0, len(rows), k)
        ]

    def assign(self, df: DataFrame, centroids: Centroids) -> DataFrame:
        """Run `Centroids.assign` once per distinct point and join the result to the source rows."""
        assignments_df = centroids.assign(self._stored.select(*columns(self.names)))
        return lookup_join(df, assignments_df, self.names, "left")

    def refine(
        self, starts: Sequence[Centroids], iterations: int, allow_empty: bool = True
    ) -> list[KMeansRun]:
        """Run Lloyd's algorithm from each start until convergence or the `iterations` limit.

        Starts may have different numbers of centroids. If `allow_empty` is false, a run also stops
        before an iteration that would leave a cluster empty.
        """
        results: dict[int, KMeansRun] = {}
        active_starts = dict(enumerate(starts))
        for iteration in range(1, iterations + 1):
            if not active_starts:
                break
            runs = self._iterate(list(active_starts.values()), iteration)
            for start_id, run in zip(list(active_starts), runs, strict=True):
                del active_starts[start_id]
                if start_id in results and not allow_empty and not run.sizes.all():
                    continue
                results[start_id] = run
                if not run.is_settled:
                    active_starts[start_id] = run.means
        return [results[start_id] for start_id in range(len(starts))]

    def distances_to_means(self, runs: Sequence[KMeansRun]) -> DataFrame:
        """Return one row per run (zero-based `clustering_no`) and point, with the point's values,
        `n_rows`, `cluster_id` and `to_means`, an array whose leading elements are the squared
        distances to each cluster mean."""
        centroids = [run.centres for run in runs]
        assigned_df = self._nearest(centroids).drop(*centroids[0].share_names)
        distances_df = self._measure(assigned_df, [run.means for run in runs])
        return distances_df.select(
            F.col("_start").alias("clustering_no"),
            *columns(self.names),
            F.col("_n").alias("n_rows"),
            "cluster_id",
            F.col("_distances").alias("to_means"),
        )

    @cached_property
    def _wide_levels(self) -> DataFrame:
        return materialize(distinct_levels(self._stored, self._wide_names))

    def _once_per_start(self, starts: int) -> DataFrame:
        n_tasks = self.count * starts // POINTS_PER_TASK + 1
        points_df = (
            self._stored.repartition(n_tasks)
            if n_tasks > 1
            else self._stored.coalesce(1)
        )
        start_id = F.explode(F.sequence(F.lit(0), F.lit(starts - 1)))
        return points_df.withColumns(self._slots).withColumn("_start", start_id)

    def _leading(self, order: Sequence[Column | str], k: int) -> Centroids:
        return self._at(self._stored.orderBy(*order).limit(k).collect())

    def _at(self, points: Sequence[Row]) -> Centroids:
        values = {name: [point[name] for point in points] for name in self.names}
        one_hot = [
            [value == level for value in values[name]]
            for name, level in indicator_slots(self.levels)
        ]
        coordinates = (
            np.array(one_hot, dtype=float).reshape(len(one_hot), len(points)).T
        )
        if not self._wide_names:
            return Centroids(self.levels, coordinates)
        point_values = nested_literal(values, "map<string, array<string>>")[
            F.col("column_name")
        ]
        shares = F.transform(
            point_values, lambda x: (x == F.col("level_value")).cast("double")
        )
        shares_df = self._wide_levels.withColumn("shares", shares)
        squared_norms = np.full(len(points), float(len(self._wide_names)))
        return Centroids(
            self.levels,
            coordinates,
            WideCentroidCoordinates(self._wide_names, shares_df, squared_norms),
        )

    def _measure(self, entries: DataFrame, starts: Sequence[Centroids]) -> DataFrame:
        """Add any wide-column shares and each row's `_distances` to its `_start`'s centroids."""
        if self._wide_names:
            shares_df = union_all(
                start.wide.table.withColumn("_start", F.lit(start_id))
                for start_id, start in enumerate(starts)
            )
            entries = with_shares(entries, shares_df, self._wide_names, by=["_start"])
        return with_distances(entries, starts, F.col("_start"))

    def _nearest(self, starts: Sequence[Centroids]) -> DataFrame:
        """Assign every point to its nearest centroid, returning one row per point and start."""
        distances_df = self._measure(self._once_per_start(len(starts)), starts)
        return with_nearest_centroid(distances_df, max(map(len, starts)))

    def _iterate(self, starts: Sequence[Centroids], iteration: int) -> list[KMeansRun]:
        assigned_df = self._nearest(starts)
        if self._wide_names:
            assigned_df = materialize(assigned_df)
        counts, first_row_ids = self._count_slots(assigned_df, starts)
        sizes = counts[:, :, 0]
        level_counts = counts[:, :, 1:]
        if self._wide_names:
            wide_stats = _update_wide_centroids(assigned_df, starts, sizes)
        else:
            wide_stats = [
                WideColumnStats(None, False, [0] * len(start), 0) for start in starts
            ]
        results = zip(
            starts, wide_stats, sizes, level_counts, first_row_ids, strict=True
        )
        return [
            KMeansRun(
                start,
                *[values[: len(start)] for values in per_cluster],
                stats,
                iteration,
            )
            for start, stats, *per_cluster in results
        ]

    def _count_slots(
        self, assigned_df: DataFrame, starts: Sequence[Centroids]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row count of each narrow-column slot and the minimum row ID, per start and
        cluster. Slot 0 counts all rows in the cluster."""
        counts_df = (
            assigned_df.withColumn("_slot", F.explode(F.array(F.lit(0), *self._slots)))
            .groupBy("_start", "cluster_id", "_slot")
            .agg(F.sum("_n"), F.min("_first_row_id"))
        )
        start_ids, cluster_ids, slots, n_rows, min_ids = [
            col.to_numpy() for col in counts_df.toArrow()
        ]
        shape = len(starts), max(map(len, starts))
        counts = np.zeros(
            (*shape, 1 + len(indicator_slots(self.levels))), dtype=np.int64
        )
        counts[start_ids, cluster_ids - 1, slots] = n_rows
        first_row_ids = np.full(shape, np.iinfo(np.int64).max)
        np.minimum.at(first_row_ids, (start_ids, cluster_ids - 1), min_ids)
        return counts, first_row_ids


def _update_wide_centroids(
    assigned_df: DataFrame, starts: Sequence[Centroids], sizes: np.ndarray
) -> list[WideColumnStats]:
    """Update the wide coordinates for all starts, collecting only a few sums per centroid."""
    k = sizes.shape[1]
    counts_df = materialize(_count_wide_levels(assigned_df, starts[0], sizes))
    count_cols = [F.col("total"), *[F.col("counts")[index] for index in range(k)]]
    summary_df = counts_df.groupBy("_start").agg(
        F.bool_or(F.col("shares") != F.col("previous")),
        *[F.sum(count.cast("decimal(19, 0)") * count) for count in count_cols],
    )
    wide_stats = []
    for index, has_moved, total_squares, *sums in sorted(summary_df.collect()):
        previous = starts[index].wide
        squares = [int(value) for value in sums[: len(starts[index])]]
        squared_norms = previous.squared_lengths.copy()
        for cluster in np.flatnonzero(sizes[index]):
            squared_norms[cluster] = squares[cluster] / int(sizes[index, cluster]) ** 2
        shares_df = counts_df.filter(F.col("_start") == index).select(
            *previous.table.columns
        )
        means = WideCentroidCoordinates(previous.names, shares_df, squared_norms)
        wide_stats.append(
            WideColumnStats(means, has_moved, squares, int(total_squares))
        )
    return wide_stats


def _count_wide_levels(
    assigned_df: DataFrame, centroids: Centroids, sizes: np.ndarray
) -> DataFrame:
    """Compute cluster `counts` and `previous` and updated `shares` per start and wide level."""
    level_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            column(name).alias("level_value"),
            F.col(shares_col).alias("previous"),
        )
        for name, shares_col in zip(
            centroids.wide.names, centroids.share_names, strict=True
        )
    ]
    count_exprs = [
        f"sum(if(cluster_id = {index + 1}, _n, 0))" for index in range(sizes.shape[1])
    ]
    size = nested_literal(sizes.tolist(), "array<array<bigint>>")[F.col("_start")]

    def update_share(share: Column, cluster: Column) -> Column:
        return F.coalesce(F.try_divide(F.col("counts")[cluster], size[cluster]), share)

    return (
        assigned_df.select(
            "_start", "cluster_id", "_n", F.inline(F.array(*level_structs))
        )
        .groupBy("_start", "column_name", "level_value")
        .agg(
            F.array(*map(F.expr, count_exprs)).alias("counts"),
            F.sum("_n").alias("total"),
            F.first("previous").alias("previous"),
        )
        .withColumn("shares", F.transform("previous", update_share))
    )


@dataclass(frozen=True)
class KMeansFit:
    """The results of all random starts. Clusters come from the run with the lowest within-cluster
    sum of squares and are numbered from 1 by descending size, then by first row ID."""

    points: WeightedPoints
    starts: Sequence[KMeansRun]

    @property
    def best(self) -> KMeansRun:
        return min(self.starts, key=lambda run: sum(run.within_ss))

    @property
    def order(self) -> list[int]:
        """The indices into the arrays of `best`, ordered by cluster ID."""
        best = self.best
        return np.lexsort((best.first_row_ids, -best.sizes)).tolist()

    @property
    def numbers(self) -> list[int]:
        """The cluster ID for each index in the arrays of `best`."""
        return (np.argsort(self.order) + 1).tolist()

    @property
    def means(self) -> Centroids:
        """The cluster means, ordered by cluster ID."""
        return self.best.means.take(self.order)

    def label(self, df: DataFrame) -> DataFrame:
        """Add `cluster_id` to rows that were clustered."""
        cluster_ids = nested_literal(self.numbers, "array<int>")
        assigned_df = self.points.assign(df, self.best.centres).drop("squared_distance")
        return assigned_df.withColumn(
            "cluster_id", cluster_ids[F.col("cluster_id") - 1]
        )


def fit_kmeans(
    points: WeightedPoints, k: int, starts: int, iterations: int, seed: int
) -> KMeansFit:
    """Fit `k` non-empty clusters. Raise `ValueError` if there are fewer than `k` distinct points."""
    initial_centroids = points.random(k, starts, seed)
    return KMeansFit(
        points, points.refine(initial_centroids, iterations, allow_empty=False)
    )
