"""Select the number of clusters using silhouette scores (Rousseeuw 1987) on the full dataset.

A point's mean squared distance to a cluster's rows equals its squared distance to the centroid plus
the cluster variance. Squared-distance silhouettes are therefore exact without pairwise distances.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditroll.frames import columns, nested_literal
from creditroll.models.kmeans import KMeansFit, WeightedPoints


def fit_kmeans_for_each_k(
    points: WeightedPoints,
    k_values: Iterable[int],
    n_init: int,
    max_iter: int,
    seed: int,
) -> list[KMeansFit]:
    """Return the `fit_kmeans` result for each k in ascending order, sharing passes across fits.

    Values of k greater than the number of distinct points are skipped.
    """
    valid_ks = sorted({k for k in k_values if k <= points.count})
    if not valid_ks:
        return []
    samples = points.random(valid_ks[-1], n_init, seed)
    initial_centroids = [
        centroids.take(range(k)) for k in valid_ks for centroids in samples
    ]
    runs = points.refine(initial_centroids, max_iter, allow_empty=False)
    return [
        KMeansFit(points, runs[i : i + n_init]) for i in range(0, len(runs), n_init)
    ]


def compute_silhouette_scores(
    points: WeightedPoints, fits: Sequence[KMeansFit]
) -> DataFrame:
    """Compute the silhouette score of each point under each fit.

    Returns `n_clusters`, the feature columns, `n_rows`, `cluster_id` and `silhouette`. Each fit
    must have at least two clusters. A row in a singleton cluster scores 0.
    """

    def lookup_by_fit(values: Sequence, data_type: str) -> Column:
        return nested_literal(values, f"array<{data_type}>")[F.col("clustering_no")]

    clusterings = [fit.best for fit in fits]
    cluster_idx = F.col("cluster_id") - 1
    sizes = lookup_by_fit([run.sizes.tolist() for run in clusterings], "array<bigint>")
    sse = lookup_by_fit(
        [list(map(float, run.within_ss)) for run in clusterings], "array<double>"
    )
    mean_distances = F.transform(
        sizes, lambda size, i: F.col("to_means")[i] + sse[i] / size
    )
    distances_df = points.distances_to_means(clusterings).withColumn(
        "to_rows", mean_distances
    )

    intra_dist = F.try_divide(
        F.col("to_rows")[cluster_idx] * sizes[cluster_idx], sizes[cluster_idx] - 1
    )
    nearest_dist = F.array_min(F.filter("to_rows", lambda _, i: i != cluster_idx))
    silhouette = F.try_divide(
        nearest_dist - intra_dist, F.greatest(intra_dist, nearest_dist)
    )
    scored_df = distances_df.withColumn(
        "silhouette", F.coalesce(silhouette, F.lit(0.0))
    )
    return scored_df.select(
        F.size(sizes).alias("n_clusters"),
        *columns(points.names),
        "n_rows",
        lookup_by_fit([fit.numbers for fit in fits], "array<int>")[cluster_idx].alias(
            "cluster_id"
        ),
        "silhouette",
    )
