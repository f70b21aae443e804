"""Select the number of catalogue segments by silhouette score."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditroll.frames import create_local_df
from creditroll.functions.arithmetic import stable_sum
from creditroll.models.kmeans import KMeansFit, WeightedPoints
from creditroll.models.kmeans_selection import (
    fit_kmeans_for_each_k,
    compute_silhouette_scores,
)
from creditroll.plans import segments
from creditroll.scratch import materialize
from creditroll.sources.commits import Table

CLUSTER_COUNTS = range(2, 21)

_SCORE_FIELDS = "within_ss double, mean_silhouette double, is_chosen boolean"
CANDIDATE_SCHEMA = (
    "n_clusters int, country string, genre string, director_name string, n_rows bigint, "
    f"cluster_id int, {_SCORE_FIELDS}"
)


def choose_segment_count(
    credits: DataFrame,
    out_dir: str,
    k_values: Sequence[int] = CLUSTER_COUNTS,
    starts: int = segments.STARTS,
    seed: int = segments.SEED,
    first_year: int = segments.FIRST_YEAR,
    vocabulary_sizes: Mapping[str, int] = segments.VOCABULARY_SIZES,
) -> DataFrame:
    """Cluster an extract for each k and choose the smallest k with the best mean silhouette.

    Replaces two tables under `out_dir`: `labelled`, the rows with their segment for the chosen k,
    and `candidates`, which is returned. It has one row per k and combination of country, genre and
    director. Each k gives the same segments as in `write_segments`. Values of k above the number
    of combinations are skipped; if none remain, both tables are empty.
    """
    if min(k_values, default=0) < 2:
        raise ValueError("Give one or more counts, each of at least two clusters")
    spark = credits.sparkSession
    source = segments.SegmentInput.of(credits, (), first_year, vocabulary_sizes)
    points = source.points()
    if fits := fit_kmeans_for_each_k(
        points, k_values, starts, segments.ITERATIONS, seed
    ):
        candidates, best_fit = _compare_fits(points, fits)
        labelled = best_fit.label(source.features)
    else:
        candidates = create_local_df(spark, [], CANDIDATE_SCHEMA)
        labelled = source.features.withColumn("cluster_id", F.lit(1)).limit(0)
    Table(spark, f"{out_dir}/labelled").commit(labelled)
    table = Table(spark, f"{out_dir}/candidates")
    table.commit(candidates)
    return table.latest()


def _compare_fits(
    points: WeightedPoints, fits: Sequence[KMeansFit]
) -> tuple[DataFrame, KMeansFit]:
    """Return the `CANDIDATE_SCHEMA` rows and the best fit. Collects one score per fit."""
    silhouettes = materialize(compute_silhouette_scores(points, fits))
    weighted_mean = stable_sum(F.col("silhouette") * F.col("n_rows")) / F.sum("n_rows")
    means = dict(silhouettes.groupBy("n_clusters").agg(weighted_mean).collect())
    fits_by_k = {len(fit.best.sizes): fit for fit in fits}
    best_k = max(fits_by_k, key=means.get)
    rows = [
        (k, float(sum(f.best.within_ss)), means[k], k == best_k)
        for k, f in fits_by_k.items()
    ]
    scores = create_local_df(
        silhouettes.sparkSession, rows, f"n_clusters int, {_SCORE_FIELDS}"
    )
    return (
        silhouettes.drop("silhouette").join(F.broadcast(scores), "n_clusters"),
        fits_by_k[best_k],
    )
