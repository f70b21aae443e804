import math
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest

from creditroll.frames import create_local_df
from creditroll.models import kmeans
from creditroll.models.centres import Centroids
from creditroll.models.kmeans import WeightedPoints, fit_kmeans
from creditroll.operators import joins
from creditroll.plans.segments import CATEGORIES, FEATURES, SegmentModel, write_segments
from creditroll.queries import segments, streams
from creditroll.queries.common_sql import FEED_ROWS_CTE
from creditroll.sources.commits import Table
from tests.support import brute_force
from tests.support.catalogues import credit, make_df
from tests.support.compare import assert_same_rows, collect_dicts, fetch_sql_rows


def words(spark, values):
    """Build a DataFrame with one row per string and one categorical column per character.

    Return the DataFrame and the names of its categorical columns.
    """
    columns = list("xyz"[: len(values[0])])
    schema = ", ".join(["row_id long", *[f"{column} string" for column in columns]])
    rows = [(row_id, *chars) for row_id, chars in enumerate(values)]
    return create_local_df(spark, rows, schema), columns


def group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in key_columns)].append(row)
    return groups


def test_kmeans_fits_three_equal_groups_into_two_clusters(spark):
    fit = fit_kmeans(
        WeightedPoints(*words(spark, list("abc" * 20))),
        k=2,
        starts=3,
        iterations=10,
        seed=1,
    )
    assert fit.best.sizes[fit.order].tolist() == [40, 20]
    assert (sum(fit.best.within_ss), fit.best.total_ss) == (20, 40)


def test_cluster_numbering_breaks_size_ties_by_first_row(spark):
    df, columns = words(spark, list("cabbac"))
    fit = fit_kmeans(WeightedPoints(df, columns), k=3, starts=2, iterations=10, seed=1)
    assert [row.cluster_id for row in sorted(fit.label(df).collect())] == [
        1,
        2,
        3,
        3,
        2,
        1,
    ]


def test_empty_cluster_keeps_its_centroid(spark):
    points = WeightedPoints(*words(spark, list("aab")))
    initial_centroids = Centroids(points.levels, np.array([[1.0, 0.0], [9.0, 9.0]]))
    (clustering,) = points.refine([initial_centroids], iterations=10)
    assert clustering.means.coordinates == pytest.approx(
        np.array([[2 / 3, 1 / 3], [9, 9]])
    )


def test_refine_stops_early_when_empty_clusters_are_disallowed(spark):
    points = WeightedPoints(*words(spark, ["bab", "aac", "bba", "abc", "aab", "aba"]))
    scaled_coordinates = [
        [3, 3, 6, 0, 0, 3, 3],
        [1, 1, 0, 2, 1, 0, 1],
        [4, 0, 2, 2, 2, 2, 0],
    ]
    initial_centroids = Centroids(points.levels, np.array(scaled_coordinates) / 4)
    assert not points.refine([initial_centroids], iterations=2)[0].sizes.all()
    (clustering,) = points.refine([initial_centroids], iterations=2, allow_empty=False)
    assert clustering.sizes.all() and clustering.iterations == 1


def test_fit_is_independent_of_partitioning(spark, many_partitions, monkeypatch):
    rng = np.random.default_rng(1)
    df, columns = words(
        spark, ["".join(rng.choice(list("aabcd"), 3)) for _ in range(300)]
    )
    baseline_fit = fit_kmeans(
        WeightedPoints(df, columns), k=4, starts=3, iterations=4, seed=1
    )
    monkeypatch.setattr(kmeans, "POINTS_PER_TASK", 5)
    repartitioned_fit = fit_kmeans(
        WeightedPoints(df.repartition(5), columns), k=4, starts=3, iterations=4, seed=1
    )
    for expected, actual in zip(
        baseline_fit.starts, repartitioned_fit.starts, strict=True
    ):
        assert np.array_equal(expected.level_counts, actual.level_counts)


@pytest.mark.parametrize("wide_levels, narrow", [(5, ["x", "z"]), (1, [])])
def test_fit_is_independent_of_high_cardinality_threshold(
    spark, monkeypatch, wide_levels, narrow
):
    rng = np.random.default_rng(2)
    column_values = list("aab"), list("aabcdefg"), list("abc")
    df, columns = words(
        spark, ["".join(map(rng.choice, column_values)) for _ in range(200)]
    )
    unseen_df, _ = words(spark, ["aab", "a?c", "???"])

    def fit_and_collect():
        fit = fit_kmeans(
            WeightedPoints(df, columns), k=3, starts=2, iterations=3, seed=1
        )
        metrics = [
            (start.within_ss, start.total_ss, start.iterations) for start in fit.starts
        ]
        centroids_df = fit.means.to_frame(spark)
        outputs = (
            fit.label(df),
            centroids_df,
            Centroids.from_frame(centroids_df, columns).assign(unseen_df),
        )
        return (
            list(fit.points.levels),
            metrics,
            [output_df.collect() for output_df in outputs],
        )

    _, expected_metrics, expected_outputs = fit_and_collect()
    monkeypatch.setattr("creditroll.models.centres.WIDE_LEVELS", wide_levels)
    collected_columns, metrics, outputs = fit_and_collect()
    assert (collected_columns, metrics) == (narrow, expected_metrics)
    for actual, expected in zip(outputs, expected_outputs, strict=True):
        assert_same_rows(actual, expected)


def test_empty_cluster_keeps_its_centroid_with_high_cardinality_column(
    spark, monkeypatch
):
    monkeypatch.setattr("creditroll.models.centres.WIDE_LEVELS", 1)
    df, columns = words(spark, list("aaab"))
    centroids_df = Centroids(
        {"x": ["a", "b"]}, np.array([[1.0, 0.0], [9.0, 9.0]])
    ).to_frame(spark)
    (clustering,) = WeightedPoints(df, columns).refine(
        [Centroids.from_frame(centroids_df, columns)], iterations=10
    )
    expected = [("x", "a", [0.75, 9.0]), ("x", "b", [0.25, 9.0])]
    assert_same_rows(clustering.means.to_frame(spark), expected)
    assert clustering.iterations == 2


def test_assigns_stream_to_centroids_too_large_to_broadcast(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("creditroll.models.centres.WIDE_LEVELS", 1)
    monkeypatch.setattr(joins, "size_in_bytes", lambda df: math.inf)
    df, columns = words(spark, list("abc"))
    df.write.parquet(f"{tmp_path}/in")
    stream_df = spark.readStream.schema(df.schema).parquet(f"{tmp_path}/in")
    writer = (
        WeightedPoints(df, columns)
        .first(2)
        .assign(stream_df)
        .writeStream.trigger(availableNow=True)
    )
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/log"
    ).awaitTermination()
    expected = [(0, "a", 1, 0.0), (1, "b", 2, 0.0), (2, "c", 1, 2.0)]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)


def test_segmentation_does_not_collect_high_cardinality_genres(spark, tmp_path):
    rows = [credit(i, genre=f"g{i}", country="AB"[i % 5 == 0]) for i in range(25_000)]
    labelled_df = write_segments(make_df(spark, rows), str(tmp_path), clusters=2)
    sizes_df = labelled_df.groupBy("cluster_id", "country").count()
    assert_same_rows(sizes_df, [(1, "A", 20_000), (2, "B", 5_000)])
    model = SegmentModel.load(spark, tmp_path / "model")
    assert (
        "genre" not in model.centres.levels
        and model.centres.wide.table.count() == 25_000
    )
    relabelled_df = model.label(make_df(spark, rows[:2])).select("row_id", "cluster_id")
    assert_same_rows(relabelled_df, [(0, 2), (1, 1)])


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_refinement_and_stream_labels_match_brute_force_lloyd(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = fetch_sql_rows(f"{segments.SEGMENT_FEATURES_SQL} ORDER BY row_id", data_dir)
    slots = brute_force.get_indicator_slots(rows, CATEGORIES)
    seed_rows = [group[0] for group in group_rows(rows, *CATEGORIES).values()][:10]
    labels, centroids = brute_force.run_lloyd(
        brute_force.indicator_matrix(rows, slots),
        brute_force.indicator_matrix(seed_rows, slots),
        10,
    )

    def attach_labels(rows, id_column, labels):
        pairs = zip(rows, labels.tolist(), strict=True)
        return [
            [row[column] for column in (id_column, *CATEGORIES)] + [label + 1]
            for row, label in pairs
        ]

    assert_same_rows(
        segments.segment_refinement(spark, data_dir),
        attach_labels(rows, "row_id", labels),
    )

    messages = fetch_sql_rows(
        f"""WITH {FEED_ROWS_CTE} SELECT *, person_name AS director_name FROM feed_rows
        WHERE credit_role = 'director' AND release_year >= 1970""",
        data_dir,
    )
    messages = [
        row for row in messages if all(row[column] is not None for column in FEATURES)
    ]
    for row in messages:
        for column in ("country", "director_name"):
            row[column] = row[column] if (column, row[column]) in slots else "Other"
    labels = brute_force.nearest(
        brute_force.indicator_matrix(messages, slots), centroids
    )
    expected = attach_labels(messages, "feed_id", labels)
    assert_same_rows(streams.stream_segment_labels(spark, data_dir), expected)


def test_refining_empty_catalogue_returns_no_rows(spark, empty_dir):
    assert segments.segment_refinement(spark, empty_dir).isEmpty()
    assert streams.stream_segment_labels(spark, empty_dir).isEmpty()


def test_too_few_distinct_combinations_raises_without_writing_output(spark, tmp_path):
    credits_df = make_df(
        spark, [credit(row_id, genre=str(row_id % 9)) for row_id in range(50)]
    )
    with pytest.raises(
        ValueError, match="at least 10 distinct combinations .* there are 9"
    ):
        write_segments(credits_df, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_rerun_replaces_all_outputs(spark, tmp_path):
    for n_rows in (30, 25):
        credits_df = make_df(
            spark, [credit(row_id, genre=str(row_id % 10)) for row_id in range(n_rows)]
        )
        labelled_df = write_segments(
            credits_df, str(tmp_path), profiled_clusters=range(1, 11)
        )
    assert labelled_df.count() == 25
    for table_name in ("sizes", "mean_ratings", "country_mix"):
        assert (
            sum(
                row.n_rows
                for row in Table(spark, tmp_path / table_name).latest().collect()
            )
            == 25
        )
    relabelled_df = SegmentModel.load(spark, tmp_path / "model").label(credits_df)
    assert_same_rows(relabelled_df.select(*labelled_df.columns), labelled_df)


@pytest.fixture(scope="module")
def labelled(spark, medium_dir):
    return collect_dicts(
        segments.segment_catalogue(spark, medium_dir).orderBy("row_id")
    )


@pytest.fixture(scope="module")
def slots(labelled):
    return brute_force.get_indicator_slots(labelled, CATEGORIES)


@pytest.fixture(scope="module")
def clusters(labelled, slots):
    """Map each cluster ID (1 to 10) to the one-hot encoded matrix of its rows."""
    groups = group_rows(labelled, "cluster_id")
    return {
        cluster_id: brute_force.indicator_matrix(groups[cluster_id,], slots)
        for cluster_id in range(1, 11)
    }


def test_segments_cover_all_feature_rows_and_are_numbered_by_descending_size(
    medium_dir, labelled, clusters
):
    features = [list(row.values())[:-1] for row in labelled]
    assert_same_rows(
        features, fetch_sql_rows(segments.SEGMENT_FEATURES_SQL, medium_dir)
    )
    sizes = [len(points) for points in clusters.values()]
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0


def test_segments_converge_with_lower_within_ss_than_baseline(
    medium_dir, labelled, slots, clusters
):
    centroids = np.array([points.mean(axis=0) for points in clusters.values()])
    matches_nearest = [
        brute_force.nearest(points, centroids) == n - 1
        for n, points in clusters.items()
    ]
    assert np.concatenate(matches_nearest).mean() > 0.99

    baseline_rows = fetch_sql_rows(
        f"{segments.NEAREST_CENTRE_LABELS_SQL} ORDER BY row_id", medium_dir
    )
    labels = np.array([row["cluster_id"] for row in baseline_rows])
    points = brute_force.indicator_matrix(labelled, slots)
    baseline_ss = sum(
        brute_force.sum_of_squares(points[labels == label]) for label in set(labels)
    )
    assert sum(map(brute_force.sum_of_squares, clusters.values())) < baseline_ss


def test_sizes_centroids_and_start_metrics_match_labelled_rows(
    spark, medium_dir, slots, clusters
):
    within_ss = {
        cluster_id: brute_force.sum_of_squares(points)
        for cluster_id, points in clusters.items()
    }
    assert_same_rows(
        segments.segment_sizes(spark, medium_dir),
        [
            (cluster_id, len(points), within_ss[cluster_id])
            for cluster_id, points in clusters.items()
        ],
    )
    assert_same_rows(
        segments.segment_centres(spark, medium_dir),
        [
            (cluster_id, *slot, proportion, len(points))
            for cluster_id, points in clusters.items()
            for slot, proportion in zip(
                slots, points.mean(axis=0).tolist(), strict=True
            )
        ],
    )

    starts = sorted(segments.segment_starts(spark, medium_dir).collect())
    best_start = min(starts, key=lambda start: start.within_ss)
    assert [start for start in starts if start.is_chosen] == [best_start]
    assert best_start.within_ss == pytest.approx(sum(within_ss.values()))
    all_points = np.vstack(list(clusters.values()))
    assert best_start.total_ss == pytest.approx(brute_force.sum_of_squares(all_points))
    assert len({start.within_ss for start in starts}) == 10


def test_mean_ratings_and_country_mix_match_labelled_rows(spark, medium_dir, labelled):
    rating_stats = [
        (cluster_id, len(rows), fmean(row["rating"] for row in rows))
        for (cluster_id,), rows in group_rows(labelled, "cluster_id").items()
    ]
    ranked = enumerate(sorted(rating_stats, key=lambda stats: -stats[2]), start=1)
    expected = [(*stats, rank) for rank, stats in ranked]
    assert_same_rows(segments.segment_mean_rating(spark, medium_dir), expected)

    profiled_rows = [
        row
        for row in labelled
        if row["cluster_id"] in (1, 4, 5) and row["country"] != "Other"
    ]
    sizes = Counter(row["cluster_id"] for row in profiled_rows)
    expected = [
        (cluster_id, country, len(rows), len(rows) / sizes[cluster_id])
        for (cluster_id, country), rows in group_rows(
            profiled_rows, "cluster_id", "country"
        ).items()
    ]
    assert_same_rows(segments.segment_country_mix(spark, medium_dir), expected)


def test_top_titles_are_deduplicated_per_segment(spark, medium_dir, labelled):
    titles = {
        row["row_id"]: row["title"]
        for row in fetch_sql_rows("FROM credits", medium_dir)
    }
    titled_rows = [
        {**row, "title": titles[row["row_id"]]}
        for row in labelled
        if titles[row["row_id"]]
    ]
    deduplicated_rows = [
        rows[0] for rows in group_rows(titled_rows, "cluster_id", "title").values()
    ]
    expected = [
        (cluster_id, rank, row["row_id"], row["title"], row["rating"])
        for (cluster_id,), rows in group_rows(deduplicated_rows, "cluster_id").items()
        for rank, row in enumerate(
            sorted(rows, key=lambda row: -row["rating"])[:3], start=1
        )
    ]
    assert_same_rows(segments.segment_top_titles(spark, medium_dir), expected)


def test_join_back_pairs_all_credits_with_identical_features(
    spark, medium_dir, labelled
):
    expected = [
        (left["row_id"], right["row_id"], *join_key, right["cluster_id"])
        for join_key, rows in group_rows(labelled, *FEATURES).items()
        if "Other" not in join_key
        for left in rows
        for right in rows
    ]
    assert_same_rows(segments.segment_join_back(spark, medium_dir), expected)
