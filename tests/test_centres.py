from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditroll.frames import create_local_df
from creditroll.models.centres import (
    MAX_COMPILED_CENTRES,
    Centroids,
    slot_columns,
    with_distances,
    with_nearest_centroid,
)
from creditroll.operators.encoding import indicator_slots
from tests.support.compare import physical_plan

LEVELS = {"a": ["x", "y", "z"], "b": ["p", "q"]}


@pytest.fixture
def rows(spark):
    values = product([*LEVELS["a"], "unseen"], [*LEVELS["b"], None])
    return create_local_df(spark, values, "a string, b string").repartition(1)


def random_centres(k):
    return Centroids(
        LEVELS, np.random.default_rng(k).random((k, len(indicator_slots(LEVELS))))
    )


def assert_is_nearest(row, centroids):
    point = [row[name] == level for name, level in indicator_slots(LEVELS)]
    distances = ((centroids.coordinates - point) ** 2).sum(axis=1)
    assert row.cluster_id == distances.argmin() + 1
    assert row.squared_distance == pytest.approx(distances.min())


@pytest.mark.parametrize("k", [1, MAX_COMPILED_CENTRES, MAX_COMPILED_CENTRES + 1, 200])
def test_assign_matches_dense_distances_and_avoids_higher_order_functions_for_small_k(
    rows, k
):
    centroids = random_centres(k)
    assigned_df = centroids.assign(rows)
    assert assigned_df.columns == [*rows.columns, "cluster_id", "squared_distance"]
    assert ("lambdafunction" in physical_plan(assigned_df)) == (
        k > MAX_COMPILED_CENTRES
    )
    for row in assigned_df.collect():
        assert_is_nearest(row, centroids)


@pytest.mark.parametrize("most", [5, MAX_COMPILED_CENTRES + 1])
def test_each_row_uses_its_own_centroid_set_when_set_sizes_differ(rows, most):
    centroid_sets = [random_centres(k) for k in (2, most, 1)]
    exploded_df = rows.withColumns(slot_columns(LEVELS)).withColumn(
        "no", F.explode(F.lit([0, 1, 2]))
    )
    assignments = with_nearest_centroid(
        with_distances(exploded_df, centroid_sets, F.col("no")), most
    ).collect()
    assert len(assignments) == len(centroid_sets) * rows.count()
    for row in assignments:
        assert_is_nearest(row, centroid_sets[row.no])
