import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from creditroll.frames import create_local_df
from creditroll.ml.feature import DesignMatrix
from creditroll.operators.design import DesignEncoder
from creditroll.operators.encoding import with_indicator_array
from creditroll.plans import feature_export, rating_model
from creditroll.plans.rating_model import SPEC
from creditroll.sources.tables import read_model_credits
from tests.support.compare import assert_same_rows, physical_plan
from tests.support.stops import stopped_before_rename

SCHEMA = "id long, y double, x double, `the.kind` string, flag boolean"
ROWS = [
    (
        n,
        2.0 * (n % 7) + 3 * (n % 3 == 1) - (n % 2),
        float(n % 7),
        "abc"[n % 3],
        n % 2 == 1,
    )
    for n in range(42)
]


def test_encoded_vectors_match_dense_design_matrix(spark, awkward_dir):
    df = rating_model.filter_usable_rows(read_model_credits(spark, awkward_dir))
    encoded_df = DesignEncoder.fit(df, SPEC.predictors).encode(df)
    actual = [
        (row.row_id, row.rating, row.features.toArray().tolist())
        for row in encoded_df.collect()
    ]
    assert_same_rows(rating_model.design_matrix(df), actual)
    assert "Python" not in physical_plan(encoded_df)


def test_high_cardinality_column_encodes_to_sparse_vectors_without_broadcast(spark):
    level = F.format_string(
        "%05d", F.when(F.col("id") < 25_000, F.col("id")).otherwise(7)
    )
    df = spark.range(40_000).select("id", level.alias("level"))
    encoded_df = DesignEncoder.fit(df, ["level"]).encode(df, broadcast_bytes=0)
    vector = F.unwrap_udt("features")
    actual = (
        encoded_df.select("level", vector["size"], vector["indices"])
        .toArrow()
        .to_pylist()
    )
    assert len(actual) == 40_000
    for level_value, size, indices in map(dict.values, actual):
        assert (size, indices) == (24_999, [int(level_value) - 1][: int(level_value)])


def test_mllib_fits_on_export_and_deliveries_reuse_saved_encoder(spark, tmp_path):
    incomplete_rows = [(50, None, 1.0, "d", True), (51, 1.0, math.nan, "e", True)]
    df = create_local_df(spark, ROWS + incomplete_rows, SCHEMA)
    matrix_path = tmp_path / "matrix [1]"
    feature_export.export_feature_matrix(df, "y", matrix_path, leave_out=["id"])
    exported_df = feature_export.read_feature_matrix(spark, matrix_path)
    model = LinearRegression(labelCol="y").fit(exported_df)
    assert (
        np.allclose(model.coefficients, [2, 3, 0, -1], atol=1e-6)
        and exported_df.count() == 42
    )
    positions = feature_export.load_encoder(spark, matrix_path).positions
    assert_same_rows(
        positions.select("level_value", "position"),
        [(None, 0), ("a", None), ("b", 1), ("c", 2), ("false", None), ("true", 3)],
    )

    new_rows = [
        (1, None, 0.0, "d", True),
        (2, 4.5, -1.5, "c", False),
        (3, 1.0, 1.0, None, True),
    ]
    delivery = create_local_df(spark, new_rows, SCHEMA)
    feature_export.export_delivery(
        delivery, "y", matrix_path, tmp_path / "late", "libsvm"
    )
    files = tmp_path.glob("late/current/rows/part-*")
    lines = [line for file in files for line in file.read_text().splitlines()]
    assert sorted(lines) == ["4.5 1:-1.5 3:1.0", "NaN 4:1.0"]


def test_interrupted_export_preserves_previous_matrix_and_encoder(spark, tmp_path):
    df = create_local_df(spark, ROWS, SCHEMA)
    feature_export.export_feature_matrix(df.select("y", "x"), "y", tmp_path)
    with stopped_before_rename(1):
        feature_export.export_feature_matrix(df.select("y", "x", "id"), "y", tmp_path)
    size = feature_export.read_feature_matrix(spark, tmp_path).first().features.size
    assert size == feature_export.load_encoder(spark, tmp_path).n_features == 1


@pytest.mark.parametrize(
    "names, error", [([], "at least one"), (["list"], "Nested columns")]
)
def test_fit_rejects_invalid_predictors(spark, names, error):
    with pytest.raises(ValueError, match=error):
        DesignEncoder.fit(create_local_df(spark, [], "list array<int>"), names)


def test_all_levels_vectors_match_dense_indicators(spark):
    columns = ["the.kind", "flag"]
    df = create_local_df(spark, ROWS, SCHEMA).withColumn(
        "flag", F.col("flag").cast("string")
    )
    dense_df = with_indicator_array(df, columns, "indicators")
    actual = (
        DesignMatrix(inputCols=columns, allLevels=True)
        .fit(df)
        .transform(dense_df)
        .collect()
    )
    assert len(actual) == len(ROWS)
    assert all(row.features.toArray().tolist() == row.indicators for row in actual)


@pytest.mark.parametrize("all_levels, broadcast_bytes", [(True, 2**20), (False, 0)])
def test_encode_decode_round_trip(spark, all_levels, broadcast_bytes):
    df = create_local_df(spark, [*ROWS, (50, 1.0, 1.0, None, True)], SCHEMA)
    encoder = DesignEncoder.fit(df, ["x", "the.kind"], all_levels)
    vectors = encoder.encode(df).select("id", "features", F.col("id").alias("_pairs"))
    decoded_df = encoder.decode(vectors, broadcast_bytes=broadcast_bytes).drop(
        "features"
    )
    expected = [(n, n, x, kind) for n, _, x, kind, _ in ROWS]
    assert_same_rows(decoded_df, [*expected, (50, 50, None, None)])


def test_decode_selects_first_level_with_highest_positive_score(spark):
    encoder = DesignEncoder.fit(
        create_local_df(spark, ROWS, SCHEMA), ["the.kind"], all_levels=True
    )
    cases = {
        (0.2, 0.4, 0.4): "b",
        (math.nan, -1, 0.1): "c",
        (0, -1, 0): None,
        (9, 9, 9): "a",
    }
    scores = [(Vectors.dense(values), level) for values, level in cases.items()]
    decoded_df = encoder.decode(
        spark.createDataFrame(scores, ["features", "expected"]).coalesce(1)
    )
    assert_same_rows(
        decoded_df.drop("features"), [(level, level) for level in cases.values()]
    )

    short_vector_df = spark.createDataFrame(
        [(Vectors.dense([1, 0]),)], ["features"]
    ).coalesce(1)
    with pytest.raises(PySparkException, match="have 3 positions"):
        encoder.decode(short_vector_df).collect()


def test_mllib_clusters_one_hot_export_and_centroids_decode_to_levels(spark, tmp_path):
    df = create_local_df(spark, ROWS, SCHEMA).drop("id", "x", "flag")
    feature_export.export_feature_matrix(df, "y", tmp_path, all_levels=True)
    model = KMeans(k=3, seed=1).fit(feature_export.read_feature_matrix(spark, tmp_path))
    centroids = [(Vectors.dense(centroid),) for centroid in model.clusterCenters()]
    vectors = spark.createDataFrame(centroids, ["features"]).coalesce(1)
    decoded_df = feature_export.load_encoder(spark, tmp_path).decode(vectors)
    assert_same_rows(decoded_df.drop("features"), [("a",), ("b",), ("c",)])
