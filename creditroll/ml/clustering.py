"""Pipeline stage for categorical k-means. Takes string columns rather than feature vectors."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame, SparkSession

from creditroll.ml.stages import Stage, TableModel, make_param
from creditroll.models.centres import Centroids
from creditroll.models.kmeans import WeightedPoints, fit_kmeans


class _KMeansParams(Stage):
    inputCols = make_param("inputCols", "the categories", TypeConverters.toListString)
    predictionCol = make_param(
        "predictionCol", "the nearest centre", TypeConverters.toString
    )
    k = make_param("k", "the number of clusters", TypeConverters.toInt)
    numStarts = make_param(
        "numStarts", "the number of random starts", TypeConverters.toInt
    )
    maxIter = make_param(
        "maxIter", "the most iterations of a start", TypeConverters.toInt
    )
    seed = make_param("seed", "decides the starts", TypeConverters.toInt)
    DEFAULTS = {
        "predictionCol": "cluster_id",
        "k": 10,
        "numStarts": 10,
        "maxIter": 10,
        "seed": 123,
    }


class CategoryKMeans(_KMeansParams, Estimator):
    """Runs `fit_kmeans` on complete rows. Clusters are numbered from 1 by descending size."""

    rowIdCol = make_param(
        "rowIdCol", "orders clusters of equal size", TypeConverters.toString
    )
    DEFAULTS = {**_KMeansParams.DEFAULTS, "rowIdCol": "row_id"}

    def _fit(self, dataset: DataFrame) -> CategoryKMeansModel:
        points = WeightedPoints(dataset, self["inputCols"], self["rowIdCol"])
        result = fit_kmeans(
            points, self["k"], self["numStarts"], self["maxIter"], self["seed"]
        )
        model = self._copyValues(CategoryKMeansModel())
        model.centres = result.means
        return model


class CategoryKMeansModel(_KMeansParams, TableModel):
    """Assigns each row to its nearest centroid and adds the `squared_distance` to it."""

    centres: Centroids

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.centres.assign(dataset).withColumnRenamed(
            "cluster_id", self["predictionCol"]
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return self.centres.to_frame(spark)

    def restore(self, df: DataFrame) -> None:
        self.centres = Centroids.from_frame(df, self["inputCols"])
