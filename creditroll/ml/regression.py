"""Pipeline stage for the exact, prunable regression tree. Takes scalar columns, not vectors."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.ml import Estimator
from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame, SparkSession

from creditroll.frames import quote_identifier
from creditroll.ml.stages import Stage, TableModel, make_param
from creditroll.models.split_search import ALL_ROWS, SplitSearch, TreeSpec
from creditroll.models.tree import RegressionTree
from creditroll.models.tree_growth import DEFAULT_CP, grow_forests


class _TreeParams(Stage):
    labelCol = make_param("labelCol", "what to predict", TypeConverters.toString)
    categoryCols = make_param(
        "categoryCols", "text predictors", TypeConverters.toListString
    )
    numberCols = make_param(
        "numberCols", "numeric predictors", TypeConverters.toListString
    )
    predictionCol = make_param(
        "predictionCol", "the mean of a row's leaf", TypeConverters.toString
    )
    leafCol = make_param("leafCol", "the id of a row's leaf", TypeConverters.toString)
    cp = make_param(
        "cp", "the share of the error that a split must remove", TypeConverters.toFloat
    )
    maxDepth = make_param(
        "maxDepth", "the most tests above a leaf", TypeConverters.toInt
    )
    minLeafRows = make_param(
        "minLeafRows", "the fewest rows in a leaf", TypeConverters.toInt
    )
    minSplitRows = make_param(
        "minSplitRows", "the fewest rows to split", TypeConverters.toInt
    )
    DEFAULTS = {
        "labelCol": "label",
        "categoryCols": [],
        "numberCols": [],
        "predictionCol": "prediction",
        "leafCol": "leaf_id",
        "cp": DEFAULT_CP,
        "maxDepth": TreeSpec.greatest_depth,
        "minLeafRows": TreeSpec.least_rows_per_leaf,
        "minSplitRows": TreeSpec.least_rows_to_split,
    }


class TreeRegressor(_TreeParams, Estimator):
    """Fits the same tree as `fit_tree`, skipping rows with missing values."""

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, TreeRegressorModel]]:
        """Fit one model per param map. `CrossValidator` calls this once per fold.

        Trees on the same columns share one pass over the data and are grown together. Models that
        differ only in `cp` are pruned from the same tree.
        """
        estimators = [self.copy(param_map) for param_map in paramMaps]
        specs = [est._spec() for est in estimators]
        specs_by_columns = defaultdict(list)
        trees = {}
        for spec in dict.fromkeys(specs):
            specs_by_columns[spec.target, spec.categories, spec.numbers].append(spec)
        min_cp = min((est["cp"] for est in estimators), default=0)
        for group in specs_by_columns.values():
            forests = grow_forests(
                SplitSearch(dataset, group[0]), group, lambda tree: min_cp
            )
            trees |= {
                spec: forest[ALL_ROWS]
                for spec, forest in zip(group, forests, strict=True)
            }

        models = [est._copyValues(TreeRegressorModel()) for est in estimators]
        for model, spec in zip(models, specs, strict=True):
            model.tree = trees[spec].pruned(model["cp"])
        return enumerate(models)

    def _fit(self, dataset: DataFrame) -> TreeRegressorModel:
        return next(self.fitMultiple(dataset, [{}]))[1]

    def _spec(self) -> TreeSpec:
        predictors = tuple(self["categoryCols"]), tuple(self["numberCols"])
        limits = self["minSplitRows"], self["minLeafRows"], self["maxDepth"]
        return TreeSpec(self["labelCol"], *predictors, *limits)


class TreeRegressorModel(_TreeParams, TableModel):
    """Adds leaf id and prediction columns. A split condition on a null is treated as false."""

    tree: RegressionTree

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.tree.predict(dataset, self["leafCol"], self["predictionCol"])

    def statement(self) -> str:
        leaf_id_sql, prediction_sql = self.tree.outcome_sql("_leaf_no")
        return (
            f"SELECT * EXCEPT (_leaf_no), {leaf_id_sql} AS {quote_identifier(self['leafCol'])}, "
            f"{prediction_sql} AS {quote_identifier(self['predictionCol'])} "
            f"FROM (SELECT *, {self.tree.leaf_sql()} AS _leaf_no FROM __THIS__)"
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return self.tree.to_frame(spark)

    def restore(self, df: DataFrame) -> None:
        self.tree = RegressionTree.from_rows(df.collect())
