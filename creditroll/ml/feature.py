"""Feature engineering stages: rare category lumping and sparse design matrix encoding."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame, SparkSession

from creditroll.frames import sql_literal, quote_identifier, sql_string_literal
from creditroll.functions.labels import OTHER
from creditroll.ml.stages import Stage, TableModel, make_param
from creditroll.operators.design import DesignEncoder
from creditroll.operators.encoding import fit_vocabularies, lump_rare_categories


class CategoryLumper(Stage, Estimator):
    """Learns the most frequent values of string columns, breaking ties lexicographically."""

    inputCols = make_param(
        "inputCols", "the columns to lump", TypeConverters.toListString
    )
    numValues = make_param(
        "numValues", "how many values each keeps", TypeConverters.toInt
    )
    DEFAULTS = {"numValues": 10}

    def _fit(self, dataset: DataFrame) -> CategoryLumperModel:
        vocab_sizes = dict.fromkeys(self["inputCols"], self["numValues"])
        return CategoryLumperModel(vocabularies=fit_vocabularies(dataset, vocab_sizes))


class CategoryLumperModel(Stage, Model):
    """Replaces nulls and out-of-vocabulary values with `Other`, overwriting the input columns."""

    vocabularies = make_param("vocabularies", "the values that each column keeps")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return lump_rare_categories(dataset, self["vocabularies"])

    def statement(self) -> str:
        vocabs = {
            quote_identifier(name): values
            for name, values in self["vocabularies"].items()
        }
        select_exprs = [
            f"if(array_contains({sql_literal(list(values), 'array<string>')}, {name}), "
            f"{name}, {sql_string_literal(OTHER)}) AS {name}"
            for name, values in vocabs.items()
        ]
        return f"SELECT * EXCEPT ({', '.join(vocabs)}), {', '.join(select_exprs)} FROM __THIS__"


class _DesignParams(Stage):
    inputCols = make_param(
        "inputCols", "numbers and categories", TypeConverters.toListString
    )
    outputCol = make_param("outputCol", "the sparse vector", TypeConverters.toString)
    unseenCol = make_param(
        "unseenCol", "the categories with a new value", TypeConverters.toString
    )
    allLevels = make_param(
        "allLevels", "one-hot, without a baseline", TypeConverters.toBoolean
    )
    DEFAULTS = {
        "outputCol": "features",
        "unseenCol": "unseen_columns",
        "allLevels": False,
    }


class DesignMatrix(_DesignParams, Estimator):
    """Fits a `DesignEncoder`. Unlike `RFormula`, it collects no levels, so any cardinality works."""

    def _fit(self, dataset: DataFrame) -> DesignMatrixModel:
        model = self._copyValues(DesignMatrixModel())
        model.encoder = DesignEncoder.fit(dataset, self["inputCols"], self["allLevels"])
        return model


class DesignMatrixModel(_DesignParams, TableModel):
    encoder: DesignEncoder

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.encoder.encode(dataset, self["outputCol"], self["unseenCol"])

    def to_table(self, spark: SparkSession) -> DataFrame:
        return self.encoder.positions

    def restore(self, df: DataFrame) -> None:
        self.encoder = DesignEncoder.of(df)
