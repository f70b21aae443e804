"""Base classes for pipeline stages: keyword params, persistence and SQL export."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Mapping
from typing import Any, ClassVar

from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession

from creditroll.sources import storage


def make_param(name: str, doc: str, converter: Callable | None = None) -> Param:
    """Create a `Param`. Assign it to a class attribute of the same name on the stage."""
    return Param(Params._dummy(), name, doc, converter)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for pipeline stages that are persisted as their params."""

    DEFAULTS: ClassVar[Mapping[str, Any]] = {}

    def __init__(self, **values: Any):
        super().__init__()
        if unknown_params := [name for name in values if not self.hasParam(name)]:
            raise TypeError(
                f"{type(self).__name__} has no parameter {', '.join(unknown_params)}"
            )
        self._setDefault(**self.DEFAULTS)
        self._set(**values)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)

    def statement(self) -> str:
        """Return the `SQLTransformer` statement equivalent to this fitted stage."""
        raise ValueError(f"{type(self).__name__} cannot be stated in plain SQL")


class TableModel(Stage, Model):
    """Base class for models that are persisted as their params plus one Parquet table."""

    @abstractmethod
    def to_table(self, spark: SparkSession) -> DataFrame: ...

    @abstractmethod
    def restore(self, df: DataFrame) -> None:
        """Restore the model state from the output of `to_table`."""

    def write(self) -> DefaultParamsWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableReader(cls)


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.to_table(self.sparkSession).write.parquet(f"{path}/data")
        super().saveImpl(path)


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> TableModel:
        model = super().load(path)
        model.restore(
            self.sparkSession.read.parquet(storage.escape_glob(f"{path}/data"))
        )
        return model


def portable(pipeline: PipelineModel) -> PipelineModel:
    """Convert the pipeline's category lumping and tree stages to `SQLTransformer` stages.

    Once saved, it can be loaded by any Spark application, in any language, without this library.
    """
    return PipelineModel(
        [
            (
                SQLTransformer(statement=stage.statement())
                if isinstance(stage, Stage)
                else stage
            )
            for stage in pipeline.stages
        ]
    )
