"""Sparse design matrices: numeric columns pass through, and categorical ones are dummy-encoded.

Each row has at most one entry per predictor, regardless of cardinality. Levels are joined from a
lookup table, so the data collected to the driver does not grow with them. Rows are encoded as
`pyspark.ml` vectors, which are built and decoded in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, NumericType, StructField, StructType

from creditroll.frames import (
    column,
    columns,
    nested_literal,
    create_local_df,
    require_columns,
    unique_column_name,
)
from creditroll.operators.cleaning import is_complete
from creditroll.operators.joins import BROADCAST_BYTES, lookup_join, null_safe_join
from creditroll.operators.ordering import with_position
from creditroll.scratch import materialize

# Approximate overhead per level in a join hash table, excluding the string itself.
_BYTES_PER_LEVEL = 48


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse `pyspark.ml` vector from ascending `indices` and their `values`."""
    # Spark cannot cast to VectorUDT, but it can parse one from the JSON of the underlying struct.
    fields = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(fields.alias("vector"))), schema)["vector"]


class Predictor(NamedTuple):
    name: str
    is_number: bool
    first_position: int | None
    n_positions: int
    level_bytes: int

    def owns(self, pair: Column) -> Column:
        """Check whether a vector entry's `position` falls in this predictor's range."""
        return (pair["position"] - F.lit(self.first_position)).between(
            0, self.n_positions - 1
        )


@dataclass(frozen=True)
class DesignEncoder:
    """Feature vector encoder. `positions` holds all fitted state, with one row per numeric
    predictor and per level: `column_no, column_name, is_number, level_value, position`.

    Positions are 0-based and ordered by predictor, then by level in code point order. A baseline
    level has a null position.
    """

    positions: DataFrame
    predictors: Sequence[Predictor]

    @classmethod
    def fit(
        cls, df: DataFrame, names: Sequence[str], all_levels: bool = False
    ) -> DesignEncoder:
        """Fit the categorical levels on the rows with no missing predictors.

        Non-numeric columns are cast to string and treated as categorical. The first level is
        dropped as the baseline, as regression requires. `all_levels` gives full one-hot encoding
        instead, which makes all levels equidistant, as clustering requires.
        """
        require_columns(df, names)
        types = {name: df.schema[name].dataType for name in names}
        if nested := [
            name for name in names if not isinstance(types[name], AtomicType)
        ]:
            raise ValueError(
                f"Nested columns cannot be predictors: {', '.join(nested)}"
            )
        if not names:
            raise ValueError("A design matrix needs at least one predictor")
        is_numeric = [isinstance(types[name], NumericType) for name in names]
        column_info = create_local_df(
            df.sparkSession,
            zip(range(len(names)), names, is_numeric, strict=True),
            "column_no int, column_name string, is_number boolean",
        )
        categorical_cols = [
            F.lit(None) if is_numeric[i] else column(name)
            for i, name in enumerate(names)
        ]
        levels = _index_levels(df.filter(is_complete(df, names)), categorical_cols)

        counts = dict(levels.groupBy("column_no").count().collect())
        n_levels = [counts.get(i, 0) for i in range(len(names))]
        n_dropped = 0 if all_levels else 1
        widths = [
            1 if is_numeric[i] else max(n - n_dropped, 0)
            for i, n in enumerate(n_levels)
        ]
        if sum(widths) >= 2**31:
            raise ValueError(
                f"A vector cannot have {sum(widths)} positions; lump rare levels"
            )
        start, level_offset = (
            nested_literal([0, *accumulate(sizes)], "array<long>")[F.col("column_no")]
            for sizes in (widths, n_levels)
        )
        rank = F.col("place") - level_offset - n_dropped
        position = (
            F.when(F.col("is_number"), start)
            .when(rank > 0, start + rank - 1)
            .cast("int")
        )
        table = levels.join(F.broadcast(column_info), "column_no").unionByName(
            column_info.filter(~F.col("column_no").isin(list(counts))),
            allowMissingColumns=True,
        )
        return cls.of(
            table.select(
                *column_info.columns, "level_value", position.alias("position")
            )
        )

    @classmethod
    def of(cls, positions: DataFrame) -> DesignEncoder:
        """Build an encoder from a `positions` table, collecting one row per predictor."""
        size = F.coalesce(F.octet_length("level_value"), F.lit(0)) + _BYTES_PER_LEVEL
        summaries = positions.groupBy("column_no", "column_name", "is_number").agg(
            F.min("position"), F.count("position"), F.sum(size)
        )
        return cls(
            positions, [Predictor(*row[1:]) for row in sorted(summaries.collect())]
        )

    @property
    def names(self) -> list[str]:
        return [predictor.name for predictor in self.predictors]

    @property
    def n_features(self) -> int:
        return sum(predictor.n_positions for predictor in self.predictors)

    def encode(
        self,
        df: DataFrame,
        features_col: str = "features",
        unseen_col: str = "unseen_columns",
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> DataFrame:
        """Add a sparse feature vector and an array naming the columns with unseen levels.

        An unseen level sets no vector entry. Both outputs are null if a predictor is missing.
        """
        require_columns(df, self.names)
        joined, pairs, unseen_exprs = df, [], []
        for name, is_numeric, first_position, _, level_bytes in self.predictors:
            position = F.lit(first_position)
            entry = column(name).cast("double")
            if not is_numeric:
                join_key = unique_column_name(joined, "_text")
                level_col = unique_column_name(joined, f"_level_{len(pairs)}")
                levels = self.positions.filter(F.col("column_name") == name)
                levels = levels.select("level_value", F.struct("position")).toDF(
                    join_key, level_col
                )
                joined = joined.withColumn(join_key, column(name).cast("string"))
                joined = _join_levels(
                    joined, levels, join_key, level_bytes, broadcast_bytes
                )
                position = F.col(level_col)["position"]
                entry = F.lit(1.0)
                unseen_exprs.append(F.when(F.isnull(level_col), name))
            pair = F.struct(position.alias("position"), entry.alias("entry"))
            pairs.append(F.when(position.isNotNull() & (entry != 0), pair))

        name = unique_column_name(joined, "_pairs")
        has_all_predictors = is_complete(df, self.names)
        vector = sparse_vector(
            self.n_features, F.col(name)["position"], F.col(name)["entry"]
        )
        unseen_names = F.array_compact(F.array(*unseen_exprs).cast("array<string>"))
        metadata = {"ml_attr": {"num_attrs": self.n_features}}
        return joined.withColumn(name, F.array_compact(F.array(*pairs))).select(
            *columns(
                col_name
                for col_name in df.columns
                if col_name not in (features_col, unseen_col)
            ),
            F.when(has_all_predictors, vector).alias(features_col, metadata=metadata),
            F.when(has_all_predictors, unseen_names).alias(unseen_col),
        )

    def decode(
        self,
        df: DataFrame,
        features_col: str = "features",
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> DataFrame:
        """Decode sparse or dense vectors, adding the predictors as double and string columns.

        A categorical predictor takes the level with the largest positive entry (the first on ties),
        so scores and cluster centres decode like indicators. With no positive entry it takes its
        baseline, or else null. Null vectors give nulls; a size other than `n_features` is an error.
        """
        pairs_col = unique_column_name(df, "_pairs")
        has_vector = column(features_col).isNotNull()
        joined = df.withColumn(pairs_col, _pairs(column(features_col), self.n_features))
        decoded = {}
        for predictor in self.predictors:
            predictor_pairs = F.filter(pairs_col, predictor.owns)
            if predictor.is_number:
                value = F.coalesce(F.get(predictor_pairs, 0)["entry"], F.lit(0.0))
            else:
                join_key = unique_column_name(joined, "_place")
                level_col = unique_column_name(joined, f"_text_{len(decoded)}")
                levels = self.positions.filter(F.col("column_name") == predictor.name)
                levels = levels.select("position", "level_value").toDF(
                    join_key, level_col
                )
                joined = joined.withColumn(join_key, _argmax_position(predictor_pairs))
                joined = _join_levels(
                    joined, levels, join_key, predictor.level_bytes, broadcast_bytes
                )
                value = F.col(level_col)
            decoded[predictor.name] = F.when(has_vector, value).alias(predictor.name)
        passthrough_cols = columns(
            col_name for col_name in df.columns if col_name not in decoded
        )
        return joined.select(*passthrough_cols, *decoded.values())


def _join_levels(
    df: DataFrame,
    levels: DataFrame,
    join_key: str,
    level_bytes: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Left join `levels`, broadcasting it if small enough, and drop the join key."""
    if level_bytes <= broadcast_bytes:
        return null_safe_join(df, F.broadcast(levels), [join_key], "left").drop(
            join_key
        )
    return lookup_join(df, levels, [join_key], "left", broadcast_bytes).drop(join_key)


def _pairs(vector: Column, size: int) -> Column:
    """Return a vector's stored values as `position, entry` structs, validating its size."""
    fields = F.unwrap_udt(vector)

    def to_pair(entry: Column, index: Column) -> Column:
        position = F.coalesce(F.get(fields["indices"], index), index)
        return F.struct(position.alias("position"), entry.alias("entry"))

    has_wrong_size = F.coalesce(fields["size"], F.array_size(fields["values"])) != size
    size_error = F.raise_error(f"The encoder's vectors have {size} positions")
    return F.when(has_wrong_size, size_error).otherwise(
        F.transform(fields["values"], to_pair)
    )


def _argmax_position(pairs: Column) -> Column:
    positive = F.filter(pairs, lambda pair: F.nanvl(pair["entry"], F.lit(0.0)) > 0)
    sort_keys = F.transform(
        positive, lambda pair: F.array(-pair["entry"], pair["position"])
    )
    return F.array_min(sort_keys)[1].cast("int")


def _index_levels(df: DataFrame, values: Sequence[Column]) -> DataFrame:
    """Index distinct non-null values by column, then value: `column_no, level_value, place`."""
    strings = F.array(*[value.cast("string") for value in values])
    exploded = df.select(F.posexplode(strings).alias("column_no", "level_value"))
    return with_position(
        materialize(exploded.dropna().distinct()), ["column_no", "level_value"]
    )
