"""Cluster centroids and row-to-centroid distances for one-hot encoded categorical columns.

Each row has one active indicator per column, so a distance costs one lookup per column regardless
of cardinality. Coordinates of low-cardinality (narrow) columns are embedded in the plan as
literals. Those of high-cardinality (wide) columns are joined from a lookup table, so cardinality is
unbounded. Both paths give the same distances.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from creditroll.frames import column, nested_literal, create_local_df
from creditroll.functions.arithmetic import stable_sum
from creditroll.functions.indicators import level_index
from creditroll.operators.encoding import Levels, indicator_slots
from creditroll.operators.joins import lookup_join
from creditroll.operators.ranking import top_rows_per_group

# Squared distances within this tolerance of the minimum are tied; the lowest cluster id is chosen.
DISTANCE_TIE_TOLERANCE = 1e-9

# Columns with at least this many levels are treated as high-cardinality (wide).
WIDE_LEVELS = 1_000

# Above this many centroids, the generated code is too large for the JVM to compile efficiently.
MAX_COMPILED_CENTRES = 12

# One row per level; `shares` holds that level's coordinate in each centroid.
SHARES_SCHEMA = "column_name string, level_value string, shares array<double>"


def collect_low_cardinality_levels(
    df: DataFrame, cols: Sequence[str]
) -> tuple[Levels, list[Row]]:
    """Collect the levels and rows of narrow columns from a DataFrame with one row per level."""
    rows_by_col = {name: [] for name in cols}
    ranked_df = top_rows_per_group(df, ["column_name"], ["level_value"], WIDE_LEVELS)
    for row in sorted(ranked_df.collect(), key=lambda row: row.place):
        rows_by_col[row.column_name].append(row)
    narrow_rows = {
        name: rows for name, rows in rows_by_col.items() if len(rows) < WIDE_LEVELS
    }
    levels = {
        name: [row.level_value for row in rows] for name, rows in narrow_rows.items()
    }
    return levels, [row for rows in narrow_rows.values() for row in rows]


def slot_columns(levels: Levels) -> dict[str, Column]:
    """Build each column's 1-based index (slot) into the one-hot vector; 0 for unseen values."""
    slot_exprs, offset = {}, 0
    for index, (name, values) in enumerate(levels.items()):
        position = F.nullif(level_index(column(name), values), F.lit(0))
        slot_exprs[f"_slot_{index}"] = F.coalesce(position + offset, F.lit(0))
        offset += len(values)
    return slot_exprs


def with_shares(
    df: DataFrame, shares_df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Left-join the `shares` for the i-th column's level as `_shares_<i>`; null if unmatched."""
    for index, name in enumerate(cols):
        lookup_df = shares_df.filter(F.col("column_name") == name).select(
            *by, "level_value", "shares"
        )
        df = lookup_join(
            df, lookup_df.toDF(*by, name, f"_shares_{index}"), [*by, name], "left"
        )
    return df


def with_distances(
    df: DataFrame, starts: Sequence[Centroids], run_index: Column
) -> DataFrame:
    """Add `_distances`, each row's squared distances to the centroids in `starts[run_index]`.

    The input must already have its slot and share columns. The array is padded with nulls to the
    size of the largest centroid set.
    """
    squared_norms = nested_literal(
        [centroids.squared_lengths for centroids in starts], "array<array<double>>"
    )
    terms = {"_lengths": F.coalesce(squared_norms[run_index], F.array())}
    offset = 0
    for index, values in enumerate(starts[0].levels.values()):
        slots = slice(offset, offset + len(values))
        lookup = [
            row for centroids in starts for row in centroids.distance_terms(slots)
        ]
        row = run_index * (len(values) + 1) + F.greatest(
            F.col(f"_slot_{index}") - offset, F.lit(0)
        )
        terms[f"_terms_{index}"], offset = (
            nested_literal(lookup, "array<array<double>>")[row],
            slots.stop,
        )
    narrow_terms = [f"get({name}, {{centre}})" for name in terms]
    wide_terms = [
        f"nvl(1 - 2 * get({name}, {{centre}}), 0)" for name in starts[0].share_names
    ]
    distances = F.expr(
        _per_centroid_sql(" + ".join(narrow_terms + wide_terms), max(map(len, starts)))
    )
    distances_df = df.withColumns(terms).withColumn(
        "_distances", distances.cast("array<double>")
    )
    return distances_df.drop(*terms)


def with_nearest_centroid(df: DataFrame, k: int) -> DataFrame:
    """Replace `_distances` (to at most `k` centroids) with `cluster_id` and `squared_distance`."""
    within_tolerance = (
        f"get(_distances, {{centre}}) <= _least + {DISTANCE_TIE_TOLERANCE}"
    )
    is_nearest = _per_centroid_sql(within_tolerance, max(k, 1))
    cluster_id = f"if(_least IS NULL, NULL, int(array_position({is_nearest}, true)))"
    # A generator stops predicate pushdown from inlining the distances into a `cluster_id` filter.
    nearest_sql = (
        f"inline(array(struct({cluster_id} AS cluster_id, _least AS squared_distance)))"
    )
    min_distance_df = df.withColumn("_least", F.array_min("_distances"))
    return min_distance_df.selectExpr("*", nearest_sql).drop("_distances", "_least")


def _per_centroid_sql(template: str, k: int) -> str:
    """Build a SQL array that evaluates `template` for each centroid index `{centre}`.

    For small `k` the array is unrolled so that Spark can use code generation. For large `k` it uses
    `transform`, which keeps the plan size constant.
    """
    if k > MAX_COMPILED_CENTRES:
        return f"transform(sequence(0, {k - 1}), _centre -> {template.format(centre='_centre')})"
    return f"array({', '.join(template.format(centre=index) for index in range(k))})"


@dataclass(frozen=True, eq=False)
class WideCentroidCoordinates:
    """Wide-column coordinates as a `SHARES_SCHEMA` table, with their squared norm per centroid."""

    names: Sequence[str]
    table: DataFrame
    squared_lengths: np.ndarray


@dataclass(frozen=True, eq=False)
class Centroids:
    """`coordinates` has one row per centroid and one column per slot of the narrow `levels`."""

    levels: Levels
    coordinates: np.ndarray
    wide: WideCentroidCoordinates | None = None

    def __len__(self) -> int:
        return len(self.coordinates)

    @property
    def share_names(self) -> list[str]:
        """Names of the columns that `with_shares` adds for these centroids."""
        return [
            f"_shares_{index}"
            for index in range(len(self.wide.names) if self.wide else 0)
        ]

    def take(self, indices: Sequence[int]) -> Centroids:
        """Return the centroids at `indices`, in the given order."""
        indices, wide = list(indices), self.wide
        if wide:
            shares = F.array(*[F.col("shares")[index] for index in indices])
            shares_df = wide.table.withColumn("shares", shares)
            wide = WideCentroidCoordinates(
                wide.names, shares_df, wide.squared_lengths[indices]
            )
        return Centroids(self.levels, self.coordinates[indices], wide)

    @property
    def squared_lengths(self) -> list[float]:
        """Squared L2 norm of each centroid."""
        squared_norms = np.ascontiguousarray(self.coordinates**2).sum(axis=1)
        return (
            squared_norms + self.wide.squared_lengths if self.wide else squared_norms
        ).tolist()

    def distance_terms(self, column_slots: slice) -> list[list[float]]:
        """Return a column's squared distance terms: a row for unseen values, then one per level."""
        return [
            [0.0] * len(self),
            *(1 - 2 * self.coordinates[:, column_slots].T).tolist(),
        ]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the nearest centroid's 1-based `cluster_id` and the `squared_distance` to it.

        Supports batch and streaming DataFrames. Unseen values are encoded as all zeros.
        """
        if self.wide:
            df = with_shares(df, self.wide.table, self.wide.names)
        slot_exprs = slot_columns(self.levels)
        distances_df = with_distances(df.withColumns(slot_exprs), [self], F.lit(0))
        return with_nearest_centroid(distances_df, len(self)).drop(
            *slot_exprs, *self.share_names
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return all coordinates as a DataFrame with `SHARES_SCHEMA`."""
        pairs = zip(
            indicator_slots(self.levels), self.coordinates.T.tolist(), strict=True
        )
        narrow_df = create_local_df(
            spark, [(*slot, shares) for slot, shares in pairs], SHARES_SCHEMA
        )
        return narrow_df.unionByName(self.wide.table) if self.wide else narrow_df

    @classmethod
    def from_frame(cls, df: DataFrame, cols: Sequence[str]) -> Centroids:
        """Rebuild the centroids for `cols` from the output of `to_frame`."""
        levels, rows = collect_low_cardinality_levels(df, cols)
        k, wide = len(rows[0].shares) if rows else 0, None
        if wide_cols := [name for name in cols if name not in levels]:
            wide_df = df.filter(F.col("column_name").isin(wide_cols))
            shares_df = wide_df.select(F.posexplode("shares").alias("centre", "share"))
            sums = sorted(
                shares_df.groupBy("centre")
                .agg(stable_sum(F.col("share") ** 2))
                .collect()
            )
            squared_norms = np.array(
                [squared_norm for _, squared_norm in sums], dtype=float
            )
            k = len(squared_norms)
            wide = WideCentroidCoordinates(wide_cols, wide_df, squared_norms)
        return cls(
            levels, np.array([row.shares for row in rows]).reshape(len(rows), k).T, wide
        )
