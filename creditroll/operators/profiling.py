"""Column-level data profiling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditroll.frames import column, columns, create_local_df
from creditroll.functions.labels import MISSING_TEXT
from creditroll.operators.cleaning import deduplicate_and_select
from creditroll.operators.joins import null_safe_join, possible_matches
from creditroll.operators.ordering import with_position
from creditroll.scratch import materialize


def _aggregate_and_unpivot(
    df: DataFrame, agg_exprs: Mapping[str, Column], value_col: str
) -> DataFrame:
    wide_df = df.agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    return wide_df.unpivot([], columns(agg_exprs), "column_name", value_col)


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count the nulls in each of `cols` in one pass, returning `column_name, n_missing`."""
    count_exprs = {name: F.count_if(column(name).isNull()) for name in cols}
    return _aggregate_and_unpivot(df, count_exprs, "n_missing")


def _stacked_values(df: DataFrame, cols: Sequence[str]) -> Column:
    """Unpivot `cols` into rows holding the column `position` and one value field per data type.

    Multiple `count_distinct` calls would shuffle each value in a wider row, with a field per column.
    """
    dtypes = dict(df.dtypes)
    distinct_types = sorted({dtypes[name] for name in cols})
    structs = [
        F.struct(
            F.lit(position).alias("position"),
            *[
                (
                    column(name) if dtypes[name] == dtype else F.lit(None).cast(dtype)
                ).alias(f"v{i}")
                for i, dtype in enumerate(distinct_types)
            ],
        )
        for position, name in enumerate(cols)
    ]
    return F.inline(F.array(*structs))


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return exact distinct counts as `column_name, n_distinct`. Null counts as one value."""
    distinct_df = df.select(_stacked_values(df, cols)).distinct()
    count_exprs = {
        name: F.count_if(F.col("position") == index) for index, name in enumerate(cols)
    }
    return _aggregate_and_unpivot(distinct_df, count_exprs, "n_distinct")


def glance(
    df: DataFrame,
    among: DataFrame | None = None,
    row_id: str = "row_id",
    leading: int = 5,
) -> DataFrame:
    """Return each column's position, data type, row count and first `leading` values as strings.

    If `among` is given, only rows whose IDs appear in it are profiled.
    """
    ids = (df if among is None else among).select(column(row_id).alias("id"))
    # Fetch the first IDs and the count in one query so they reuse any shuffle upstream of `ids`.
    first_ids_df = ids.orderBy("id").limit(leading).agg(F.collect_list("id"))
    first_ids, row_count = first_ids_df.withColumn(
        "total", ids.agg(F.count("id")).scalar()
    ).first()
    head = sorted(
        df.filter(column(row_id).isin(first_ids)).collect(), key=itemgetter(row_id)
    )
    fields = [(name, data_type) for name, data_type in df.dtypes if name != row_id]
    return create_local_df(
        df.sparkSession,
        [
            (
                name,
                column_no,
                data_type,
                row_count,
                [_as_text(row[name]) for row in head],
            )
            for column_no, (name, data_type) in enumerate(fields, start=1)
        ],
        "column_name string, column_no int, data_type string, n_rows bigint, "
        "leading_values array<string>",
    )


def _as_text(value: object) -> str:
    if value is None:
        return MISSING_TEXT
    if isinstance(value, float):
        return np.format_float_positional(value, trim="0")
    return str(value)


def values_by_first_appearance(
    df: DataFrame, cols: Sequence[str], row_id: str = "row_id"
) -> DataFrame:
    """Return each column's distinct values, including null, numbered by first occurrence."""
    first_occurrences = (
        df.unpivot([column(row_id)], columns(cols), "column_name", "level_value")
        .groupBy("column_name", "level_value")
        .agg(F.min(column(row_id)).alias("first_row_id"))
    )
    numbered_df = with_position(
        first_occurrences, ["column_name", "first_row_id"], "position"
    )
    start_per_column = numbered_df.groupBy("column_name").agg(
        F.min("position").alias("start")
    )
    return numbered_df.join(F.broadcast(start_per_column), "column_name").select(
        "column_name",
        (F.col("position") - F.col("start") + 1).alias("place"),
        "level_value",
        "first_row_id",
    )


def find_key_conflicts(
    df: DataFrame, key: str, attributes: Mapping[str, str], row_id: str = "row_id"
) -> DataFrame:
    """Find keys with more than one distinct non-null value for any attribute.

    Returns the key, `first_row_id`, the distinct row count `n_rows`, and each attribute's distinct
    count under its alias in `attributes`. Full-row deduplication is the expensive step, so it runs
    last and, where possible, only on the conflicting keys.
    """
    distinct_df = df.select(*columns([key, *attributes])).distinct()
    values = distinct_df.select(
        column(key), _stacked_values(df, list(attributes))
    ).distinct()
    has_value = F.greatest(F.lit(False), *map(F.isnotnull, values.columns[2:]))
    count_exprs = [
        F.count_if(F.col("position") == position).alias(name)
        for position, name in enumerate(attributes.values())
    ]
    counts = values.filter(has_value).groupBy(column(key)).agg(*count_exprs)
    conflicts = materialize(
        counts.filter(F.array_max(F.array(*columns(attributes.values()))) > 1)
    )

    deduped_df = deduplicate_and_select(
        possible_matches(df, conflicts, [key]), [column(key)], row_id
    )
    key_stats = deduped_df.groupBy(column(key)).agg(
        F.min(column(row_id)).alias("first_row_id"), F.count("*").alias("n_rows")
    )
    return null_safe_join(key_stats, conflicts, [key])
