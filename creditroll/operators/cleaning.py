"""Deduplicate rows, drop missing values and placeholders, and sanitise column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditroll.frames import (
    column,
    columns,
    distinct_names,
    create_local_df,
    require_columns,
    unique_column_name,
)
from creditroll.functions.fingerprints import fingerprint
from creditroll.functions.labels import sanitize_name
from creditroll.operators.bitmaps import to_bitmap_key, split_by_bitmap_filter
from creditroll.operators.joins import null_safe_join


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, so missing values have one representation."""
    double_cols = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns(
        {name: F.nanvl(column(name), F.lit(None)) for name in double_cols}
    )


def deduplicate_rows(df: DataFrame, row_id: str = "row_id") -> DataFrame:
    """Deduplicate on all columns except `row_id`, keeping the lowest id. Nulls compare equal."""
    value_cols = [name for name in df.columns if name != row_id]
    deduplicated = df.groupBy(*columns(value_cols)).agg(
        F.min(column(row_id)).alias(row_id)
    )
    return deduplicated.select(*columns(df.columns))


def deduplicate_wide_rows(df: DataFrame, row_id: str = "row_id") -> DataFrame:
    """Like `deduplicate_rows`, but scans a stored table three times to reduce the shuffle.

    Rows with a unique hash cannot be duplicates and skip the shuffle. The rest are compared.
    """
    row_hash = fingerprint(columns(name for name in df.columns if name != row_id))[0]
    duplicate_hashes = (
        df.groupBy(row_hash).count().filter(F.col("count") > 1).drop("count")
    )
    candidates, unique_rows = split_by_bitmap_filter(df, row_hash, duplicate_hashes)
    # Grouping normalises -0.0 to 0.0. Adding zero does the same for the rows that skip it.
    float_types = {
        name: dtype for name, dtype in df.dtypes if dtype in ("double", "float")
    }
    normalised = {
        name: column(name) + F.lit(0).cast(dtype) for name, dtype in float_types.items()
    }
    return deduplicate_rows(candidates, row_id).union(
        unique_rows.withColumns(normalised)
    )


def deduplicate_and_select(
    df: DataFrame, selected: Sequence[Column | str], row_id: str = "row_id"
) -> DataFrame:
    """Compute `deduplicate_rows(df).select(row_id, *selected)` with a much smaller shuffle.

    Deduplication needs every column, which prevents column pruning. Comparing rows by their
    `fingerprint` instead means that only the fingerprint and the output columns are shuffled.
    """
    value_cols = columns(name for name in df.columns if name != row_id)
    projected = df.select(column(row_id), *selected, *fingerprint(value_cols))
    return deduplicate_rows(projected, row_id).select(
        *columns(projected.columns[: 1 + len(selected)])
    )


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str] = ("row_id",)
) -> DataFrame:
    """Keep the first row for each key, ordered by `order`. Null is treated as a regular key.

    Spark plans this as a window group limit before and after the shuffle, so each task emits at
    most one row per key and hot keys cause no skew. Unlike `min_by` on a struct, it also lets
    unused columns be pruned from the scan.
    """
    # Sorting by a hash first avoids most comparisons of long keys.
    window = Window.partitionBy(F.xxhash64(*columns(keys)), *columns(keys)).orderBy(
        *order
    )
    ranked = df.withColumn("_arrival", F.row_number().over(window))
    return ranked.filter(F.col("_arrival") == 1).drop("_arrival")


def keep_first_per_key_wide(
    df: DataFrame, keys: Sequence[str], row_id: str = "row_id"
) -> DataFrame:
    """Like `keep_first_per_key` by `row_id`, but scans a stored table twice to reduce sorting.

    Each `keep_first_per_key` task sorts its entire input. This version first finds each key's
    lowest id from the key and id columns alone, then drops other rows with a bitmap filter.
    """
    first_ids = df.groupBy(*columns(keys)).agg(
        min_nulls_first(column(row_id)).alias(row_id)
    )
    bitmap_key = to_bitmap_key(df, row_id)
    candidates, _ = split_by_bitmap_filter(df, bitmap_key, first_ids.select(bitmap_key))
    return keep_first_per_key(candidates, keys, [column(row_id)])


def min_nulls_first(value: Column) -> Column:
    """Return the group minimum. Unlike `min`, the result is null if any value is null."""
    return F.when(~F.bool_or(value.isNull()), F.min(value))


def is_complete(df: DataFrame, names: Sequence[str]) -> Column:
    """Build a predicate for rows of `df` with no null or NaN in the named columns."""
    dtypes = dict(df.dtypes)
    condition = F.lit(True)
    for name in names:
        condition &= column(name).isNotNull()
        if dtypes.get(name) in ("double", "float"):
            condition &= ~F.isnan(column(name))
    return condition


def drop_incomplete_rows(
    df: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null or NaN in any named column (default: all columns).

    Equivalent to `dropna`, whose predicate is not pushed down to the scan.
    """
    return df.filter(is_complete(df, df.columns if names is None else names))


def drop_rows_with_value(
    df: DataFrame, value: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with the placeholder `value` in any named column (default: all string columns)."""
    if names is None:
        names = [name for name, data_type in df.dtypes if data_type == "string"]
    condition = F.lit(True)
    for name in names:
        condition &= ~column(name).eqNullSafe(value)
    return df.filter(condition)


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns. Unlike `df.drop`, raise an error if one does not exist."""
    require_columns(df, names)
    return df.drop(*names)


def sanitise_names(spark: SparkSession, names: Sequence[str]) -> list[str]:
    """Apply `sanitize_name` to each name, preserving order."""
    names_df = create_local_df(spark, enumerate(names), "position int, name string")
    return [
        row[1]
        for row in sorted(
            names_df.select("position", sanitize_name(names_df.name)).collect()
        )
    ]


def sanitise_column_names(df: DataFrame) -> DataFrame:
    """Rename every column with `sanitize_name`, adding a numeric suffix to any duplicates."""
    return df.toDF(*distinct_names(sanitise_names(df.sparkSession, df.columns)))


def with_unique_names(
    df: DataFrame, name: str, order: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Make the strings in column `name` unique per group: `a, a, a.1` becomes `a, a.2, a.1`.

    The first occurrence is unchanged, and duplicates get the next unused suffix (`.1`, `.2`, ...).
    Suffixed names with different stems cannot collide, so each duplicate's suffix depends only on
    the number of earlier occurrences and the suffixes already present in the input.
    """
    stem_col, suffixes_col, occurrence_col = (
        unique_column_name(df, base) for base in ("_stem", "_taken", "_repeat")
    )
    parts = [
        F.regexp_extract(column(name), r"(?s)\A(.*)\.([1-9][0-9]{0,17})\z", n)
        for n in (1, 2)
    ]
    used_suffixes = (
        df.filter(parts[1] != "")
        .groupBy(*columns(group_cols), parts[0].alias(stem_col))
        .agg(F.sort_array(F.collect_set(parts[1].try_cast("long"))).alias(suffixes_col))
    )
    occurrence = (
        F.row_number().over(
            Window.partitionBy(*columns([*group_cols, name])).orderBy(order)
        )
        - 1
    )
    keys = {**{group_col: group_col for group_col in group_cols}, name: stem_col}
    joined = null_safe_join(
        df.withColumn(occurrence_col, occurrence.cast("long")),
        used_suffixes,
        keys,
        "left",
    )
    suffix = F.aggregate(
        suffixes_col,
        F.col(occurrence_col),
        lambda acc, used: acc + (used <= acc).cast("long"),
    )
    suffixed = F.concat_ws(
        ".", column(name), F.coalesce(suffix, F.col(occurrence_col)).cast("string")
    )
    unique_name = F.when(F.col(occurrence_col) > 0, suffixed).otherwise(column(name))
    return joined.withColumn(name, unique_name).drop(suffixes_col, occurrence_col)
