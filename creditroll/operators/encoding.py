"""Categorical encoding: vocabularies, rare-category lumping, one-hot encoding and decoding.

A vocabulary holds a column's most frequent values, which lumping preserves. A column's levels are
all of its distinct values, sorted by code point. Both are mappings from column name to values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.frames import (
    column,
    columns,
    nested_literal,
    distinct_names,
    create_local_df,
)
from creditroll.functions.indicators import argmax_level, level_index, one_hot
from creditroll.functions.labels import (
    lump_categories,
    suffix_duplicate_names,
    sanitize_name,
)
from creditroll.operators.cleaning import drop_columns
from creditroll.operators.joins import lookup_join
from creditroll.operators.ordering import sort_order, with_position
from creditroll.operators.ranking import top_rows_per_group
from creditroll.scratch import materialize

Levels = Mapping[str, Sequence[str]]

# Collected levels are serialised with every task. `build_level_table` has no such limit.
MAX_LEVELS = 20_000


def most_frequent_values(
    df: DataFrame, sizes: Mapping[str, int], weight: str | None = None
) -> DataFrame:
    """Find each column's most frequent non-null values in one pass; the smaller value wins ties.

    `sizes` sets how many to keep per column. Returns `column_name, place, level_value, n_rows`.
    """
    weighted = df.withColumn("_weight", column(weight) if weight else F.lit(1))
    counts = (
        weighted.unpivot(["_weight"], columns(sizes), "column_name", "level_value")
        .filter(F.col("level_value").isNotNull())
        .groupBy("column_name", "level_value")
        .agg(F.sum("_weight").alias("n_rows"))
    )
    order = sort_order("-n_rows", "level_value")
    top_values = top_rows_per_group(counts, ["column_name"], order, max(sizes.values()))
    limit = nested_literal(dict(sizes), "map<string,int>")[F.col("column_name")]
    return top_values.filter(F.col("place") <= limit).select(
        "column_name", "place", "level_value", "n_rows"
    )


def fit_vocabularies(
    df: DataFrame, sizes: Mapping[str, int], weight: str | None = None
) -> Levels:
    """Collect `most_frequent_values` to the driver: at most `sum(sizes.values())` strings."""
    vocabularies = {name: [] for name in sizes}
    for row in sorted(most_frequent_values(df, sizes, weight).collect()):
        vocabularies[row.column_name].append(row.level_value)
    return vocabularies


def lump_rare_categories(df: DataFrame, vocabularies: Levels) -> DataFrame:
    """Replace each column's out-of-vocabulary values, including nulls, with `Other`."""
    return df.withColumns(
        {
            name: lump_categories(column(name), vocabulary)
            for name, vocabulary in vocabularies.items()
        }
    )


def fit_levels(
    df: DataFrame, names: Sequence[str], most_levels: int = MAX_LEVELS
) -> Levels:
    """Collect the levels of the named columns, or raise `ValueError` if there are too many."""
    level_rows = distinct_levels(df, names).take(most_levels + 1)
    if len(level_rows) > most_levels:
        raise ValueError(
            f"{', '.join(names)} have more than {most_levels} levels; lump them before encoding"
        )
    levels = {name: [] for name in names}
    for name, value in sorted(level_rows):
        levels[name].append(value)
    return levels


def distinct_levels(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return an unordered `column_name, level_value` table of the named columns' levels."""
    values = df.unpivot([], columns(names), "column_name", "level_value")
    return values.filter(F.col("level_value").isNotNull()).distinct()


def indicator_slots(levels: Levels) -> list[tuple[str, str]]:
    """Return the (column name, level) pair for each indicator, in indicator order."""
    return [(name, value) for name, values in levels.items() for value in values]


def build_level_table(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return `slot_no, column_name, level_value` in `indicator_slots` order, at any cardinality."""
    column_no = level_index(F.col("column_name"), names)
    levels = materialize(distinct_levels(df, names))
    indexed = with_position(levels, [column_no, "level_value"], "slot_no")
    return indexed.select(F.col("slot_no").cast("int"), "column_name", "level_value")


def with_indicator_names(level_table: DataFrame) -> DataFrame:
    """Add an `indicator_name` column to the output of `build_level_table`.

    Names can collide (`Sci Fi`, `Sci-Fi`), so they are suffixed and never parsed back into levels.
    """
    name = sanitize_name(F.concat("column_name", "level_value"))
    return level_table.withColumn(
        "indicator_name", suffix_duplicate_names(name, "slot_no")
    )


def with_indicator_array(
    df: DataFrame, names: Sequence[str], output_col: str
) -> DataFrame:
    """Add an `indicator_array` for the columns, joining their levels instead of collecting them."""
    level_table = build_level_table(df, names)
    slot_cols = [f"_slot_{index}" for index in range(len(names))]
    if not (n_slots := level_table.count()):
        return df.withColumn(output_col, F.array().cast("array<int>"))
    for input_col, slot_col in zip(names, slot_cols, strict=True):
        lookup = level_table.filter(F.col("column_name") == input_col).select(
            "level_value", "slot_no"
        )
        df = lookup_join(df, lookup.toDF(input_col, slot_col), [input_col], "left")
    zeros = F.array_repeat(F.lit(0), n_slots)
    active_slots = F.array(*slot_cols)
    indicators = F.transform(
        zeros, lambda _, i: F.array_position(active_slots, i + 1) > 0
    )
    return df.withColumn(output_col, indicators.cast("array<int>")).drop(*slot_cols)


def indicator_array(levels: Levels, drop_first: bool = False) -> Column:
    """One-hot encode a row as one array. `drop_first` omits first levels, for a design matrix."""
    start = 1 if drop_first else 0
    return F.concat(
        *[one_hot(column(name), values[start:]) for name, values in levels.items()]
    )


def with_decoded_array(df: DataFrame, array_col: str, levels: Levels) -> DataFrame:
    """Replace an `indicator_array` column with the categorical columns it encodes."""
    decoded, start = {}, 1
    for name, values in levels.items():
        decoded[name] = argmax_level(
            F.slice(column(array_col), start, len(values)), values
        )
        start += len(values)
    return df.withColumns(decoded).drop(array_col)


def with_indicator_columns(df: DataFrame, levels: Levels) -> DataFrame:
    """Replace each column in `levels` with one named 0/1 indicator column per level."""
    names = _indicator_names(df.sparkSession, levels)
    indicators = [
        column(name).eqNullSafe(value).cast("int")
        for name, value in indicator_slots(levels)
    ]
    passthrough_cols = [name for name in df.columns if name not in levels]
    return df.select(*columns(passthrough_cols), *indicators).toDF(
        *passthrough_cols, *names
    )


def with_decoded_columns(df: DataFrame, levels: Levels) -> DataFrame:
    """Restore the categorical columns encoded by `with_indicator_columns`."""
    names = _indicator_names(df.sparkSession, levels)
    packed = df.withColumn(
        "_indicators", F.array(*columns(names)).cast("array<double>")
    )
    return with_decoded_array(drop_columns(packed, names), "_indicators", levels)


def _indicator_names(spark: SparkSession, levels: Levels) -> list[str]:
    rows = [
        (slot_no, *slot)
        for slot_no, slot in enumerate(indicator_slots(levels), start=1)
    ]
    level_table = create_local_df(
        spark, rows, "slot_no int, column_name string, level_value string"
    )
    named_rows = sorted(with_indicator_names(level_table).collect())
    return distinct_names(row.indicator_name for row in named_rows)
