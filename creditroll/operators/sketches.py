"""Approximate data profiling. Tasks exchange fixed-size sketches instead of shuffling values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditroll.frames import column, columns, create_local_df
from creditroll.operators.cleaning import drop_incomplete_rows

# 2^15 HyperLogLog registers give a standard error of 0.6%.
REGISTER_BITS = 15

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

# A frequent-items sketch of this size has a count error of at most 0.022% of the total rows.
MAX_TRACKED_VALUES = 10_000


def approx_distinct_counts(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Estimate distinct counts per group and column, returning `column_name, approx_distinct`.

    Values are hashed first so that nulls and empty strings, which the sketch ignores, are counted.
    """
    estimates = [
        F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(column(name)), REGISTER_BITS)
        ).alias(name)
        for name in cols
    ]
    wide_df = df.groupBy(*columns(by)).agg(*estimates)
    return wide_df.unpivot(columns(by), columns(cols), "column_name", "approx_distinct")


def approx_quartiles(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Estimate quartiles per group and non-empty column: `column_name, n_values, q25, q50, q75`."""
    values = drop_incomplete_rows(
        df.unpivot(columns(by), columns(cols), "column_name", "value"), ["value"]
    )
    quartiles = F.percentile_approx("value", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return values.groupBy(*columns(by), "column_name").agg(
        F.count("*").alias("n_values"),
        quartiles[0].alias("q25"),
        quartiles[1].alias("q50"),
        quartiles[2].alias("q75"),
    )


def approx_most_frequent_values(df: DataFrame, input_col: str, k: int) -> DataFrame:
    """Estimate a column's `k` most frequent non-null strings as `place, level_value, n_rows`.

    The sketch only reports values whose count exceeds its error bound. If it reports fewer than `k`,
    the rest are tied within that bound, so the result is padded with some of them at a count of 1.
    """
    values = drop_incomplete_rows(df, [input_col]).select(
        column(input_col).alias("value")
    )
    sketch = F.call_function(
        "approx_top_k", F.col("value"), F.lit(k), F.lit(MAX_TRACKED_VALUES)
    )
    padding_df = values.groupBy(F.pmod(F.xxhash64("value"), F.lit(4 * k))).agg(
        F.min("value")
    )
    counts = {value: 1 for _, value in padding_df.collect()} | dict(
        values.agg(sketch).first()[0]
    )
    top_items = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:k]
    return create_local_df(
        df.sparkSession,
        [(rank, *item) for rank, item in enumerate(top_items, start=1)],
        "place int, level_value string, n_rows bigint",
    )
