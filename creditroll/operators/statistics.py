"""Exact summary statistics and correlations.

Spark's `median` buffers a group's distinct values in one task's memory. This module computes
quantiles from cumulative frequencies instead, which stays distributed at any cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditroll.frames import column, columns
from creditroll.operators.cleaning import drop_incomplete_rows
from creditroll.operators.ordering import with_running_totals


def frequency_table(df: DataFrame, input_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each non-missing `value` of a column and its count `n`, per group."""
    value = column(input_col).cast("double").alias("value")
    return (
        drop_incomplete_rows(df, [input_col])
        .groupBy(*columns(by), value)
        .agg(F.count("*").alias("n"))
    )


def quantile(p: float) -> Column:
    """Build an aggregate expression for the p-quantile of a frequency table with running totals
    of `n`, interpolating linearly at position `1 + (n - 1) p`."""
    position = 1 + (F.col("n_total") - 1) * p
    lower = F.min(F.when(F.col("n_so_far") >= F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("n_so_far") >= F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def cumulative_frequencies(
    frequency_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Materialize a frequency table and add the running totals used by `summarise_frequencies`."""
    value, n = F.col("value"), F.col("n")
    weighted_df = frequency_df.withColumns(
        {
            "n_rows": n,
            "n": F.when(value.isNull(), 0).otherwise(n),
            "mass": F.coalesce(value * n, F.lit(0.0)),
        }
    )
    return with_running_totals(weighted_df, ["n", "mass"], ["value"], by)


def summarise_frequencies(
    cumulative_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute summary statistics per group from the output of `cumulative_frequencies`.

    Returns `n_rows, n_values, mean, sd, min, q25, median, q75, max`. A null `value` only counts
    towards `n_rows`. `sd` is the sample standard deviation (divisor n - 1).
    """
    value, n = F.col("value"), F.col("n")
    mean = F.try_divide("mass_total", "n_total")
    is_constant = F.min(value) == F.max(value)
    sum_of_squares = F.when(is_constant, 0.0).otherwise(F.sum(n * (value - mean) ** 2))
    return cumulative_df.groupBy(*columns(by)).agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(n), F.lit(0)).alias("n_values"),
        F.when(is_constant, F.min(value)).otherwise(F.max(mean)).alias("mean"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum(n) - 1)).alias("sd"),
        F.min(value).alias("min"),
        quantile(0.25).alias("q25"),
        quantile(0.5).alias("median"),
        quantile(0.75).alias("q75"),
        F.max(value).alias("max"),
    )


def summarise(df: DataFrame, input_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Summarise a column with `summarise_frequencies`. Groups with no values get null statistics."""
    value = F.nanvl(column(input_col).cast("double"), F.lit(None)).alias("value")
    frequency_df = df.groupBy(*columns(by), value).agg(F.count("*").alias("n"))
    return summarise_frequencies(cumulative_frequencies(frequency_df, by), by)


def correlation_matrix(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute Pearson correlations in one pass, excluding rows with a missing value in `cols`.

    Returns `col_a, col_b, n_rows, correlation` per group and ordered column pair. If either column
    is constant, the coefficient is null, even on the diagonal. `F.corr` would raise in that case.
    """
    values = [column(name).cast("double") for name in cols]
    has_variance = [F.min(value) < F.max(value) for value in values]
    coefficients = {(a, a): F.when(has_variance[a], 1.0) for a in range(len(cols))}
    for a, b in combinations(range(len(cols)), 2):
        stddev_product = F.stddev_samp(values[a]) * F.stddev_samp(values[b])
        pearson = F.try_divide(F.covar_samp(values[a], values[b]), stddev_product)
        clipped = F.when(F.abs(pearson) > 1, F.signum(pearson)).otherwise(pearson)
        coefficients[a, b] = F.when(has_variance[a] & has_variance[b], clipped)

    wide_df = (
        drop_incomplete_rows(df, cols)
        .groupBy(*columns(by))
        .agg(
            F.count("*").alias("n_rows"),
            *[value.alias(f"r_{a}_{b}") for (a, b), value in coefficients.items()],
        )
    )
    cells = [
        F.struct(
            F.lit(cols[a]).alias("col_a"),
            F.lit(cols[b]).alias("col_b"),
            "n_rows",
            F.col(f"r_{min(a, b)}_{max(a, b)}").alias("correlation"),
        )
        for a, b in product(range(len(cols)), repeat=2)
    ]
    return wide_df.select(*columns(by), F.inline(F.array(*cells)))
