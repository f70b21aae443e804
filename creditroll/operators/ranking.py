"""Ranking, top-k selection, group shares and period-over-period changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditroll.frames import column, columns
from creditroll.functions.arithmetic import to_decimal, exact_mean, percent_change


def group_means(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    mean_col: str,
    count_col: str,
    count_threshold: int = 0,
) -> DataFrame:
    """Compute the `exact_mean` and row count of groups with more than `count_threshold` rows."""
    means = df.groupBy(*columns(by)).agg(
        exact_mean(column(value_col)).alias(mean_col), F.count("*").alias(count_col)
    )
    return means.filter(column(count_col) > count_threshold)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "place"
) -> DataFrame:
    """Add a 1-based row number to a small DataFrame. Use `ordering.with_position` at scale."""
    return df.withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, output_col: str = "place"
) -> DataFrame:
    """Return the top `k` rows by `order_by`, numbered from 1. Each task emits at most `k` rows."""
    return with_row_number(df.orderBy(*order_by).limit(k), order_by, output_col)


def top_rows_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the top `k` rows of each group by `order_by`, numbered from 1.

    For `k` up to 1,000 Spark also limits before the shuffle, so a hot key sends `k` rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*columns(by)).orderBy(*order_by)
    )
    return df.withColumn(output_col, row_number).filter(column(output_col) <= k)


def top_by_average_rank(
    df: DataFrame, by: Sequence[str], score_col: str, k: int, output_col: str
) -> DataFrame:
    """Return the rows of each group whose average rank by descending score is below `k + 1`.

    Tied rows get the mean of their positions: 9, 8, 7, 7 rank 1, 2, 3.5, 3.5. Any tie that reaches
    position `2k + 1` has an average rank of at least `k + 1`, so only the top `2k + 1` rows of each
    group need to be ranked.
    """
    order_by = [column(score_col).desc_nulls_last()]
    candidates = top_rows_per_group(df, by, order_by, 2 * k + 1, "_position")
    tie_window = Window.partitionBy(*columns(by)).orderBy(*order_by).rangeBetween(0, 0)
    ranked_df = candidates.withColumn(output_col, F.avg("_position").over(tie_window))
    return ranked_df.filter(column(output_col) < k + 1).drop("_position")


def with_level_order(
    df: DataFrame, category_col: str, score_col: str, output_col: str
) -> DataFrame:
    """Dense-rank the categories of a small DataFrame by descending mean score, then by name."""
    mean = to_decimal(
        F.avg(column(score_col)).over(Window.partitionBy(column(category_col)))
    )
    window = Window.orderBy(
        F.col("_mean").desc_nulls_last(), column(category_col).asc_nulls_last()
    )
    scored_df = df.withColumn("_mean", mean)
    return scored_df.withColumn(output_col, F.dense_rank().over(window)).drop("_mean")


def with_group_share(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's share of its group total. Intended for counts with few categories per group."""
    total = F.sum(column(value_col)).over(Window.partitionBy(*columns(by)))
    return df.withColumn(output_col, F.try_divide(column(value_col), total))


def with_period_change(
    df: DataFrame, by: Sequence[str], period_col: str, value_col: str
) -> DataFrame:
    """Compare each period of a time series with the previous available period, skipping gaps.

    Adds `previous_period`, `previous_value`, `percent_change` and `is_growth`.
    """
    window = Window.partitionBy(*columns(by)).orderBy(column(period_col))
    previous = F.lag(column(value_col)).over(window)
    return (
        df.withColumns(
            {
                "previous_period": F.lag(column(period_col)).over(window),
                "previous_value": previous,
            }
        )
        .withColumn(
            "percent_change", percent_change(column(value_col), F.col("previous_value"))
        )
        .withColumn("is_growth", F.col("percent_change") > 0)
    )
