"""Row-level and aggregate regression error metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditroll.frames import column, columns
from creditroll.functions.arithmetic import stable_sum


def with_errors(
    df: DataFrame, label_col: str, prediction_col: str = "prediction"
) -> DataFrame:
    """Add `residual` (actual minus predicted), `abs_error` and `squared_error`."""
    residual = column(label_col) - column(prediction_col)
    return df.withColumns(
        {
            "residual": residual,
            "abs_error": F.abs(residual),
            "squared_error": residual * residual,
        }
    )


def error_metrics(
    df: DataFrame,
    label_col: str,
    prediction_col: str = "prediction",
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute `n_rows, mae, mse, rmse` per group, ignoring rows with a null label or prediction.

    Hyperparameter tuning compares these metrics for equality, so they must not depend on row order.
    Rows are pre-aggregated by error to reduce the input to the slower, order-independent sum.
    """
    error, n = F.col("_error"), F.col("_n")
    error_counts = df.groupBy(
        *columns(by), F.abs(column(label_col) - column(prediction_col)).alias("_error")
    ).agg(F.sum(column(weight) if weight else F.lit(1)).alias("_n"))
    n_rows = F.sum(F.when(error.isNotNull(), n))
    return (
        error_counts.groupBy(*columns(by))
        .agg(
            F.coalesce(n_rows, F.lit(0)).alias("n_rows"),
            (stable_sum(error * n) / n_rows).alias("mae"),
            (stable_sum(error * error * n) / n_rows).alias("mse"),
        )
        .withColumn("rmse", F.sqrt("mse"))
    )
