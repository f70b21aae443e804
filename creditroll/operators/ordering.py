"""Distributed row numbering and running totals for data too large for a single task.

Spark evaluates each window partition in one task. These operators range-partition the data,
process the partitions in parallel and then apply per-partition offsets. Range boundaries are
sampled and can change on recomputation, so the partitioned data is materialized before reuse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditroll.frames import column, columns, nested_literal
from creditroll.operators.joins import lookup_join, null_safe_join
from creditroll.scratch import materialize, write_scratch

# Up to this many rows, a plain window is faster than range partitioning.
MAX_WINDOW_ROWS = 50_000


def sort_order(*keys: str) -> list[Column]:
    """Build nulls-last sort expressions from column names. A `-` prefix means descending."""
    return [
        (
            column(key[1:]).desc_nulls_last()
            if key.startswith("-")
            else column(key).asc_nulls_last()
        )
        for key in keys
    ]


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "place"
) -> DataFrame:
    """Add a consecutive global row number starting at 1. `order_by` must not produce ties.

    Only per-partition statistics are collected to the driver.
    """
    partitioned_df = write_scratch(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (stats[-1][0] + 1 if stats else 0)
    next_position = 1
    for partition_id, min_id, row_count in stats:
        offsets[partition_id] = next_position - min_id
        next_position += row_count
    offset = nested_literal(offsets, "array<bigint>")[F.col("_range")]
    return partitioned_df.withColumn(output_col, F.col("_serial") + offset).drop(
        "_range", "_serial"
    )


def with_running_totals(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add an inclusive running total `<col>_so_far` and group total `<col>_total` per value column.

    Values must not be null, and `order_by` must not produce ties within a group.
    """
    materialized_df = materialize(df)
    if materialized_df.count() <= window_rows:
        return materialized_df.withColumns(_window_totals(value_cols, order_by, by))

    partitioned_df = write_scratch(
        materialized_df.repartitionByRange(*columns(by), *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_keys = [*by, "_range"]
    local_totals = partitioned_df.withColumns(
        _window_totals(value_cols, order_by, partition_keys)
    )
    offsets_df = _compute_range_offsets(partitioned_df, value_cols, by)
    joined_df = null_safe_join(
        local_totals, F.broadcast(offsets_df), partition_keys, "left"
    )
    total_cols = [
        f"{name}_{suffix}" for name in value_cols for suffix in ("so_far", "total")
    ]
    return joined_df.withColumns(
        {
            name: column(name) + F.coalesce(F.col("_elsewhere")[name], F.lit(0))
            for name in total_cols
        }
    ).drop("_range", "_elsewhere")


def _window_totals(
    value_cols: Sequence[str], order_by: Sequence[Column | str], by: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*columns(by)).orderBy(*order_by)
    frames = {
        "so_far": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return {
        f"{name}_{suffix}": F.sum(column(name)).over(frame)
        for name in value_cols
        for suffix, frame in frames.items()
    }


def _compute_range_offsets(
    partitioned_df: DataFrame, value_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute offsets to the partition-local totals of groups that span multiple partitions.
    Each range boundary splits at most one group, so there are at most two rows per partition.
    """
    subtotals = partitioned_df.groupBy(*columns(by), "_range").agg(
        F.lit(1).alias("_pieces"),
        *[F.sum(column(name)).alias(name) for name in value_cols],
    )
    totals_df = subtotals.withColumns(
        _window_totals([*value_cols, "_pieces"], ["_range"], by)
    )
    offsets = [
        (column(f"{name}_{suffix}") - column(name)).alias(f"{name}_{suffix}")
        for name in value_cols
        for suffix in ("so_far", "total")
    ]
    return totals_df.filter(F.col("_pieces_total") > 1).select(
        *columns(by), "_range", F.struct(*offsets).alias("_elsewhere")
    )


def join_by_position(
    left: DataFrame,
    left_order: Sequence[Column | str],
    right: DataFrame,
    right_order: Sequence[Column | str],
    position_col: str = "place",
) -> DataFrame:
    """Join `left` and `right` on row number. Both must have the same row count."""
    left = with_position(left, left_order, position_col)
    right = with_position(right, right_order, position_col)
    left_count = left.count()
    right_count = right.count()
    if left_count != right_count:
        raise ValueError(
            f"Cannot pair {left_count} rows with {right_count} rows by position"
        )
    return left.join(right, position_col)


def with_level_codes(
    df: DataFrame, input_col: str, output_col: str = "level_no"
) -> DataFrame:
    """Ordinal-encode a column, numbering its sorted distinct values from 1. Nulls stay null."""
    values = (
        df.select(column(input_col)).filter(column(input_col).isNotNull()).distinct()
    )
    lookup_df = with_position(values, [column(input_col)], output_col).withColumn(
        output_col, column(output_col).cast("int")
    )
    return lookup_join(df, lookup_df, [input_col], "left")
