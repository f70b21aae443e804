"""Gaussian kernel density estimation (KDE).

Kernels are summed over a frequency table, so the cost scales with the number of distinct
values rather than the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditroll.frames import column, columns
from creditroll.operators.cleaning import drop_incomplete_rows
from creditroll.operators.joins import lookup_join
from creditroll.operators.statistics import (
    frequency_table,
    cumulative_frequencies,
    summarise_frequencies,
)
from creditroll.scratch import write_scratch

GRID_POINTS = 512
MIN_DENSITY = 1e-12

# At this many bandwidths from its centre, a Gaussian kernel underflows to zero in double precision.
KERNEL_CUTOFF = 39

# Shifting a value by this fraction of the bandwidth changes its kernel by under 0.5% of the peak.
BIN_WIDTH_IN_BANDWIDTHS = 1 / 128


def _silverman_bandwidth() -> Column:
    """Apply Silverman's (1986) rule of thumb to summary columns, with fallbacks for zero spread."""
    sd = F.col("sd")
    spreads = [
        F.least(sd, (F.col("q75") - F.col("q25")) / 1.34),
        sd,
        F.abs("min"),
        F.lit(1.0),
    ]
    spread = F.coalesce(*[F.when(candidate != 0, candidate) for candidate in spreads])
    return 0.9 * spread * F.pow("n_values", -0.2)


def density(
    df: DataFrame, name: str, by: Sequence[str] = (), points: int = GRID_POINTS
) -> DataFrame:
    """Return `point_no, grid_value, bandwidth, density` for each group with at least two values.

    All groups share one grid from the global minimum to the maximum; each has its own bandwidth.
    """
    return _compute_density_curves(frequency_table(df, name, by), by, points)


def binned_density(df: DataFrame, name: str, points: int = GRID_POINTS) -> DataFrame:
    """Approximate `density` for a high-cardinality column.

    The first pass estimates the bandwidth from a quantile sketch. The second groups values into
    bins a small fraction of that bandwidth wide and replaces them with the bin mean.
    """
    value = F.col("value")
    values = write_scratch(
        drop_incomplete_rows(df, [name]).select(
            column(name).cast("double").alias("value")
        )
    )
    quartiles = F.percentile_approx(value, [0.25, 0.75], 1000)
    summary = values.agg(
        F.count("*").alias("n_values"),
        F.stddev_samp(value).alias("sd"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        quartiles[0].alias("q25"),
        quartiles[1].alias("q75"),
    )
    bin_width, low, high = summary.select(
        _silverman_bandwidth() * BIN_WIDTH_IN_BANDWIDTHS, "min", "max"
    ).first()
    # The minimum and maximum get their own bins, so the grid spans exactly the range of the data.
    bins = values.groupBy(
        F.rint((value - F.lit(low)) / bin_width), value.isin(low, high)
    )
    bin_mean = F.when(F.min(value) == F.max(value), F.min(value)).otherwise(
        F.avg(value)
    )
    frequencies = bins.agg(bin_mean.alias("value"), F.count("*").alias("n")).select(
        "value", "n"
    )
    return _compute_density_curves(frequencies, (), points)


def _compute_density_curves(
    frequencies: DataFrame, by: Sequence[str], points: int
) -> DataFrame:
    cumulative = cumulative_frequencies(frequencies, by)
    frequencies = cumulative.select(*columns(by), "value", "n")
    low, high = frequencies.agg(F.min("value"), F.max("value")).fillna(0.0).first()
    step = (high - low) / (points - 1)

    stats = F.struct(
        "n_values", "min", _silverman_bandwidth().alias("bandwidth")
    ).alias("group")
    group_stats = (
        summarise_frequencies(cumulative, by)
        .filter(F.col("n_values") >= 2)
        .select(*columns(by), stats)
    )
    if by:
        kernels = lookup_join(frequencies, group_stats, by)
    else:
        kernels = frequencies.withColumn("group", group_stats.scalar()).filter(
            F.col("group").isNotNull()
        )

    bandwidth = F.col("group.bandwidth")
    grid_value = low + (high - low) * (F.col("point_no") - 1) / (points - 1)
    z = (grid_value - F.col("value")) / bandwidth
    kernel_value = F.exp(-z * z / 2) / (math.sqrt(2 * math.pi) * bandwidth)
    # Evaluate the kernel of each group's minimum on the whole grid, so no curve has missing points.
    is_group_min = F.col("value") == F.col("group.min")
    radius = F.when(is_group_min, high - low).otherwise(KERNEL_CUTOFF * bandwidth)
    grid_indices = _grid_indices_within(F.col("value"), radius, low, step, points)
    terms = kernels.withColumn("point_no", F.explode(grid_indices)).select(
        *columns(by),
        "point_no",
        bandwidth,
        (kernel_value * F.col("n") / F.col("group.n_values")).alias("term"),
    )
    total = F.sum("term")
    return (
        terms.groupBy(*columns(by), "point_no", "bandwidth")
        .agg(F.when(total >= MIN_DENSITY, total).otherwise(0.0).alias("density"))
        .select(
            *columns(by),
            "point_no",
            grid_value.alias("grid_value"),
            "bandwidth",
            "density",
        )
    )


def _grid_indices_within(
    value: Column, radius: Column, low: float, step: float, points: int
) -> Column:
    """Return the 1-based grid indices that cover `value - radius` to `value + radius`."""
    if step == 0:
        return F.sequence(F.lit(1), F.lit(points))
    first = F.floor(F.greatest((value - radius - low) / step, F.lit(0.0))) + 1
    last = F.ceil(F.least((value + radius - low) / step, F.lit(points - 1.0))) + 1
    return F.sequence(first.cast("int"), last.cast("int"))
