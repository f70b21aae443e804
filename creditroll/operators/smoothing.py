"""LOESS and spline smoothing of y against x, with pointwise 95% confidence bands.

Both smoothers are least-squares fits whose sufficient statistics are power sums. Spark computes
these sums, and only the resulting small linear systems are solved on the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditroll.frames import column, nested_literal, create_local_df
from creditroll.operators.cleaning import drop_incomplete_rows
from creditroll.operators.ordering import with_running_totals
from creditroll.operators.statistics import quantile
from creditroll.scratch import materialize

GRID_POINTS = 80
BAND_STANDARD_ERRORS = 1.96
SPAN = 0.75
KNOTS = 10

# A local quadratic fit requires at least three distinct x values with weights above this threshold.
MIN_WEIGHT = 1e-9


@dataclass(frozen=True)
class _AggregatedPoints:
    """Complete observations aggregated to one row per distinct x: `x, n, mean_y, scatter`."""

    table: DataFrame
    n: int
    distinct: int
    mean_y: float
    grid: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, x: str, y: str, grid_points: int) -> _AggregatedPoints:
        aggregated_df = materialize(
            drop_incomplete_rows(df, [x, y])
            .groupBy(column(x).cast("double").alias("x"))
            .agg(
                F.count("*").alias("n"),
                F.avg(column(y)).alias("mean_y"),
                (F.var_pop(column(y)) * F.count("*")).alias("scatter"),
            )
        )
        n, n_distinct, mean_y, min_x, max_x = aggregated_df.agg(
            F.sum("n"),
            F.count("*"),
            F.sum(F.col("n") * F.col("mean_y")) / F.sum("n"),
            F.min("x"),
            F.max("x"),
        ).first()
        grid = np.linspace(min_x, max_x, grid_points) if n_distinct else np.empty(0)
        return cls(aggregated_df, n or 0, n_distinct, mean_y, grid)

    def curve(self, fit: np.ndarray, standard_error: np.ndarray) -> DataFrame:
        """Return the fit and confidence band per grid point, converting NaN (no fit) to null."""
        margin = BAND_STANDARD_ERRORS * standard_error
        values = np.column_stack([self.grid, fit, fit - margin, fit + margin]).tolist()
        return create_local_df(
            self.table.sparkSession,
            [
                (point_no, *[None if math.isnan(value) else value for value in row])
                for point_no, row in enumerate(values, start=1)
            ],
            "point_no int, grid_value double, fit double, band_low double, band_high double",
        )


def _power_sums(weight: Column, t: Column, max_power: int) -> Column:
    """Aggregate the sums of `weight * t^p` into an array, for p from 0 to `max_power`."""
    return F.array(*[F.sum(weight * t**power) for power in range(max_power + 1)])


def _gram_matrix(power_sums: list[float]) -> np.ndarray:
    """Build the Gram matrix X'WX for the polynomial basis 1, t, t^2 and so on."""
    powers = np.arange(len(power_sums) // 2 + 1)
    return np.asarray(power_sums)[np.add.outer(powers, powers)]


def local_regression(
    df: DataFrame, x: str, y: str, span: float = SPAN, grid_points: int = GRID_POINTS
) -> DataFrame:
    """Fit a local quadratic regression (LOESS) with tricube weights (Cleveland 1979).

    The fit at each grid point uses the nearest `span` fraction of the observations. Returns
    `point_no, grid_value, fit, band_low, band_high`, with no rows if there are no observations.
    """
    points = _AggregatedPoints.of(df, x, y, grid_points)
    fit = np.full(len(points.grid), np.nan)
    coefficient_norm = fit.copy()
    for row in _local_moments(points, min(math.floor(span * points.n), points.n)):
        intercept_weights = np.linalg.solve(_gram_matrix(row.weights), [1.0, 0.0, 0.0])
        fit[row.point] = intercept_weights @ row.responses
        variance_factor = (
            intercept_weights @ _gram_matrix(row.squared_weights) @ intercept_weights
        )
        coefficient_norm[row.point] = math.sqrt(max(variance_factor, 0.0))
    if np.isnan(fit).all():
        return points.curve(fit, coefficient_norm)
    return points.curve(fit, _residual_sd(points, fit) * coefficient_norm)


def _local_moments(points: _AggregatedPoints, n_neighbours: int) -> list:
    """Collect the weighted power sums for each grid point with enough support for a fit."""
    if n_neighbours == 0 or points.distinct < 3:
        return []
    grid = nested_literal(points.grid.tolist(), "array<double>")
    offsets = points.table.select(
        "*", F.posexplode(grid).alias("point", "centre")
    ).withColumn("offset", F.col("x") - F.col("centre"))

    distances = offsets.select("point", "offset", "n")
    cumulative_df = with_running_totals(
        distances, ["n"], [F.abs("offset"), "offset"], ["point"]
    )
    radius_candidates = cumulative_df.filter(F.col("n_so_far") >= n_neighbours)
    radii = sorted(
        radius_candidates.groupBy("point").agg(F.min(F.abs("offset"))).collect()
    )
    radius = nested_literal([distance for _, distance in radii], "array<double>")[
        F.col("point")
    ]

    neighbours = offsets.filter(F.abs("offset") < radius).withColumn(
        "t", F.col("offset") / radius
    )
    t = F.col("t")
    n = F.col("n")
    weight = F.col("weight")
    return (
        neighbours.withColumn("weight", (1 - F.abs(t) ** 3) ** 3)
        .groupBy("point")
        .agg(
            F.count_if(weight > MIN_WEIGHT).alias("support"),
            _power_sums(n * weight, t, 4).alias("weights"),
            _power_sums(n * weight * weight, t, 4).alias("squared_weights"),
            _power_sums(n * weight * F.col("mean_y"), t, 2).alias("responses"),
        )
        .filter(F.col("support") >= 3)
        .collect()
    )


def _residual_sd(points: _AggregatedPoints, fit: np.ndarray) -> float:
    """Compute the RMSE of the fit, interpolating linearly between grid points."""
    grid, has_fit = points.grid, ~np.isnan(fit)
    curve = nested_literal(
        np.interp(grid, grid[has_fit], fit[has_fit]).tolist(), "array<double>"
    )
    position = (F.col("x") - float(grid[0])) / float(grid[1] - grid[0])
    left = F.least(F.floor(position).cast("int"), F.lit(len(grid) - 2))
    fitted = curve[left] + (curve[left + 1] - curve[left]) * (position - left)
    rss = F.sum(F.col("scatter") + F.col("n") * (F.col("mean_y") - fitted) ** 2)
    return math.sqrt(points.table.agg(rss).first()[0] / points.n)


def penalised_spline(
    df: DataFrame, x: str, y: str, knots: int = KNOTS, grid_points: int = GRID_POINTS
) -> DataFrame:
    """Fit a cubic regression spline with smoothness selected by REML (Wood 2017, 5.3.1 and 6.2).

    Knots are placed at evenly spaced quantiles of the distinct x values. The output schema matches
    `local_regression`. The fit is null if there are fewer than three distinct x values.
    """
    points = _AggregatedPoints.of(df, x, y, grid_points)
    if points.distinct < 3:
        nan_values = np.full(len(points.grid), np.nan)
        return points.curve(nan_values, nan_values)

    knot_positions = _knot_positions(points, min(knots, points.distinct))
    segment_bases, penalty = _spline_basis(knot_positions)
    gram = np.zeros_like(penalty)
    xty = np.zeros(len(knot_positions))
    total_ss = 0.0
    for row in _moments_per_interval(points, knot_positions):
        gram += (
            segment_bases[row.piece].T
            @ _gram_matrix(row.weights)
            @ segment_bases[row.piece]
        )
        xty += segment_bases[row.piece].T @ row.responses
        total_ss += row.squares
    coefficients, covariance = _fit_by_reml(gram, xty, total_ss, penalty, points.n)

    segment = np.searchsorted(knot_positions[1:-1], points.grid, side="right")
    t = (points.grid - knot_positions[segment]) / np.diff(knot_positions)[segment]
    basis = np.einsum(
        "gp,gpk->gk", np.vander(t, 4, increasing=True), segment_bases[segment]
    )
    variance = np.einsum("gj,jk,gk->g", basis, covariance, basis)
    return points.curve(
        points.mean_y + basis @ coefficients, np.sqrt(np.maximum(variance, 0.0))
    )


def _knot_positions(points: _AggregatedPoints, knots: int) -> np.ndarray:
    values = points.table.select(F.col("x").alias("value"), F.lit(1).alias("n"))
    quantiles = [quantile(knot / (knots - 1)) for knot in range(knots)]
    return np.array(
        with_running_totals(values, ["n"], ["value"]).agg(*quantiles).first()
    )


def _moments_per_interval(
    points: _AggregatedPoints, knot_positions: np.ndarray
) -> list:
    """Collect the power sums for each knot interval, with x rescaled to t in [0, 1]."""
    x, n = F.col("x"), F.col("n")
    knots = nested_literal(knot_positions.tolist(), "array<double>")
    segment = sum(
        ((x >= knot).cast("int") for knot in knot_positions[1:-1].tolist()), F.lit(0)
    )
    start = knots[F.col("piece")]
    end = knots[F.col("piece") + 1]
    centred_y = F.col("mean_y") - points.mean_y
    return (
        points.table.withColumn("piece", segment)
        .withColumn("t", (x - start) / (end - start))
        .groupBy("piece")
        .agg(
            _power_sums(n, F.col("t"), 6).alias("weights"),
            _power_sums(n * centred_y, F.col("t"), 3).alias("responses"),
            F.sum(F.col("scatter") + n * centred_y**2).alias("squares"),
        )
        .collect()
    )


def _spline_basis(knot_positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a natural cubic spline basis parameterised by the values at the knots.

    Returns one matrix per segment that maps knot values to coefficients of 1, t, t^2 and t^3, and
    the penalty matrix. The penalty is the integrated squared second derivative plus a small slope
    term, so that the fit shrinks to a constant when there is no signal.
    """
    widths = np.diff(knot_positions)
    identity = np.eye(len(knot_positions))
    first_diffs = np.diff(identity, axis=0)
    second_diffs = np.diff(first_diffs / widths[:, None], axis=0)
    tridiagonal = np.diag((widths[:-1] + widths[1:]) / 3)
    tridiagonal += np.diag(widths[1:-1] / 6, 1) + np.diag(widths[1:-1] / 6, -1)
    inner_curvatures = np.linalg.solve(tridiagonal, second_diffs)

    curvatures = np.pad(inner_curvatures, ((1, 1), (0, 0)))
    start = curvatures[:-1] * widths[:, None] ** 2 / 6
    end = curvatures[1:] * widths[:, None] ** 2 / 6
    segment_bases = np.stack(
        [identity[:-1], first_diffs - 2 * start - end, 3 * start, end - start], axis=1
    )

    roughness = second_diffs.T @ inner_curvatures
    slope = knot_positions - knot_positions.mean()
    slope_weight = 0.1 * np.linalg.eigvalsh(roughness)[2] / (slope @ slope)
    return segment_bases, roughness + slope_weight * np.outer(slope, slope)


def _fit_by_reml(
    gram: np.ndarray, xty: np.ndarray, total_ss: float, penalty: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Grid-search the smoothing parameter by restricted likelihood and return the best fit's
    coefficients and covariance. Only the intercept is unpenalised."""
    penalty = penalty / np.trace(penalty)

    def solve(log_lambda: float) -> tuple[float, np.ndarray, np.ndarray]:
        precision = gram + math.exp(log_lambda) * penalty
        coefficients = np.linalg.solve(precision, xty)
        penalised_rss = max(total_ss - coefficients @ xty, np.finfo(float).tiny)
        criterion = (
            (n - 1) * math.log(penalised_rss)
            + np.linalg.slogdet(precision)[1]
            - (len(xty) - 1) * log_lambda
        )
        return (
            criterion,
            coefficients,
            np.linalg.inv(precision) * penalised_rss / (n - 1),
        )

    trials = map(solve, np.arange(-10, math.log(n) + 15, 0.05))
    _, coefficients, covariance = min(trials, key=lambda trial: trial[0])
    return coefficients, covariance
