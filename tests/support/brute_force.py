"""Unoptimized single-machine reference implementations that follow each algorithm's definition."""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np


def squared_error(values):
    return sum(value * value for value in values) - Fraction(
        sum(values) ** 2, len(values)
    )


def satisfies_split(row, split):
    feature, level, threshold = split
    return row[feature] == level if threshold is None else row[feature] < threshold


def grow_full_tree(rows, spec, reference_levels=None, least_cp=0):
    """Grow a regression tree and return `node_id -> (n_rows, mean, squared_error, split)`.

    A node is not split if no split reduces its error, or if that error is at most `least_cp`
    (the minimum complexity parameter) times the root error.
    """
    scale = 10**6
    rows = [{**row, "y": round(row[spec.target] * scale)} for row in rows]
    reference_levels = reference_levels or {
        c: min(row[c] for row in rows) for c in spec.categories
    }
    root_error = squared_error([row["y"] for row in rows])
    nodes = {}

    def grow(node_id, samples):
        splits = [
            (feature, level, None)
            for feature in spec.categories
            for level in sorted(
                {row[feature] for row in samples} - {reference_levels[feature]}
            )
        ] + [
            (feature, None, (low + high) / 2)
            for feature in spec.numbers
            for low, high in pairwise(sorted({row[feature] for row in samples}))
        ]
        error = squared_error([row["y"] for row in samples])
        should_stop = (
            len(samples) < spec.least_rows_to_split or error <= least_cp * root_error
        )
        if should_stop or node_id >= 2**spec.greatest_depth:
            splits = []
        best_split, best_error = None, error
        for split in splits:
            sides = [
                [r["y"] for r in samples if satisfies_split(r, split) == side]
                for side in (True, False)
            ]
            if min(map(len, sides)) >= spec.least_rows_per_leaf:
                split_error = sum(map(squared_error, sides))
                if split_error < best_error:
                    best_split, best_error = split, split_error
        mean = sum(row["y"] for row in samples) / len(samples) / scale
        nodes[node_id] = (len(samples), mean, error / scale**2, best_split)
        if best_split:
            grow(
                2 * node_id,
                [row for row in samples if satisfies_split(row, best_split)],
            )
            grow(
                2 * node_id + 1,
                [row for row in samples if not satisfies_split(row, best_split)],
            )

    grow(1, rows)
    return nodes


def _is_descendant(node_id, ancestor):
    depth_diff = node_id.bit_length() - ancestor.bit_length()
    return depth_diff > 0 and node_id >> depth_diff == ancestor


def compute_pruning_path(nodes):
    """Return the `(minimum cp, tree)` steps of weakest-link pruning, from full tree to root."""
    steps = [(Fraction(0), nodes)]
    while nodes[1][3]:
        cp_by_node = {}
        for node_id, (_, _, error, split) in nodes.items():
            if split:
                leaf_errors = [
                    n[2]
                    for i, n in nodes.items()
                    if _is_descendant(i, node_id) and not n[3]
                ]
                cp_by_node[node_id] = (
                    (error - sum(leaf_errors)) / (len(leaf_errors) - 1) / nodes[1][2]
                )
        cp = min(cp_by_node.values())
        ids_to_prune = [
            node_id for node_id, node_cp in cp_by_node.items() if node_cp == cp
        ]
        nodes = {
            node_id: (*node[:3], None) if node_id in ids_to_prune else node
            for node_id, node in nodes.items()
            if not any(_is_descendant(node_id, ancestor) for ancestor in ids_to_prune)
        }
        steps.append((cp, nodes))
    return steps


def pruned(nodes, cp):
    return [tree for least_cp, tree in compute_pruning_path(nodes) if least_cp <= cp][
        -1
    ]


def node_rows(nodes):
    return [
        (node_id, n_rows, mean, float(error), *(split or (None, None, None)))
        for node_id, (n_rows, mean, error, split) in nodes.items()
    ]


def predict(nodes, row):
    """Return the ID and mean target value of the leaf that the row falls into."""
    node_id = 1
    while split := nodes[node_id][3]:
        node_id = 2 * node_id + (not satisfies_split(row, split))
    return node_id, nodes[node_id][1]


def compute_error_metrics(residuals):
    """Return `(n_rows, mae, mse, rmse)` for the residuals."""
    mse = float(np.mean(np.square(residuals)))
    return len(residuals), float(np.mean(np.abs(residuals))), mse, math.sqrt(mse)


def cross_validated_rmse(rows, spec, fold_col):
    """Return the mean held-out RMSE of unpruned trees across the folds in `fold_col`."""
    reference_levels = {c: min(row[c] for row in rows) for c in spec.categories}
    rmses = []
    for fold_id in {row[fold_col] for row in rows}:
        nodes = grow_full_tree(
            [row for row in rows if row[fold_col] != fold_id], spec, reference_levels
        )
        held_out = [row for row in rows if row[fold_col] == fold_id]
        rmses.append(
            compute_error_metrics(
                [row[spec.target] - predict(nodes, row)[1] for row in held_out]
            )[3]
        )
    return float(np.mean(rmses))


def indicator_matrix(rows, slots):
    return np.array(
        [[row[name] == level for name, level in slots] for row in rows], dtype=float
    )


def get_indicator_slots(rows, columns):
    return [
        (name, level)
        for name in columns
        for level in sorted({row[name] for row in rows})
    ]


def squared_distances(points, centroids):
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def nearest(points, centroids):
    distances = squared_distances(points, centroids)
    return (distances <= distances.min(axis=1, keepdims=True) + 1e-9).argmax(axis=1)


def run_lloyd(points, centroids, iterations):
    """Run Lloyd's k-means and return the last iteration's 0-based labels and updated centroids."""
    centroids = np.array(centroids)
    for _ in range(iterations):
        labels = nearest(points, centroids)
        for label in set(labels):
            centroids[label] = points[labels == label].mean(axis=0)
    return labels, centroids


def sum_of_squares(points):
    return float(((points - points.mean(axis=0)) ** 2).sum())


def kernel_density(values, points=512):
    values = np.asarray(values, dtype=float)
    sd = values.std(ddof=1)
    iqr = np.subtract(*np.quantile(values, [0.75, 0.25]))
    bandwidth = (
        0.9 * (min(sd, iqr / 1.34) or sd or abs(values[0]) or 1) * len(values) ** -0.2
    )
    grid = np.linspace(values.min(), values.max(), points)
    kernel_means = [np.exp(-(((x - values) / bandwidth) ** 2) / 2).mean() for x in grid]
    return grid, np.array(kernel_means) / (bandwidth * math.sqrt(2 * math.pi))


def local_coefficients(x, x0, span=0.75):
    """Return the coefficients mapping y to the quadratic LOESS fit at `x0`, or None if undefined."""
    distances = np.abs(x - x0)
    n_neighbours = math.floor(span * len(x))
    radius = np.sort(distances)[n_neighbours - 1] if n_neighbours else 0
    if radius == 0:
        return None
    weights = np.clip(1 - (distances / radius) ** 3, 0, None) ** 3
    if len(set(x[weights > 1e-9])) < 3:
        return None
    sqrt_weights = np.sqrt(weights)
    return (
        np.linalg.pinv(np.vander(x - x0, 3, increasing=True) * sqrt_weights[:, None])[0]
        * sqrt_weights
    )


def mixed_model_spline(x, y, grid, n_knots=10):
    """Fit a natural cubic spline with shrinkage and evaluate it on `grid`.

    Uses a truncated power basis and selects the smoothing parameter by REML.
    """
    knots = np.quantile(np.unique(x), np.linspace(0, 1, n_knots))

    def natural_basis(points):
        truncated_powers = np.clip(points[:, None] - knots[:-1], 0, None) ** 3 / (
            knots[-1] - knots[:-1]
        )
        return np.column_stack(
            [
                np.ones_like(points),
                points,
                truncated_powers[:, :-1] - truncated_powers[:, -1:],
            ]
        )

    def basis(points):
        return natural_basis(points) @ np.linalg.inv(natural_basis(knots))

    fine_grid, step = np.linspace(knots[0], knots[-1], 4000, retstep=True)
    curvature = np.diff(basis(fine_grid), 2, axis=0) / step**2
    penalty = curvature.T @ curvature * step
    slope = (knots - knots.mean()) / np.linalg.norm(knots - knots.mean())
    penalty += 0.1 * np.linalg.eigvalsh(penalty)[2] * np.outer(slope, slope)

    design = basis(x)
    contrasts = np.diff(np.eye(len(x)), axis=0)
    prior = design @ np.linalg.pinv(penalty, rcond=1e-10) @ design.T

    def deviance(smoothing):
        covariance = contrasts @ (np.eye(len(x)) + prior / smoothing) @ contrasts.T
        quadratic_form = np.diff(y) @ np.linalg.solve(covariance, np.diff(y))
        return (len(x) - 1) * np.log(quadratic_form) + np.linalg.slogdet(covariance)[1]

    smoothing = min(np.exp(np.arange(-5, 8, 0.05)), key=deviance)
    return basis(grid) @ np.linalg.solve(
        design.T @ design + smoothing * penalty, design.T @ y
    )
