import math

import numpy as np
import pytest

from creditroll.frames import create_local_df
from creditroll.operators.density import binned_density, density
from creditroll.operators.metrics import error_metrics, with_errors
from creditroll.operators.ordering import MAX_WINDOW_ROWS
from creditroll.operators.statistics import correlation_matrix, summarise
from creditroll.queries.common_sql import DISTINCT_CREDITS_CTE
from creditroll.queries.runtimes import approx_runtime_density
from tests.support.brute_force import kernel_density
from tests.support.compare import assert_same_rows, run_sql


def make_values_df(spark, values):
    return create_local_df(spark, zip(values), "x double")


def collect_curve(df, *columns):
    table = df.orderBy("point_no").toArrow()
    return [table[column].to_numpy() for column in columns]


def test_summary_skips_missing_values(spark):
    summary_df = summarise(
        make_values_df(spark, [1.0, 2.0, 3.0, 4.0, None, math.nan]), "x"
    )
    assert_same_rows(
        summary_df, [(6, 4, 2.5, math.sqrt(5 / 3), 1.0, 1.75, 2.5, 3.25, 4.0)]
    )


def test_stddev_is_null_for_single_value_and_zero_for_constant_values(spark):
    assert summarise(make_values_df(spark, [0.1]), "x").first().sd is None
    assert summarise(make_values_df(spark, [0.1] * 3), "x").select(
        "mean", "sd"
    ).first() == (0.1, 0)


def test_summary_is_exact_above_max_window_rows(spark, many_partitions):
    values = np.random.default_rng(1).normal(1e6, 1, MAX_WINDOW_ROWS + 1000)
    summary = summarise(make_values_df(spark, values.tolist()), "x").first()
    assert summary[4:] == pytest.approx(
        np.quantile(values, [0, 0.25, 0.5, 0.75, 1]), abs=1e-9
    )
    assert summary.mean == pytest.approx(values.mean(), abs=1e-7)
    assert summary.sd == pytest.approx(values.std(ddof=1), abs=1e-7)


def test_correlation_is_null_for_constant_column(spark):
    df = create_local_df(
        spark, [(0.1, 2), (0.1, 3), (0.1, 5), (7.0, None)], "a double, b int"
    )
    assert_same_rows(
        correlation_matrix(df, ["a", "b"]),
        [
            ("a", "a", 3, None),
            ("a", "b", 3, None),
            ("b", "a", 3, None),
            ("b", "b", 3, 1.0),
        ],
    )


def test_computes_per_row_errors_and_aggregate_metrics(spark):
    rows = [(3.0, 2.0), (5.0, 5.0), (7.0, 10.0), (None, 1.0)]
    df = create_local_df(spark, rows, "actual double, prediction double")
    assert_same_rows(
        with_errors(df, "actual").drop(*df.columns),
        [(1.0, 1.0, 1.0), (0.0, 0.0, 0.0), (-3.0, 3.0, 9.0), (None, None, None)],
    )
    assert_same_rows(
        error_metrics(df, "actual"), [(3, 4 / 3, 10 / 3, math.sqrt(10 / 3))]
    )


@pytest.mark.parametrize(
    "values",
    [
        [1, 2, 3, 4, 5],
        [5, 5, 5, 5, 5, 9],
        [-3, -3],
        [0, 0],
        [1, 1.001, 1.002, 1.003, 400],
    ],
    ids=["spread", "equal quartiles", "constant", "all zero", "far outlier"],
)
def test_density_matches_brute_force_kde(spark, values):
    grid, densities = collect_curve(
        density(make_values_df(spark, values), "x"), "grid_value", "density"
    )
    expected_grid, expected_densities = kernel_density(values)
    assert grid == pytest.approx(expected_grid)
    assert densities == pytest.approx(expected_densities, rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("estimate", [density, binned_density])
@pytest.mark.parametrize("values", [[], [1.0, None]])
def test_density_is_empty_for_fewer_than_two_values(spark, estimate, values):
    assert estimate(make_values_df(spark, values), "x").isEmpty()


@pytest.mark.parametrize("kind", ["skewed", "narrow peak", "constant"])
def test_binned_density_approximates_exact_kde(spark, kind):
    rng = np.random.default_rng(2)
    values = {
        "skewed": rng.lognormal(4, 1, 20_000),
        "narrow peak": np.append(rng.uniform(0, 1e-3, 9000), rng.uniform(0, 400, 1000)),
        "constant": np.full(10, 0.1),
    }[kind]
    curve_df = binned_density(make_values_df(spark, values.tolist()), "x")
    grid, densities = collect_curve(curve_df, "grid_value", "density")
    expected_grid, expected_densities = kernel_density(values)
    assert grid == pytest.approx(expected_grid, rel=1e-12)
    assert densities == pytest.approx(
        expected_densities, abs=0.005 * expected_densities.max()
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_runtime_density_excludes_duplicates_and_outliers(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"WITH {DISTINCT_CREDITS_CTE} SELECT runtime FROM distinct_credits WHERE runtime < 500"
    expected_grid, expected_densities = kernel_density(
        run_sql(sql, data_dir)["runtime"].to_numpy()
    )
    grid, densities = collect_curve(
        approx_runtime_density(spark, data_dir), "grid_runtime", "density"
    )
    assert grid == pytest.approx(expected_grid, rel=1e-12)
    assert densities == pytest.approx(
        expected_densities, abs=0.005 * expected_densities.max()
    )
