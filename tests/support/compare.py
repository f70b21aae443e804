"""Helpers for comparing results and running DuckDB SQL against a data directory."""

import math

import duckdb
from pyspark.sql import functions as F

TABLES = ("credits", "model_credits", "extract_lines", "credit_feed")


def run_sql(sql, data_dir):
    """Run `sql` in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql, data_dir):
    return run_sql(sql, data_dir).to_pylist()


def collect_dicts(df):
    return [row.asDict() for row in df.collect()]


def _sorted_tuples(rows):
    rows = rows.collect() if hasattr(rows, "collect") else rows
    tuples = [tuple(row.values() if isinstance(row, dict) else row) for row in rows]

    def sort_key(row):
        """Compare floats last so that rounding errors do not change the sort order."""
        non_float_keys = [
            (0,) if v is None or isinstance(v, float) else (1, v) for v in row
        ]
        return non_float_keys, [
            round(v, 6) if isinstance(v, float) else math.inf for v in row
        ]

    return sorted(tuples, key=sort_key)


def _is_same(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing floats within a tolerance.

    Accepts DataFrames or iterables of tuples or dicts.
    """
    actual = _sorted_tuples(actual)
    expected = _sorted_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_is_same, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_binomial(count, n, p):
    """Assert that `count` is within five standard deviations, plus one, of the binomial mean."""
    assert (
        abs(count - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 1
    ), f"{count} of {n} at {p}"


def max_partition_size(df):
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
