"""Compare each query that has a reference SQL statement with DuckDB's result for that SQL."""

import inspect
import math
from functools import partial

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from creditroll.operators import joins
from creditroll.queries.index import all_queries
from tests.support.compare import (
    assert_same_rows,
    physical_plan,
    run_sql,
    fetch_sql_rows,
)

STATEMENTS = {
    name: sql
    for name, query in all_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    result = all_queries()[name](spark, data_dir)
    expected = run_sql(STATEMENTS[name], data_dir)

    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(result.toArrow().to_pylist(), expected.to_pylist())
    assert expected.num_rows or folder == "empty_dir"
    assert not [
        operator for operator in SLOW_OPERATORS if operator in physical_plan(result)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "extract_ingest",
        "extract_column_types",
        "extract_reconciliation",
        "film_table_upsert",
        "repeated_credits",
        "year_levels",
        "title_conflicts",
        "rating_density_by_genre",
        "rating_drop_titles",
        "baseline_error_metrics",
        "nearest_centre_labels",
    ],
)
def test_query_matches_reference_sql_when_too_large_to_broadcast(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "size_in_bytes", lambda df: math.inf)
    monkeypatch.setattr(
        joins, "balanced_join", partial(joins.balanced_join, hot_key_rows=1)
    )
    result = all_queries()[name](spark, awkward_dir)
    assert_same_rows(result, fetch_sql_rows(STATEMENTS[name], awkward_dir))
