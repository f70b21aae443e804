from itertools import accumulate

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditroll.frames import create_local_df
from creditroll.operators import ordering
from tests.support.compare import assert_same_rows, max_partition_size

pytestmark = pytest.mark.usefixtures("many_partitions")

few_values = st.one_of(st.none(), st.integers(0, 3))


@given(st.lists(st.tuples(few_values, few_values), min_size=20, max_size=80))
@example([])
def test_positions_match_stable_sort_with_nulls_last(spark, values):
    rows = [(row_id, *pair) for row_id, pair in enumerate(values)]
    df = create_local_df(spark, rows, "row_id int, a int, b int")
    rows.sort(
        key=lambda row: (row[1] is None, row[1] or 0, row[2] is None, -(row[2] or 0))
    )
    assert_same_rows(
        ordering.with_position(df, ordering.sort_order("a", "-b", "row_id")),
        [(*row, position) for position, row in enumerate(rows, start=1)],
    )


def test_row_numbering_spreads_skewed_sort_key_across_partitions(spark):
    numbered = ordering.with_position(
        spark.range(8000).withColumn("key", F.lit(1)), ["key", "id"]
    )
    assert numbered.filter("place <> id + 1").isEmpty()
    assert max_partition_size(numbered) < 2000


@pytest.mark.parametrize("window_rows", [0, ordering.MAX_WINDOW_ROWS])
@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_accumulate_across_range_partitions(spark, window_rows, by):
    rows = [(None if i % 3 == 0 else i % 7 * (i % 5), i, i % 4 - 1) for i in range(300)]
    df = create_local_df(spark, rows, "key int, at int, n long")
    expected = []
    for key in {row[0] for row in rows} if by else [None]:
        group = [row for row in reversed(rows) if not by or row[0] == key]
        totals = list(accumulate(row[2] for row in group))
        expected += [
            (*row, total, totals[-1]) for row, total in zip(group, totals, strict=True)
        ]
    actual = ordering.with_running_totals(df, ["n"], [F.desc("at")], by, window_rows)
    assert_same_rows(actual, expected)


def test_join_by_position_pairs_rows_regardless_of_id_values(spark):
    left = spark.range(0, 200, 2).toDF("a")
    right = spark.range(100).toDF("b")
    joined = ordering.join_by_position(left, ["a"], right, [F.desc("b")])
    assert_same_rows(
        joined, [(index + 1, 2 * index, 99 - index) for index in range(100)]
    )


def test_join_by_position_rejects_mismatched_row_counts(spark):
    with pytest.raises(ValueError, match="3 rows with 4 rows"):
        ordering.join_by_position(spark.range(3), ["id"], spark.range(4), ["id"])
