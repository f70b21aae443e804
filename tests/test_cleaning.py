import math
from itertools import product

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditroll.frames import distinct_names, create_local_df
from creditroll.operators import bitmaps, cleaning
from creditroll.operators.profiling import distinct_counts, null_counts
from tests.support.compare import assert_same_rows


def test_deduplicate_rows_keeps_lowest_id_and_is_idempotent(spark):
    df = create_local_df(
        spark, [(5, None), (2, None), (3, "a"), (4, "A")], "row_id long, x string"
    )
    deduped_df = cleaning.deduplicate_rows(df)
    assert_same_rows(deduped_df, [(2, None), (3, "a"), (4, "A")])
    assert_same_rows(cleaning.deduplicate_rows(deduped_df), deduped_df)


@pytest.mark.parametrize("collide", [False, True])
def test_deduplicate_wide_rows_compares_by_value(spark, monkeypatch, collide):
    if collide:
        monkeypatch.setattr(cleaning, "fingerprint", lambda _: [F.lit(0).cast("long")])
    values = [
        *product([None, "", "a"], [None, 0.0, -0.0, 1.0]),
        (None, None),
        ("b", -0.0),
    ]
    rows = [(*row, row_id) for row_id, row in enumerate(values)]
    df = create_local_df(spark, rows, "`a.b` string, count double, row_id long")
    actual = cleaning.deduplicate_wide_rows(df)
    expected = cleaning.deduplicate_rows(df)
    assert sorted(map(repr, actual.collect())) == sorted(map(repr, expected.collect()))


def test_fingerprints_distinguish_null_positions_and_string_boundaries(spark):
    texts = [None, "", "a", "aa"]
    numbers = [None, 0.0, -0.0, 1.0]
    values = list(product(texts, texts, numbers, numbers)) * 2
    rows = [(row_id, *row) for row_id, row in enumerate(values)]
    df = create_local_df(
        spark, rows, "row_id long, a string, b string, x double, y double"
    )
    projected_df = cleaning.deduplicate_and_select(df, ["a"])
    assert_same_rows(projected_df, cleaning.deduplicate_rows(df).select("row_id", "a"))
    assert cleaning.deduplicate_and_select(df, []).count() == 4 * 4 * 3 * 3


def test_filtering_before_and_after_deduplication_gives_different_results(spark):
    rows = [(1, "X", "actor"), (2, "X", "director"), (3, "Y", "director")]
    df = create_local_df(spark, rows, "row_id long, title string, role string")
    is_director = "role = 'director'"
    assert_same_rows(
        cleaning.keep_first_per_key(df, ["title"]).filter(is_director), rows[2:]
    )
    assert_same_rows(
        cleaning.keep_first_per_key(df.filter(is_director), ["title"]), rows[1:]
    )


@pytest.mark.parametrize(
    "id_type, bits", [("long", 1009), ("long", 2), ("string", 1009)]
)
def test_bitmap_filter_preserves_first_row_per_key(spark, monkeypatch, id_type, bits):
    monkeypatch.setattr(bitmaps, "SIEVE_BITS", bits)
    rows = [
        (3, "A"),
        (3, "A"),
        (5, "A"),
        (5, None),
        (6, None),
        (1, "B"),
        (None, "B"),
        (-4, "C"),
    ]
    df = create_local_df(spark, rows, "row_id long, title string")
    df = df.withColumn("row_id", F.col("row_id").cast(id_type))
    expected = cleaning.keep_first_per_key(df, ["title"])
    assert_same_rows(cleaning.keep_first_per_key_wide(df, ["title"]), expected)


def test_drops_rows_with_null_or_nan(spark):
    df = create_local_df(
        spark, [(1.0, ""), (math.nan, "a"), (2.0, None)], "x double, y string"
    )
    assert_same_rows(cleaning.drop_incomplete_rows(df), [(1.0, "")])
    assert_same_rows(cleaning.drop_incomplete_rows(df, ["x"]), [(1.0, ""), (2.0, None)])


def test_drops_rows_with_placeholder_in_any_string_column(spark):
    rows = [(1, "a", None), (2, "Other", "b"), (3, None, "Other"), (4, "other", "b")]
    df = create_local_df(spark, rows, "n int, x string, y string")
    assert_same_rows(cleaning.drop_rows_with_value(df, "Other"), [rows[0], rows[3]])


def test_drop_columns_raises_on_unknown_column(spark):
    df = create_local_df(spark, [], "a int, b int")
    assert cleaning.drop_columns(df, ["a"]).columns == ["b"]
    with pytest.raises(ValueError, match="lacks the columns: c"):
        cleaning.drop_columns(df, ["a", "c"])


def test_sanitised_column_names_work_with_other_operators(spark):
    df = create_local_df(
        spark, [(1, math.nan, "a"), (2, None, "a")], "row_id long, x double, y string"
    )
    renamed_df = cleaning.sanitise_column_names(
        df.toDF("row_id", "Genres (1st)", "Genres [1st]")
    )
    names = ["Genres..1st.", "Genres..1st..1"]
    assert renamed_df.columns == ["row_id", *names]

    deduped_df = cleaning.deduplicate_rows(cleaning.nan_to_null(renamed_df))
    assert_same_rows(null_counts(deduped_df, names), zip(names, [1, 0], strict=True))
    assert_same_rows(
        distinct_counts(deduped_df, names), zip(names, [1, 1], strict=True)
    )


def assigned_one_by_one(names):
    used_names, unique_names = set(names), []
    for position, name in enumerate(names):
        if name in names[:position]:
            name = next(
                f"{name}.{n}"
                for n in range(1, len(used_names) + 1)
                if f"{name}.{n}" not in used_names
            )
        used_names.add(name)
        unique_names.append(name)
    return unique_names


HEADERS = st.lists(
    st.sampled_from("a a a a.1 a.1 a.2 a.4 a.1.1 a.01 a. b".split()), max_size=15
)


@given(st.lists(HEADERS, min_size=60, max_size=60))
@example([["a", "a", "a.1"]])
def test_column_names_are_unique_per_file_and_first_occurrences_are_unchanged(
    spark, file_headers
):
    assert assigned_one_by_one(["a", "a", "a.1"]) == ["a", "a.2", "a.1"]
    expected = list(map(assigned_one_by_one, file_headers))
    assert all(len(set(names)) == len(names) for names in expected)
    assert list(map(distinct_names, file_headers)) == expected

    def to_rows(headers):
        return [
            (file_id, *field)
            for file_id, names in enumerate(headers)
            for field in enumerate(names)
        ]

    df = create_local_df(
        spark, to_rows(file_headers), "file int, position int, name string"
    )
    assert_same_rows(
        cleaning.with_unique_names(df, "name", "position", ["file"]), to_rows(expected)
    )
