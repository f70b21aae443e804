import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from creditroll.frames import create_local_df
from creditroll.operators import encoding
from creditroll.plans.segments import CATEGORIES
from creditroll.queries import segments
from tests.support.compare import assert_same_rows

texts = st.text(alphabet="aA .-`'\"\\é\n", max_size=3)


def test_vocabulary_breaks_ties_lexicographically_and_excludes_null(spark):
    df = create_local_df(spark, zip(["c", "b", "a", "a", None, None, None]), "x string")
    vocabularies = encoding.fit_vocabularies(df, {"x": 2})
    assert vocabularies == {"x": ["a", "b"]}
    assert_same_rows(
        encoding.lump_rare_categories(df, vocabularies),
        zip(["a", "a", "b", *["Other"] * 4]),
    )


def test_fit_levels_raises_instead_of_truncating_when_limit_is_exceeded(spark):
    df = spark.range(5).selectExpr("string(id) AS x")
    assert encoding.fit_levels(df, ["x"], most_levels=5) == {"x": list("01234")}
    with pytest.raises(ValueError, match="more than 4 levels"):
        encoding.fit_levels(df, ["x"], most_levels=4)


def test_indexes_and_encodes_high_cardinality_column(spark):
    df = spark.range(25_000).selectExpr("id", "format_string('%05d', id) AS genre")
    levels_df = encoding.build_level_table(df, ["genre"])
    assert levels_df.filter("slot_no = int(level_value) + 1").count() == 25_000
    last_row = (
        encoding.with_indicator_array(df, ["genre"], "ones")
        .filter("id = 24999")
        .first()
    )
    assert last_row.ones == [0] * 24_999 + [1]


def test_colliding_indicator_column_names_get_numeric_suffixes(spark):
    df = create_local_df(
        spark, [(1, "Sci-Fi"), (2, "Sci Fi")], "row_id int, genre string"
    )
    encoded_df = encoding.with_indicator_columns(df, encoding.fit_levels(df, ["genre"]))
    assert encoded_df.columns == ["row_id", "genreSci.Fi", "genreSci.Fi.1"]
    assert_same_rows(encoded_df, [(1, 0, 1), (2, 1, 0)])


@given(st.lists(st.tuples(texts, texts), min_size=3, max_size=12))
@example([("Drama", ""), ("drama", ""), ("a b", ""), ("a-b", ""), ("a.b.1", "")])
def test_encode_decode_round_trip(spark, values):
    rows = [(row_id, *pair) for row_id, pair in enumerate(values)]
    df = create_local_df(spark, rows, "row_id int, x string, y string")
    levels = encoding.fit_levels(df, ["x", "y"])

    array_df = df.select("row_id", encoding.indicator_array(levels).alias("indicators"))
    assert_same_rows(encoding.with_decoded_array(array_df, "indicators", levels), rows)
    wide_df = encoding.with_indicator_columns(df, levels)
    assert_same_rows(encoding.with_decoded_columns(wide_df, levels), rows)


def test_segment_indicators_decode_using_published_labels(spark, awkward_dir):
    levels = {name: [] for name in CATEGORIES}
    for label in sorted(segments.indicator_labels(spark, awkward_dir).collect()):
        levels[label.column_name].append(label.level_value)
    encoded_df = segments.segment_one_hot(spark, awkward_dir)
    features = segments.segment_features(spark, awkward_dir)
    decoded_df = encoding.with_decoded_array(encoded_df, "indicators", levels)
    assert_same_rows(decoded_df.select(*features.columns), features)
