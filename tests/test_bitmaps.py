from pyspark.sql import functions as F

from creditroll.frames import create_local_df
from creditroll.operators import bitmaps
from tests.support.compare import assert_same_rows

NUMBERS = [
    None,
    -(2**63),
    -1025,
    -1,
    1,
    31,
    32,
    63,
    64,
    1023,
    1024,
    2**33,
    2**34,
    2**63 - 1,
]


def test_bitmap_filter_splits_matching_keys_across_full_long_range(spark):
    df = create_local_df(spark, zip(NUMBERS), "_place long")
    for start in (0, 1):
        keys_df = create_local_df(spark, zip(NUMBERS[start::2] * 2), "n long")
        candidates_df, unmatched_df = bitmaps.split_by_bitmap_filter(
            df, F.col("_place"), keys_df
        )
        assert_same_rows(candidates_df, zip(NUMBERS[start::2]))
        assert_same_rows(unmatched_df, zip(NUMBERS[1 - start :: 2]))


def test_bitmap_collisions_cause_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(bitmaps, "SIEVE_BITS", 3)
    candidates_df, unmatched_df = bitmaps.split_by_bitmap_filter(
        spark.range(6), F.col("id"), spark.range(4, 5)
    )
    assert_same_rows(candidates_df, zip([1, 4]))
    assert_same_rows(unmatched_df, zip([0, 2, 3, 5]))
