import math
import random
from functools import partial

import pytest

from creditroll.frames import create_local_df
from creditroll.operators import joins
from creditroll.operators.ordering import sort_order
from creditroll.operators.similarity import with_most_similar
from creditroll.plans.recommendations import similar_titles
from tests.support.catalogues import credit, make_df
from tests.support.compare import assert_same_rows

ORDER = ("-score", "row_id")


def find_top_matches(df, k):
    matches_df = with_most_similar(df, ["x", "y", "z"], sort_order(*ORDER), k)
    return matches_df.selectExpr(
        "row_id", "place", "similar.row_id AS other_id", "n_shared"
    )


@pytest.mark.parametrize("can_broadcast", [True, False])
def test_most_similar_rows_match_brute_force(spark, monkeypatch, can_broadcast):
    if not can_broadcast:
        monkeypatch.setattr(joins, "size_in_bytes", lambda df: math.inf)
        monkeypatch.setattr(
            joins, "balanced_join", partial(joins.balanced_join, hot_key_rows=1)
        )
    rng = random.Random(1)
    values = [*"aaaab", None], [*"abcdefg", None], [*"abcdefghijklmnop", None]
    rows = [
        (row_id, rng.randrange(4), *map(rng.choice, values)) for row_id in range(200)
    ]
    rows += [
        (200, 9, None, None, None),
        (201, 9, None, None, None),
        (202, 9, "?", "?", "?"),
    ]

    def count_shared(left, right):
        return sum(a is not None and a == b for a, b in zip(left, right, strict=True))

    expected = []
    for row_id, _, *left in rows:
        ranked = sorted(
            (-count_shared(left, right), -score, other_id)
            for other_id, score, *right in rows
        )
        matches = [
            (other_id, -neg_shared)
            for neg_shared, _, other_id in ranked
            if neg_shared and other_id != row_id
        ]
        expected += [
            (row_id, rank, *match) for rank, match in enumerate(matches[:3], start=1)
        ]
    df = create_local_df(
        spark, rows, "row_id long, score int, x string, y string, z string"
    )
    assert_same_rows(find_top_matches(df, 3), expected)


def test_large_groups_of_identical_rows_avoid_all_pairs_join(spark):
    df = spark.range(300_000).selectExpr(
        "id AS row_id", "0 score", "'a' x", "'a' y", "id % 2 z"
    )
    counts_df = find_top_matches(df, 1).groupBy("other_id").count()
    assert_same_rows(counts_df, [(0, 149_999), (1, 149_999), (2, 1), (3, 1)])


def test_similar_titles_uses_first_complete_director_credit_and_ranks_overlap_before_rating(
    spark,
):
    rows = [
        credit(1, title="A", credit_role="actor", genre="War"),
        credit(2, title="A"),
        credit(3, title="A", rating=10.0),
        credit(4, title="B", rating=1.0),
        credit(5, title="C", rating=9.0, person_name="Sam"),
        credit(6, title="D", country="X", genre="X", person_name="X"),
        credit(7, title="Old", release_year=1969),
        credit(8, title=None),
    ]
    assert_same_rows(
        similar_titles(make_df(spark, rows), k=1),
        [
            (2, "A", 1, 4, "B", 1.0, 3),
            (4, "B", 1, 2, "A", 6.0, 3),
            (5, "C", 1, 2, "A", 6.0, 2),
        ],
    )
