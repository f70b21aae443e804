"""Exact top-k similarity search on shared attribute values, without an all-pairs comparison.

If row B is a top-`k` match for row A, it must be among the first `k + 1` rows that have the values
A and B share, because any earlier row is either a better match or A itself. Each combination of
values (a blocking key) therefore needs only `k + 1` candidates, regardless of its row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditroll.frames import column, columns
from creditroll.operators.joins import lookup_join
from creditroll.operators.ranking import top_rows_per_group
from creditroll.scratch import materialize


def with_most_similar(
    df: DataFrame,
    attributes: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    row_id: str = "row_id",
) -> DataFrame:
    """Join each row to its top `k` matches, adding `place`, `n_shared` and the full row `similar`.

    Other rows are ranked by descending number of equal attributes, then by `order_by`, which must
    not produce ties. A match must share at least one value, and nulls never match. The cost doubles
    with each attribute. `df` is read twice, so it should be cheap to compute.
    """
    if k < 1 or not attributes:
        raise ValueError(
            "Finding similar rows needs at least one attribute and one match per row"
        )
    joined_df = lookup_join(
        df, _build_shortlists(df, attributes, order_by, k + 1), attributes
    )
    neighbours = F.filter(
        "_shortlist", lambda match: match["similar"][row_id] != column(row_id)
    )
    matches = joined_df.select(
        "*", F.posexplode(F.slice(neighbours, 1, k)).alias("_index", "_match")
    )
    rank = (F.col("_index") + 1).alias("place")
    return matches.select(
        *columns(df.columns), rank, "_match.n_shared", "_match.similar"
    )


def _build_shortlists(
    df: DataFrame,
    attributes: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Build a `_shortlist` of the top `limit` matches for each distinct attribute combination."""
    key_cols = [f"_key_{index}" for index in range(len(attributes))]
    query_cols = [f"_own_{index}" for index in range(len(attributes))]
    top_df = materialize(top_rows_per_group(df, attributes, order_by, limit, "_place"))
    keyed_df = top_df.select("*", F.inline(_value_subsets(attributes)).alias(*key_cols))
    candidates = top_rows_per_group(keyed_df, key_cols, order_by, limit, "_place")
    query_df = (
        keyed_df.filter("_place = 1")
        .select(*key_cols, *columns(attributes))
        .toDF(*key_cols, *query_cols)
    )

    def count_equal_attributes(cols: Sequence[str]) -> Column:
        pairs = zip(cols, attributes, strict=True)
        return sum(
            F.when(F.col(name) == column(attr), 1).otherwise(0) for name, attr in pairs
        )

    # A candidate can match on several blocking keys. Deduplicate to the key with all shared values.
    scored_pairs = (
        lookup_join(query_df, candidates, key_cols)
        .withColumn("n_shared", count_equal_attributes(query_cols))
        .filter(
            (F.col("n_shared") == count_equal_attributes(key_cols))
            & (F.col("n_shared") > 0)
        )
    )
    top_matches = top_rows_per_group(
        scored_pairs, query_cols, [F.desc("n_shared"), *order_by], limit, "_place"
    )
    match = F.struct(
        "_place", "n_shared", F.struct(*columns(df.columns)).alias("similar")
    )
    shortlists = top_matches.groupBy(*query_cols).agg(
        F.sort_array(F.collect_list(match))
    )
    return shortlists.toDF(*attributes, "_shortlist")


def _value_subsets(attributes: Sequence[str]) -> Column:
    """Return the distinct subsets of a row's attribute values, with excluded values set to null."""
    subsets = [
        F.struct(*map(F.when, map(F.lit, mask), columns(attributes)))
        for mask in product((True, False), repeat=len(attributes))
        if any(mask)
    ]
    return F.array_distinct(F.array(*subsets))
