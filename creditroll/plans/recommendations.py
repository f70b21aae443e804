"""Content-based film recommendations, using the same attributes as segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditroll.operators.cleaning import drop_incomplete_rows, keep_first_per_key_wide
from creditroll.operators.ordering import sort_order
from creditroll.operators.similarity import with_most_similar
from creditroll.plans.segments import CATEGORIES, FIRST_YEAR, filter_director_credits
from creditroll.scratch import write_scratch

TITLES_PER_FILM = 3


def similar_titles(
    credits: DataFrame, k: int = TITLES_PER_FILM, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Return each film's `k` most similar films by matching country, genre and director.

    Each title is represented by its first complete director credit since `first_year`; rare
    categories are not lumped. Ties are broken by higher rating, then lower `row_id`. Films with no
    matching attribute are never recommended, so some films get fewer than `k` results.
    """
    film_cols = ("row_id", "title", "rating")
    director_credits = drop_incomplete_rows(
        filter_director_credits(credits, first_year), ["title"]
    )
    films = write_scratch(
        keep_first_per_key_wide(director_credits, ["title"]).select(
            *film_cols, *CATEGORIES
        )
    )
    matches = with_most_similar(films, CATEGORIES, sort_order("-rating", "row_id"), k)
    similar_cols = [
        F.col("similar")[name].alias(f"similar_{name}") for name in film_cols
    ]
    return matches.select("row_id", "title", "place", *similar_cols, "n_shared")
