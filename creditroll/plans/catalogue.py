"""Credit-level and film-level views of an extract, used as inputs to the analyses.

The grain of `credits` is one row per credit, not per film. Each analysis names its input view:

- `credits`: the raw extract;
- `distinct`: the output of `distinct_credits`, or of `distinct_credit_values` for the columns the
  analysis needs; each film is implicitly weighted by its number of credits;
- `films`: the output of `film_table`.

Filtering before and after deduplicating by title gives different results, so an analysis that
must filter first takes `credits`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from creditroll.operators.cleaning import (
    deduplicate_and_select,
    deduplicate_wide_rows,
    keep_first_per_key_wide,
)
from creditroll.operators.sampling import SEED, sample_fraction

SAMPLE_FRACTION = 0.01


def distinct_credits(credits: DataFrame) -> DataFrame:
    """Deduplicate credits, keeping the first occurrence of each."""
    return deduplicate_wide_rows(credits)


def distinct_credit_values(credits: DataFrame, *selected: Column | str) -> DataFrame:
    """Return `row_id` and `selected` for each distinct credit. Much cheaper than all columns."""
    return deduplicate_and_select(credits, selected)


def sample_credits(
    credits: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return a deterministic, exact-size sample of the distinct credits."""
    return sample_fraction(
        credits, fraction, seed, among=distinct_credit_values(credits)
    )


def film_table(credits: DataFrame) -> DataFrame:
    """Return the first full row per title. Duplicates have no effect, so need not be dropped first."""
    return keep_first_per_key_wide(credits, ["title"])
