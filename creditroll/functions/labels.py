"""Text labels for decades, rare categories and generated columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

OTHER = "Other"
MISSING_TEXT = "NA"


def decade_label(year: Column) -> Column:
    """Return the decade label, e.g. `1990s` for 1994. Null years are grouped under `NAs`."""
    decade = (F.floor(year / 10) * 10).cast("string")
    return F.concat(F.coalesce(decade, F.lit(MISSING_TEXT)), F.lit("s"))


def null_safe_isin(value: Column, choices: Sequence) -> Column:
    """Like `isin`, but return false for null input so the result is safe to negate."""
    return value.isNotNull() & value.isin(list(choices))


def lump_categories(value: Column, vocabulary: Sequence[str]) -> Column:
    """Replace null and out-of-vocabulary values with `Other`."""
    return F.when(null_safe_isin(value, vocabulary), value).otherwise(OTHER)


def sanitize_name(text: Column) -> Column:
    """A name of letters, digits, dots and underscores: `Genres (1st)` gives `Genres..1st.`.

    Text that would not start like a name gets an `X` in front.
    """
    has_valid_start = text.rlike(r"^(\p{L}|\.(?![0-9]))")
    prefixed = F.when(has_valid_start, text).otherwise(F.concat(F.lit("X"), text))
    return F.regexp_replace(prefixed, r"[^\p{L}0-9._]", ".")


def suffix_duplicate_names(
    name: Column, order_by: str, partition_by: Sequence[str] = ()
) -> Column:
    """Append `.1`, `.2` and so on to duplicate names, leaving the first occurrence unchanged."""
    suffix = (
        F.row_number().over(Window.partitionBy(*partition_by, name).orderBy(order_by))
        - 1
    )
    return F.when(suffix == 0, name).otherwise(
        F.concat_ws(".", name, suffix.cast("string"))
    )
