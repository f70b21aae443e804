"""One-hot encoding and decoding of categorical columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditroll.frames import nested_literal


def level_index(value: Column, levels: Sequence[str]) -> Column:
    """Return the 1-based index of `value` in `levels`, or 0 if it is null or unknown."""
    position = F.array_position(nested_literal(list(levels), "array<string>"), value)
    return F.coalesce(position.cast("int"), F.lit(0))


def one_hot(value: Column, levels: Sequence[str]) -> Column:
    """One-hot encode `value` as an array with 1 for the matching level and 0 for all others."""
    position = level_index(value, levels)
    return F.concat(
        F.array_repeat(F.lit(0), position - 1),
        F.array_repeat(F.lit(1), F.least(position, F.lit(1))),
        F.array_repeat(F.lit(0), len(levels) - position),
    )


def argmax_level(scores: Column, levels: Sequence[str]) -> Column:
    """Return the level with the highest indicator or score. Ties resolve to the first level."""
    position = F.array_position(scores, F.array_max(scores)).cast("int")
    return F.get(nested_literal(list(levels), "array<string>"), position - 1)
