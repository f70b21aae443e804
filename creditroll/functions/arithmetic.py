"""Deterministic sums and means that do not depend on row order.

Floating-point addition is not associative, so two equal means can differ in their last bit between
runs and no longer tie. Values used for ranking or comparison are therefore summed as decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative tolerance, well above the rounding error of a few operations on equal exact values.
ROUNDING_TOLERANCE = 1e-13


def to_decimal(value: Column) -> Column:
    """Cast a double to its decimal value as written: 7.1 becomes 7.1, not 7.0999999999999996."""
    return _raise_on_overflow(value.try_cast("decimal(34,16)"), value.isNotNull())


def exact_mean(value: Column) -> Column:
    """Aggregate to a mean with 20 decimal places, so equal means compare equal on every run."""
    return _raise_on_overflow(F.try_avg(to_decimal(value)), F.count(value) > 0)


def exact_mean_from_sum(total: Column, count: Column) -> Column:
    """Compute `exact_mean` from a stored sum and count of `to_decimal` values."""
    return _raise_on_overflow(
        F.try_divide(total.try_cast("decimal(38,20)"), count), count > 0
    )


def stable_sum(value: Column) -> Column:
    """Aggregate doubles to a sum that is independent of row order."""
    decimal_value = _raise_on_overflow(
        value.try_cast("decimal(38,16)"), value.isNotNull() & ~F.isnan(value)
    )
    return _raise_on_overflow(
        F.try_sum(decimal_value), F.count(decimal_value) > 0
    ).cast("double")


def _raise_on_overflow(result: Column, expect_non_null: Column) -> Column:
    """Raise on an unexpected null. Outside ANSI mode, Spark would silently skip the value."""
    message = (
        "A value is beyond the range of exact sums, which is 18 digits before the point"
    )
    return F.coalesce(result, F.when(expect_non_null, F.raise_error(message)))


def percent_change(value: Column, previous: Column) -> Column:
    """Return the percentage change from `previous`, or null if `previous` is null or zero."""
    return (
        F.try_divide((value - previous).cast("double"), previous.cast("double")) * 100
    )
