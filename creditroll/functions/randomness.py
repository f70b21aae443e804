"""Deterministic pseudo-random values derived from row ids.

`F.rand` depends on partitioning and row order, so a task retry or a different storage layout can
change its output. Hashing the id avoids this. `purpose` salts the hash so that draws with the same
seed, such as sample membership and fold assignment, are independent.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

# Larger Poisson(1) counts have probability below 2**-64, so this cap loses nothing for 64-bit keys.
MAX_DRAW_COUNT = 20


def random_key(row_id: Column, seed: int, purpose: str) -> Column:
    """Return a uniform 64-bit key. xxHash64 is bijective on longs, so ids never collide."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), row_id.cast("long"))


def uniform(key: Column) -> Column:
    """Scale a 64-bit key to (0, 1], preserving key order."""
    return (F.shiftright(key, 11) + (2**52 + 1)) / float(2**53)


def assign_fold(row_id: Column, n_folds: int, seed: int) -> Column:
    """Return the row's 1-based cross-validation fold."""
    return (F.pmod(random_key(row_id, seed, "fold"), F.lit(n_folds)) + 1).cast("int")


def bootstrap_counts(row_id: Column, n_resamples: int, seed: int) -> Column:
    """Return an array with the row's count in each Poisson bootstrap resample.

    In n draws with replacement from n rows, the count converges to Poisson(1). Sampling it directly
    requires neither n nor coordination between tasks (Oza and Russell 2001).
    """
    base_keys = F.array_repeat(random_key(row_id, seed, "bootstrap"), n_resamples)
    keys = F.transform(base_keys, lambda key, resample_no: F.xxhash64(key, resample_no))
    return F.transform(keys, _poisson_count)


def _poisson_count(key: Column) -> Column:
    p_zero = 1 / sum(Fraction(1, math.factorial(k)) for k in range(30))
    pmf = [p_zero / math.factorial(k) for k in range(MAX_DRAW_COUNT)]
    first_bound, *bounds = [int(cdf * 2**64) - 2**63 for cdf in accumulate(pmf)]
    count = F.when(key < first_bound, 0)
    for k, bound in enumerate(bounds, start=1):
        count = count.when(key < bound, k)
    return count.otherwise(MAX_DRAW_COUNT)
