"""Deterministic sampling, splitting and resampling, independent of partitioning and row order.

A sample of size k consists of the k rows with the smallest random keys. A sort and limit would send
all k rows through one task, so the k-th key is found by radix selection and used as a filter cutoff.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditroll.frames import column, columns
from creditroll.functions.randomness import bootstrap_counts, assign_fold, random_key
from creditroll.scratch import write_scratch

SEED = 42
TRAIN, TEST = "train", "test"

# Key bits processed per radix selection pass. Each pass collects one count per bucket.
BITS_PER_PASS = 12

# Switch from radix selection to a top-k sort once the remaining rank is at most this value.
SORTED_KEYS = 10_000


def sample_fraction(
    df: DataFrame,
    fraction: float,
    seed: int = SEED,
    among: DataFrame | None = None,
    row_id: str = "row_id",
) -> DataFrame:
    """Sample exactly `n * fraction` rows (rounded half to even) uniformly without replacement.

    `df` is read twice, first for its IDs. To sample from a subset that is expensive to compute, pass
    the full table as `df` and the subset as `among`. The subset is then evaluated once, for IDs only.
    """
    _validate_fraction(fraction)
    key = random_key(column(row_id), seed, "sample")
    ids = write_scratch((df if among is None else among).select(column(row_id)))
    is_sampled = key <= F.lit(
        _find_kth_smallest_key(ids, key, lambda n: round(n * fraction))
    )
    if among is None:
        return df.filter(is_sampled)
    sampled_df = df.filter(is_sampled).join(ids.filter(is_sampled), row_id, "left_semi")
    return sampled_df.select(*columns(df.columns))


def with_train_test_split(
    df: DataFrame, train_share: float = 0.7, seed: int = SEED, row_id: str = "row_id"
) -> DataFrame:
    """Add `split_name`: `train` for exactly `floor(n * train_share)` random rows, else `test`."""
    (is_training,) = training_filters(df, [train_share], seed, row_id)
    return df.withColumn("split_name", F.when(is_training, TRAIN).otherwise(TEST))


def training_filters(
    df: DataFrame,
    train_shares: Sequence[float],
    seed: int = SEED,
    row_id: str = "row_id",
) -> list[Column]:
    """Return one predicate per share that selects the training rows of `with_train_test_split`."""
    for train_share in train_shares:
        _validate_fraction(train_share)
    key = random_key(column(row_id), seed, "split")
    ids = write_scratch(df.select(column(row_id)))

    def build_filter(train_share: float) -> Column:
        cutoff = _find_kth_smallest_key(ids, key, lambda n: math.floor(n * train_share))
        return F.lit(False) if cutoff is None else key <= cutoff

    return [build_filter(train_share) for train_share in train_shares]


def with_folds(
    df: DataFrame, n_folds: int = 5, seed: int = SEED, row_id: str = "row_id"
) -> DataFrame:
    """Add `fold_no`, a random cross-validation fold from 1 to `n_folds`."""
    return df.withColumn("fold_no", assign_fold(column(row_id), n_folds, seed))


def with_bootstrap_draws(
    df: DataFrame, n_resamples: int = 25, seed: int = SEED, row_id: str = "row_id"
) -> DataFrame:
    """Add `draws` (the row's count per resample) and `n_out_of_bag` (the number of zero counts)."""
    draws = bootstrap_counts(column(row_id), n_resamples, seed)
    n_out_of_bag = n_resamples - F.size(F.array_remove("draws", 0))
    return df.withColumn("draws", draws).withColumn("n_out_of_bag", n_out_of_bag)


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share of the rows lies between 0 and 1, not {fraction}")


def _find_kth_smallest_key(
    df: DataFrame, key: Column, sample_size_fn: Callable[[int], int]
) -> int | None:
    """Return the k-th smallest key, where `k = sample_size_fn(row count)`, or None if k is 0.

    Uses radix selection: each pass buckets the keys by their next bits and keeps the bucket that
    contains the k-th key. Three passes reduce a hundred trillion rows to a small sort.
    """
    keys = df.select(key.alias("key"))
    rank = None
    for shift in range(64 - BITS_PER_PASS, 0, -BITS_PER_PASS):
        bucket = F.shiftright("key", shift)
        bucket_counts = sorted(keys.groupBy(bucket).count().collect())
        if rank is None:
            rank = sample_size_fn(sum(count for _, count in bucket_counts))
        if rank == 0:
            return None
        for bucket_id, count in bucket_counts:
            if rank <= count:
                keys = keys.filter(bucket == bucket_id)
                break
            rank -= count
        if rank <= SORTED_KEYS:
            break
    return keys.orderBy("key").limit(rank).agg(F.max("key")).first()[0]
