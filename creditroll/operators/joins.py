"""Null-safe equi-joins with skew handling for hot keys."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from creditroll.frames import column, columns, require_columns, unique_column_name
from creditroll.operators.bitmaps import (
    build_bitmap,
    block_index,
    has_bit,
    is_whole,
    estimate_bitmap_bytes,
)
from creditroll.scratch import materialize, write_scratch

log = logging.getLogger(__name__)

BROADCAST_BYTES = 64 * 2**20

# A key that produces fewer joined rows than this is not worth salting.
HOT_KEY_ROWS = 100_000

# Join keys: column names shared by both sides, or a mapping from left name to right name.
Keys = Sequence[str] | Mapping[str, str]


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Keys, how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, keeping only the left side's key columns."""
    right, keys = _align_join_keys(right, keys)
    renames = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    condition = [
        column(key).eqNullSafe(F.col(renamed)) for key, renamed in renames.items()
    ]
    return left.join(right.withColumnsRenamed(renames), condition, how).drop(
        *renames.values()
    )


def _align_join_keys(right: DataFrame, keys: Keys) -> tuple[DataFrame, list[str]]:
    """Rename the right join keys to match the left. Colliding non-key columns get an underscore."""
    if not isinstance(keys, Mapping):
        return right, list(keys)
    require_columns(right, keys.values(), "The right side")
    value_cols = [name for name in right.columns if name not in keys.values()]
    renamed = [
        unique_column_name(right, name) if name in keys else name for name in value_cols
    ]
    return right.select(*columns([*keys.values(), *value_cols])).toDF(
        *keys, *renamed
    ), list(keys)


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the memory `df` takes as a join hash table. Triggers a full scan."""
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's contribution to `size_in_bytes`."""
    size = F.lit(32 + 8 * len(df.columns)).cast("long")
    for field in df.schema:
        value = column(field.name)
        if not isinstance(field.dataType, AtomicType):
            value = F.to_json(value)
        elif not isinstance(field.dataType, (StringType, BinaryType)):
            continue
        size += F.coalesce(F.octet_length(value), F.lit(0))
    return size


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Keys,
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join `rows` to a lookup table that has few rows per key and is usually small.

    The table is broadcast if its estimated size fits, and joined with `balanced_join` otherwise.
    A stream's keys cannot be counted in advance, so its micro-batches are joined without salting.
    """
    table = materialize(table)
    if size_in_bytes(table) <= broadcast_bytes:
        return null_safe_join(rows, F.broadcast(table), keys, how)
    log.info("The lookup table on %s is too large to broadcast", ", ".join(keys))
    if rows.isStreaming:
        return null_safe_join(rows, table.hint("merge"), keys, how)
    return balanced_join(rows, table, keys, how)


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Keys,
    how: str = "inner",
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Run an inner or left shuffle join, salting hot keys in proportion to their output size.

    A hot key's left rows are salted by row hash, and its right rows are replicated for every salt.
    Adaptive query execution cannot handle this skew for a many-to-many key with a small input and
    a large output. Both sides are read twice, so they should be cheap to compute.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A balanced join is 'inner' or 'left', not {how!r}")
    right, keys = _align_join_keys(right, keys)
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = _find_hot_keys(left, right, keys, 4 * n_partitions, hot_key_rows)
    if hot_keys.isEmpty():
        return null_safe_join(left, right.hint("merge"), keys, how)

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        hashed = df.withColumn("_key_hash", F.xxhash64(*columns(keys)))
        salted = hashed.join(F.broadcast(hot_keys), "_key_hash", "left").withColumn(
            "_salt", salt
        )
        salted_key = F.xxhash64("_key_hash", "_salt").alias("_piece")
        return salted.select(*columns(df.columns), salted_key).repartition(
            n_partitions, "_piece"
        )

    join_key = F.struct(*columns(keys))
    n_salts = F.coalesce("_salts", F.lit(1))
    left = salt_and_repartition(left, F.pmod(F.hash(*columns(left.columns)), n_salts))
    right = salt_and_repartition(right, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    right = right.withColumns({"_right_key": join_key, "_right_piece": F.col("_piece")})
    # An equality predicate would make Spark reshuffle on the keys and coalesce small partitions.
    has_same_key = join_key.between(F.col("_right_key"), F.col("_right_key"))
    condition = (F.col("_piece") == F.col("_right_piece")) & has_same_key
    joined = left.join(right.drop(*keys, "_piece").hint("merge"), condition, how)
    return joined.drop("_piece", "_right_piece", "_right_key")


def _find_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    pieces: int,
    hot_key_rows: int,
) -> DataFrame:
    """Find keys with over `1 / pieces` of the join output. Returns fewer than `pieces` rows."""

    def count_by_key(df: DataFrame, count_col: str) -> DataFrame:
        key_hash = F.xxhash64(*columns(keys)).alias("_key_hash")
        return df.groupBy(key_hash).agg(F.count("*").cast("double").alias(count_col))

    counts = count_by_key(left, "lefts").join(
        count_by_key(right, "rights"), "_key_hash", "left"
    )
    output_counts = counts.withColumn(
        "output", F.col("lefts") * F.coalesce("rights", F.lit(1.0))
    )
    output_fraction = F.col("output") / output_counts.agg(F.sum("output")).scalar()
    salt_counts = output_counts.filter(F.col("output") >= hot_key_rows).select(
        "_key_hash", F.ceil(output_fraction * pieces).cast("int").alias("_salts")
    )
    return materialize(salt_counts.filter(F.col("_salts") > 1))


def possible_matches(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Prefilter a large table, without shuffling it, to the rows whose keys may be in `batch`.

    No matching row is dropped. If the batch's key hashes are too large to broadcast, the table is
    returned unchanged and the downstream join does the filtering.
    """
    key_hash = F.xxhash64(*columns(keys))
    hashes = batch.select(key_hash.alias("_key_hash"))
    if size_in_bytes(hashes) > broadcast_bytes:
        return target
    return target.join(F.broadcast(hashes), key_hash == F.col("_key_hash"), "left_semi")


def anti_join_by_id(
    df: DataFrame,
    excluded: DataFrame,
    row_id: str = "row_id",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop rows whose `row_id` is in `excluded`. An identical row with a different id is kept.

    Integral ids are packed into a bitmap. If it is small enough to broadcast, `df` is not
    shuffled. Otherwise `df` is repartitioned once by bitmap block and hash joined without a sort.
    """
    ids = excluded.select(column(row_id))
    if not (is_whole(df, row_id) and is_whole(ids, row_id)):
        return df.join(ids, row_id, "left_anti").select(*columns(df.columns))
    block_col, words_col = (
        unique_column_name(df, name) for name in ("_block", "_words")
    )
    bitmap = write_scratch(build_bitmap(ids)).toDF(block_col, words_col)
    row_block = block_index(column(row_id))
    if (bitmap_bytes := estimate_bitmap_bytes(bitmap)) <= broadcast_bytes:
        bitmap = F.broadcast(bitmap)
    else:
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_partitions = max(n_partitions, math.ceil(bitmap_bytes / BROADCAST_BYTES))
        bitmap = bitmap.repartition(n_partitions, block_col).hint("shuffle_hash")
        df = df.repartition(n_partitions, row_block)
    is_excluded = (row_block == F.col(block_col)) & has_bit(
        F.col(words_col), column(row_id)
    )
    return df.join(bitmap, is_excluded, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
