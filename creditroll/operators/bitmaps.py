"""Bitmap-encoded integer sets, for filtering wide rows by membership without shuffling them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from creditroll.frames import column, unique_column_name

# Each bitmap row covers a block of 2 ** 10 consecutive integers, in words of 2 ** 6 bits.
_BLOCK_SHIFT, _WORD_SHIFT = 10, 6
_WORDS = 2 ** (_BLOCK_SHIFT - _WORD_SHIFT)

# Size of the bitmap filter in bits, at most about 60 MB as a join hash table. A prime far from
# powers of two and ten avoids collisions between ids allocated in round increments.
SIEVE_BITS = 331_804_481


def is_whole(df: DataFrame, name: str) -> bool:
    """Return whether the named column has an integral type."""
    return isinstance(df.select(column(name)).schema[0].dataType, IntegralType)


def to_bitmap_key(df: DataFrame, name: str) -> Column:
    """Return a key for `split_by_bitmap_filter`: the id column if integral, otherwise its hash."""
    return column(name) if is_whole(df, name) else F.xxhash64(column(name))


def block_index(number: Column) -> Column:
    return F.shiftright(number.cast("long"), _BLOCK_SHIFT)


def _word_and_bit(number: Column) -> tuple[Column, Column]:
    word = F.shiftright(number.cast("long"), _WORD_SHIFT).bitwiseAND(_WORDS - 1)
    bit_offset = number.cast("long").bitwiseAND(2**_WORD_SHIFT - 1).cast("int")
    return word.cast("int"), F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_offset
    )


def build_bitmap(numbers: DataFrame) -> DataFrame:
    """Build a bitmap from a single-column DataFrame: one `block, words` row per non-empty block."""
    number = F.col("number")
    word, bit = _word_and_bit(number)
    non_null = numbers.toDF("number").filter(number.isNotNull())
    bits = non_null.select(
        block_index(number).alias("block"), word.alias("word"), bit.alias("bit")
    )
    words_sql = ", ".join(
        f"bit_or(if(word = {index}, bit, 0L))" for index in range(_WORDS)
    )
    return bits.groupBy("block").agg(F.expr(f"array({words_sql})").alias("words"))


def estimate_bitmap_bytes(bitmap: DataFrame) -> int:
    """Estimate the memory a bitmap takes as a join hash table."""
    return bitmap.count() * (48 + 8 * _WORDS)


def has_bit(words: Column, number: Column) -> Column:
    """Check whether the bit for `number` is set in its block's `words`."""
    word, bit = _word_and_bit(number)
    return words[word].bitwiseAND(bit) != 0


def split_by_bitmap_filter(
    df: DataFrame, number: Column, filter_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `number` may be in `filter_keys` and definite non-matches.

    `filter_keys` has a single column, and matching is null-safe. Keys are taken modulo
    `SIEVE_BITS`, so the bitmap can always be broadcast, but more keys mean more false positives.
    Both DataFrames must be deterministic, returning the same rows on every read.
    """
    bit_col, block_col, words_col = (
        unique_column_name(df, name) for name in ("_place", "_block", "_words")
    )
    bit_indices = filter_keys.toDF("number").select(_filter_bit_index(F.col("number")))
    bitmap = F.broadcast(build_bitmap(bit_indices).toDF(block_col, words_col))
    indexed = df.withColumn(bit_col, _filter_bit_index(number))
    joined = indexed.join(
        bitmap, block_index(F.col(bit_col)) == F.col(block_col), "left"
    )
    is_candidate = F.coalesce(has_bit(F.col(words_col), F.col(bit_col)), F.lit(False))
    candidates = joined.filter(is_candidate)
    unmatched = joined.filter(~is_candidate)
    return candidates.drop(bit_col, block_col, words_col), unmatched.drop(
        bit_col, block_col, words_col
    )


def _filter_bit_index(number: Column) -> Column:
    return F.coalesce(F.pmod(number.cast("long"), F.lit(SIEVE_BITS)), F.lit(0))
