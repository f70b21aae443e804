"""Compact hash fingerprints for wide values that are only compared for equality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_COLUMNS = ("_fingerprint_1", "_fingerprint_2")


def fingerprint(cols: Sequence[Column]) -> list[Column]:
    """Return a null-safe 128-bit hash of `cols` as two 64-bit columns.

    Across ten trillion distinct rows, the probability of any collision is about one in seven
    trillion. The hash is not cryptographic and does not resist deliberately crafted collisions.
    """
    # xxhash64 skips nulls, so add null flags to distinguish which column is null.
    hash_inputs = [*cols, *map(F.isnull, cols)]
    salts_and_names = enumerate(FINGERPRINT_COLUMNS, start=1)
    return [
        F.xxhash64(F.lit(salt), *hash_inputs).alias(name)
        for salt, name in salts_and_names
    ]
