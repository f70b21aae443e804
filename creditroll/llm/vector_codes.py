"""Vector compression with product quantisation (Jégou et al., 2011).

Components are quantised to integers, vectors are split into subvectors (`parts`), and each
subvector is encoded as the index of the nearest centroid in its codebook. Codebooks are trained on
all rows with Lloyd's algorithm.

The vectors are materialized once as `value_dictionaries`. Each iteration scans those and shuffles
only per-task partial sums, which are the size of the codebooks. All arithmetic is on integers, so
the result does not depend on partitioning or row order.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from creditroll.frames import (
    column,
    nested_literal,
    create_local_df,
    unique_column_name,
)
from creditroll.llm.batches import (
    make_batch_udf,
    rows_to_batches,
    configure_arrow_batch_size,
    iter_rows,
)
from creditroll.llm.value_dictionaries import MAX_ROWS, VALUE_TYPE, ValueDictionaries
from creditroll.scratch import write_scratch
from creditroll.sources.commits import Table

SCALE = 4096
PARTS = 8
ENTRIES = 16
ITERATIONS = 6

# Vector components buffered per task. Larger blocks make dictionary encoding more effective.
BLOCK_COMPONENTS = 2**21

_BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "n_rows": pa.int32(),
        "values": pa.list_(pa.binary()),
        "codes": pa.list_(pa.binary()),
    }
)
_SAVED_SCHEMA = "entries array<array<long>>, parts int, scale double"


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are finite."""
    return F.coalesce(
        F.forall(vector, lambda value: F.abs(value) < math.inf), F.lit(False)
    )


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Row i of `entries` concatenates centroid i of every codebook, in units of `1 / scale`."""

    entries: np.ndarray
    parts: int = PARTS
    scale: float = SCALE

    @classmethod
    def train(
        cls,
        df: DataFrame,
        parts: int = PARTS,
        entries: int = ENTRIES,
        iterations: int = ITERATIONS,
        scale: float = SCALE,
        vec_id: str = "vec_id",
        vector_col: str = "embedding",
    ) -> Codebooks:
        """Train codebooks on finite vectors of the most common dimension (the largest on a tie).

        A component x is quantised to `floor(scale * x)`, and vectors are split as evenly as
        possible. Centroids are initialised from the vectors with the smallest ids, with null ids
        last and ties broken by vector. With fewer than `entries` vectors there are fewer centroids,
        and none for an empty input. Each iteration updates a centroid to the floored mean of its
        assigned subvectors, if any. All encodable rows are used, including duplicates, and other
        columns are ignored.
        """
        if parts < 1 or not 1 <= entries <= 256 or scale <= 0:
            raise ValueError(
                "Codes need a part, 1 to 256 entries for it, and a positive scale"
            )
        vectors_df = df.select(column(vec_id), column(vector_col)).toDF("id", "vector")
        by_dim = vectors_df.filter(is_finite(F.col("vector"))).groupBy(
            F.size("vector").alias("length")
        )
        mode_row = by_dim.count().orderBy(F.desc("count"), F.desc("length")).first()
        codebooks = cls(
            np.empty((0, mode_row.length if mode_row else 0), np.int64), parts, scale
        )

        vectors_df = vectors_df.filter(codebooks._fits(F.col("vector")))
        seed_rows = (
            vectors_df.orderBy(F.asc_nulls_last("id"), "vector")
            .limit(entries)
            .collect()
        )
        if not seed_rows:
            return codebooks
        centroids = codebooks._quantised(
            pa.array([row.vector for row in seed_rows], pa.list_(pa.float64()))
        )
        codebooks = replace(codebooks, entries=centroids.astype(np.int64))
        blocks_df = codebooks._stored_blocks(vectors_df.select("vector"))
        for _ in range(iterations):
            previous = codebooks
            codebooks = codebooks._moved(blocks_df)
            if np.array_equal(codebooks.entries, previous.entries):
                break
        return codebooks

    def with_codes(self, df: DataFrame, vector_col: str = "embedding") -> DataFrame:
        """Filter to finite vectors and add `code` and `error` columns, without a shuffle.

        `code` has one byte per subvector: the index of its nearest centroid, the lowest on a tie.
        `error` is the sum of the squared distances, in quantised units. Both overwrite existing
        columns of the same name. They are null if the vector's dimension does not match the
        codebooks, or if a component is large enough for the error to overflow 64 bits.
        """
        encode_udf = make_batch_udf(lambda: self._encode, "code binary, error long")
        temp_col = unique_column_name(df, "_coded")
        vector = column(vector_col)
        valid_vector = F.when(self._fits(vector), vector)
        encoded_df = df.filter(is_finite(vector)).withColumn(
            temp_col, encode_udf(valid_vector)
        )
        return encoded_df.withColumns(
            {key: F.col(temp_col)[key] for key in ("code", "error")}
        ).drop(temp_col)

    def decode(self, code: Column) -> Column:
        """Reconstruct the approximate vector from a code in the JVM. A null code gives null."""
        # Add half a unit to correct the average bias from flooring.
        codebooks = [
            ((codebook + 0.5) / self.scale).tolist() for codebook in self.by_part()
        ]

        def get_centroid(codebook: Column, part: Column) -> Column:
            return codebook[
                F.conv(F.hex(F.substring(code, part + 1, 1)), 16, 10).cast("int")
            ]

        return F.flatten(
            F.transform(
                nested_literal(codebooks, "array<array<array<double>>>"), get_centroid
            )
        )

    def by_part(self) -> list[np.ndarray]:
        """Return the codebook for each subvector, with one row per centroid."""
        return [self.entries[:, dims] for dims in self._slices]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the codebooks to `path`, replacing any existing ones."""
        row = (self.entries.tolist(), self.parts, float(self.scale))
        Table(spark, path).commit(create_local_df(spark, [row], _SAVED_SCHEMA))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebooks:
        """Load the latest codebooks saved at `path`."""
        entries, parts, scale = Table(spark, path).latest().first()
        return cls(np.array(entries or np.empty((0, 0)), np.int64), parts, scale)

    @property
    def _length(self) -> int:
        return self.entries.shape[1]

    @property
    def _slices(self) -> list[slice]:
        bounds = (self._length * part // self.parts for part in range(self.parts + 1))
        return [slice(start, stop) for start, stop in pairwise(bounds)]

    def _fits(self, vector: Column) -> Column:
        max_magnitude = (math.isqrt(2**61 // max(self._length, 1)) - 2) / self.scale
        is_in_range = F.forall(vector, lambda value: F.abs(value) <= max_magnitude)
        return (F.size(vector) == self._length) & is_in_range

    def _quantised(self, vectors: pa.Array) -> np.ndarray:
        scaled = vectors.flatten().cast(pa.float64()).to_numpy() * self.scale
        return np.floor(scaled).astype(VALUE_TYPE).reshape(len(vectors), self._length)

    def _blocks(self, batches: Iterable[pa.Array]) -> Iterator[list[ValueDictionaries]]:
        """Yield blocks of vectors in input order, dictionary-encoded per subvector."""
        block_size = min(BLOCK_COMPONENTS // max(self._length, 1) + 1, MAX_ROWS)
        buffer = np.empty((0, self._length), VALUE_TYPE)
        for vectors in batches:
            buffer = np.concatenate([buffer, self._quantised(vectors)])
            while len(buffer) >= block_size:
                yield [
                    ValueDictionaries.of(buffer[:block_size, dims])
                    for dims in self._slices
                ]
                buffer = buffer[block_size:]
        if len(buffer):
            yield [ValueDictionaries.of(buffer[:, dims]) for dims in self._slices]

    def _stored_blocks(self, df: DataFrame) -> DataFrame:
        def encode_partition(batches):
            blocks = self._blocks(batch["vector"] for batch in batches)
            rows = (
                (part, *encoded.to_row())
                for block in blocks
                for part, encoded in enumerate(block)
            )
            return rows_to_batches(
                rows, _BLOCK_SCHEMA, lambda row: sum(map(len, row[2] + row[3]))
            )

        configure_arrow_batch_size(df.sparkSession)
        return write_scratch(
            df.mapInArrow(encode_partition, from_arrow_schema(_BLOCK_SCHEMA))
        )

    def _moved(self, blocks_df: DataFrame) -> Codebooks:
        """Run one iteration of Lloyd's algorithm. `slot` indexes the flattened `entries`."""
        slices = self._slices
        n_centroids = len(self.entries)

        def aggregate_partition(batches):
            totals, counts = np.zeros((2, *self.entries.shape), np.int64)
            for part, *fields in iter_rows(batches):
                block = ValueDictionaries.from_row(*fields)
                dims = slices[part]
                assignments, _ = block.nearest(self.entries[:, dims])
                totals[:, dims] += block.sums_by(assignments, n_centroids)
                counts[:, dims] += np.bincount(assignments, minlength=n_centroids)[
                    :, None
                ]
            slots = np.flatnonzero(counts)
            yield pa.record_batch(
                {"slot": slots, "total": totals.flat[slots], "n": counts.flat[slots]}
            )

        partials_df = blocks_df.mapInArrow(
            aggregate_partition, "slot long, total long, n long"
        )
        sums_df = partials_df.groupBy("slot").agg(
            F.sum(F.col("total").cast("decimal(28)")), F.sum("n")
        )
        centroids = self.entries.copy()
        for slot, total, n in sums_df.collect():
            centroids.flat[slot] = int(total) // n
        return replace(self, entries=centroids)

    def _encode(self, vectors: pa.Array) -> pa.Array:
        """Compute `code` and `error` for each non-null vector."""
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False) & bool(
            len(self.entries)
        )
        codes = np.zeros((len(vectors), self.parts), np.uint8)
        errors = np.zeros(len(vectors), int)
        pending_indices = np.flatnonzero(is_valid)
        for block in self._blocks([vectors.filter(is_valid)]):
            row_indices, pending_indices = np.split(pending_indices, [block[0].n_rows])
            for part, (subvectors, codebook) in enumerate(
                zip(block, self.by_part(), strict=True)
            ):
                codes[row_indices, part], distances = subvectors.nearest(codebook)
                errors[row_indices] += distances
        layout = (
            pa.binary(self.parts),
            len(codes),
            [None, pa.py_buffer(codes.tobytes())],
        )
        fields = [pa.Array.from_buffers(*layout).cast(pa.binary()), pa.array(errors)]
        return pa.StructArray.from_arrays(
            fields, ["code", "error"], mask=pa.array(~is_valid)
        )
