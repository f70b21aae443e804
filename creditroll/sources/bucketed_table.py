"""An append-only bucketed table that can be joined on its keys without being shuffled.

Each commit is written with `bucketBy` on a hash of the keys. Spark only uses bucketing for catalog
tables, so commits are registered as partitions of a single external table. All data and metadata
live in the table's directories, so any later session can register them again.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.frames import columns, quote_identifier, sql_string_literal
from creditroll.functions.fingerprints import fingerprint
from creditroll.operators import joins
from creditroll.scratch import materialize, with_setting
from creditroll.sources import storage
from creditroll.sources.commits import Table

KEY_HASH = "key_hash"

# Maximum incoming bytes per task for a hash join. Larger inputs use sort-merge, which can spill.
HASHED_BYTES_PER_BUCKET = 64 * 2**20

# Each task sorts the rows it writes, so buckets with more rows than this are split across tasks.
ROWS_PER_WRITER = 500_000

# A group is skewed if it exceeds both this row count and this fraction of the mean bucket size.
CROWDED_ROWS, CROWDED_SHARE = 1000, 1 / 16

# Must be disabled, or Spark ignores bucketing when a join has keys besides the bucket column.
_BUCKETS_NEED_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"

# Must be disabled, or Spark treats the table location as a glob pattern.
_PATHS_ARE_PATTERNS = "__globPaths__"


class BucketedTable(Table):
    """A bucketed table whose first commit records the schema and bucket count in an empty table.

    A commit must not contain many rows with the same keys, since they hash to the same bucket.

    Rows with equal values for the `together` keys form a *group* and are co-located in one bucket,
    unless `prepare` detected that the group is skewed. Co-location lets repeated values compress
    well in shuffles and files. Like the schema and bucket count, the grouping is fixed by the
    first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        buckets: int = 1,
        together: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.buckets = buckets
        self.together = list(together)
        self._crowded, self._writers_per_bucket = [], 1
        self._layout = Table(spark, f"{self.path}/layout")
        if self._layout.has(0):
            self.schema = self._layout.read(0).schema
            layout = self.schema[KEY_HASH].metadata
            self.buckets = layout["buckets"]
            self.together = layout.get("together", [])
            self._crowded = layout.get("crowded", [])
        elif self.commits():
            raise ValueError(
                f"{self.path} is not bucketed; start anew in another folder"
            )

    def prepare(self, expected_df: DataFrame) -> None:
        """Set write parallelism for the next commit and, for a new table, detect skewed groups."""
        rows_per_bucket = expected_df.count() / self.buckets
        self._writers_per_bucket = max(math.ceil(rows_per_bucket / ROWS_PER_WRITER), 1)
        if self.together and not self.schema:
            counts_df = expected_df.groupBy(_hash_columns(self.together)).count()
            skewed_df = counts_df.filter(
                F.col("count") > max(CROWDED_ROWS, rows_per_bucket * CROWDED_SHARE)
            )
            self._crowded = [row[0] for row in skewed_df.collect()]

    def by_bucket(self) -> DataFrame:
        """Read all commits, including `KEY_HASH` and `commit_no`, with one partition per bucket."""
        if not (commits := self.commits()):
            raise FileNotFoundError(f"{self.path} holds no complete commit")
        partitions = [
            f"PARTITION (commit_no = {n}) {self._location(path)}"
            for n, path in commits.items()
        ]
        table_name = (
            "creditroll_" + hashlib.sha256(partitions[0].encode()).hexdigest()[:32]
        )
        fields = [
            f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
            for field in self.schema
        ]
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({", ".join(fields)}, commit_no bigint)
            USING parquet OPTIONS ('{_PATHS_ARE_PATTERNS}' = false) PARTITIONED BY (commit_no)
            CLUSTERED BY ({KEY_HASH}) INTO {self.buckets} BUCKETS {self._location(self.path)}"""
        )
        self.spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partitions)}"
        )
        return self.spark.table(table_name)

    def look_up(self, incoming_df: DataFrame) -> DataFrame:
        """Left join `incoming_df` to the table, adding a `stored` struct that is null if unmatched.

        `incoming_df` must be unique by key and is the only side shuffled. Candidates are matched
        by hash, then confirmed with a null-safe comparison of the keys.
        """
        incoming_df = materialize(incoming_df)
        bucket_id = F.pmod(F.hash(self._key_hash()), F.lit(self.buckets))
        sizes_df = incoming_df.groupBy(bucket_id).agg(
            F.sum(joins.estimate_row_bytes(incoming_df)).alias("size")
        )
        fits_in_memory = sizes_df.filter(
            F.col("size") > HASHED_BYTES_PER_BUCKET
        ).isEmpty()
        partitioned_df = self._dealt(incoming_df).hint(
            "shuffle_hash" if fits_in_memory else "merge"
        )
        key_struct = F.struct(*columns(self.keys))
        stored_df = self.by_bucket().select(
            F.col(KEY_HASH).alias("_stored_hash"),
            key_struct.alias("_stored_keys"),
            F.struct("*").alias("stored"),
        )
        # Use `between` because an equality predicate would shuffle both sides on the keys.
        keys_match = key_struct.between(F.col("_stored_keys"), F.col("_stored_keys"))
        join_condition = (F.col(KEY_HASH) == F.col("_stored_hash")) & keys_match
        if self.together:
            # Also join on the full key hash to avoid comparing every pair of rows in a group.
            stored_keys = [F.col("_stored_keys")[key] for key in self.keys]
            join_condition &= _hash_columns(self.keys) == fingerprint(stored_keys)[0]
        return partitioned_df.join(stored_df, join_condition, "left").drop(
            "_stored_hash", "_stored_keys"
        )

    def _key_hash(self) -> Column:
        if not self.together:
            return _hash_columns(self.keys)
        group_hash = _hash_columns(self.together)
        return F.when(
            group_hash.isin(self._crowded), _hash_columns(self.keys)
        ).otherwise(group_hash)

    def _dealt(self, rows: DataFrame, tasks_per_bucket: int = 1) -> DataFrame:
        hashed_df = rows.withColumn(KEY_HASH, self._key_hash())
        return hashed_df.repartition(self.buckets * tasks_per_bucket, KEY_HASH)

    def _save(self, df: DataFrame, commit_dir: str) -> None:
        partitioned_df = self._dealt(df, self._writers_per_bucket)
        table_name = f"creditroll_{uuid.uuid4().hex}"
        if not self.schema:
            layout = {
                "buckets": self.buckets,
                "together": self.together,
                "crowded": self._crowded,
            }
            self._layout.commit(
                partitioned_df.limit(0).withMetadata(KEY_HASH, layout), 0
            )
            self.schema = partitioned_df.schema
        writer = self._marked_writer(partitioned_df).bucketBy(self.buckets, KEY_HASH)
        writer = writer.option(_PATHS_ARE_PATTERNS, False).option("compression", "zstd")
        with with_setting(df.sparkSession, _BUCKETS_NEED_ALL_KEYS, "false"):
            writer.saveAsTable(
                table_name, path=storage.absolute(self.spark, commit_dir)
            )
        self._writers_per_bucket = 1
        # The table is external, so this removes the catalog entry and keeps the data files.
        self.spark.sql(f"DROP TABLE {table_name}")

    def _location(self, path: str) -> str:
        return f"LOCATION {sql_string_literal(storage.absolute(self.spark, path))}"


def _hash_columns(column_names: Sequence[str]) -> Column:
    return fingerprint(columns(column_names))[0]
