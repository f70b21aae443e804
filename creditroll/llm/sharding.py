"""Partition a corpus into shards of roughly equal byte size using a k-d tree over its metadata.

Each node represents a range of shard ids and is split on its widest dimension at the exact
byte-weighted median, or a nearby quantile if its shard count is odd. Each shard therefore covers a
compact region of the metadata, so readers that filter by language or source can skip other shards.
All nodes at a level are split together, using a narrow projection that excludes the text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from creditroll.frames import column, columns, nested_literal, require_columns
from creditroll.llm.expressions import text_or_empty
from creditroll.operators.joins import balanced_join
from creditroll.operators.ordering import with_position, with_running_totals
from creditroll.scratch import eager_shuffle_cleanup, write_scratch


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int | None = None,
    shards: int | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    spread_copies: bool = False,
) -> DataFrame:
    """Return a shard assignment `(doc_id, row_hash, size, text_crc32, shard, slot)` per input row.

    Specify either `target_bytes` per shard or the number of `shards`. A document's size is its UTF-8
    byte length plus one for a separator, so null or empty text has size 1. Slots are numbered from
    0 within each shard, ordered by id. Documents are never split.

    Duplicate texts are colocated in one shard, chosen by their minimum metadata tuple. A group
    larger than a shard gets a dedicated shard at the end, and the tree partitions the rest.
    With `spread_copies`, rows are assigned independently, so even those shards stay near the target.

    A dimension's width is its range if numeric and its cardinality otherwise, relative to the root
    node. Nulls sort first and ties are broken by hash, so one value may span many shards. Ids may
    be null or duplicated, and empty input yields no rows. The result is independent of the input's
    physical layout. Texts are only sized and hashed, one at a time.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError("Give either target_bytes or shards, as a positive number")
    require_columns(docs, [doc_id, text, *dimensions])
    content = text_or_empty(text).cast("binary")
    axes = {f"axis_{i}": column(name) for i, name in enumerate(dimensions)}
    salt_cols = (
        [_row_hash(docs, text), F.monotonically_increasing_id()]
        if spread_copies
        else []
    )
    projected = docs.select(
        column(doc_id).alias("doc_id"),
        _row_hash(docs, text).alias("row_hash"),
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.struct(F.xxhash64(content), *salt_cols).alias("unit"),
        F.struct(*[value.alias(axis) for axis, value in axes.items()], F.lit(0)).alias(
            "point"
        ),
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        rows = write_scratch(projected)
        units = rows.groupBy("unit").agg(
            F.sum("size").alias("size"), F.min("point").alias("point")
        )
        units = write_scratch(units.select("unit", "size", "point.*"))
        total_bytes = units.agg(F.sum("size")).first()[0] or 0
        shards = shards or max(1, math.ceil(total_bytes / target_bytes))
        tree_shards, tree_bytes = _remaining_shard_budget(units, shards, total_bytes)
        fits_in_shard = F.col("size") <= tree_bytes // tree_shards
        # An unpartitioned window is safe here: there are fewer oversized units than shards.
        dedicated_shard = F.row_number().over(
            Window.orderBy(F.desc("size"), "unit")
        ) + (tree_shards - 1)
        unit_shards = _partition_by_kd_tree(
            units.filter(fits_in_shard), list(axes), tree_shards
        ).unionByName(
            units.filter(~fits_in_shard).withColumn("shard", dedicated_shard),
            allowMissingColumns=True,
        )
        assignments = balanced_join(rows, unit_shards.select("unit", "shard"), ["unit"])
        return _with_slots(
            assignments.select("doc_id", "row_hash", "size", "text_crc32", "shard")
        )


def write_shards(
    docs: DataFrame, assignments: DataFrame, path: str, text: str = "text"
) -> None:
    """Write documents to Parquet, with one `shard=N` partition per shard from `assign_shards`.

    Rows gain a `slot` column and are sorted by it, both within files and across files in name
    order, so multiple tasks can write one large shard. `path` must not already exist.
    """
    rows = docs.select(
        _row_hash(docs, text).alias("row_hash"), F.struct("*").alias("row")
    )
    shard_slots = assignments.select("row_hash", "shard", "slot")
    joined = balanced_join(shard_slots, rows.dropDuplicates(["row_hash"]), ["row_hash"])
    data_cols = [name for name in docs.columns if name.lower() not in ("shard", "slot")]
    flattened = joined.select(
        *[F.col("row")[name].alias(name) for name in data_cols], "shard", "slot"
    )
    flattened.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _row_hash(docs: DataFrame, text: str) -> Column:
    """Return a 128-bit row fingerprint: one hash of the text and one of all other columns."""
    metadata_cols = columns(name for name in docs.columns if name != text)
    metadata_json = F.to_json(F.struct(*metadata_cols, column(text).isNull()))
    return F.struct(
        F.xxhash64(column(text)).alias("text"),
        F.xxhash64(metadata_json).alias("others"),
    )


def _remaining_shard_budget(
    units: DataFrame, shards: int, total_bytes: int
) -> tuple[int, int]:
    """Return the shard count and bytes remaining after each oversized unit gets its own shard."""
    for (size,) in (
        units.select("size").orderBy(F.desc("size")).limit(shards - 1).collect()
    ):
        if size * shards > total_bytes:
            shards = shards - 1
            total_bytes = total_bytes - size
    return shards, total_bytes


def _partition_by_kd_tree(
    units: DataFrame, axes: Sequence[str], shards: int
) -> DataFrame:
    """Assign each unit a `shard`. Nodes are encoded as their first `shard` and count of `leaves`."""
    units = units.withColumns({"shard": F.lit(0), "leaves": F.lit(shards)})
    root_widths = None
    for _ in range((shards - 1).bit_length()):
        widths = [_axis_range(units, axis) for axis in axes]
        nodes = units.groupBy("shard").agg(F.count("*"), *widths).collect()
        root_widths = root_widths or next(iter(nodes), None)
        axis_by_node = {
            node["shard"]: _widest_axis(node, root_widths, axes) for node in nodes
        }
        split_axis = nested_literal(
            list(map(axis_by_node.get, range(shards))), "array<string>"
        )[F.col("shard")]
        sort_keys = [
            *[F.when(F.col("axis") == axis, F.col(axis)) for axis in axes],
            "unit",
        ]
        with_totals = with_running_totals(
            units.withColumn("axis", split_axis),
            ["size"],
            sort_keys,
            ["shard"],
            window_rows=0,
        )
        left_leaves = F.ceil(F.col("leaves") / 2).cast("int")
        split_bytes = F.col("size_total") * (left_leaves / F.col("leaves"))
        is_left = F.col("size_so_far") - F.col("size") / 2 <= split_bytes
        child_cols = {
            "shard": F.col("shard") + F.when(is_left, 0).otherwise(left_leaves),
            "leaves": F.when(is_left, left_leaves).otherwise(
                F.col("leaves") - left_leaves
            ),
        }
        units = write_scratch(
            with_totals.withColumns(child_cols).select(*units.columns)
        )
    return units


def _axis_range(units: DataFrame, axis: str) -> Column:
    if not isinstance(units.schema[axis].dataType, NumericType):
        return (F.count_distinct(F.xxhash64(axis)) - 1).alias(axis)
    value = F.col(axis).cast("double")
    finite = F.when(F.abs(value) < math.inf, value)
    return F.coalesce(F.max(finite) - F.min(finite), F.lit(0.0)).alias(axis)


def _widest_axis(widths: Row, root_widths: Row, axes: Sequence[str]) -> str | None:
    """Return the node's widest axis relative to the root. Ties go to the first axis."""
    return max(
        axes, key=lambda axis: widths[axis] / (root_widths[axis] or 1), default=None
    )


def _with_slots(assignments: DataFrame) -> DataFrame:
    numbered = with_position(
        write_scratch(assignments), ["shard", "doc_id", "row_hash"]
    )
    shard_offsets = numbered.groupBy("shard").agg(F.min("place").alias("first_place"))
    slot = (F.col("place") - F.col("first_place")).alias("slot")
    return numbered.join(F.broadcast(shard_offsets), "shard").select(
        *assignments.columns, slot
    )
