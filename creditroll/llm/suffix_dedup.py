"""Exact substring deduplication across documents, using a distributed suffix array.

Splitters sampled from the suffixes range-partition them by their leading bytes into equally sized
buckets. Each bucket is sorted and compared by one task (see `suffix_sort`). A passage shared by many
documents spans several buckets, so windows on bucket boundaries are compared in a second pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditroll.frames import column, unique_column_name
from creditroll.llm import blocks
from creditroll.llm.arrays import bytes_and_offsets
from creditroll.llm.batches import chunk_slices, configure_arrow_batch_size
from creditroll.llm.expressions import SPANS_TYPE, let, span, text_or_empty
from creditroll.llm.spans import merge_spans_by_text
from creditroll.llm.suffix_sort import SuffixRecords
from creditroll.operators.joins import lookup_join
from creditroll.operators.ordering import with_position
from creditroll.scratch import eager_shuffle_cleanup, write_scratch

MIN_BYTES = 50

# A bucket of this many records covers about 3 MB of text and sorts within 150 MB of memory.
BUCKET_RECORDS = 200_000

# Maximum partitioning fan-out per task; any higher and the blocks would be too small to compress.
# Above about 6 GB of text a second partitioning level is needed, and above 12 TB a third.
MOST_RANGES = 2048

# Target buckets per task, unless that gives fewer tasks than `spark.sql.shuffle.partitions`.
BUCKETS_PER_TASK = 16

_SAMPLES_PER_BUCKET = 250
_WINDOWS_PER_SAMPLE = 64
_FINDINGS_SCHEMA = "doc_id long, version long, start int, stop int, window binary"


def with_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
    bucket_records: int = BUCKET_RECORDS,
    name: str = "repeated_spans",
) -> DataFrame:
    """Add a column of the maximal `(start, stop)` byte ranges duplicated from earlier documents.

    A byte is a duplicate if it lies in a substring of `min_bytes` UTF-8 bytes that also occurs in a
    document with a smaller integer id, so repeats within one document are ignored. Null, empty and
    shorter texts have no spans. Rows sharing an id are compared with smaller ids, not with each
    other. Rows with a null id get no spans and do not affect other rows. An existing column called
    `name` is overwritten, and empty input gives empty output.

    `bucket_records` controls task size and does not affect the result. In addition to one bucket, a
    task needs memory for a few times the size of its longest text, however repetitive that text is.
    """
    if not 1 <= min_bytes <= 10_000:
        raise ValueError(f"min_bytes must be between 1 and 10,000, not {min_bytes}")
    ids = column(doc_id).cast("long")
    content = text_or_empty(text).cast("binary")
    has_duplicate_ids = (
        not docs.groupBy(ids.alias("id")).count().dropna().filter("count > 1").isEmpty()
    )
    # The version distinguishes texts sharing an id. With unique ids, zeros add no shuffle cost.
    version = F.xxhash64(content) if has_duplicate_ids else F.lit(0).cast("long")
    texts = docs.select(
        ids.alias("doc_id"), version.alias("version"), content.alias("content")
    )
    texts = texts.filter(
        F.col("doc_id").isNotNull() & (F.length("content") >= min_bytes)
    )
    if has_duplicate_ids:
        texts = texts.dropDuplicates(["doc_id", "version"])

    configure_arrow_batch_size(docs.sparkSession)
    with eager_shuffle_cleanup(docs.sparkSession):
        spans = write_scratch(
            _find_repeated_spans(texts, SuffixRecords(min_bytes), bucket_records)
        )
    match_col = unique_column_name(docs, "_found")
    # Rows with a null id never match; salt them with the text hash to avoid skew.
    join_version = F.when(ids.isNull(), F.xxhash64(content)).otherwise(version)
    join_condition = (F.col(match_col)["doc_id"].eqNullSafe(ids)) & (
        F.col(match_col)["version"] == join_version
    )
    joined = docs.join(
        spans.select(F.struct("*").alias(match_col)).hint("merge"),
        join_condition,
        "left",
    )
    doc_spans = F.coalesce(F.col(match_col)["spans"], F.array().cast(SPANS_TYPE))
    return joined.withColumn(name, doc_spans).drop(match_col)


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove the spans found by `with_repeated_spans` from each text, keeping all rows and columns.

    Partially covered characters are removed entirely, so texts remain valid UTF-8. A fully
    duplicated text becomes empty, and a null text stays null.
    """
    name = unique_column_name(docs, "_spans")
    docs_with_spans = with_repeated_spans(docs, min_bytes, doc_id, text, name=name)
    remaining_bytes = let(
        column(text).cast("binary"),
        lambda content: remove_spans(
            content, _align_to_char_boundaries(content, F.col(name))
        ),
    )
    deduplicated_text = F.when(
        F.size(name) > 0, remaining_bytes.cast("string")
    ).otherwise(column(text))
    return docs_with_spans.withColumn(text, deduplicated_text).drop(name)


def remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes of `content` outside `spans`, which must be sorted."""

    def extract_gaps(data: Column) -> Column:
        return F.zip_with(
            F.array_prepend(spans["stop"], 0),
            F.array_append(spans["start"], F.length(data)),
            lambda start, stop: F.substring(data, start + 1, stop - start).cast(
                "string"
            ),
        )

    # These casts preserve the raw bytes, even for incomplete UTF-8 sequences.
    return F.array_join(let(content, extract_gaps), "").cast("binary")


def _align_to_char_boundaries(content: Column, spans: Column) -> Column:
    """Expand the spans to UTF-8 character boundaries."""

    def find_boundary(offset: Column, step: int) -> Column:
        def boundary_or_null(position: Column) -> Column:
            is_continuation = F.substring(content, position + 1, 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )
            return F.when((position <= 0) | ~is_continuation, position)

        return F.coalesce(
            *[boundary_or_null(offset + step * distance) for distance in range(4)],
            offset,
        )

    return F.transform(
        spans,
        lambda s: span(find_boundary(s["start"], -1), find_boundary(s["stop"], 1)),
    )


def _find_repeated_spans(
    texts: DataFrame, suffixes: SuffixRecords, bucket_records: int
) -> DataFrame:
    """Return one `(doc_id, version, spans)` row for each text with duplicate spans."""

    def sort_bucket(bucket):
        unpacked = blocks.unpack(bucket["block"], suffixes.dtype)
        bucket_matches = suffixes.repeats(np.concatenate(list(unpacked)))
        return pa.concat_tables(map(_to_matches_table, bucket_matches)).combine_chunks()

    buckets = _dealt(texts, suffixes, bucket_records).groupBy("bucket")
    matches = write_scratch(buckets.applyInArrow(sort_bucket, _FINDINGS_SCHEMA))

    boundary_windows = matches.filter(F.col("window").isNotNull())
    min_doc_ids = boundary_windows.groupBy("window").agg(
        F.min("doc_id").alias("earliest")
    )
    cross_bucket_matches = (
        lookup_join(boundary_windows, min_doc_ids, ["window"])
        .filter("doc_id > earliest")
        .drop("earliest")
    )
    duplicates = matches.filter(F.col("window").isNull()).unionByName(
        cross_bucket_matches
    )
    return merge_spans_by_text(duplicates, ["doc_id", "version"])


def _dealt(texts: DataFrame, suffixes: SuffixRecords, bucket_records: int) -> DataFrame:
    """Return all suffix records as packed blocks, partitioned by `bucket`.

    Bucket n holds the keys after the n-th splitter. Each level splits ranges of buckets into
    smaller ones, and a range is identified by its first bucket. Only the first level's splitters
    are collected to the driver; the rest are joined to their ranges.
    """
    spark = texts.sparkSession
    splitters = _sample_splitters(texts, suffixes, bucket_records)
    n_buckets = splitters.count() + 1
    n_levels = next(depth for depth in count(1) if MOST_RANGES**depth >= n_buckets)
    fan_out = next(n_ranges for n_ranges in count(1) if n_ranges**n_levels >= n_buckets)
    widths = [fan_out**level for level in reversed(range(n_levels))]
    n_partitions = max(
        n_buckets // BUCKETS_PER_TASK,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    top_level_splitters = (
        splitters.filter(F.col("number") % widths[0] == 0).select("key").collect()
    )
    top_level_keys = _sorted_keys(key for (key,) in top_level_splitters)

    def partition_records(batches):
        for records in _iter_suffix_records(batches, suffixes):
            range_indices = np.searchsorted(
                top_level_keys, suffixes.range_keys(records)
            )
            yield blocks.pack(widths[0] * range_indices, records)

    bucketed = texts.mapInArrow(partition_records, blocks.BLOCK_SCHEMA).withColumn(
        "lane", F.spark_partition_id()
    )
    for parent_width, child_width in pairwise(widths):
        bucketed = _split_bucket_ranges(
            bucketed, splitters, suffixes, parent_width, child_width, n_partitions
        )
    return bucketed.drop("lane").repartition(n_partitions, "bucket")


def _split_bucket_ranges(
    bucketed: DataFrame,
    splitters: DataFrame,
    suffixes: SuffixRecords,
    parent_width: int,
    child_width: int,
    n_partitions: int,
) -> DataFrame:
    """Split each range of `parent_width` buckets into ranges of `child_width` buckets.

    Each range is salted by `lane`, with as many salt values as it has buckets. A block's salt is
    derived from its input partition id, so a retried task routes its records the same way.
    """
    splitter_number = F.col("number")
    group_cols = ["bucket", "lane"]
    child_splitters = splitters.filter(
        (splitter_number % child_width == 0) & (splitter_number % parent_width != 0)
    )
    keys = (
        child_splitters.groupBy(splitter_number - splitter_number % parent_width)
        .agg(F.collect_list("key"))
        .toDF("bucket", "keys")
    )
    keys = keys.withColumn("lane", F.expr(f"explode(sequence(0, {parent_width - 1}))"))

    def split_range(group, group_splitters):
        if not (len(group) and len(group_splitters)):
            return group
        first_bucket = group_splitters["bucket"][0].as_py()
        split_keys = _sorted_keys(group_splitters["keys"][0].as_py())
        packed = [
            blocks.pack(
                first_bucket
                + child_width
                * np.searchsorted(split_keys, suffixes.range_keys(records)),
                records,
            )
            for records in _rebatch_records(
                blocks.unpack(group["block"], suffixes.dtype)
            )
        ]
        table = pa.Table.from_batches(packed)
        return table.append_column("lane", pa.repeat(group["lane"][0], len(table)))

    salted = bucketed.withColumn("lane", F.col("lane") % parent_width).repartition(
        n_partitions, *group_cols
    )
    cogrouped = salted.groupBy(*group_cols).cogroup(
        keys.repartition(n_partitions, *group_cols).groupBy(*group_cols)
    )
    return cogrouped.applyInArrow(split_range, f"{blocks.BLOCK_SCHEMA}, lane int")


def _sorted_keys(keys: Iterable[bytes]) -> np.ndarray:
    return np.sort(np.array(list(map(bytes, keys)), np.bytes_))


def _sample_splitters(
    texts: DataFrame, suffixes: SuffixRecords, bucket_records: int
) -> DataFrame:
    """Return `(number, key)` splitters, spaced one bucket apart in a sorted sample of range keys."""
    downsample_factor = max(1, bucket_records // _SAMPLES_PER_BUCKET)
    stride = _WINDOWS_PER_SAMPLE * downsample_factor
    first_offset = F.pmod(F.xxhash64("doc_id", "version"), F.lit(stride)).cast("int")
    max_offset = F.length("content") - suffixes.length
    excerpts = F.transform(
        F.when(
            first_offset <= max_offset,
            F.sequence(first_offset, max_offset, F.lit(stride)),
        ),
        lambda offset: F.struct(
            offset.alias("origin"),
            F.substring(
                "content", offset + 1, suffixes.length + _WINDOWS_PER_SAMPLE
            ).alias("content"),
        ),
    )

    def extract_range_keys(batches):
        for records in _iter_suffix_records(batches, suffixes):
            keys = suffixes.range_keys(records).tolist()
            yield pa.record_batch({"key": pa.array(keys, pa.binary())})

    sample = texts.select("doc_id", "version", F.inline(excerpts))
    keys = with_position(
        write_scratch(sample.mapInArrow(extract_range_keys, "key binary")), ["key"]
    )
    step = bucket_records // downsample_factor
    return keys.filter(F.col("place") % step == 0).selectExpr(
        f"place div {step} AS number", "key"
    )


def _iter_suffix_records(
    batches: Iterable[pa.RecordBatch], suffixes: SuffixRecords
) -> Iterator[np.ndarray]:
    """Yield bounded arrays of suffix records for full texts, or for excerpts starting at `origin`."""

    def generate_records() -> Iterator[np.ndarray]:
        for batch in batches:
            for chunk in map(batch.__getitem__, chunk_slices(batch["content"])):
                metadata = {
                    name: chunk[name].to_numpy() for name in chunk.schema.names[:-1]
                }
                yield from suffixes.of_texts(
                    *bytes_and_offsets(chunk["content"]), **metadata
                )

    return _rebatch_records(generate_records())


def _rebatch_records(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small record arrays into batches of about `BUCKET_RECORDS` records."""
    buffer, n_buffered = [], 0
    for records in parts:
        buffer.append(records)
        n_buffered += len(records)
        if n_buffered >= BUCKET_RECORDS:
            records = np.concatenate(buffer)
            buffer = []
            n_buffered = 0
            yield records
    if n_buffered:
        yield np.concatenate(buffer)


def _to_matches_table(columns: dict[str, np.ndarray]) -> pa.Table:
    if "window" in columns:
        windows = pa.array(map(bytes, columns["window"]), pa.binary())
    else:
        windows = pa.nulls(len(columns["doc_id"]), pa.binary())
    return pa.table(columns | {"window": windows})
