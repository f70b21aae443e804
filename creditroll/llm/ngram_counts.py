"""Count the words and n-grams of a corpus and store the counts in sorted hash arrays.

Counts are not pruned. Tasks pre-aggregate before every shuffle, and n-grams are partitioned by the
hash of all their words, so frequent words and contexts do not cause partition skew.

For the highest order, an n-gram's row is its occurrence count. For lower orders, the count is the
number of distinct preceding words, and four more values describe the n-gram as a context: the sum
of its continuations' counts, and the number of continuations with count 1, 2, and 3 or more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from creditroll.llm import blocks
from creditroll.llm.arrays import group_hashes, concat_ranges, find_runs
from creditroll.llm.batches import pieces
from creditroll.llm.hash_arrays import ShardedHashTable, hash_rows
from creditroll.scratch import write_scratch

ROW_WIDTH = 5
UNKNOWN_ID, BEGIN_ID, FIRST_WORD_ID = 0, 1, 2

# Appended after the text is lowercased, so it cannot collide with a real word.
_END_TOKEN = "END"

_RECORDS_PER_STEP = 750_000

# N-grams are sorted by this many low bits of their first word's id, then by hash.
_FIRST_WORD_BITS = 22

Batches = Iterator[pa.RecordBatch]


class Tokens:
    """A batch of texts tokenized into ASCII-lowercased words, with an end token after each text.

    `hashes` holds one hash per distinct token, `tokens` holds indices into `hashes`, and `lengths`
    holds the token count of each text.
    """

    def __init__(self, texts: pa.Array):
        end, space = (pa.scalar(value, texts.type) for value in (_END_TOKEN, " "))
        terminated = pc.binary_join_element_wise(pc.ascii_lower(texts), end, space)
        words = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
        encoded = words.flatten().dictionary_encode()
        distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64)
        self.tokens = encoded.indices.to_numpy()
        self.lengths = pc.list_value_length(words).to_numpy().astype(np.int64)

    def padded(self, ids: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Left-pad each text with `order - 1` begin tokens. Return the ids and token positions."""
        padding_offsets = (order - 1) * np.repeat(
            np.arange(1, len(self.lengths) + 1), self.lengths
        )
        positions = np.arange(len(self.tokens)) + padding_offsets
        sequence = np.full(positions[-1] + 1, BEGIN_ID)
        sequence[positions] = ids[self.tokens]
        return sequence, positions


def count_words(
    texts: DataFrame, uri: str, rows_per_shard: int
) -> tuple[ShardedHashTable, int, int]:
    """Write each token's `(id, count)`. Return the table and the total and distinct token counts."""

    def count_batches(batches):
        for tokens in _tokenize_batches(batches):
            counts = np.bincount(tokens.tokens)
            yield pa.record_batch({"hash": tokens.hashes.view(np.int64), "n": counts})

    partial_counts_df = texts.mapInArrow(count_batches, "hash long, n long")
    counts_df = write_scratch(
        partial_counts_df.groupBy("hash").agg(F.sum("n").alias("n"))
    )
    n_tokens, n_distinct = counts_df.agg(F.sum("n"), F.count("*")).first()
    table = ShardedHashTable(uri, max(1, math.ceil(n_distinct / rows_per_shard)), 2)

    def write_shard(shard):
        shard_id = shard["bucket"][0].as_py()
        shard = shard.drop_null()
        shard = shard.sort_by([("n", "descending"), ("hash", "ascending")])
        # Assign small ids to frequent words to reduce the size of the n-gram shuffles.
        ids = FIRST_WORD_ID + shard_id + table.shards * np.arange(len(shard))
        rows = np.stack([ids, shard["n"].to_numpy()], axis=1)
        table.write(
            shard_id, shard["hash"].to_numpy().view(np.uint64), rows, share_rows=False
        )
        return pa.table({"bucket": [shard_id]})

    bucketed_df = counts_df.withColumn("bucket", F.pmod("hash", F.lit(table.shards)))
    written_df = _group_by_shard(bucketed_df, table).applyInArrow(
        write_shard, "bucket long"
    )
    written_df.write.format("noop").mode("append").save()
    return table, n_tokens or 0, n_distinct


def count_ngrams(
    texts: DataFrame, vocabulary: ShardedHashTable, tables: Sequence[ShardedHashTable]
) -> list[list[int]]:
    """Populate one table per order (unigrams first), deriving each order from the next higher one.

    Returns, per order, the total count and the number of n-grams with count 1, 2, 3, 4 and 5+.
    """
    dtypes = [
        np.dtype([("words", "<i8", (order,)), ("row", "<i8", (table.width,))])
        for order, table in enumerate(tables, start=1)
    ]

    def count_batches(batches):
        lookup, order = vocabulary.reader(), len(tables)
        for tokens in _tokenize_batches(batches):
            sequence, positions = tokens.padded(lookup(tokens.hashes)[:, 0], order)
            records = np.empty(len(positions), dtypes[-1])
            records["words"] = sliding_window_view(sequence, order).take(
                positions + 1 - order, axis=0
            )
            records["row"] = 1
            yield _dealt(records, tables[-1])

    counts_by_order = [
        _aggregate_blocks(
            texts.mapInArrow(count_batches, blocks.BLOCK_SCHEMA), tables[-1], dtypes[-1]
        )
    ]
    for i in reversed(range(len(tables) - 1)):
        lower_order_df = _derive_lower_order(
            counts_by_order[0], dtypes[i + 1], tables[i], dtypes[i]
        )
        counts_by_order.insert(
            0, _aggregate_blocks(lower_order_df, tables[i], dtypes[i])
        )
    # The arrays take more space than the blocks, so write them only after all shuffles finish.
    return list(map(_write_counts, counts_by_order, tables, dtypes))


def _aggregate_blocks(
    blocks_df: DataFrame, table: ShardedHashTable, dtype: np.dtype
) -> DataFrame:
    """Shuffle the blocks and materialize one block per shard, with one summed record per n-gram."""

    def aggregate_shard(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        chunks = (
            chunk
            for b in batches
            for chunk in blocks.unpack(b["block"].drop_null(), dtype)
        )
        buffer, n_pending = [np.zeros(0, dtype)], 0
        for chunk in chunks:
            buffer.append(chunk)
            n_pending += len(chunk)
            # Compact the buffer so that memory scales with distinct n-grams, not input records.
            if n_pending > max(len(buffer[0]), _RECORDS_PER_STEP):
                buffer = [_sum_by_ngram(np.concatenate(buffer))[0]]
                n_pending = 0
        records, _ = _sum_by_ngram(np.concatenate(buffer))
        block = blocks.pack(np.zeros(len(records), np.uint8), records)["block"]
        block = block if len(block) else pa.nulls(1, pa.binary())
        yield pa.record_batch({"bucket": [key[0].as_py()], "block": block})

    return write_scratch(
        _group_by_shard(blocks_df, table).applyInArrow(
            aggregate_shard, blocks.BLOCK_SCHEMA
        )
    )


def _derive_lower_order(
    counted: DataFrame, dtype: np.dtype, table: ShardedHashTable, lower_dtype: np.dtype
) -> DataFrame:
    """Return blocks of partial counts for the (n - 1)-word suffix and prefix of each n-gram."""

    def derive_blocks(batches):
        for _, records in _iter_shards(batches, dtype):
            records = records.compress(records["row"][:, 0] > 0)
            words = records["words"]
            counts = records["row"][:, 0]
            lower = np.zeros(len(words), lower_dtype)
            lower["words"], lower["row"][:, 0] = words[:, 1:], 1
            yield _dealt(lower, table)
            lower["words"], lower["row"][:, 0], lower["row"][:, 1] = (
                words[:, :-1],
                0,
                counts,
            )
            lower["row"][np.arange(len(words)), 1 + np.minimum(counts, 3)] = 1
            yield _dealt(lower, table)

    return counted.mapInArrow(derive_blocks, blocks.BLOCK_SCHEMA)


def _write_counts(
    counted: DataFrame, table: ShardedHashTable, dtype: np.dtype
) -> list[int]:
    columns = ["total", "once", "twice", "three_times", "four_times", "more"]

    def write_shards(batches):
        for shard_id, records in _iter_shards(batches, dtype):
            table.write(
                shard_id, hash_rows(records["words"]), records["row"], share_rows=True
            )
            counts = records["row"][:, 0]
            count_stats = [
                counts.sum(),
                *np.bincount(np.minimum(counts, 5), minlength=6)[1:],
            ]
            yield pa.record_batch([[n] for n in count_stats], columns)

    stats_df = counted.mapInArrow(
        write_shards, ", ".join(f"{name} long" for name in columns)
    )
    return list(stats_df.groupBy().sum().first())


def _iter_shards(batches: Batches, dtype: np.dtype) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for i, shard_id in enumerate(batch["bucket"].to_pylist()):
            unpacked = blocks.unpack(batch["block"][i : i + 1].drop_null(), dtype)
            yield shard_id, next(unpacked, np.zeros(0, dtype))


def _dealt(records: np.ndarray, table: ShardedHashTable) -> pa.RecordBatch:
    records, hashes = _sum_by_ngram(records, table)
    return blocks.pack(table.shard_of(hashes), records)


def _sum_by_ngram(
    records: np.ndarray, table: ShardedHashTable | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the rows of each n-gram and return the aggregated records and their hashes.

    Records are sorted by shard of `table`, if given, then by first word, so that the first word
    compresses to almost nothing.
    """
    hashes = hash_rows(records["words"])
    first_words = records["words"][:, 0].view(np.uint64)
    sort_keys = first_words << 64 - _FIRST_WORD_BITS | hashes >> _FIRST_WORD_BITS
    sort_order, hashes = group_hashes(
        hashes, table.by_shard(hashes, sort_keys) if table else sort_keys
    )
    starts, sizes = find_runs(hashes)
    first_indices = sort_order[starts]
    duplicate_runs = np.flatnonzero(sizes > 1)
    aggregated = records.take(first_indices)
    duplicate_rows = records.take(
        sort_order[concat_ranges(starts[duplicate_runs], sizes[duplicate_runs])]
    )["row"]
    cumulative_sums = duplicate_rows.cumsum(axis=0).take(
        sizes[duplicate_runs].cumsum() - 1, axis=0
    )
    aggregated["row"][duplicate_runs] = np.diff(cumulative_sums, axis=0, prepend=0)
    return aggregated, hashes[starts]


def _group_by_shard(bucketed_df: DataFrame, table: ShardedHashTable) -> GroupedData:
    """Group by `bucket`, adding a null placeholder row per shard so empty shards also get a file."""
    shard_ids_df = bucketed_df.sparkSession.range(table.shards).toDF("bucket")
    return bucketed_df.unionByName(shard_ids_df, allowMissingColumns=True).groupBy(
        "bucket"
    )


def _tokenize_batches(batches: Batches) -> Iterator[Tokens]:
    return map(Tokens, pieces(batch["text"] for batch in batches))
