"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) for scoring texts.

Training uses Spark to write n-gram counts to sorted hash arrays in shared storage. Scoring needs no
shuffle: each worker memory-maps the arrays and looks up the n-grams of its own documents.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.frames import column, unique_column_name
from creditroll.llm.arrays import start_offsets
from creditroll.llm.batches import make_batch_udf
from creditroll.llm.expressions import sanitize_utf8
from creditroll.llm.hash_arrays import ShardedHashTable, extend_hashes, hash_rows
from creditroll.llm.ngram_counts import (
    FIRST_WORD_ID,
    ROW_WIDTH,
    Tokens,
    count_ngrams,
    count_words,
)
from creditroll.scratch import eager_shuffle_cleanup, create_scratch_dir
from creditroll.sources import storage

NGRAM_ORDER = 3

# Approximate maximum entries per shard. Each shard is sorted in memory by a single task.
SHARD_ROWS = 500_000

# Discounts for counts 1, 2 and 3+, used when a corpus is too small or too regular to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

SCORE_FIELDS = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, holding only summary statistics and the locations of its tables.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended.
    Tokens are identified by 64-bit hashes. All out-of-vocabulary words map to one unknown token.
    """

    words: ShardedHashTable
    ngrams: Sequence[ShardedHashTable]
    discounts: Sequence[Sequence[float]]
    empty_context: Sequence[int]
    train_tokens: int
    vocabulary_size: int

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        path: str | None = None,
        order: int = NGRAM_ORDER,
        text_col: str = "text",
        shard_rows: int = SHARD_ROWS,
    ) -> LanguageModel:
        """Train on all rows and save to the new directory `path` (a scratch directory by default).

        Duplicate rows are counted each time. Null or empty text contributes only an end-of-text
        token. If there are no rows, every token is unknown and has probability 1.
        """
        if order < 1:
            raise ValueError(f"The order must be at least 1, not {order}")
        spark = docs.sparkSession
        path = path or create_scratch_dir(spark, "language-model")
        if storage.exists(spark, path):
            raise FileExistsError(f"{path} exists already")
        uri = storage.qualify_path(spark, path)
        texts = docs.select(sanitize_utf8(column(text_col)).alias("text"))
        with eager_shuffle_cleanup(spark):
            word_table, num_tokens, vocab_size = count_words(
                texts, f"{uri}/words", shard_rows
            )
            num_shards = max(1, math.ceil(num_tokens / shard_rows))
            ngram_tables = [
                ShardedHashTable(
                    uri=f"{uri}/order-{n}",
                    shards=word_table.shards if n == 1 else num_shards,
                    width=1 if n == order else ROW_WIDTH,
                )
                for n in range(1, order + 1)
            ]
            stats_by_order = count_ngrams(texts, word_table, ngram_tables)
        total, n1, n2, *n3_plus = stats_by_order[0]
        discounts = [estimate_discounts(stats[1:5]) for stats in stats_by_order]
        model = cls(
            word_table,
            ngram_tables,
            discounts,
            [total, n1, n2, sum(n3_plus)],
            num_tokens,
            vocab_size,
        )
        # Write the metadata last so that an incomplete model cannot be loaded.
        metadata_df = spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(asdict(model)))
        )
        metadata_df.write.text(f"{path}/description")
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model saved by `train` from `path`, even if it was moved there after training."""
        metadata = json.loads(spark.read.text(f"{path}/description").first()[0])
        uri = storage.qualify_path(spark, path)
        word_table, *ngram_tables = (
            ShardedHashTable(
                f"{uri}/{table['uri'].rpartition('/')[2]}",
                table["shards"],
                table["width"],
            )
            for table in [metadata["words"], *metadata["ngrams"]]
        )
        return cls(**metadata | {"words": word_table, "ngrams": ngram_tables})

    def scores(self, text: Column) -> Column:
        """Score each text, returning a struct of `n_tokens`, `n_known`, `base_score` and `score`.

        `score` is the text's log10 probability under this model, and `base_score` under a unigram
        model with add-0.5 smoothing. Null or empty text is scored as a single end-of-text token.
        """
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in SCORE_FIELDS.items()
        )
        return make_batch_udf(self._scorer, schema)(sanitize_utf8(text))

    def with_scores(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the `scores` fields and `perplexity` as columns. Identical texts get identical scores."""
        temp_col = unique_column_name(docs, "_scores")
        columns = {field: F.col(temp_col)[field] for field in SCORE_FIELDS}
        columns["perplexity"] = F.pow(10.0, -columns["score"] / columns["n_tokens"])
        return (
            docs.withColumn(temp_col, self.scores(column(text_col)))
            .withColumns(columns)
            .drop(temp_col)
        )

    def _scorer(self) -> Callable[[pa.Array], pa.Array]:
        lookup_words, *ngram_readers = (
            table.reader() for table in (self.words, *self.ngrams)
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            tokens = Tokens(texts)
            word_ids, counts = lookup_words(tokens.hashes).T
            base_scores = np.log10(
                (counts + 0.5) / (self.train_tokens + 0.5 * (self.vocabulary_size + 1))
            )
            token_metrics = [
                (counts > 0).astype(np.int64)[tokens.tokens],
                base_scores[tokens.tokens],
                np.log10(self._probabilities(tokens, word_ids, ngram_readers)),
            ]
            sums = [
                np.add.reduceat(values, start_offsets(tokens.lengths))
                for values in token_metrics
            ]
            return pa.StructArray.from_arrays(
                [tokens.lengths, *sums], list(SCORE_FIELDS)
            )

        return score_batch

    def _probabilities(
        self, tokens: Tokens, word_ids: np.ndarray, ngram_readers: Sequence[Callable]
    ) -> np.ndarray:
        """Compute token probabilities by interpolating each order, starting from a uniform distribution."""
        local_ids, positions = tokens.padded(
            FIRST_WORD_ID + np.arange(len(word_ids)), len(ngram_readers)
        )
        word_ids = np.append(np.arange(FIRST_WORD_ID), word_ids)
        word_hashes = hash_rows(word_ids[:, None])
        token_ids = word_ids[local_ids]
        hashes = None
        probabilities = np.full(len(positions), 1 / (self.vocabulary_size + 1))
        context_stats = np.array([self.empty_context])
        for lookup, discounts in zip(ngram_readers, self.discounts, strict=True):
            total, *continuations = context_stats.T
            backoff_mass = sum(
                d * n for d, n in zip(discounts, continuations, strict=True)
            )
            if hashes is None:
                hashes = word_hashes[local_ids]
                rows = lookup(word_hashes).take(local_ids, axis=0)
            else:
                hashes = extend_hashes(np.roll(hashes, 1), token_ids)
                rows = lookup(hashes)
            counts = rows[:, 0].take(positions)
            discounted_counts = counts - np.take([0, *discounts], counts, mode="clip")
            # Back off to the lower-order probability for unseen contexts.
            smoothed_counts = discounted_counts + backoff_mass * probabilities
            np.divide(smoothed_counts, total, out=probabilities, where=total > 0)
            context_stats = rows.take(positions - 1, axis=0)[:, 1:]
        return probabilities


def estimate_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Estimate discounts for counts 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if all(counts_of_counts):
        scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        discounts = [
            k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
            for k in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return discounts
    return list(FALLBACK_DISCOUNTS)
