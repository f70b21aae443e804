"""Language-agnostic abuse filter that learns a word blocklist from labelled documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditroll.frames import column
from creditroll.llm.expressions import text_or_empty
from creditroll.llm.quality import Rule, blocked_words_rule, normalized_words

SAMPLE_ROWS = 10_000

# The blocklist is serialized with each task, so cap it at the most frequent qualifying words.
MAX_WORDS = 2000

# Block a word if at least this fraction of the documents containing it are toxic. The fraction is
# smoothed by counting one extra non-toxic document.
MIN_TOXIC_FRACTION = 0.75


def with_abuse_rule(
    rules: Sequence[Rule], docs: DataFrame, labels: DataFrame | None
) -> list[Rule]:
    """Return `rules`, plus a learned abuse rule if `labels` is provided."""
    return list(rules) if labels is None else [*rules, learn_abuse_rule(docs, labels)]


def learn_abuse_rule(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Rule:
    """Learn a `blocked_words_rule` for toxic words from up to `sample_rows` labelled documents.

    `labels` has the columns `doc_id` and `toxic` (0 or 1). Rows with nulls are ignored, and a
    document is toxic if any of its labels is. With no labels, the rule rejects nothing. Runs
    entirely in the JVM.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.bool_or("toxic").alias("toxic"))
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id")).limit(sample_rows)
    texts = docs.select(
        column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    doc_words = texts.join(F.broadcast(sampled_labels), "doc_id").select(
        "toxic",
        F.explode(F.array_distinct(normalized_words(F.col("text")))).alias("word"),
    )
    doc_counts = doc_words.groupBy("word").agg(
        F.count_if("toxic").alias("toxic"), F.count("*").alias("all")
    )
    abusive_words = doc_counts.filter(
        F.col("toxic") >= MIN_TOXIC_FRACTION * (F.col("all") + 1)
    )
    top_words = (
        abusive_words.orderBy(F.desc("toxic"), "word").limit(MAX_WORDS).collect()
    )
    return blocked_words_rule("abusive", [row.word for row in top_words])
