"""Scalable per-text aggregation of matched spans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditroll.llm.expressions import merge_spans, span

# Spans starting in the same block of 2**14 positions are merged before the per-text aggregation.
_BLOCK_BITS = 14


def merge_spans_by_text(
    matches: DataFrame, text_keys: Sequence[str], set_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per text, with its `start` and `stop` ranges merged into `spans`.

    Each array column in `set_columns` is aggregated into its sorted union. A repetitive text can
    have a span at every position, but no task holds more than one block of unmerged spans.
    """

    def collect_union(name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(
            name
        )

    spans_agg = F.collect_set(span(F.col("start"), F.col("stop"))).alias("spans")
    by_block = matches.groupBy(*text_keys, F.shiftright("start", _BLOCK_BITS))
    block_spans = by_block.agg(spans_agg, *map(collect_union, set_columns)).withColumn(
        "spans", merge_spans(F.col("spans"))
    )
    text_spans = block_spans.groupBy(*text_keys).agg(
        F.collect_list("spans").alias("spans"), *map(collect_union, set_columns)
    )
    return text_spans.withColumn("spans", merge_spans(F.flatten("spans")))
