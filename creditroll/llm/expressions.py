"""Column expressions for text, words and spans. All of them run in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditroll.frames import column

# Words are delimited by ASCII whitespace unless an operator specifies otherwise.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def text_or_empty(col_name: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column(col_name), F.lit(""))


def sanitize_utf8(text: Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    return F.struct(
        column(id_col).alias("doc_id"),
        F.xxhash64(text_or_empty(text_col)).alias("text_hash"),
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Uses the faster `lower` for pure ASCII text, where it is equivalent."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding per-element evaluation in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def window_starts(items: Column, window_size: int) -> Column:
    """Return the zero-based start index of every full sliding window over the array."""
    last_start = F.size(items) - window_size
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array().cast("array<int>")
    )


def ngrams(words: Column, n: int) -> Column:
    """Return space-joined word n-grams. `words` must be a column reference or bound by `let`."""
    return F.transform(
        window_starts(words, n),
        lambda start: F.concat_ws(" ", *[words[start + i] for i in range(n)]),
    )


def span(start: Column, stop: Column) -> Column:
    """Build a struct for the half-open interval [`start`, `stop`)."""
    return F.struct(start.cast("int").alias("start"), stop.cast("int").alias("stop"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    Starts and stops are sorted independently. A gap occurs where a start exceeds the previous stop.
    """

    def merge(bounds: Column) -> Column:
        starts, stops = bounds["starts"], bounds["stops"]

        def follows_gap(index: Column) -> Column:
            return F.coalesce(
                F.get(starts, index) > F.get(stops, index - 1), F.lit(True)
            )

        return F.zip_with(
            F.filter(starts, lambda _, i: follows_gap(i)),
            F.filter(stops, lambda _, i: follows_gap(i + 1)),
            span,
        )

    starts = F.sort_array(spans["start"])
    stops = F.sort_array(spans["stop"])
    return let(F.struct(starts.alias("starts"), stops.alias("stops")), merge)


def total_length(spans: Column) -> Column:
    """Sum the lengths of non-overlapping spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["stop"] - s["start"]
    )
