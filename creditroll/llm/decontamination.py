"""Detect benchmark passages in training documents using winnowing (Schleimer et al., 2003).

The k-gram with the minimum hash in each window of words is selected as a fingerprint. Two texts
that share a window select the same k-gram, so joining on fingerprints has no false negatives. Each
match is expanded to the few candidate windows that the benchmark has for its fingerprint, and those
are checked against the benchmark's distinct windows to remove false positives. Both join keys are
unique on the benchmark side, so items with a common prefix cause no join fan-out.

Each fingerprint includes a few words of context, so expanding a match never shuffles full texts. A
small Bloom filter drops most non-matching fingerprints before the join. Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditroll.frames import column, nested_literal
from creditroll.llm.expressions import (
    document_key,
    let,
    lower_ascii,
    text_or_empty,
    total_length,
    window_starts,
    extract_words,
)
from creditroll.llm.spans import merge_spans_by_text
from creditroll.operators.joins import BROADCAST_BYTES, lookup_join
from creditroll.scratch import materialize, write_scratch

WINDOW_WORDS = 10
GRAM_WORDS = 6

# Any non-alphanumeric ASCII character separates words. Listed individually, these compile to a
# bit set in the JVM, which is several times faster than the same class written as ranges.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
WORD = f"[^{_SEPARATORS}]+"

_POSITION_MASK = 2**31 - 1

# Maximum Bloom filter size, in longs. A larger benchmark only raises the false positive rate.
_MOST_FILTER_SLOTS = 2**16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return one `(doc_id, n_words, n_hit, hit_spans, item_ids)` row per input row.

    `benchmark` has `item_id` and `text` columns. A window is `window_words` consecutive words of an
    item, or all words of a shorter item, compared ignoring ASCII case and punctuation. `hit_spans`
    are the maximal ranges of word positions covered by matching windows, `n_hit` counts those
    words, and `item_ids` are the sorted, distinct ids of the matched items.

    Null and empty texts have no words and match nothing. An item with a null id still matches but
    is not listed. Each document is evaluated on its own text, even if its id is null or duplicated.
    Other columns are ignored, and empty input returns no rows. A task needs memory of up to about
    50 times the size of its longest text.
    """
    hits = _find_matches(
        docs, benchmark, window_words, doc_id, text, broadcast_bytes, ["item_ids"]
    )
    word_counts = docs.select(
        document_key(doc_id, text).alias("document"),
        F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long").alias("n_words"),
    )
    spans = F.coalesce("hit_spans", F.array())
    return lookup_join(word_counts, hits, ["document"], "left", broadcast_bytes).select(
        "document.doc_id",
        "n_words",
        total_length(spans).alias("n_hit"),
        spans.alias("hit_spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows for which `find_contamination` finds no match, keeping all columns."""
    hits = _find_matches(docs, benchmark, window_words, doc_id, text, broadcast_bytes)
    flagged = hits.select("document", F.lit(True).alias("is_hit"))
    rows = docs.select(
        document_key(doc_id, text).alias("document"), F.struct("*").alias("row")
    )
    joined = lookup_join(rows, flagged, ["document"], "left", broadcast_bytes)
    return joined.filter(F.col("is_hit").isNull()).select("row.*")


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    doc_id: str,
    text: str,
    broadcast_bytes: int,
    set_cols: Sequence[str] = (),
) -> DataFrame:
    """Return `(document, hit_spans, *set_cols)` for each distinct document with a match."""
    if window_words < 1:
        raise ValueError(f"A window needs at least one word, not {window_words}")
    items = benchmark.select(column("item_id"), _words("text").alias("words"))
    length = F.least(F.size("words"), F.lit(window_words))
    items = items.withColumns(
        {"length": length, "window": _window_size_for(length, window_words)}
    )
    length_rows = (
        items.filter("length > 0").groupBy("window").agg(F.max("length")).collect()
    )
    max_lengths = dict(length_rows) or {window_words: window_words}

    windows = materialize(_distinct_windows(items.filter("length > 0"), window_words))
    index = materialize(_build_fingerprint_index(windows, max_lengths))
    may_match = _build_bloom_filter(index)

    def fingerprint_document(words: Column) -> Column:
        return F.concat(
            *[
                _winnow_fingerprints(words, *sizes, may_match)
                for sizes in max_lengths.items()
            ]
        )

    key = document_key(doc_id, text).alias("document")
    doc_fingerprints = docs.select(
        key, F.inline(let(_words(text), fingerprint_document))
    )
    matches = lookup_join(
        doc_fingerprints, index, ["fingerprint"], "inner", broadcast_bytes
    )
    start = F.col("position") - F.col("words_before")
    expanded = F.slice(
        F.split("around", " "), start - F.col("around_start") + 1, F.col("length")
    )
    candidates = (
        matches.select("*", F.inline("extents"))
        .filter(start >= F.col("around_start"))
        .select(
            "document",
            start.alias("start"),
            F.array_join(expanded, " ").alias("passage"),
        )
    )
    passages = windows.select("passage", "length", *set_cols)
    hits = lookup_join(
        write_scratch(candidates), passages, ["passage"], "inner", broadcast_bytes
    )
    hits = hits.withColumn("stop", F.col("start") + F.col("length"))
    return merge_spans_by_text(hits, ["document"], set_cols).withColumnRenamed(
        "spans", "hit_spans"
    )


def _distinct_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct benchmark `passage` with its `length`, `window` and `item_ids`."""
    words, length = F.col("words"), F.col("length")

    def passage_at(pos: Column) -> Column:
        return F.concat_ws(
            " ", *[F.get(words, pos + step) for step in range(window_words)]
        )

    passages = F.transform(window_starts(words, length), passage_at)
    exploded = items.select(
        "item_id", "length", "window", F.explode(passages).alias("passage")
    )
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    return exploded.groupBy("passage", "length", "window").agg(item_ids)


def _build_fingerprint_index(
    windows: DataFrame, max_lengths: Mapping[int, int]
) -> DataFrame:
    """Return each distinct `fingerprint` with the `extents` of the windows that select it.

    A short item must match in full, so its first fingerprint is enough to find it.
    """

    def first_fingerprint(words: Column) -> Column:
        cases = [
            F.when(F.col("window") == w, _winnow_fingerprints(words, w, w)[0])
            for w in max_lengths
        ]
        return F.coalesce(*cases)

    chosen = windows.select(
        "length", let(F.split("passage", " "), first_fingerprint).alias("kept")
    )
    extent = F.struct(F.col("kept.position").alias("words_before"), "length")
    return chosen.groupBy("kept.fingerprint").agg(
        F.collect_set(extent).alias("extents")
    )


def _words(text: str) -> Column:
    return extract_words(lower_ascii(text_or_empty(text)), WORD)


def _window_size_for(length: Column, window_words: int) -> Column:
    """Return the window size used to search for a passage of `length` words.

    Each window size costs a pass over the documents' words, so short items round down to a power
    of two.
    """
    sizes = [*(2**power for power in range(window_words.bit_length())), window_words]
    return F.greatest(*[F.when(length >= size, size) for size in sizes])


def _build_bloom_filter(index: DataFrame) -> Callable[[Column], Column]:
    """Build a Bloom filter predicate over the upper 32 bits of the indexed fingerprints.

    The predicate has no false negatives and few false positives.
    """
    n_slots = min(index.count() // 2 + 1, _MOST_FILTER_SLOTS)

    def slot_and_bit(fingerprint: Column) -> tuple[Column, Column]:
        slot = F.shiftrightunsigned(fingerprint, 38) % n_slots
        bit = F.shiftright(fingerprint, 32)
        return slot.cast("int"), bit.bitwiseAND(63).cast("int")

    positions = index.select(*slot_and_bit(F.col("fingerprint"))).toDF("slot", "bit")
    masks = dict(
        positions.groupBy("slot").agg(F.expr("bit_or(shiftleft(1L, bit))")).collect()
    )
    bits = nested_literal(
        [masks.get(slot, 0) for slot in range(n_slots)], "array<long>"
    )

    def may_match(fingerprint: Column) -> Column:
        slot, bit = slot_and_bit(fingerprint)
        return F.bit_get(bits[slot], bit) == 1

    return may_match


def _winnow_fingerprints(
    words: Column,
    window: int,
    max_len: int,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Select the minimum-hash k-gram (leftmost on ties) from every `window` consecutive words.

    Fingerprints are filtered by `predicate`, if given. Each includes the context words (`around`)
    that a passage of `max_len` words from the start of such a window could cover, and the position
    of the first context word (`around_start`).
    """
    gram_words = min(GRAM_WORDS, window)
    n_hashes = window - gram_words + 1

    def hash_at(pos: Column) -> Column:
        return F.xxhash64(
            F.lit(window), *[words[pos + offset] for offset in range(gram_words)]
        )

    def sort_key_at(pos: Column) -> Column:
        return hash_at(pos).bitwiseAND(~_POSITION_MASK) + pos

    def window_minima(keys: Column) -> Column:
        return F.transform(
            window_starts(words, window),
            lambda pos: F.array_min(
                F.array(*[keys[pos + offset] for offset in range(n_hashes)])
            ),
        )

    def context_at(pos: Column) -> Column:
        return F.concat_ws(
            " ", *[F.get(words, pos + i) for i in range(1 - n_hashes, max_len)]
        )

    keys = F.transform(window_starts(words, gram_words), sort_key_at)
    min_keys = let(keys, window_minima) if n_hashes > 1 else keys
    chosen = F.array_distinct(F.filter(min_keys, predicate) if predicate else min_keys)
    return F.transform(
        F.transform(chosen, lambda key: key.bitwiseAND(_POSITION_MASK).cast("int")),
        lambda pos: F.struct(
            hash_at(pos).alias("fingerprint"),
            pos.alias("position"),
            context_at(pos).alias("around"),
            F.greatest(pos + (1 - n_hashes), F.lit(0)).alias("around_start"),
        ),
    )
