"""Quality rules, applied as a cascade that stops at the first rule to reject a document.

Each rule's cost and the documents that it rejects are measured on a sample, and the rules are then
ordered by rejection per cost. The order decides the work and the rule named, never the verdict.
The cascade is one `CASE` expression in the JVM, with no shuffle of the documents.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditroll.frames import unique_column_name
from creditroll.llm.expressions import (
    WORD_PATTERN,
    let,
    ngrams,
    text_or_empty,
    extract_words,
)
from creditroll.scratch import materialize

log = logging.getLogger(__name__)

SAMPLE_ROWS = 1000
PHRASE_WORDS = 3

Measure = Callable[[Column], Column]


def n_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN))


def word_chars(text: Column) -> Column:
    """Code points that are not ASCII white space."""
    return F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""))


def n_symbols(text: Column) -> Column:
    """Characters that mark up, separate or decorate rather than belong to prose."""
    return F.regexp_count(text, F.lit("[#*$%&|<>]"))


def n_letter_words(text: Column) -> Column:
    """Words that hold a letter of any script."""
    return F.regexp_count(text, F.lit(r"\p{L}[^\x20\x09-\x0D]*"))


def n_dup_lines(text: Column) -> Column:
    """Lines that have a word and equal an earlier line."""
    return let(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def distinct_line_share(text: Column) -> Column:
    return let(
        _non_blank_lines(text),
        lambda ls: F.try_divide(F.size(F.array_distinct(ls)), F.size(ls)),
    )


def n_repeat_words(text: Column) -> Column:
    """Words inside any three-word phrase that the text has more than once, the first time too."""

    def covered_words(phrases: Column) -> Column:
        placed = F.transform(
            phrases, lambda p, at: F.struct(p.alias("phrase"), at.alias("at"))
        )
        starts = let(F.sort_array(placed), _with_equal_neighbour)["at"]
        covered = F.transform(starts, lambda at: F.sequence(at, at + PHRASE_WORDS - 1))
        # Most texts repeat no phrase, and finding that out is cheaper than sorting.
        has_repeats = F.size(F.array_distinct(phrases)) < F.size(phrases)
        return F.when(
            has_repeats, F.size(F.array_distinct(F.flatten(covered)))
        ).otherwise(0)

    return let(
        let(extract_words(text), lambda words: ngrams(words, PHRASE_WORDS)),
        covered_words,
    )


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _with_equal_neighbour(ordered: Column) -> Column:
    def equals(entry: Column, at: Column) -> Column:
        return F.get(ordered, at)["phrase"].eqNullSafe(entry["phrase"])

    return F.filter(
        ordered, lambda entry, at: equals(entry, at - 1) | equals(entry, at + 1)
    )


@dataclass(frozen=True)
class Rule:
    """`rejects` takes the rule's measure of a text and the text's word count. Null accepts."""

    name: str
    measure: Measure
    rejects: Callable[[Column, Column], Column]


def normalized_words(text: Column) -> Column:
    """The runs of letters and digits, in lower case."""
    return extract_words(F.lower(text), r"[\p{L}\p{N}]+")


def blocked_words_rule(
    name: str, words: Iterable[str], per_thousand: float = 5
) -> Rule:
    """Rejects texts that use two or more of the words, in any case, at more than this rate.

    One word alone may have a harmless meaning, however often it occurs.
    """
    listed = sorted({word.lower() for word in words})

    def n_blocked(text: Column) -> Column:
        found = F.filter(normalized_words(text), lambda word: word.isin(listed))
        return let(
            found, lambda own: F.when(F.size(F.array_distinct(own)) > 1, F.size(own))
        )

    return Rule(
        name, n_blocked, lambda found, words: 1000 * found > per_thousand * words
    )


# No text that fails one of these is worth training on.
BASE_RULES = (
    Rule("too_short", n_words, lambda _, words: words < 50),
    Rule(
        "repeated_phrases", n_repeat_words, lambda repeated, words: 2 * repeated > words
    ),
)

RULES = (
    *BASE_RULES,
    Rule("symbols", n_symbols, lambda symbols, words: 10 * symbols > words),
    Rule(
        "word_length",
        word_chars,
        lambda chars, words: ~chars.between(3 * words, 12 * words),
    ),
    Rule(
        "few_letters", n_letter_words, lambda lettered, words: 10 * lettered < 7 * words
    ),
    Rule("repeated_lines", distinct_line_share, lambda share, _: share < 0.5),
)


@dataclass(frozen=True)
class Step:
    """A rule in the cascade. It rejects `selectivity` of the sampled documents that reach it."""

    rule: Rule
    seconds: float
    selectivity: float


def with_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[Measure] = (),
    text: str = "text",
    sample_rows: int = SAMPLE_ROWS,
    name: str = "rejected_by",
) -> DataFrame:
    """Add the name of the rule that rejects each row, or null if the row is kept.

    Each measure in `report` is added for all rows, under its function's name, and the cascade
    reuses it. Rows are judged by their whole texts, so repeated rows fare alike; a null or empty
    text has no words. If several rules reject a text, the one named may differ from run to run.
    Added columns replace those of the same names, and an empty table stays empty. A task needs up
    to about 60 times the bytes of its longest text.
    """
    reported = unique_column_name(docs, "_measures")
    values = [
        _widen_to_long(measure(text_or_empty(text))).alias(measure.__name__)
        for measure in report
    ]
    measured = docs.withColumn(reported, F.struct(*values))

    def value_of(measure: Measure) -> Column:
        if measure in report:
            return F.col(reported)[measure.__name__]
        return _widen_to_long(measure(text_or_empty(text)))

    def cascade(words: Column) -> Column:
        verdict = F.when(F.lit(False), "")
        for step in steps:
            verdict = verdict.when(
                _apply_rule(step.rule, value_of, words), step.rule.name
            )
        return verdict

    steps = plan_cascade(docs, rules, report, text, sample_rows)
    columns = {measure.__name__: value_of(measure) for measure in report}
    return measured.withColumns(
        {**columns, name: let(value_of(n_words), cascade)}
    ).drop(reported)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text"
) -> DataFrame:
    """The rows, with all their columns, that no rule rejects."""
    name = unique_column_name(docs, "_rejected_by")
    return (
        with_quality(docs, rules, text=text, name=name)
        .filter(F.isnull(name))
        .drop(name)
    )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    known: Sequence[Measure] = (),
    text: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> list[Step]:
    """Try the rules on at most `sample_rows` documents and order them by rejection per cost.

    The word count and the `known` measures are at hand in any case, so they cost a rule nothing.
    """
    names = {
        measure: f"known_{number}" for number, measure in enumerate([n_words, *known])
    }
    texts = docs.select(text_or_empty(text).alias("text"))
    drawn = texts.sample(min(1.0, sample_rows / max(texts.count(), 1)), seed=0).limit(
        sample_rows
    )
    values = {
        name: _widen_to_long(measure(F.col("text"))) for measure, name in names.items()
    }
    sample = materialize(drawn.withColumns(values))

    def value_of(measure: Measure) -> Column:
        return (
            F.col(names[measure])
            if measure in names
            else _widen_to_long(measure(F.col("text")))
        )

    tests = [_apply_rule(rule, value_of, value_of(n_words)) for rule in rules]
    rejecters = F.array_compact(
        F.array(*[F.when(t, number) for number, t in enumerate(tests)])
    )
    outcomes = {
        frozenset(found): n for found, n in sample.groupBy(rejecters).count().collect()
    }
    overhead = _time_expression(sample, F.octet_length("text"))
    seconds = [max(_time_expression(sample, test) - overhead, 1e-3) for test in tests]
    steps = order_rules(rules, seconds, outcomes)
    log.info(
        "Rules: %s", [(s.rule.name, round(s.seconds, 3), s.selectivity) for s in steps]
    )
    return steps


def order_rules(
    rules: Sequence[Rule], seconds: Sequence[float], outcomes: dict[frozenset[int], int]
) -> list[Step]:
    """Take, again and again, the rule that rejects most of the remaining documents per second.

    `outcomes` counts documents by the numbers of all rules that reject them, so a rule earns
    nothing for documents that an earlier rule has taken. Among equals the cheaper goes first.
    """
    waiting, steps = list(range(len(rules))), []
    while waiting:
        rejected = {
            r: sum(n for found, n in outcomes.items() if r in found) for r in waiting
        }
        *_, best = min((-rejected[r] / seconds[r], seconds[r], r) for r in waiting)
        selectivity = rejected[best] / max(sum(outcomes.values()), 1)
        steps.append(Step(rules[best], seconds[best], selectivity))
        waiting.remove(best)
        outcomes = {found: n for found, n in outcomes.items() if best not in found}
    return steps


def _apply_rule(
    rule: Rule, value_of: Callable[[Measure], Column], words: Column
) -> Column:
    return rule.rejects(
        words if rule.measure is n_words else value_of(rule.measure), words
    )


def _widen_to_long(value: Column) -> Column:
    """Integers as longs, so that a rule's arithmetic does not overflow on a very long text."""
    return value + F.lit(0).cast("long")


def _time_expression(sample: DataFrame, value: Column) -> float:
    started = time.perf_counter()
    sample.select(value).write.format("noop").mode("append").save()
    return time.perf_counter() - started
