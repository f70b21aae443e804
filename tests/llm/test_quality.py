import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from creditroll.frames import create_local_df
from creditroll.llm import quality, queries
from creditroll.llm.abuse import learn_abuse_rule
from creditroll.llm.quality import (
    Rule,
    drop_low_quality,
    order_rules,
    plan_cascade,
    with_quality,
)
from tests.llm.checks import (
    assert_plan_lacks,
    assert_rows,
    fetch_sql_rows,
    write_corpus,
)
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

TABLES = ("documents", "labels")


def brute_force_quality(data_dir):
    """Yield the expected `quality_verdicts` rows by applying every rule to every document."""
    docs, label_rows = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist() for name in TABLES
    )
    labels = {row["doc_id"]: row["toxic"] for row in label_rows}
    doc_freqs = {0: Counter(), 1: Counter(), None: Counter()}
    for doc in docs:
        doc["text"] = doc["text"] or ""
        doc["plain"] = re.findall(r"[^\W_]+", doc["text"].lower())
        doc_freqs[labels.get(doc["doc_id"])].update(set(doc["plain"]))
    blocklist = {
        word
        for word, n_toxic in doc_freqs[1].items()
        if n_toxic >= 3 * (doc_freqs[0][word] + 1)
    }

    for doc in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", doc["text"])
        lines = [line for line in doc["text"].split("\n") if line.strip(" \t\v\f\r")]
        trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts, blocked_words = Counter(trigrams), [
            word for word in doc["plain"] if word in blocklist
        ]
        repeat_words = len(
            {i + n for i, t in enumerate(trigrams) if counts[t] > 1 for n in range(3)}
        )
        n, chars, symbols = (
            len(words),
            len("".join(words)),
            sum(map(doc["text"].count, "#*$%&|<>")),
        )
        dup_lines = len(lines) - len(set(lines))
        base_failed = n < 50 or 2 * repeat_words > n
        failures = [
            base_failed,
            10 * symbols > n,
            not 3 * n <= chars <= 12 * n,
            10 * sum(any(map(str.isalpha, word)) for word in words) < 7 * n,
            2 * dup_lines > len(lines),
            len(set(blocked_words)) > 1 and 200 * len(blocked_words) > n,
        ]
        yield doc[
            "doc_id"
        ], n, chars, symbols, dup_lines, repeat_words, base_failed, not any(failures)


def test_quality_verdicts_match_sql(spark, medium_dir, tmp_path):
    for data_dir in (medium_dir, write_corpus(tmp_path, make_edge_case_rows())):
        expected = fetch_sql_rows(queries.QUALITY_VERDICTS_SQL, data_dir)
        assert Counter(expected) == Counter(brute_force_quality(data_dir))
        assert_rows(queries.quality_verdicts(spark, data_dir), expected)


def test_metrics_match_hand_computed_values(spark):
    text = F.lit("a b c é$\n \na b c\n \nx #|\na b c\na b c \n")
    metrics = (
        quality.n_words,
        quality.word_chars,
        quality.n_symbols,
        quality.n_dup_lines,
    )
    actual = spark.range(1).select(
        *[m(text) for m in (*metrics, quality.n_repeat_words)]
    )
    assert_rows(actual, [(15, 17, 3, 1, 12)])


def test_each_rule_rejects_violating_document(spark):
    # Synthetic low-quality and abusive texts, each of which violates exactly one rule.
    words = generate_text(0, 100).split()
    text_by_rule = {
        None: generate_text(1, 50),
        "too_short": generate_text(1, 49),
        "repeated_phrases": " ".join(words * 2),
        "symbols": "$ ".join(words),
        "word_length": "abcdefghijk ".join(words),
        "few_letters": " ".join(f"{word} {1000 + n}" for n, word in enumerate(words)),
        "repeated_lines": "\nnext\nback\n".join(
            " ".join(words[n::10]) for n in range(10)
        ),
        "abusive": " ".join(words) + " you STUPID idiot",
    }
    docs = create_local_df(
        spark, text_by_rule.items(), "expected string, text string"
    ).repartition(2)
    rules = [*quality.RULES, quality.blocked_words_rule("abusive", ["idiot", "Stupid"])]
    assert_rows(
        with_quality(docs, rules).drop("text"), [(name, name) for name in text_by_rule]
    )


def test_learned_abuse_rule_precision_and_recall_on_held_out_labels(spark, medium_dir):
    docs, labels = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet") for name in TABLES
    )
    rule = learn_abuse_rule(docs, labels.filter("doc_id % 3 > 0"))
    text = F.col("text")
    is_abusive = rule.rejects(rule.measure(text), quality.n_words(text))
    held_out = docs.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    flagged_labels = [row.toxic for row in held_out.filter(is_abusive).collect()]
    assert (
        all(flagged_labels)
        and len(flagged_labels) >= 0.4 * held_out.filter("toxic = 1").count()
    )
    benign_df = make_documents_df(
        spark, [(1, "Trash is collected on Mondays. Put the trash out by seven.")]
    )
    assert benign_df.filter(is_abusive).isEmpty()


def test_quality_verdicts_agree_with_labels(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    verdicts = (
        queries.quality_verdicts(spark, medium_dir).join(labels, "doc_id").collect()
    )
    clean_verdicts = [
        row.kept
        for row in verdicts
        if row.quality and not (row.toxic or row.base_failed)
    ]
    assert sum(clean_verdicts) >= 0.99 * len(clean_verdicts) > 0
    assert not any(row.kept for row in verdicts if not row.quality)


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rules = [
        Rule(name, quality.n_words, None)
        for name in ("slow", "cheap", "shadowed", "idle")
    ]
    outcomes = {
        frozenset({0, 1, 2}): 30,
        frozenset({1}): 10,
        frozenset({0}): 30,
        frozenset(): 30,
    }
    steps = order_rules(rules, [10, 1, 2, 1], outcomes)
    actual = [(step.rule.name, step.selectivity) for step in steps]
    assert actual == [("cheap", 0.4), ("slow", 0.5), ("idle", 0), ("shadowed", 0)]


def test_cascade_starts_with_only_rule_that_rejects_sampled_rows(spark):
    docs = make_documents_df(
        spark, [(n, generate_text(n) + " $$$" * (n % 2) * 5) for n in range(40)]
    )
    first_step = plan_cascade(docs)[0]
    assert (first_step.rule.name, first_step.selectivity) == ("symbols", 0.5)


def test_cascade_short_circuits_after_first_rejection(spark, monkeypatch):
    raising_rule = Rule(
        "trap", lambda text: F.raise_error(text).cast("int"), lambda value, _: value > 0
    )
    steps = [quality.Step(rule, 1, 1) for rule in (quality.RULES[0], raising_rule)]
    monkeypatch.setattr(quality, "plan_cascade", lambda *_: steps)
    assert_rows(
        with_quality(make_documents_df(spark, [(1, "brief")])),
        [(1, "brief", "too_short")],
    )


def test_filtering_preserves_columns_without_python_udfs_or_shuffles(spark, tmp_path):
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, generate_text(2)),
        (2, None),
        (3, ""),
    ]
    path = f"{write_corpus(tmp_path, rows)}/documents.parquet"
    docs = with_clashing_columns(spark.read.parquet(path))
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert_rows(
        filtered_df.select("doc_id", "text", "n_words"),
        [(*row, "theirs") for row in rows[:3]],
    )
    assert_plan_lacks(filtered_df, "Python|Arrow|Exchange")
