"""Tests for conversation repair. All chat turns are synthetic."""

import random
from itertools import product

import pytest

from creditroll.frames import create_local_df
from creditroll.llm.conversations import repair_conversations, build_repair_report
from creditroll.llm.edit_lattice import EditCosts, RowKind, cheapest_path
from tests.llm.chats import find_min_cost_repair, build_report_row
from tests.llm.checks import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, with_clashing_columns

ROLES = ["system", "user", "assistant", "tool"]
FAULTS = [None, "truncated", "blank"]


def table(spark, rows):
    return create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def random_turns(rng, conv_id, count):
    texts = [
        None,
        " \n",
        "Same.",
        "cut",
        *(f"Text {n}{'.!? '[n % 4]}\n" for n in range(2 * count)),
    ]
    turns = [None, *range(2 * count)]
    roles = [None, "", *ROLES, *["user", "assistant"] * 4]
    return [(conv_id, *map(rng.choice, (turns, roles, texts))) for _ in range(count)]


def expected_report(rows):
    conv_ids = {row[0] for row in rows}
    return [
        build_report_row(n, [row[1:] for row in rows if row[0] == n]) for n in conv_ids
    ]


def test_cheapest_path_matches_exhaustive_search():
    kinds = list(product(ROLES, FAULTS))
    rng = random.Random(0)
    chats = [chat for length in range(4) for chat in product(kinds, repeat=length)]
    for chat in chats + [rng.choices(kinds, k=rng.randint(4, 14)) for _ in range(300)]:
        rows = [
            RowKind(role[0], fault == "blank", fault == "truncated")
            for role, fault in chat
        ]
        expected = find_min_cost_repair(
            [(role, "") for role, _ in chat], [fault for _, fault in chat]
        )
        assert cheapest_path(rows, EditCosts()) == expected[:2]


def test_repair_matches_hand_computed_result(spark):
    original = [
        ("system", "Be brief."),
        ("assistant", "Hello!"),
        ("user", "Why?"),
        ("user", "Why?"),
        ("user", "Because"),
        ("assistant", " "),
    ]
    turns = table(spark, [(7, 2 * index, *turn) for index, turn in enumerate(original)])
    messages = [
        original[0],
        ("user", ""),
        original[1],
        original[2],
        ("assistant", "Because"),
    ]
    assert_rows(
        repair_conversations(turns),
        [(7, 0, True, 5, 1, 1, 1, 3, 11, "KIKKDRD", messages)],
    )


def test_edit_costs_determine_the_chosen_repair(spark):
    turns = table(spark, [(1, 0, "user", "Anyone there?")])
    audits = [
        repair_conversations(turns, EditCosts(insert=cost)).first().audit
        for cost in (2, 3)
    ]
    assert audits == ["KI", "D"]


def test_repair_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    rows = [
        row
        for n in [None, *range(150)]
        for row in random_turns(rng, n, rng.randint(1, 9))
    ]
    texts = [*EDGE_CASE_TEXTS, "word " * 2_000_000]
    rows += [(-1, 0, ROLES[n % 4], text) for n, text in enumerate(texts)]
    rows += [
        (-2, -(2**63), "user", "First."),
        (-2, 2**63 - 1, "agent", "Last."),
    ] + rows[:20]
    report = build_repair_report(
        repair_conversations(with_clashing_columns(table(spark, rows)))
    )
    assert_rows(report, expected_report(rows))


@pytest.mark.parametrize("segment_rows", [1, 8])
def test_segmented_repair_matches_unsegmented_on_skewed_conversations(
    spark, segment_rows
):
    rng = random.Random(segment_rows)
    rows = [row for n in range(40) for row in random_turns(rng, n, rng.randint(1, 20))]
    rows += random_turns(rng, None, 150) + [(99, 0, "user", "Again.")] * 60
    repaired = repair_conversations(
        table(spark, rows).repartition(3), segment_rows=segment_rows
    )
    assert_rows(build_repair_report(repaired), expected_report(rows))
    assert (
        max(len(row.audit.replace("I", "")) for row in repaired.collect())
        == segment_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert build_repair_report(repair_conversations(table(spark, []))).collect() == []
