"""Reference implementation of conversation repair, using exhaustive search over edit scripts."""

import re
from itertools import pairwise, product

from tests.llm.checks import sha256

VALID_ROLES_PATTERN = re.compile("(s?(ua)+)?")
VALID_PREFIX_PATTERN = re.compile("s?(ua)*u?")


def detect_fault(rows, index):
    non_whitespace = re.findall(r"[^\x20\x09-\x0D]", rows[index][1])
    if not non_whitespace:
        return "blank"
    return (
        "duplicate"
        if rows[index] in rows[:index]
        else None if non_whitespace[-1] in ".!?" else "truncated"
    )


def find_min_cost_repair(rows, faults):
    """Return the minimum-cost repair as `(cost, audit, messages)`.

    A viable edit script is pruned only in favour of a better one with the same role sequence.
    """
    scripts = {"": (0, "", [])}
    insertions = [
        roles for n in range(3) for roles in product(["user", "assistant"], repeat=n)
    ]

    def extend_scripts(steps):
        best_by_prefix = {}
        for (prefix, (cost, audit, messages)), (
            step_cost,
            edits,
            new_messages,
        ) in product(scripts.items(), steps):
            new_prefix = prefix + "".join(role[:1] or "?" for role, _ in new_messages)
            if VALID_PREFIX_PATTERN.fullmatch(new_prefix):
                script = (cost + step_cost, audit + edits, messages + new_messages)
                best_by_prefix[new_prefix] = min(
                    script, best_by_prefix.get(new_prefix, script)
                )
        return best_by_prefix

    insert_steps = [
        (2 * len(roles), "I" * len(roles), [(r, "") for r in roles])
        for roles in insertions
    ]
    for (role, text), fault in zip(rows, faults, strict=True):
        penalty, edits = fault == "truncated", [(3, "D", [])]
        if fault in (None, "truncated"):
            edits.append((penalty, "K", [(role, text)]))
            edits += [
                (2 + penalty, "R", [(new_role, text)])
                for new_role in ("user", "assistant")
            ]
        scripts = extend_scripts(
            [
                (c1 + c2, e1 + e2, m1 + m2)
                for c1, e1, m1 in insert_steps
                for c2, e2, m2 in edits
            ]
        )
    return min(
        script
        for roles, script in extend_scripts(insert_steps).items()
        if VALID_ROLES_PATTERN.fullmatch(roles)
    )


def build_report_row(conv_id, turns):
    """Build the expected report row from a conversation's `(turn, role, text)` rows."""
    ordered = sorted(
        (t is not None, t or 0, role or "", text or "") for t, role, text in turns
    )
    rows = [row[2:] for row in ordered]
    turn_numbers = {t for t, _, _ in turns if t is not None}
    faults = [detect_fault(rows, index) for index in range(len(rows))]
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(rows)
    )
    cost, audit, messages = find_min_cost_repair(rows, faults)
    fault_counts = [faults.count(name) for name in ("blank", "duplicate", "truncated")]
    digest = sha256("\n".join(f"{role}:{text}" for role, text in messages))
    return (
        conv_id,
        min(gaps, 2**63 - 1),
        *fault_counts,
        invalid_transitions,
        cost,
        audit,
        digest,
    )
