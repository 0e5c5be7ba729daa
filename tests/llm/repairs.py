"""Pure-Python reference implementations of conversation repair: suffix DP and brute force."""

import hashlib
import re
from itertools import pairwise, product

ROLES = ("user", "assistant")


def find_faults(rows: list[tuple]) -> list[str | None]:
    seen, faults = set(), []
    for _, role, text in rows:
        non_whitespace = re.findall(r"[^\x20\x09-\x0d]", text)
        if not non_whitespace:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def _candidate_edits(row: tuple, fault: str | None) -> list[tuple]:
    """Return the (cost, audit string, resulting turns) of each possible edit of a row."""
    _, role, text = row
    if fault in ("blank", "duplicate"):
        return [(4, "D", ())]
    penalty = 3 if fault else 0
    role_changes = [(3 + penalty, "R", ((new_role, text),)) for new_role in ROLES]
    return [(4, "D", ()), (penalty, "K", ((role, text),)), *role_changes]


_INSERTS = [
    (3 * len(roles), "I" * len(roles), tuple((role, "") for role in roles))
    for roles in [(), ROLES[:1], ROLES[1:], ROLES, ROLES[::-1]]
]


def _merge_edits(*edits: tuple) -> tuple:
    costs, audits, turns = zip(*edits, strict=True)
    return sum(costs), "".join(audits), sum(turns, ())


def _role_initials(turns: tuple) -> str:
    return "".join(role[:1] or "?" for role, _ in turns)


def repair_brute_force(rows: list[tuple]) -> tuple:
    """Find the minimum-cost repair by trying all edits, with up to two inserts per position."""
    steps = [
        step
        for pair in zip(rows, find_faults(rows))
        for step in (_INSERTS, _candidate_edits(*pair))
    ]
    repairs = (_merge_edits(*edits) for edits in product(*steps, _INSERTS))
    return min(
        repair
        for repair in repairs
        if re.fullmatch("(s?(ua)+)?", _role_initials(repair[2]))
    )


def repair_dynamic_programming(rows: list[tuple]) -> tuple:
    """Find the minimum-cost repair from the best repair of each suffix for each prefix state."""
    best = {"": (0, "", ()), "ua": (0, "", ())}
    row_edits = [_candidate_edits(*pair) for pair in zip(rows, find_faults(rows))]
    for edits in [
        _INSERTS,
        *[step for options in reversed(row_edits) for step in (options, _INSERTS)],
    ]:
        suffix_best, best = best, {}
        for state, edit in product(["", "s", "u", "ua"], edits):
            next_state = re.sub(
                "^s?(?:ua)*(ua?)$", r"\1", state + _role_initials(edit[2])
            )
            if next_state in suffix_best:
                repair = _merge_edits(edit, suffix_best[next_state])
                best[state] = min(best.get(state, repair), repair)
    return best[""]


def sort_turns(rows: list[tuple]) -> list[tuple]:
    """Sort (turn, role, text) rows, null turns first, filling null roles and texts with a space."""
    filled = [
        (turn, *[" " if value is None else value for value in rest])
        for turn, *rest in rows
    ]
    return sorted(filled, key=lambda row: (row[0] is not None, *row))


def expected_report_row(rows: list[tuple]) -> tuple:
    """Return the expected report row for one conversation, without its ID."""
    rows = sort_turns(rows)
    turns = {turn for turn, *_ in rows} - {None}
    faults = find_faults(rows)
    transitions = [
        role[:1] + next_role[:1] for (_, role, _), (_, next_role, _) in pairwise(rows)
    ]
    cost, audit, repaired = repair_dynamic_programming(rows)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(pair not in ("su", "ua", "au") for pair in transitions),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
