"""Shortest paths using Knuth's agenda-based search ("A generalization of Dijkstra's algorithm").

An *item* represents a path from position `start` in state `entry` to position `end` in state
`exit`. The input steps and the empty prefixes are axioms, and a single inference rule generates the
hyperedges:

    prefix(0, i, e, p) : (c, a)     step(i, j, p, q) : (d, b)
    ---------------------------------------------------------
                prefix(0, j, e, q) : (c + d, a + b)

Weights are ordered by cost, then steps before prefixes, then by audit string. This makes the rule
*superior*: its result never weighs less than either premise. It is also *monotone*, provided no
audit string is a proper prefix of another with equal cost for the same item. An item's weight is
therefore final the first time it is popped from the agenda (a priority queue).
"""

from collections import defaultdict
from collections.abc import Collection, Iterable
from heapq import heapify, heappop, heappush
from typing import NamedTuple


class Step(NamedTuple):
    """An edge from `start` in state `entry` to `end` in state `exit`, with a non-negative cost."""

    start: int
    end: int
    entry: int
    exit: int
    cost: int
    audit: str


class _Derivation(NamedTuple):
    cost: int
    is_prefix: bool
    audit: str
    item: tuple[int, int, int, int]
    step: Step | None


def find_shortest_paths(
    steps: Iterable[Step], length: int, goals: Collection[tuple[int, int]]
) -> dict[tuple[int, int], list[Step]]:
    """Return the minimum-cost path from 0 to `length` for each reachable (entry, exit) state pair
    in `goals`, breaking ties by the lexicographically smallest concatenated audit string.

    The search stops as soon as all goals are finalized.
    """
    agenda = [
        _Derivation(step.cost, False, step.audit, step[:4], step) for step in steps
    ]
    agenda += [
        _Derivation(0, True, "", (0, 0, state, state), None) for state in dict(goals)
    ]
    heapify(agenda)
    pending_goals = {(0, length, *goal) for goal in goals}
    backpointers: dict[tuple, Step | None] = {}
    prefixes_to = defaultdict(list)
    steps_from = defaultdict(list)

    def extend_prefix(prefix: _Derivation, step: Step) -> None:
        item = (0, step.end, prefix.item[2], step.exit)
        if item not in backpointers:
            cost = prefix.cost + step.cost
            audit = prefix.audit + step.audit
            heappush(agenda, _Derivation(cost, True, audit, item, step))

    while agenda and pending_goals:
        current = heappop(agenda)
        start, end, entry, exit_state = current.item
        if not current.is_prefix:
            steps_from[start, entry].append(current.step)
            for prefix in prefixes_to[start, entry]:
                extend_prefix(prefix, current.step)
        elif current.item not in backpointers:
            backpointers[current.item] = current.step
            pending_goals.discard(current.item)
            prefixes_to[end, exit_state].append(current)
            for step in steps_from[end, exit_state]:
                extend_prefix(current, step)

    reached_goals = (goal for goal in goals if (0, length, *goal) in backpointers)
    return {
        goal: _backtrack_path(backpointers, length, *goal) for goal in reached_goals
    }


def _backtrack_path(
    backpointers: dict[tuple, Step | None], end: int, entry: int, state: int
) -> list[Step]:
    path = []
    while step := backpointers[0, end, entry, state]:
        path.append(step)
        end, state = step.start, step.entry
    return path[::-1]
