"""Find the minimum-cost edits that make a conversation's roles alternate, using iterative-deepening A* (Korf, 1985).

A valid conversation is either empty or an optional system turn followed by user/assistant pairs. The search runs
depth-first over the rows under a cost bound that increases until a path is found. Edits are tried in ASCII order of
their initials, so ties on cost resolve to the lexicographically smallest path. A transposition table stores a lower
bound on the remaining cost of each failed state, which is revisited only when the budget covers that bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

# Conversation states: empty, or after a system, user or assistant turn.
STATES = EMPTY, INSTRUCTED, ASKED, ANSWERED = range(4)
# Single-character codes for a row's first fault.
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"
# (start state, goal state, minimum cost). A goal of None means the end of the conversation.
Transition = tuple[int, int | None, int]

# The expected role in each state, and the resulting state.
_NEXT_ROLE_AND_STATE = {
    EMPTY: ("user", ASKED),
    INSTRUCTED: ("user", ASKED),
    ASKED: ("assistant", ANSWERED),
    ANSWERED: ("user", ASKED),
}
# The number of turns needed to complete a conversation that ends in each state.
_TURNS_TO_COMPLETE = {EMPTY: 0, INSTRUCTED: 2, ASKED: 1, ANSWERED: 0}


class EditCosts(NamedTuple):
    """The cost of each edit, and the penalty for retaining a truncated row. Keeping a row otherwise costs nothing."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Edits(NamedTuple):
    """An edit sequence and its cost. `audit` has one initial per edit, in order: Delete, Insert, Keep or Rerole."""

    cost: int
    audit: str


class EditSearch:
    """Edit search over a sequence of rows, described by their role initials and fault codes.

    With a `goal`, the rows are one part of a conversation and must end in that state. Otherwise they must complete it.
    """

    def __init__(
        self, initials: str, faults: str, costs: EditCosts, goal: int | None = None
    ):
        self._initials = initials
        self._faults = faults
        self._costs = costs
        self._goal = goal
        min_cost_by_fault = {SOUND: 0, TRUNCATED: min(costs.delete, costs.truncated)}
        self._floor = [
            *accumulate(
                (min_cost_by_fault.get(fault, costs.delete) for fault in faults[::-1]),
                initial=0,
            )
        ][::-1]
        self._failed: dict[tuple[int, int], float] = {}

    def cheapest(self, start: int = EMPTY) -> Edits | None:
        """Return the minimum-cost edits from `start`, with ties broken in ASCII order, or None if there is no path."""
        while (bound := self._needs(0, start)) < math.inf:
            if (audit := self._first_within(0, start, bound)) is not None:
                return Edits(bound, audit)
        return None

    def _first_within(self, row: int, state: int, budget: float) -> str | None:
        if row == len(self._faults):
            return "I" * _TURNS_TO_COMPLETE[state] if self._goal is None else ""
        lower_bound = math.inf
        for edits, cost, next_state in self._moves(row, state):
            if cost + self._needs(row + 1, next_state) <= budget:
                if (
                    remaining_edits := self._first_within(
                        row + 1, next_state, budget - cost
                    )
                ) is not None:
                    return edits + remaining_edits
            lower_bound = min(lower_bound, cost + self._needs(row + 1, next_state))
        self._failed[row, state] = lower_bound
        return None

    def _needs(self, row: int, state: int) -> float:
        """Return a lower bound on the remaining cost. The bound is exact after the last row."""
        if row < len(self._faults):
            is_past_goal = self._goal in (EMPTY, INSTRUCTED) and state > self._goal
            return (
                math.inf
                if is_past_goal
                else self._failed.get((row, state), self._floor[row])
            )
        if self._goal is None:
            return _TURNS_TO_COMPLETE[state] * self._costs.insert
        return 0 if state == self._goal else math.inf

    def _moves(self, row: int, state: int) -> Iterator[tuple[str, int, int]]:
        """Yield (edits, cost, next state) for each move that consumes a row, in ASCII order.

        Two insertions before a row are never optimal. An insertion before a deletion is skipped too, because the
        equivalent deletion followed by an insertion sorts earlier.
        """
        costs = self._costs
        initial = self._initials[row]
        fault = self._faults[row]
        yield "D", costs.delete, state
        if fault in (BLANK, DUPLICATE):
            return
        penalty = costs.truncated if fault == TRUNCATED else 0
        for prefix, cost, prev_state in (
            ("I", costs.insert + penalty, _NEXT_ROLE_AND_STATE[state][1]),
            ("", penalty, state),
        ):
            role, next_state = _NEXT_ROLE_AND_STATE[prev_state]
            if initial == role[0]:
                yield f"{prefix}K", cost, next_state
                continue
            if initial == "s" and prev_state == EMPTY:
                yield "K", cost, INSTRUCTED
            yield f"{prefix}R", cost + costs.rerole, next_state


def apply_edits(
    initials: str, audit: str, state: int = EMPTY
) -> list[tuple[int | None, str | None]]:
    """Return (source row, new role) for each resulting turn. The row is None if inserted; the role is None if kept."""
    turns = []
    row_indices = iter(range(len(initials)))
    for edit in audit:
        row = None if edit == "I" else next(row_indices)
        if edit != "D":
            role, state = (
                (None, INSTRUCTED)
                if edit == "K" and initials[row] == "s"
                else _NEXT_ROLE_AND_STATE[state]
            )
            turns.append((row, None if edit == "K" else role))
    return turns


def compute_transitions(
    initials: str, faults: str, costs: EditCosts, is_last: bool
) -> list[Transition]:
    """Return every feasible (start, goal, minimum cost) transition of a part, in ASCII order of their edits."""
    searches = {
        goal: EditSearch(initials, faults, costs, goal)
        for goal in ([None] if is_last else STATES)
    }
    results = [
        (search.cheapest(start), start, goal)
        for goal, search in searches.items()
        for start in STATES
    ]
    feasible = sorted(
        (result for result in results if result[0]), key=lambda result: result[0].audit
    )
    return [(start, goal, edits.cost) for edits, start, goal in feasible]


def compose_transitions(parts: Sequence[Sequence[Transition]]) -> Sequence[Transition]:
    """Compose the `compute_transitions` results of consecutive parts, preserving ASCII order for each start state."""

    def compose_pair(
        left: Sequence[Transition], right: Sequence[Transition]
    ) -> list[Transition]:
        paths = [
            (start, goal, cost + next_cost)
            for start, via, cost in left
            for next_start, goal, next_cost in right
            if next_start == via
        ]
        min_costs = {
            (start, goal): cost
            for start, goal, cost in sorted(paths, key=lambda path: -path[2])
        }
        return [
            (start, goal, cost)
            for start, goal, cost in dict.fromkeys(paths)
            if cost == min_costs[start, goal]
        ]

    return reduce(compose_pair, parts)


def find_best_path(
    parts: Sequence[Sequence[Transition]], start_state: int, end_state: int | None
) -> list[tuple[int, int | None]]:
    """Return each part's (start, goal) on the best path from `start_state` to `end_state`.

    `parts` holds the `compute_transitions` results of consecutive parts. Every edit sequence for a part ends with the
    edit of its last row, so none is a prefix of another. The lexicographically smallest minimum-cost path therefore
    takes the smallest optimal sequence in each part in turn, and matches a single search over all the rows.
    """
    cost_to_go, goals_by_part = {end_state: 0}, []
    for transitions in reversed(parts):
        min_costs, best_goals = {}, {}
        for start, goal, cost in transitions:
            if cost + cost_to_go.get(goal, math.inf) < min_costs.get(start, math.inf):
                min_costs[start], best_goals[start] = cost + cost_to_go[goal], goal
        cost_to_go = min_costs
        goals_by_part.append(best_goals)
    states = list(
        accumulate(
            reversed(goals_by_part),
            lambda state, best_goals: best_goals[state],
            initial=start_state,
        )
    )
    return list(zip(states, states[1:]))
