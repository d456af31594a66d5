"""Brute-force reference implementation of conversation repair, and a generator of faulty test conversations."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def generate_faulty_conversation(conv_id: int | None, num_turns: int) -> list[tuple]:
    rng = random.Random(f"{conv_id} {num_turns}")
    roles = ["user", "assistant"] * 4 + ["system", "agent", "tool", "User", "", None]
    texts = [
        None,
        "",
        " \t",
        "Again.",
        "Again.",
        "Really?\n",
        "wide space.\xa0",
        "漢字!",
    ]
    return [
        (
            conv_id,
            rng.choice([2 * index] * 8 + [3, None]),
            rng.choice(roles),
            rng.choice([f"Text {index}."] * 4 + [f"cut {index}", rng.choice(texts)]),
        )
        for index in range(num_turns)
    ]


def reports(rows: list[tuple], costs: tuple = (1, 2, 5, 5)) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, *content in rows:
        conversations[conv_id].append(
            (
                turn is not None,
                turn,
                *(" " if value is None else value for value in content),
            )
        )
    return [
        (conv_id, *_build_repair_report(sorted(turns), costs))
        for conv_id, turns in conversations.items()
    ]


def cheapest(
    contents: list[tuple], faults: list[str], costs: tuple
) -> tuple[int, str, tuple]:
    """Return the cost, edit script and turns of the minimum-cost valid repair, breaking ties by edit script."""
    relabel_cost, delete_cost, insert_cost, truncated_cost = costs
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, edit_script, index, turns = heapq.heappop(heap)
        # Collapse repeated user/assistant exchanges, since their count does not affect which turns may follow.
        role_pattern = re.sub(
            "(ua)+", "ua", "".join(role[:1] or "?" for role, _ in turns)
        )
        if index == len(contents) and re.fullmatch("(s?(ua)+)?", role_pattern):
            return cost, edit_script, turns
        if (index, role_pattern) in visited or not re.fullmatch(
            "s?(ua)?u?", role_pattern
        ):
            continue
        visited.add((index, role_pattern))
        transitions = [
            (insert_cost, "I", 0, [(role, "")]) for role in ("user", "assistant")
        ]
        if index < len(contents):
            transitions.append((delete_cost, "D", 1, []))
            if faults[index] not in ("blank", "duplicate"):
                penalty = truncated_cost * (faults[index] == "truncated")
                transitions.append((penalty, "K", 1, [contents[index]]))
                transitions += [
                    (relabel_cost + penalty, "R", 1, [(role, contents[index][1])])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit, num_consumed, added_turns in transitions:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    edit_script + edit,
                    index + num_consumed,
                    (*turns, *added_turns),
                ),
            )


def _build_repair_report(rows: list[tuple], costs: tuple) -> tuple:
    turn_numbers = {row[1] for row in rows} - {None}
    contents = [row[2:] for row in rows]
    faults = [
        _classify_fault(content, contents[:index])
        for index, content in enumerate(contents)
    ]
    cost, edit_script, turns = cheapest(contents, faults, costs)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            previous[0][:1] + current[0][:1] not in ("su", "ua", "au")
            for previous, current in pairwise(contents)
        ),
        cost,
        edit_script,
        hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest(),
    )


def _classify_fault(content: tuple, previous_contents: list[tuple]) -> str:
    non_whitespace_chars = re.findall(r"[^\x20\x09-\x0D]", content[1])
    if not non_whitespace_chars:
        return "blank"
    return (
        "duplicate"
        if content in previous_contents
        else "" if non_whitespace_chars[-1] in ".!?" else "truncated"
    )
