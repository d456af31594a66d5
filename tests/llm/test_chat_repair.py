"""All chat turns in these tests are synthetic."""

import random
from itertools import product

import pytest

from starledger.llm import chat_routes
from starledger.llm.chat_repair import repair_conversations, build_repair_report
from starledger.llm.edit_search import (
    EditCosts,
    EditSearch,
    compose_transitions,
    compute_transitions,
)
from tests.llm import repairs_by_hand
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.llm.repairs_by_hand import TURNS_SCHEMA, generate_faulty_conversation
from tests.support import (
    assert_same_rows,
    create_df,
    keyed,
    count_shuffled_rows,
    values,
)

# With the second and third configs, inserting a turn is often the cheapest repair.
COST_CONFIGS = [
    EditCosts(),
    EditCosts(rerole=7, delete=9, insert=2, truncated=1),
    EditCosts(1, 1, 1, 0),
]


@pytest.mark.parametrize("costs", COST_CONFIGS)
def test_edit_search_matches_reference_cost_and_tie_break_for_all_short_conversations(
    costs,
):
    turn_types = list(product("sua?", ["", "blank", "truncated"]))
    for rows in (
        rows for length in range(4) for rows in product(turn_types, repeat=length)
    ):
        role_codes, faults = "".join(role for role, _ in rows), [
            fault for _, fault in rows
        ]
        actual = EditSearch(
            role_codes, "".join(fault[:1] or "-" for fault in faults), costs
        ).cheapest()
        assert (
            actual
            == repairs_by_hand.cheapest(
                [(role, "") for role in role_codes], faults, costs
            )[:2]
        )


def test_failed_states_are_not_revisited_under_the_same_cost_bound(monkeypatch):
    visits = []
    original_first_within = EditSearch._first_within
    monkeypatch.setattr(
        EditSearch,
        "_first_within",
        lambda *args: visits.append(args[1:]) or original_first_within(*args),
    )
    assert EditSearch("u" * 200, "-" * 200, EditCosts()).cheapest() == (100, "KR" * 100)
    assert len(visits) == len(set(visits)) < 4 * 200 * 101
    assert [budget for row, _, budget in visits if row == 0] == list(range(101))


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        *[(1, 1, "user", "Hello?")] * 2,
        (1, 2, "user", "Hi."),
        (1, 5, "user", " "),
        (1, 6, "assistant", "And then"),
        (2, 0, "user", "Anyone?"),
    ]
    actual = keyed(
        repair_conversations(create_df(spark, TURNS_SCHEMA, rows)), "conv_id"
    )
    expected_turns = [("system", "Be brief."), ("user", "Hello?"), ("assistant", "Hi.")]
    assert actual[1] == (1, 0, 1, expected_turns, "KKDRDD", 2, 1, 1, 1, 3, 7)
    assert actual[2] == (2, 0, 1, [], "D", 0, 0, 0, 0, 0, 2)
    completed_df = repair_conversations(
        create_df(spark, TURNS_SCHEMA, rows[-1:]), EditCosts(delete=9)
    )
    assert values(completed_df, "audit", "turns") == [
        ("KI", [("user", "Anyone?"), ("assistant", "")])
    ]


@pytest.mark.parametrize(
    ("costs", "rows_per_part"),
    [(COST_CONFIGS[0], 64), (COST_CONFIGS[1], 3), (COST_CONFIGS[2], 1)],
)
def test_repair_report_matches_reference_for_any_part_size(
    spark, as_on_a_cluster, costs, rows_per_part
):
    rows = [
        row
        for conv_id in range(90)
        for row in generate_faulty_conversation(conv_id, conv_id % 13)
    ]
    rows += (
        generate_faulty_conversation(None, 70)
        + generate_faulty_conversation(-1, 400)
        + rows[:30]
    )
    rows += [
        (-2, 0, "user", f"{generate_text(1, 50_000)}?"),
        (-2, 1, "agent", "Yes."),
        *[(-3, None, None, None)] * 70,
    ]
    repaired_df = repair_conversations(
        with_conflicting_columns(create_df(spark, TURNS_SCHEMA, rows)),
        costs,
        rows_per_part,
    )
    assert_same_rows(
        build_repair_report(repaired_df).collect(), repairs_by_hand.reports(rows, costs)
    )
    assert (
        max(len(audit.replace("I", "")) for audit in values(repaired_df, "audit"))
        == rows_per_part
    )


@pytest.mark.parametrize("costs", COST_CONFIGS)
def test_composed_transitions_match_unsplit_transitions_and_preserve_order(costs):
    for rng, ends_conversation in product(
        map(random.Random, range(100)), (False, True)
    ):
        role_codes, faults = (
            "".join(rng.choices(alphabet, k=9)) for alphabet in ("suuaa?", "---bt")
        )
        part_transitions = [
            compute_transitions(
                role_codes[start : start + 3],
                faults[start : start + 3],
                costs,
                ends_conversation and start == 6,
            )
            for start in (0, 3, 6)
        ]
        expected = compute_transitions(role_codes, faults, costs, ends_conversation)
        assert sorted(
            compose_transitions(part_transitions), key=lambda transition: transition[0]
        ) == sorted(expected, key=lambda transition: transition[0])


@pytest.mark.parametrize("costs", COST_CONFIGS[::2])
def test_repair_report_matches_reference_with_multilevel_composition(
    spark, monkeypatch, costs
):
    monkeypatch.setattr(chat_routes, "LINKS_PER_CHAIN", 5)
    rows = (
        generate_faulty_conversation(1, 200)
        + generate_faulty_conversation(None, 45)
        + generate_faulty_conversation(2, 7)
    )
    rows += [(3, None, None, None)] * 25 + [
        (3, 4, "user", "Anyone?"),
        (3, 9, "assistant", "Yes."),
    ]
    report_df = build_repair_report(
        repair_conversations(
            create_df(spark, TURNS_SCHEMA, rows), costs, rows_per_part=2
        )
    )
    assert_same_rows(report_df.collect(), repairs_by_hand.reports(rows, costs))


def test_short_conversations_are_shuffled_once(spark):
    report_df = build_repair_report(
        repair_conversations(
            create_df(spark, TURNS_SCHEMA, generate_faulty_conversation(1, 9))
        )
    )
    assert sum(count_shuffled_rows(report_df)) == 9


def test_handles_empty_input_and_rejects_zero_cost_edits(spark):
    assert build_repair_report(
        repair_conversations(create_df(spark, TURNS_SCHEMA, []))
    ).isEmpty()
    with pytest.raises(ValueError, match="cost"):
        repair_conversations(create_df(spark, TURNS_SCHEMA, []), EditCosts(insert=0))
