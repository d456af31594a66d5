"""All chat turns in these tests are synthetic."""

import hashlib
import random

from starledger import Star
from starledger.llm.chat import ChatTemplate, format_chats, maximal_conversations
from starledger.llm.queries import chat_transcripts
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    get_data_folder,
    create_df,
    get_executed_plan,
    get_reference_sql_path,
    values,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def chat(conv_id: int, *texts: str, first_turn: int = 0) -> list[tuple]:
    return [
        (conv_id, first_turn + turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]


def test_removes_prefixes_and_duplicates_but_keeps_branches_and_reorderings(spark):
    rows = [
        *chat(1, "a"),
        *chat(2, "a", "b"),
        *chat(3, "a", "b", "c", first_turn=10),
        *chat(4, "a", "b", "c"),
    ]
    rows += [
        *chat(5, "a", "B"),
        *chat(6, "c", "b", "a"),
        *chat(7, "ab"),
        (8, 0, "system", "a"),
    ]
    result_df = maximal_conversations(create_df(spark, TURNS_SCHEMA, rows))
    assert values(result_df) == [(3, 3, 2), (5, 2, 1), (6, 3, 1), (7, 1, 1), (8, 1, 1)]


def test_trained_spans_use_code_point_offsets(spark):
    template = ChatTemplate(opening="[", separator="] ", closing="</s>", gap="")
    (row,) = format_chats(
        create_df(spark, TURNS_SCHEMA, chat(1, "😀?", "é" * 100_000, "</s>", "")),
        template,
    ).collect()
    assert (
        row.text
        == f"[user] 😀?</s>[assistant] {'é' * 100_000}</s>[user] </s></s>[assistant] </s>"
    )
    assert [row.text[start:end] for start, end in row.trained_spans] == [
        "é" * 100_000 + "</s>",
        "</s>",
    ]
    assert row.has_marker


def test_long_conversation_supersedes_its_prefixes_and_is_rendered_in_parts(
    spark, as_on_a_cluster
):
    texts = [str(i) for i in range(900)]
    turns_df = create_df(
        spark,
        TURNS_SCHEMA,
        [*chat(1, *texts[:899]), *chat(2, *texts), *chat(3, *texts[:5])],
    )
    rendered_df = format_chats(
        turns_df, ChatTemplate("", ":", "", " "), turns_per_part=400
    )
    parts = values(rendered_df, "conv_id", "part", "n_parts", "text")
    assert [part[:3] for part in parts] == [(2, 0, 3), (2, 1, 3), (2, 2, 3)]
    assert "".join(text for *_, text in parts) == "".join(
        f"{role}:{text} " for _, _, role, text in chat(2, *texts)
    )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "tie"),
        (1, 0, "system", None),
        (1, 1, None, "who"),
    ]
    turns_df = with_conflicting_columns(
        create_df(spark, TURNS_SCHEMA, [*rows, rows[1], (None, 0, "user", "nobody's")])
    )
    assert values(format_chats(turns_df, ChatTemplate("", ":", "", "|"))) == [
        (1, 4, 1, 0, 1, "system:|user:tie|unknown:who|user:last|", [], False)
    ]
    assert values(format_chats(create_df(spark, TURNS_SCHEMA, []))) == []


def test_chat_transcripts_match_reference_sql_without_python_udfs(
    spark, tmp_path, as_on_a_cluster
):
    rng = random.Random(1)
    choices = [
        range(-150, 0),
        [0, 1, 2, None],
        ["user", "assistant", None],
        ["a", "", None],
    ]
    random_df = create_df(
        spark, TURNS_SCHEMA, [tuple(map(rng.choice, choices)) for _ in range(400)]
    )
    sample_df = spark.read.parquet(f"{get_data_folder('sf0.01')}/conversations.parquet")
    sample_df.unionByName(random_df).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    result_df = chat_transcripts(spark, tmp_path)
    assert_matches_sql(result_df, get_reference_sql_path(chat_transcripts), tmp_path)
    assert not [
        operator
        for operator in ("Python", "Pandas", "Arrow")
        if operator in get_executed_plan(result_df)
    ]


def test_chat_transcripts_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(2)
    rows = [
        tuple(map(rng.choice, [range(120), range(3), ["user", "assistant"], "ab"]))
        for _ in range(300)
    ]
    conversations = {}
    for conv_id, _, *turn in sorted(
        set(rows), key=lambda row: (*row[:3], hashlib.sha256(row[3].encode()).digest())
    ):
        conversations.setdefault(conv_id, []).append(turn)
    expected = [
        (
            conv_id,
            "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns),
        )
        for conv_id, turns in conversations.items()
        if not any(
            other_turns[: len(turns)] == turns
            and (other_turns != turns or other_id < conv_id)
            for other_id, other_turns in conversations.items()
        )
    ]
    result_df = chat_transcripts(
        spark, Star(spark, conversations=create_df(spark, TURNS_SCHEMA, rows))
    )
    assert values(result_df, "conv_id", "text") == expected and len(expected) < len(
        conversations
    )
