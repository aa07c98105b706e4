"""Tests for chat formatting. All chat turns are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from ledgerspark.llm import queries
from ledgerspark.llm.chat import ChatTemplate, format_chats
from tests.llm.corpus import LONG_TEXT, uses_python_udf, table, with_conflicting_columns
from tests.support import assert_rows_equal

CHAT_LOG_SCHEMA = "conv_id long, turn long, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("[", "]")


def render_expected_text(turns):
    return "".join(f"[{role}\n{text}]\n" for role, text in turns)


def to_log_rows(conversations):
    return [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]


def test_removes_duplicate_and_prefix_conversations(spark):
    rng = Random(1)
    choices = [(role, text) for role in ("user", "assistant") for text in ("a", "b")]
    conversations = [rng.choices(choices, k=rng.randint(1, 4)) for _ in range(300)]
    expected = [
        (conv_id, render_expected_text(turns), conversations.count(turns))
        for conv_id, turns in enumerate(conversations)
        if conversations.index(turns) == conv_id
        and not any(
            len(other) > len(turns) and other[: len(turns)] == turns
            for other in conversations
        )
    ]
    chats = format_chats(
        table(spark, to_log_rows(conversations), CHAT_LOG_SCHEMA), BRACKET_TEMPLATE
    )
    assert_rows_equal(chats.select("conv_id", "text", "copies"), expected)
    assert not uses_python_udf(chats)


def test_loss_spans_match_assistant_turns(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    replies = (
        queries.read(spark, data_dir, "conversations")
        .filter("role = 'assistant'")
        .sort("turn")
        .collect()
    )
    chats = queries.chat_formatting(spark, data_dir).collect()
    assert chats
    for chat in chats:
        expected = [
            f"{reply.text}<|im_end|>"
            for reply in replies
            if reply.conv_id == chat.conv_id
        ]
        assert [chat.text[start:end] for start, end in chat.loss_spans] == expected


def test_handles_edge_case_rows(spark):
    rows = [
        *[(1, 0, "user", "hi")] * 2,
        (1, None, "assistant", "😀]"),
        (1, 5, None, None),
        (2, 7, "user", "hi"),
        (3, 0, "user", LONG_TEXT),
        (4, 0, "user", f"{LONG_TEXT}!"),
        (5, 0, "user", "one"),
        (5, 0, "user", "two"),
        (None, 0, "user", "lost"),
    ]
    logs = with_conflicting_columns(
        table(spark, rows, CHAT_LOG_SCHEMA), "position", "digest", "part", "copies"
    )
    chats = {
        chat.conv_id: chat for chat in format_chats(logs, BRACKET_TEMPLATE).collect()
    }
    assert {conv_id: chat.n_turns for conv_id, chat in chats.items()} == {
        1: 3,
        3: 1,
        4: 1,
        5: 2,
    }
    assert chats[1].text == render_expected_text(
        [("user", "hi"), ("unknown", ""), ("assistant", "😀]")]
    )
    assert [chats[1].text[start:end] for start, end in chats[1].loss_spans] == ["😀]]"]
    assert (
        chats[3].text == render_expected_text([("user", LONG_TEXT)])
        and chats[3].loss_spans == []
    )
    assert [conv_id for conv_id, chat in chats.items() if chat.has_marks] == [1]


@pytest.mark.usefixtures("small_hot_keys")
def test_splits_long_conversation_into_parts(spark):
    long_chat = [("user", str(number)) for number in range(500)]
    rows = (
        to_log_rows([long_chat[:300], long_chat, long_chat[:1], [("user", "other")]])
        + [(1, 0, "user", "0")] * 300
    )
    chats = format_chats(
        table(spark, rows, CHAT_LOG_SCHEMA), BRACKET_TEMPLATE, turns_per_part=200
    )
    parts = [
        (1, part, render_expected_text(long_chat[200 * part : 200 * part + 200]))
        for part in range(3)
    ]
    assert_rows_equal(
        chats.select("conv_id", "part", "text"), [*parts, (3, 0, "[user\nother]\n")]
    )


def test_empty_input_returns_no_rows(spark):
    assert format_chats(table(spark, [], CHAT_LOG_SCHEMA)).isEmpty()
