"""Tests for conversation formatting and round-trip parsing. All chat turns are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col

from tests.support import collect_dicts, create_df, only, collect_sorted_tuples
from tillguard.llm.chats import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)

TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
    "piece": "int",
    "turns": "int",
}
TEXT_FRAGMENTS = [
    *ChatTemplate().controls,
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    "|more|>",
    "\n",
    " ",
    "$1",
    "é😀",
]


def turns(spark, rows):
    shuffled = random.Random(0).sample(rows, len(rows))
    return create_df(
        spark, TURN_SCHEMA, [(*row, 0, 0) for row in shuffled]
    ).repartition(3)


def parse_conversations(formatted_df):
    """Map each ``conv_id`` to its parsed turns and the text covered by its loss spans."""
    text = col("text")
    chunks_df = formatted_df.sort("piece").select(
        "conv_id", parse_turns(text), extract_loss_text(text, col("loss_spans"))
    )
    conversations = {}
    for conv_id, parsed_turns, loss_text in chunks_df.collect():
        acc = conversations.get(conv_id, ([], ""))
        conversations[conv_id] = (
            acc[0] + [tuple(turn) for turn in parsed_turns],
            acc[1] + loss_text,
        )
    return conversations


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(spark):
    rows = [
        (1, 0, "user", "Hi"),
        (1, 1, "user", "😀?"),
        (1, 2, "assistant", "a</s>"),
        (1, 10, "assistant", "[INST]\\n"),
    ]
    formatted = only(format_conversations(turns(spark, rows)))
    assert formatted["text"] == (
        r"<|role|>user<|text|>Hi<|more|>😀?</s><|role|>assistant<|text|>a<\/s><|more|>[\INST]\n</s>"
    )
    loss_texts = [
        formatted["text"][span["start"] :][: span["length"]]
        for span in formatted["loss_spans"]
    ]
    assert loss_texts == [r"a<\/s>", r"[\INST]\n"]


def test_control_tokens_and_backslashes_round_trip(spark):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "</s>", "<|text|>\\"]
    conversations = {
        conv_id: [
            (
                rng.choice(roles),
                "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(7))),
            )
            for _ in range(6)
        ]
        for conv_id in range(200)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, conv_turns in conversations.items()
        for i, turn in enumerate(conv_turns)
    ]
    formatted_df = format_conversations(turns(spark, rows))
    assert parse_conversations(formatted_df) == {
        conv_id: (
            conv_turns,
            "".join(text for role, text in conv_turns if role == "assistant"),
        )
        for conv_id, conv_turns in conversations.items()
    }
    assert not any(
        token in text
        for (text,) in collect_sorted_tuples(formatted_df, "text")
        for token in ChatTemplate().reserved
    )


def test_handles_edge_case_rows(spark):
    long_text = "<\\" * 200_000
    rows = [
        (1, None, "user", "first"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
    ]
    assert parse_conversations(
        format_conversations(turns(spark, [*rows, (None, 0, "assistant", long_text)]))
    ) == {
        1: (
            [("user", "first"), ("", ""), ("user", "a"), ("user", "a"), ("user", "b")],
            "",
        ),
        None: ([("assistant", long_text)], long_text),
    }
    assert format_conversations(turns(spark, [])).isEmpty()


def test_splits_long_conversation_into_bounded_chunks(spark):
    rows = [(None, 1000 * (n // 7), "assistant", f"{n:03d}") for n in range(95)]
    formatted_df = format_conversations(
        turns(spark, [*rows, (2, 0, "user", "short")]), piece_turns=10
    )
    assert sorted(len(row["loss_spans"]) for row in collect_dicts(formatted_df)) == [
        0,
        5,
        *[10] * 9,
    ]
    assert set(collect_sorted_tuples(formatted_df, "conv_id", "is_cut")) == {
        (None, True),
        (2, False),
    }
    assert parse_conversations(formatted_df)[None][0] == [row[2:] for row in rows]


def test_formatting_uses_no_python_udfs(spark, capsys):
    format_conversations(turns(spark, [(1, 0, "user", "Hi")])).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


@pytest.mark.parametrize("reserved", ["<<SYS>>", "</s>x", "#", "a\\b"])
def test_rejects_control_tokens_that_cannot_be_escaped_safely(reserved):
    with pytest.raises(ValueError, match="needs two|beginning of another"):
        ChatTemplate(reserved=(reserved,))
