"""Tests for chat formatting. All conversations defined here are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, size

from reachwise.llm import chat, queries
from tests.llm import support

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def parse_formatted_conversations(formatted_df):
    """Parse the formatted parts back into each conversation's turns and loss text."""
    text_col = col("text")
    turns = defaultdict(list)
    loss_text = defaultdict(str)
    parsed_cols = chat.parse_turns(text_col), chat.extract_loss_text(
        text_col, col("loss_spans")
    )
    for conv_id, part_turns, part_loss_text in (
        formatted_df.orderBy("part").select("conv_id", *parsed_cols).collect()
    ):
        turns[conv_id] += map(tuple, part_turns)
        loss_text[conv_id] += part_loss_text
    return {conv_id: (turns[conv_id], loss_text[conv_id]) for conv_id in turns}


def expected_conversations(rows):
    turns = defaultdict(list)
    normalized_rows = [
        (turn is None, turn or 0, role or "", text or "", conv_id)
        for conv_id, turn, role, text in rows
    ]
    for *_, role, text, conv_id in sorted(normalized_rows, key=lambda row: row[:4]):
        turns[conv_id].append((role, text))
    return {
        conv_id: (
            conv_turns,
            "".join(text for role, text in conv_turns if role == "assistant"),
        )
        for conv_id, conv_turns in turns.items()
    }


def test_formats_conversation_text_and_loss_spans(spark):
    rows = [
        (1, 3, "assistant", "B<|x"),
        (1, 1, "user", "😀?"),
        (1, 2, "assistant", "A"),
    ]
    turns_df = support.table(spark, TURNS_SCHEMA, rows)
    (row,) = chat.format_conversations(turns_df).collect()
    assert row.text == (
        "<|im_start|>user\n😀?<|im_end|>\n<|im_start|>assistant\nA<|im_sep|>B<\\|x<|im_end|>\n"
    )
    assert [row.text[start:][:length] for start, length in row.loss_spans] == [
        "A",
        "B<\\|x",
    ]
    (row,) = chat.format_conversations(
        turns_df, "user", learn_end_marker=True
    ).collect()
    assert [row.text[start:][:length] for start, length in row.loss_spans] == [
        "😀?<|im_end|>"
    ]


@pytest.mark.parametrize("turns_per_part", [512, 7])
def test_adversarial_and_edge_case_turns_round_trip(spark, turns_per_part):
    rng = random.Random(0)
    fragments = [
        chat.START,
        chat.END,
        chat.SEPARATOR,
        "<|im_break|>",
        *"<|\\\né",
        "$1%s",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "a\nb<", chat.END]
    rows = [
        (
            rng.choice([None, 0, 0, 0, rng.randrange(60)]),
            rng.choice([None, *range(-2, 12), 2**62]),
            rng.choice(roles),
            rng.choice(
                [None, *["".join(rng.choices(fragments, k=rng.randrange(7)))] * 9]
            ),
        )
        for _ in range(600)
    ]
    rows += [*rows[:30], (99, 0, "user", "long " * 200_000)]
    rows += [(99, 1, "assistant", "<" + "\\" * 99_999)]
    turns_df = support.table(spark, TURNS_SCHEMA, rows)
    formatted_df = chat.format_conversations(turns_df, turns_per_part=turns_per_part)
    assert parse_formatted_conversations(formatted_df) == expected_conversations(rows)
    assert formatted_df.where(
        size(chat.parse_turns(col("text"))) > turns_per_part
    ).isEmpty()


def test_sample_conversations_round_trip(spark, sample):
    turns_df = queries.table(spark, sample.folder, "conversations")
    formatted_df = chat.format_conversations(turns_df)
    support.assert_native_plan(formatted_df)
    assert parse_formatted_conversations(formatted_df) == expected_conversations(
        turns_df.collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        chat.format_conversations(support.table(spark, TURNS_SCHEMA, [])).count() == 0
    )
