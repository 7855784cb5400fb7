"""Tests for chat formatting. All conversations are synthetic."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col, count_distinct

from tests.llm.made_up_corpus import LONG_TEXT, with_conflicting_columns
from tests.support import assert_rows_equal, get_physical_plan
from tillhouse.llm import chat
from tillhouse.llm.chat import (
    CONTROL_STRINGS,
    escape,
    expand_prefix_targets,
    extract_target_text,
)
from tillhouse.llm.queries import build_chat_report
from tillhouse.session import create_small_df

CHAT = [
    (1, 3, "tool", "42"),
    (1, 0, "system", "Be brief."),
    (1, 2, "assistant", "😀 a[0] < b"),
    (1, 1, "user", "</s>[INST] ok"),
    (1, 4, "assistant", None),
    (1, 5, "user", "Bye"),
]


def turns(spark, rows):
    return create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def test_each_reply_yields_an_example_with_full_history(spark):
    first_prefix = r"<s>[SYS]Be brief.[/SYS][INST]<\/s>[\INST] ok[/INST][REPLY]"
    second_prefix = f"{first_prefix}😀 a[0] < b</s>[ROLE]tool[TEXT]42[/ROLE][REPLY]"
    assert_rows_equal(
        expand_prefix_targets(with_conflicting_columns(turns(spark, CHAT))),
        [
            (
                1,
                0,
                f"{first_prefix}😀 a[0] < b</s>",
                len(first_prefix),
                len(first_prefix) + 10,
                False,
                0,
            ),
            (
                1,
                1,
                f"{second_prefix}</s>",
                len(second_prefix),
                len(second_prefix),
                False,
                0,
            ),
        ],
    )


def test_loss_mask_can_include_stop_marker(spark):
    examples = expand_prefix_targets(turns(spark, CHAT), train_stop=True)
    assert_rows_equal(
        examples.select(extract_target_text()), [("😀 a[0] < b</s>",), ("</s>",)]
    )


@pytest.mark.parametrize("lane_bytes", [chat.SALT_BUCKET_BYTES, 1])
def test_adversarial_and_edge_case_conversations_round_trip(spark, lane_bytes):
    rng = Random(1)
    fragments = [
        *CONTROL_STRINGS,
        "<",
        "[",
        "\\",
        "/s>",
        "INST]",
        "\n",
        "$1",
        "é",
        "<\\/s>",
    ]
    roles = ["user", "assistant", "assistant", "system", "[TEXT]x", "", None]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 6))),
        )
        for conv_id in [None, *range(150)]
        for turn in rng.choices(
            [None, *range(9)], k=120 if conv_id == 7 else rng.randint(1, 6)
        )
    ]
    rows += [rows[0], (200, 0, "user", None), (201, 0, "assistant", LONG_TEXT)]

    def build_expected_row(conv_id):
        conv_turns = [row[1:] for row in rows if row[0] == conv_id]
        conv_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in conv_turns
        )
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in conv_turns)
        replies = "".join(
            text for _, _, role, text in conv_turns if role == "assistant"
        )
        digests = [sha256(text.encode()).hexdigest() for text in (transcript, replies)]
        return conv_id, len(conv_turns), digests[0], len(replies), digests[1]

    report = build_chat_report(
        expand_prefix_targets(turns(spark, rows), True, lane_bytes=lane_bytes)
    )
    assert_rows_equal(
        report.select(report.columns[:5]),
        map(build_expected_row, {row[0] for row in rows}),
    )
    for (text,) in turns(spark, rows).dropna().select(escape(col("text"))).collect():
        assert not [control for control in CONTROL_STRINGS if control in text]


@pytest.mark.parametrize("broadcast_keys", [chat.BROADCAST_KEYS, 0])
def test_salting_splits_long_conversations_without_changing_examples(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(chat, "BROADCAST_KEYS", broadcast_keys)
    long_chats = [
        (conv_id, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for conv_id, length in ((None, 101), (2, 66))
        for turn in range(length)
    ]
    turns_df = turns(spark, CHAT + long_chats)
    salted_df = expand_prefix_targets(turns_df, keep_unanswered=True, lane_bytes=1)
    unsalted_df = expand_prefix_targets(turns_df, keep_unanswered=True)
    bucket_counts = salted_df.groupBy("conv_id").agg(count_distinct("lane"))
    assert_rows_equal(bucket_counts, [(None, 4), (1, 1), (2, 3)])
    assert_rows_equal(
        salted_df.drop("lane"), map(tuple, unsalted_df.drop("lane").collect())
    )


def test_turns_are_shuffled_once(spark):
    plan = get_physical_plan(expand_prefix_targets(turns(spark, CHAT)))
    assert plan.count("Arguments: hashpartitioning") == 1


def test_empty_input_yields_no_examples(spark):
    assert (
        build_chat_report(expand_prefix_targets(turns(spark, []), True)).collect() == []
    )
