"""Test turn reconstruction from event logs and chat template round trips, on synthetic chats."""

from __future__ import annotations

import hashlib
import random

from chatterlens.llm.chat_audit import audit_conversations
from chatterlens.llm.chats import (
    reconstruct_messages,
    format_conversations,
    parse_turns,
    unescape,
)
from tests.llm.samples import make_df, with_conflicting_columns
from tests.support import physical_plan

EVENT_SCHEMA = "conv_id int, turn int, message_id int, seq bigint, kind string, role string, text string"


def make_create_events(conv_id, turns):
    return [
        (conv_id, n, 0, n, "create", role, text) for n, (role, text) in enumerate(turns)
    ]


def test_applies_deltas_edits_regenerations_and_deletions_in_sequence_order(spark):
    event_log = [
        (0, "create", "user", "Helo"),
        (1, "create", "assistant", ""),
        (1, "delta", None, "Wh"),
        (1, "delta", None, "at?"),
        (0, "edit", None, "Hello"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Hi "),
        (1, "delta", None, "ho"),
        (1, "delta", None, "ho"),
        (2, "create", "user", "oops"),
        (2, "delete", None, None),
        (2, "delta", None, "late"),
        (3, "create", "user", "gone"),
        (3, "delete", None, None),
        (3, "edit", None, "Bye"),
    ]
    events = [
        (7, turn, 0, seq, *rest) for seq, (turn, *rest) in enumerate(event_log)
    ] * 2
    random.Random(19).shuffle(events)
    formatted = format_conversations(make_df(spark, events, EVENT_SCHEMA))
    assert physical_plan(formatted).count("Exchange") == 1
    (row,) = formatted.collect()
    assert row.formatted == (
        "<|im_start|>user\nHello<|im_end|>\n"
        "<|im_start|>assistant\nHi hoho<|im_end|>\n"
        "<|im_start|>user\nBye<|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["Hi hoho"]


def test_handles_nulls_ties_and_extra_columns(spark):
    events = [
        (None, None, None, None, "create", None, None),
        (1, 0, 0, 5, "delta", "b", "2"),
        (1, 0, 0, 5, "delta", None, "1"),
        (1, 0, 0, 5, "create", "a", "0"),
        (1, 0, 0, None, "delta", None, "too early"),
        (1, 0, 0, 6, None, None, "no kind"),
        (1, 0, 0, 7, "rating", None, "unknown kind"),
        (1, 0, 1, 1, "delta", "c", "no start"),
    ]
    event_log = with_conflicting_columns(
        make_df(spark, events, EVENT_SCHEMA), "part", "event", "superseded"
    )
    actual = {
        (row.conv_id, row.role, row.text)
        for row in reconstruct_messages(event_log).collect()
    }
    assert actual == {(None, "", ""), (1, "a", "012"), (1, "c", "no start")}


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(20)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "\n",
        "\\",
        "n",
        "<",
        "|",
        "🙂",
        "<\\|",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(5)
        ]
        for _ in range(80)
    ]
    events = [
        event
        for conv_id, turns in enumerate(chats)
        for event in make_create_events(conv_id, turns)
    ]
    for row in format_conversations(make_df(spark, events, EVENT_SCHEMA)).collect():
        turns = chats[row.conv_id]
        assert parse_turns(row.formatted) == turns and row.formatted.count("<|") == 10
        loss_texts = [
            unescape(row.formatted[start:end]) for start, end in row.loss_spans
        ]
        assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_long_conversation_is_split_into_parts_and_reassembled(spark):
    turns = [(["user", "assistant"][n % 2], f"é<|{n}") for n in range(2_000)]
    turns.append(("assistant", "long " * 200_000))
    events = make_create_events(1, turns[:-1]) + [(1, None, 0, 0, "create", *turns[-1])]
    formatted = format_conversations(
        make_df(spark, events, EVENT_SCHEMA), turns_per_part=100
    )
    assert formatted.count() == 21
    (row,) = audit_conversations(formatted).collect()
    serialized_turns = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    assert (row.n_turns, row.turns_sha256) == (
        2_001,
        hashlib.sha256(serialized_turns.encode()).hexdigest(),
    )
    assert row.loss_chars == len(assistant_text)
    assert row.loss_sha256 == hashlib.sha256(assistant_text.encode()).hexdigest()


def test_empty_event_log_returns_no_conversations(spark):
    assert (
        audit_conversations(
            format_conversations(make_df(spark, [], EVENT_SCHEMA))
        ).collect()
        == []
    )
