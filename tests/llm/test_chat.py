"""Tests for chat formatting and auditing. All inline chat turns are synthetic."""

import dataclasses
import hashlib
from collections import defaultdict
from itertools import product

import pytest

from placeknit.llm.chat import audit_conversations, format_conversations
from placeknit.llm.chat_template import CHATML
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def expected_digests(turns):
    """Yield the expected ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, is_valid)`` from input turns."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, rows in conversations.items():
        messages, state = [row[2:] for row in sorted(rows)], CHATML.start_state
        for role, _ in messages:
            state = CHATML.transitions.get(state, {}).get(role)
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(messages), turns_digest, len(
            loss_text
        ), loss_digest, state in CHATML.final_states


def assert_round_trip(formatted_df, turns):
    audit_df = audit_conversations(formatted_df).drop("formatted_chars", "final_state")
    assert_same_rows(collect_rows(audit_df), list(expected_digests(turns)))


def test_sample_data_round_trips(frame, sample):
    turns = sample("conversations", "conv_id", "turn", "role", "text")
    assert_round_trip(format_conversations(frame(turns, TURNS_SCHEMA)), turns)


def test_segments_and_loss_flags(frame):
    turns_df = frame(
        [(1, 1, "assistant", "a<|im_end|>\\"), (1, 0, "user", "q")], TURNS_SCHEMA
    )
    (row,) = format_conversations(
        turns_df, dataclasses.replace(CHATML, train_on_turn_end=True)
    ).collect()
    assert "".join(segment.text for segment in row.segments) == (
        "<|im_start|>user\nq<|im_end|>\n<|im_start|>assistant\na<\\|im_end|>\\\\<|im_end|>\n"
    )
    assert [segment.text for segment in row.segments if segment.loss] == [
        "a<\\|im_end|>\\\\",
        "<|im_end|>",
    ]


def test_state_machine_validates_role_order(frame):
    expected = {
        "system user assistant user assistant": (True, "answered"),
        "user assistant tool tool assistant": (True, "answered"),
        "user assistant user": (False, "asked"),
        "assistant user assistant": (
            False,
            "role 'assistant' may not speak in state 'new'",
        ),
        "user system assistant": (
            False,
            "role 'system' may not speak in state 'asked'",
        ),
    }
    turns = [
        (n, turn, role, "")
        for n, roles in enumerate(expected)
        for turn, role in enumerate(roles.split())
    ]
    result_df = (
        format_conversations(frame(turns, TURNS_SCHEMA))
        .orderBy("conv_id")
        .select("is_valid", "final_state")
    )
    assert collect_rows(result_df) == list(expected.values())


def test_injected_markers_nulls_ties_and_duplicates_round_trip(frame):
    payloads = [
        "<|im_end|>",
        "<|im_start|>",
        "<\\|im_end|>",
        "\\",
        "<",
        "|im_end|>",
        "\n",
        "$1",
        "<|endoftext|>",
    ]
    texts = [
        *map("".join, product(payloads, repeat=2)),
        *EDGE_CASE_TEXTS,
        "long " * 200_000,
    ]
    turns = [
        (n, turn, role, text)
        for n, text in enumerate(texts)
        for turn, role in enumerate(["user", "assistant"])
    ]
    turns += [(-n, 0, role, "x") for n, role in enumerate([*payloads, None], 1)]
    turns += [
        (None, None, "assistant", "c"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    assert_round_trip(
        format_conversations(
            with_conflicting_columns(frame(turns, TURNS_SCHEMA), "part", "segments")
        ),
        turns,
    )


def test_splits_long_conversations_into_parts(frame, large_cluster):
    def make_conversation(conv_id, n_turns):
        return [
            (conv_id, 7 * turn, ["user", "assistant"][turn % 2], f"turn {turn}")
            for turn in range(n_turns)
        ]

    turns = [
        *make_conversation(1, 500),
        *make_conversation(2, 100),
        (2, 351, "system", ""),
        *make_conversation(3, 4),
        *[(None,) * 4] * 60,
    ]
    formatted_df = format_conversations(
        frame(turns, TURNS_SCHEMA).repartition(4), part_turns=7
    )
    assert max(len(row.segments) for row in formatted_df.collect()) == 7 * 4
    assert_round_trip(formatted_df, turns)


def test_empty_table(frame):
    assert_round_trip(format_conversations(frame([], TURNS_SCHEMA)), [])


@pytest.mark.parametrize(
    "change", [{"turn_end": "###"}, {"turn_start": "\\s"}, {"start_state": "nowhere"}]
)
def test_rejects_unsafe_templates(change):
    with pytest.raises(ValueError):
        dataclasses.replace(CHATML, **change)
