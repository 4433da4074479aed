"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
import re

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, records, with_conflicting_columns
from tests.rows import make_df, values
from tickerloom.llm import chat, queries
from tickerloom.llm.chat import ChatTemplate, format_conversations, turns_to_events
from tickerloom.llm.chat_audit import compute_conversation_digests
from tickerloom.llm.statements import CHAT_DIGESTS_SQL

EVENTS_SCHEMA = (
    "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string"
)
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def format_and_parse(events_df, **options) -> dict:
    turns_by_conv = {}
    for part in records(format_conversations(events_df, **options), "conv_id", "part"):
        turns_by_conv.setdefault(part["conv_id"], []).extend(
            ChatTemplate().parse(part["formatted"])
        )
    return turns_by_conv


def simulate_session(conv_id: int) -> tuple[list[tuple], list[tuple]]:
    """Simulate a random chat session and return its event log and final (role, text) turns."""
    rng = random.Random(conv_id)
    event_log = []
    messages = []
    for seq in range(40):
        kind = (
            rng.choices(["message", "delta", "edit", "regenerate"], [9, 9, 1, 1])[0]
            if messages
            else "message"
        )
        text, role = f"[{seq}]", None
        if kind == "message":
            role = rng.choice(["user", "assistant"])
            messages.append({"role": role, "text": text, "open": True})
        elif kind == "delta":
            messages[-1]["text"] += text * messages[-1]["open"]
        else:
            del messages[rng.randrange(len(messages)) + 1 :]
            messages[-1].update(text=text, open=kind == "regenerate")
        event_log.append((conv_id, len(messages) - 1, seq, kind, role, text))
    return event_log, [(message["role"], message["text"]) for message in messages]


@pytest.mark.parametrize("part_turns", [1024, 2, None])
def test_out_of_order_and_duplicate_events_match_sequential_replay(part_turns):
    sessions = [simulate_session(conv_id) for conv_id in range(40)]
    event_log = [event for events, _ in sessions for event in events + events[::3]]
    random.Random(0).shuffle(event_log)
    events_df = with_conflicting_columns(make_df(EVENTS_SCHEMA, *event_log))
    assert format_and_parse(events_df, part_turns=part_turns) == {
        n: turns for n, (_, turns) in enumerate(sessions)
    }


def test_template_delimits_turns_and_loss_spans_cover_assistant_text():
    events_df = turns_to_events(
        make_df(
            TURNS_SCHEMA, (1, 1, "assistant", "😀 <|im_end|>"), (1, 0, "user", "Hi")
        )
    )
    (row,) = records(format_conversations(events_df, ChatTemplate(train_on_end=True)))
    assert (
        row["formatted"]
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n😀 <\\|im_end|><|im_end|>\n"
    )
    assert [
        row["formatted"][span["start"] : span["end"]] for span in row["loss_spans"]
    ] == ["😀 <\\|im_end|><|im_end|>"]
    with pytest.raises(ValueError):
        ChatTemplate(start="### ")


def test_arbitrary_text_and_roles_round_trip():
    rng = random.Random(0)
    fragments = ["<", "|", "\\", ">", "\n", "$1", "<|im_end|>", "<|im_start|>", "%0A+ "]
    texts = ["".join(rng.choices(fragments, k=n % 9)) for n in range(300)] + [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    turns = [
        (text[:20] if n % 2 else "assistant", text) for n, text in enumerate(texts)
    ]
    events_df = turns_to_events(
        make_df(TURNS_SCHEMA, *[(1, n, *turn) for n, turn in enumerate(turns)])
    )
    assert format_and_parse(events_df, part_turns=50) == {1: turns}

    (digests,) = records(
        compute_conversation_digests(format_conversations(events_df, part_turns=50))
    )
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(texts[::2])
    assert digests["n_turns"] == len(turns) and digests["loss_chars"] == len(
        assistant_text
    )
    assert digests["turns_sha256"] == hashlib.sha256(transcript.encode()).hexdigest()
    assert digests["loss_sha256"] == hashlib.sha256(assistant_text.encode()).hexdigest()


def test_digests_are_independent_of_conversation_splitting():
    events_df = make_df(
        EVENTS_SCHEMA,
        *[event for conv_id in range(20) for event in simulate_session(conv_id)[0]],
    )
    split_df = format_conversations(events_df, part_turns=10)
    assert {part["is_split"] for part in records(split_df)} == {True, False}
    assert records(compute_conversation_digests(split_df)) == records(
        compute_conversation_digests(format_conversations(events_df))
    )


def test_splits_by_turn_position_and_size_not_turn_number(monkeypatch):
    sparse_turns = [
        (1, 1000, "user", "Why?"),
        (1, 2000, "assistant", "So."),
        (1, None, "user", "Ah."),
    ]
    many_turns = [(None, 10**n, "user", "x") for n in range(7)]
    large_turns = [(2, n, "user", "x" * 200) for n in range(3)]
    events_df = turns_to_events(
        make_df(TURNS_SCHEMA, *sparse_turns, *many_turns, *large_turns)
    )
    assert values(format_conversations(events_df), "conv_id", "n_turns") == [
        (1, 3),
        (2, 3),
        (None, 7),
    ]
    monkeypatch.setattr(chat, "PART_BYTES", 300)
    parts = values(
        format_conversations(events_df, part_turns=3), "conv_id", "part", "n_turns"
    )
    assert parts == [
        (1, 0, 3),
        (2, 0, 2),
        (2, 1, 1),
        (None, 0, 3),
        (None, 1, 3),
        (None, 2, 1),
    ]


def test_chat_digests_match_reference_sql(spark, small_data):
    assert_same_rows(
        queries.chat_digests(spark, small_data), run_sql(CHAT_DIGESTS_SQL, small_data)
    )


def test_text_columns_are_shuffled_once(capsys):
    format_conversations(make_df(EVENTS_SCHEMA, *simulate_session(0)[0])).explain(
        "formatted"
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert (
        len(
            [
                columns
                for columns in exchange_inputs
                if re.search("text|history|body|rendered", columns)
            ]
        )
        == 1
    )


def test_preserves_completed_turns_with_ties_duplicates_and_nulls():
    turns = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 0, None, None),
    ]
    assert format_and_parse(
        turns_to_events(
            make_df(
                TURNS_SCHEMA, *turns, (1, -3, "system", "s"), (None, 0, "user", "x")
            )
        )
    ) == {
        1: [
            ("system", "s"),
            ("user", "a"),
            ("user", "a"),
            ("user", "b"),
            ("", ""),
            ("user", "last"),
        ],
        None: [("user", "x")],
    }


def test_ignores_unknown_events_and_keeps_deltas_without_message_event():
    event_log = [
        (1, 0, 1, None, "user", "a"),
        (1, 0, 2, "typing"),
        (1, 1, 4, "delta", "assistant", "b"),
        (1, 1, 5, "delta"),
    ]
    assert format_and_parse(make_df(EVENTS_SCHEMA, *event_log)) == {
        1: [("user", "a"), ("assistant", "b")]
    }


def test_empty_input_returns_no_rows():
    assert (
        compute_conversation_digests(
            format_conversations(make_df(EVENTS_SCHEMA))
        ).count()
        == 0
    )
