"""Tests for reconstructing and formatting chat logs. All turns are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col

from nightledger.llm import chat
from tests.llm.corpus import table
from tests.support import physical_plan, rows_of

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize(
    "busy_events",
    [0, 1000, chat.SKEW_THRESHOLD_EVENTS],
    ids=["all busy", "one busy", "none busy"],
)
def test_out_of_order_and_duplicate_events_match_sequential_replay(spark, busy_events):
    rng, events, expected = random.Random(1), [], []
    for key in (
        (conv_id, turn, 0) for conv_id in (None, 1, 2) for turn in (None, *range(30))
    ):
        events.append((*key, None, "message", "user", None))
        text = ""
        for seq in range(rng.randint(0, 12)):
            kind = rng.choice(
                ["delta"] * 5 + ["edit", "regenerate", "delete", "rating", None]
            )
            fragment = f"{seq};"
            events.append((*key, seq, kind, None, fragment))
            appended = None if text is None else text + fragment
            text = {
                "delta": appended,
                "edit": fragment,
                "regenerate": "",
                "delete": None,
            }.get(kind, text)
        expected += [] if text is None else [(*key, "user", text)]
    input_events = rng.sample(events, len(events)) + events[::3] + events[:20] * 100
    assert (
        rows_of(
            chat.reconstruct_messages(
                table(spark, EVENTS_SCHEMA, input_events), busy_events=busy_events
            ).drop("part")
        )
        == expected
    )


def test_resets_apply_before_deltas_with_same_seq(spark):
    events = [
        (1, 0, 0, 5, kind, None, text)
        for kind, text in [("delta", "z"), ("delta", "y"), ("edit", "x")]
    ]
    assert rows_of(
        chat.reconstruct_messages(table(spark, EVENTS_SCHEMA, events)), "role", "text"
    ) == [("", "xyz")]


def test_formats_chatml_with_one_shuffle_and_no_python_udfs(spark):
    turns = table(
        spark, TURNS_SCHEMA, [(1, 1, "assistant", "\U0001f3e0<|"), (1, 0, "user", "Hi")]
    )
    expected_text = "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n\U0001f3e0<\\|<|im_end|>\n"
    formatted = chat.format_chat_log(chat.turns_to_events(turns))
    assert not re.search("Python|Pandas|Arrow", physical_plan(formatted))
    assert physical_plan(formatted).count("Exchange") == 1
    assert rows_of(formatted) == [(1, 0, expected_text, [(52, 4)])]


def test_prevents_turn_injection_and_splits_long_conversations(spark):
    rng = random.Random(2)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "<",
        "|",
        "\\",
        "$1",
        "é",
        "\n",
        "%41+",
    ]
    turns = [
        (
            n // 2,
            rng.choice(["assistant"] * 9 + fragments),
            "".join(rng.choices(fragments, k=6)),
        )
        for n in range(200)
    ]
    turns += [
        (100, None, None),
        (101, "assistant", ""),
        (102, "assistant", "<\\" * 100_000),
        turns[0],
    ]
    formatted = chat.format_chat_log(
        chat.turns_to_events(
            table(spark, TURNS_SCHEMA, [(1, *turn) for turn in turns])
        ),
        turns_per_part=16,
    )
    text = col("text")
    parts = rows_of(
        formatted.select(
            "part",
            chat.parse_turns(text),
            chat.extract_loss_texts(text, col("loss_spans")),
        )
    )

    expected = [
        turn[1:]
        for turn in sorted(
            (turn_no, role or "", content or "") for turn_no, role, content in turns
        )
    ]
    assert len(parts) == 7
    assert [turn for part in parts for turn in part[1]] == expected
    assert [content for part in parts for content in part[2]] == [
        content for role, content in expected if role == "assistant"
    ]


def test_empty_input_returns_no_rows(spark):
    assert chat.format_chat_log(table(spark, EVENTS_SCHEMA, [])).collect() == []
