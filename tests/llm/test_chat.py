"""Tests that chat windows respect the token budget and round-trip every turn. All conversations are synthetic."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jamcast.llm import chat
from jamcast.llm.chat import conversation_digests, format_windows, parse_windows
from tests.llm import corpus


def create_conversations_df(spark, rows):
    return corpus.create_df(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def generate_turns() -> list[tuple]:
    rng, rows = Random(0), []
    fragments = [
        "hi ",
        "é😀",
        "\n",
        "\\",
        "$1",
        "<",
        "/s>",
        "long words here ",
        *chat.CONTROL_STRINGS,
    ]
    for conv_id in range(30):
        roles = ["system"] * (conv_id % 2) + rng.choices(
            ["user", "assistant", "tool", "system"], k=3 * conv_id
        )
        for turn, role in enumerate(roles):
            rows.append(
                (
                    conv_id,
                    2 * turn - 5,
                    role,
                    "".join(rng.choices(fragments, k=rng.choice([0, 1, 3, 25]))),
                )
            )
    return rows


def test_formats_expected_windows_and_loss_spans(spark):
    messages = [
        ("system", "Be kind"),
        ("user", "Q1"),
        ("assistant", "A1"),
        ("user", "Q2"),
        ("assistant", "A2"),
    ]
    messages += [("user", "Q3"), ("assistant", "A3")]
    turns_df = create_conversations_df(
        spark, [(1, i, *turn) for i, turn in enumerate(messages)]
    )
    first, second = (
        format_windows(turns_df, budget=35, history=6, count_tokens=F.length)
        .orderBy("first_turn")
        .collect()
    )

    def render(turns):
        return "".join(f"<s>{role}[TEXT]{text}</s>" for role, text in turns)

    assert (first.text, first.repeated_turns, first.n_tokens) == (
        render(messages[:5]),
        0,
        35,
    )
    assert (second.text, second.repeated_turns, second.first_turn) == (
        render([messages[0], *messages[4:]]),
        2,
        5,
    )
    targets = [
        [row.text[start : start + length] for start, length in row.loss_spans]
        for row in (first, second)
    ]
    assert targets == [["A1", "A2"], ["A3"]]


@pytest.mark.parametrize("budget, history", [(120, 40), (30, 30), (300, 0)])
def test_windows_round_trip_each_turn_once_within_budget(
    spark, monkeypatch, budget, history
):
    monkeypatch.setattr(chat, "TURNS_PER_STRETCH", 7)
    rows = generate_turns()
    shuffled_df = create_conversations_df(spark, Random(1).sample(rows, len(rows)))
    formatted_df = format_windows(shuffled_df, budget, history, F.length)
    windows = parse_windows(formatted_df).orderBy("conv_id", "first_turn").collect()

    assert [(row.conv_id, *turn) for row in windows for turn in row.turns] == [
        (c, r, t) for c, _, r, t in rows
    ]
    assert [text for row in windows for text in row.targets] == [
        t for _, _, r, t in rows if r == "assistant"
    ]
    seen_turns = defaultdict(list)
    for window in windows:
        turns, has_system = (
            window.text.split("</s>")[:-1],
            window.text.startswith("<s>system") and window.conv_id % 2,
        )
        assert window.n_tokens == sum(
            len(turn.partition("[TEXT]")[2]) + 4 for turn in turns
        )
        assert window.over_budget == (window.n_tokens > budget)
        assert not window.over_budget or len(turns) <= 2
        assert "[INST]" not in window.text and has_system == window.conv_id % 2

        previous_turns = seen_turns[window.conv_id]
        system_prefix_len = int(
            bool(previous_turns) and previous_turns[0].startswith("<s>system")
        )
        history_turns = turns[system_prefix_len : window.repeated_turns]
        assert turns[:system_prefix_len] == previous_turns[:system_prefix_len]
        assert (
            history_turns == previous_turns[len(previous_turns) - len(history_turns) :]
        )
        assert (
            sum(len(turn.partition("[TEXT]")[2]) + 4 for turn in history_turns)
            <= history
        )
        previous_turns += turns[window.repeated_turns :]


def test_chunking_conversations_does_not_change_windows(spark, monkeypatch):
    rows = generate_turns() + [
        (None, turn % 9 or None, "assistant", f"reply {turn % 4}") for turn in range(20)
    ]
    unchunked = format_windows(create_conversations_df(spark, rows), 120, 40).collect()
    monkeypatch.setattr(chat, "TURNS_PER_STRETCH", 3)
    chunked = format_windows(create_conversations_df(spark, rows), 120, 40).collect()
    assert sorted(chunked, key=str) == sorted(unchunked, key=str)


def test_typical_conversations_need_one_shuffle_including_digests(spark, capsys):
    conversation_digests(
        format_windows(create_conversations_df(spark, generate_turns()))
    ).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_digests_handle_edge_case_rows(spark):
    long_text = "word " * 100_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(None, 0, "assistant", "x")] * 2 + [
        (2, 0, "system", "only"),
        (3, 0, "assistant", long_text),
    ]
    turns_df = corpus.with_conflicting_columns(create_conversations_df(spark, rows))

    def compute_digests(num_turns: int, transcript: str, loss_text: str) -> tuple:
        return (
            num_turns,
            sha256(transcript.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )

    assert {
        row.conv_id: row[1:5]
        for row in conversation_digests(format_windows(turns_df)).collect()
    } == {
        1: compute_digests(4, "user\na\nuser\nb\n\n\nassistant\nlast\n", "last"),
        None: compute_digests(2, "assistant\nx\n" * 2, "xx"),
        2: compute_digests(1, "system\nonly\n", ""),
        3: compute_digests(1, f"assistant\n{long_text}\n", long_text),
    }
    assert format_windows(create_conversations_df(spark, [])).collect() == []
