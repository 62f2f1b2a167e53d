"""Tests for chat formatting. All conversations built here are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strikesieve.llm import chat, queries
from tests.comparing import assert_same_rows
from tests.llm.corpora import random_prose, read_table_rows, with_conflicting_columns

DIGEST_COLUMNS = "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def reference_digests(rows) -> list[tuple]:
    conversations, digests = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        digests.append((conv_id, len(turns), full_digest, len(loss_text), loss_digest))
    return digests


def test_sample_conversations_round_trip(spark, data_dir):
    digests_df = queries.chat_digests(
        queries.read_table(spark, data_dir, "conversations")
    )
    rows = [tuple(row.values()) for row in read_table_rows(data_dir, "conversations")]
    assert_same_rows(digests_df.select(*DIGEST_COLUMNS), reference_digests(rows))
    assert "Python" not in digests_df._jdf.queryExecution().executedPlan().toString()


def test_edge_case_conversations_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "\\",
        "<turn>",
        "</turn>\n",
        "<turn_text>",
        "<\\turn>",
        "<",
        "/turn>",
        "\n",
        "😀",
        "$1",
        "### Assistant:",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "<turn_text>"]
    rows = [
        (1, turn * 3 - 50, rng.choice(roles), "".join(rng.choices(fragments, k=9)))
        for turn in range(3000)
    ]
    rows += [
        (2, 0, "assistant", None),
        (2, 1, "assistant", "b"),
        (2, 1, "assistant", "b"),
        (2, None, "user", "z"),
    ]
    rows += [
        (None, 0, "user", ""),
        (None, 1, "assistant", random_prose(1, 50_000)),
        (None, 2, "assistant", "after"),
    ]
    assert_same_rows(
        queries.chat_digests(table(spark, rows)).select(*DIGEST_COLUMNS),
        reference_digests(rows),
    )


def test_windows_repeat_system_turn_and_history_with_loss_masked(spark):
    turns = list(
        zip(
            ["system", *["user", "assistant"] * 3],
            ["S", "u1", "a1", "u2", "a2", "x" * 30],
        )
    )
    rows = [(1, i, *turn) for i, turn in enumerate(turns)]
    windows = (
        chat.format_windows(table(spark, rows), 23, 6, count_tokens=F.length)
        .orderBy("position")
        .collect()
    )

    def render_turns(*indices: int) -> str:
        return "".join(
            f"<turn>{turns[i][0]}<turn_text>{turns[i][1]}</turn>\n" for i in indices
        )

    assert [window.text for window in windows] == [
        render_turns(0, 1, 2, 3),
        render_turns(0, 3, 4),
        render_turns(0, 5),
    ]
    assert [
        (window.n_tokens, window.over_budget, window.n_repeated) for window in windows
    ] == [
        (23, False, 0),
        (17, False, 2),
        (39, True, 1),
    ]
    assert [
        [window.text[start:end] for start, end in window.loss_spans]
        for window in windows
    ] == [["a1"], ["a2"], []]


def test_long_conversation_keeps_token_budget_system_turn_and_history_across_chunks(
    spark,
):
    rng = random.Random(2)
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"{turn}".ljust(rng.randint(4, 16)))
        for turn in range(1, 2000)
    ]
    turns_df = table(spark, [(1, 0, "system", "rules"), *rows])
    first, *rest = (
        chat.format_windows(turns_df, 80, 20, count_tokens=F.length)
        .orderBy("position")
        .collect()
    )
    for previous, window in zip([first, *rest], rest):
        system_turn, *history = window.text.split(chat.TURN_END)[: window.n_repeated]
        assert window.n_tokens <= 80 and system_turn == "<turn>system<turn_text>rules"
        assert history and previous.text.endswith(chat.TURN_END.join([*history, ""]))
    assert sum(len(window.loss_spans) for window in (first, *rest)) == 1000


def test_windows_are_independent_of_large_conversation_threshold(spark):
    rng = random.Random(3)
    rows = [
        (
            conv_id,
            rng.randrange(-500, 500),
            rng.choice(["system", "user", "assistant"]),
            "x" * rng.randrange(30),
        )
        for conv_id, n_turns in [(1, 1), (2, 5), (3, 400), (None, 300)]
        for _ in range(n_turns)
    ]
    turns_df = table(spark, rows)
    regular_df, large_df = chat.format_windows_by_size(
        turns_df, 80, 20, count_tokens=F.length, large_bytes=1000
    )
    large_windows = large_df.collect()
    assert {window.conv_id for window in large_windows} == {3, None}
    expected = chat.format_windows(turns_df, 80, 20, count_tokens=F.length).collect()
    assert sorted(map(repr, large_windows + regular_df.collect())) == sorted(
        map(repr, expected)
    )


def test_large_conversation_round_trips(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"{turn} " * 200)
        for turn in range(1500)
    ]
    rows += [(2, 0, "assistant", "short")]
    assert_same_rows(
        queries.chat_digests(table(spark, rows)).select(*DIGEST_COLUMNS),
        reference_digests(rows),
    )


def test_regular_conversations_are_shuffled_once(spark, data_dir):
    regular_df = chat.format_windows_by_size(
        queries.read_table(spark, data_dir, "conversations")
    ).ordinary
    plan = (
        regular_df.groupBy("conv_id")
        .agg(F.max("text"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange hashpartitioning") == 1


def test_empty_input_returns_no_windows_and_invalid_budget_raises(spark):
    assert chat.format_windows(table(spark, [])).collect() == []
    with pytest.raises(ValueError):
        chat.format_windows(table(spark, []), budget=10, history=10)
