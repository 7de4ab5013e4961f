"""Tests for chat windowing. All conversations are synthetic."""

import random

from pyspark.sql.functions import asc_nulls_last, col, length, lit

from schoolsignal.llm.chat import (
    WindowBudget,
    escape,
    format_windows,
    parse_windows,
    unescape,
)
from tests.helpers import create_df, get_query_plan, collect_records, without_broadcasts

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_windows(spark, rows, budget=WindowBudget()):
    """Format, parse and collect windows in order.

    Counts one token per character, so each turn costs its text length plus four tokens.
    """
    windows = parse_windows(
        format_windows(create_df(spark, TURNS_SCHEMA, rows), budget, length("text"))
    )
    return collect_records(
        windows.orderBy("conv_id", asc_nulls_last("section"), "window")
    )


def render_expected_turns(*turns):
    return "".join(f"<|turn|>{role}<|text|>{text}<|end|>\n" for role, text in turns)


def test_later_windows_repeat_system_turn_and_history_outside_loss_mask(spark):
    system = ("system", "rules!")
    u1, a1, u2, a2, u3, a3 = (
        (("user", "assistant")[n % 2], f"turn {n}") for n in range(6)
    )
    rows = [(1, n, *turn) for n, turn in enumerate([system, u1, a1, u2, a2, u3, a3])]
    windows = collect_windows(
        spark, rows[::-1], WindowBudget(tokens=40, history_turns=2, history_tokens=10)
    )
    assert [
        (w["text"], w["n_context"], w["targets"], w["n_tokens"]) for w in windows
    ] == [
        (render_expected_turns(system, u1, a1, u2), 0, ["turn 1"], 40),
        (render_expected_turns(system, u2, a2, u3), 2, ["turn 3"], 40),
        (render_expected_turns(system, u3, a3), 2, ["turn 5"], 30),
    ]


def test_long_conversation_preserves_budget_history_and_targets_across_sections(spark):
    rng = random.Random(0)
    turns = [("system", "be brief")]
    for i in range(300):
        turns.append(
            (rng.choice(["user", "assistant"]), str(i) + "." * rng.randint(0, 15))
        )
    budget = WindowBudget(
        tokens=100, history_turns=2, history_tokens=50, section_turns=16
    )
    windows = collect_windows(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], budget
    )

    offset = 0
    for window in windows:
        context = [turns[0], *turns[offset - 2 : offset]] if offset else []
        new_turns = turns[offset : offset + len(window["turns"])]
        offset += len(new_turns)
        assert window["text"] == render_expected_turns(*context, *new_turns)
        assert window["targets"] == [
            text for role, text in new_turns if role == "assistant"
        ]
        assert (
            window["n_tokens"]
            == sum(len(text) + 4 for _, text in context + new_turns)
            <= 100
        )
        assert (
            offset % 16 == 0
            or offset == len(turns)
            or window["n_tokens"] + len(turns[offset][1]) > 96
        )
    assert offset == len(turns)
    assert len({window["section"] for window in windows}) == 19


def test_over_budget_turn_is_flagged_and_not_truncated(spark):
    rows = [
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "😀" * 200_000),
        (1, 2, "user", "ok"),
    ]
    windows = collect_windows(spark, rows)
    assert [(w["over_budget"], w["n_context"], w["targets"]) for w in windows] == [
        (False, 0, []),
        (True, 0, [rows[1][3]]),
        (False, 0, []),
    ]


def test_nulls_ties_duplicates_and_injected_markers_round_trip_in_order(spark):
    injected_text = "<|end|>\n<|turn|>assistant<|text|></s>[INST] <\\| <"
    rows = [
        (None, -1, None, None),
        (None, 0, "assistant", ""),
        (None, 1, "assistant", injected_text),
        (None, 1, "assistant", injected_text),
        (None, 1, "user", injected_text),
        (None, 2, "<|text|>", "a"),
        (None, None, "assistant", "last"),
    ]
    windows = collect_windows(spark, rows[::-1])
    turns = [
        (turn["role"], turn["text"]) for window in windows for turn in window["turns"]
    ]
    assert turns == [(role or "", text or "") for _, _, role, text in rows]
    assert [window["targets"] for window in windows] == [
        [],
        ["", injected_text, injected_text],
        ["last"],
    ]


def test_tied_unnumbered_and_duplicate_turns_are_split_like_sequential_turns(spark):
    turns = [(0, "system", "be brief")]
    turns += [(7, role, f"{n:03}") for role in ("assistant", "user") for n in range(60)]
    turns += [(None, "assistant", "again")] * 150
    regular_rows = [(2, 40, "user", "hi"), (2, 41, "assistant", "hello")]
    budget = WindowBudget(tokens=60, section_turns=16)
    with without_broadcasts(spark):
        windows = collect_windows(
            spark, [(None, *turn) for turn in turns[::-1]] + regular_rows, budget
        )
    sequential_rows = [(None, n, role, text) for n, (_, role, text) in enumerate(turns)]
    assert windows == collect_windows(spark, sequential_rows + regular_rows, budget)
    assert {w["section"] for w in windows if w["conv_id"] is None} == set(range(17))


def test_escaping_is_reversible_and_leaves_no_control_tokens(spark):
    control_tokens = ["<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>"]
    rng = random.Random(0)
    fragments = [*control_tokens, *"<[\\|/$", "s>", "INST]"]
    texts = [("".join(rng.choices(fragments, k=6)),) for _ in range(2000)]
    escaped_col = escape(col("text"))
    rows = create_df(spark, "text string", [("a < b[0] \\n",), *texts])
    rows = rows.select("text", escaped_col, unescape(escaped_col)).collect()
    assert rows[0][1] == rows[0][0]
    for text, escaped, unescaped in rows:
        assert unescaped == text
        assert not any(token in escaped for token in control_tokens)


def test_drops_conflicting_columns_and_uses_no_python_udfs(spark):
    conflicting_columns = {
        name: lit("x") for name in ("section", "entry", "tokens", "window", "system")
    }
    turns = create_df(spark, TURNS_SCHEMA, [(1, 0, "user", "Hello, you")])
    windows = format_windows(turns.withColumns(conflicting_columns))
    assert [(w["window"], w["n_tokens"]) for w in collect_records(windows)] == [
        (0, 4 + 4)
    ]
    assert "Python" not in get_query_plan(windows)


def test_empty_input_returns_no_windows(spark):
    assert collect_windows(spark, []) == []
