"""Format conversations as training windows within a token budget, using only built-in functions.

Prefix sums of per-turn token counts determine window boundaries, which always fall between turns.
Each subsequent window repeats the system turn and recent history as context only: the loss mask
covers every assistant text exactly once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    get,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from schoolsignal.distributed.joins import join_lookup
from schoolsignal.distributed.ranking import with_row_number
from schoolsignal.llm.batches import run_materialized_steps, sanitized_text
from schoolsignal.sources.scratch import materialize

# A turn is rendered as TURN_START + role + TEXT_START + text + TURN_END.
TURN_START = "<|turn|>"
TEXT_START = "<|text|>"
TURN_END = "<|end|>\n"
TOKENS_PER_TURN = 4

# Lookaheads for what follows the opening bracket of a special token, covering the markers above
# and those of other common chat templates. Escaping inserts one extra backslash after the bracket.
AFTER_ANGLE = r"(?=\\*(?:\||/?s>|/?SYS>))"
AFTER_SQUARE = r"(?=\\*/?INST\])"
# Without tokenizer counts, count up to four letters or any other visible character as one token.
TOKEN_ESTIMATE = r"\p{L}{1,4}|\S"
# Duplicate and null turn numbers may grow a section to this multiple of its nominal size.
MAX_OVERFILL = 4


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for a training window.

    Attributes:
        tokens: Maximum tokens per window, including markers.
        history_turns: Maximum number of earlier turns to repeat, excluding the system turn.
        history_tokens: Maximum total tokens in those repeated turns.
        section_turns: A new window starts at every multiple of this turn number. Sections are
            formatted independently, so a very long conversation is distributed across many tasks.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    section_turns: int = 512


def format_windows(
    conversations: DataFrame,
    budget: WindowBudget = WindowBudget(),
    token_count: Column | None = None,
) -> DataFrame:
    """Split conversations into training windows, returning one row per window.

    ``section`` (nulls last) and ``window`` define the order within a ``conv_id``. ``text`` starts
    with ``n_context`` repeated turns. ``loss_spans`` holds the ``start`` and exclusive ``end``, in
    code points, of each assistant text after them. Turns are never split: one that does not fit
    alongside the system turn gets a window whose ``n_tokens`` exceeds the budget, flagged as
    ``over_budget``.

    A null text or role is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Null turn numbers sort last, ties are broken by role and text, and duplicate rows count as
    separate turns. The system turn is the first turn with that role. If duplicate or null turn
    numbers make a section too large, the conversation's turns are renumbered in that sort order.
    Other columns are dropped, and empty input produces no windows.

    Args:
        conversations: DataFrame with ``conv_id``, ``turn``, ``role`` and ``text`` columns.
        token_count: Token count of each text, e.g. from ``token_counts``. Estimated if omitted.
    """
    turns = _limit_section_size(_render_turns(conversations, token_count), budget)
    assigned_turns = _assign_turns_to_sections(turns, budget)
    sections = _aggregate_sections(assigned_turns).join(
        _system_turns(turns, assigned_turns), "place", "left"
    )
    windows = sections.withColumn("cuts", _window_boundaries(budget)).select(
        "*", posexplode("cuts").alias("window", "cut")
    )

    entries = col("entries")
    context_start = col("cut.shown")
    content_start = col("cut.first")
    stop = coalesce(get("cuts", col("window") + 1)["first"], size(entries))
    system_prefix = when(
        _needs_system_turn(context_start), col("system.rendered")
    ).otherwise("")
    char_offset = col("chars")[context_start] - length(system_prefix)

    def build_loss_span(index: Column) -> Column:
        end = col("chars")[index + 1] - len(TURN_END) - char_offset
        return struct(
            (end - entries[index]["text_chars"]).alias("start"), end.alias("end")
        )

    target_indices = F.filter(
        sequence(content_start, stop - 1), lambda i: entries[i]["role"] == "assistant"
    )
    body = array_join(
        F.slice(entries, context_start + 1, stop - context_start)["rendered"], ""
    )
    return windows.select(
        "place.*",
        "window",
        concat(system_prefix, body).alias("text"),
        (
            content_start
            - context_start
            + _needs_system_turn(context_start).cast("int")
        ).alias("n_context"),
        transform(target_indices, build_loss_span).alias("loss_spans"),
        _tokens_between(context_start, stop).alias("n_tokens"),
        (_tokens_between(context_start, stop) > budget.tokens).alias("over_budget"),
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window, adding its non-context ``turns`` and the ``targets`` in its loss spans."""

    def parse_turn(rendered: Column) -> Column:
        text = substring_index(substring_index(rendered, TEXT_START, -1), TURN_END, 1)
        role = substring_index(rendered, TEXT_START, 1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    def extract_target(span: Column) -> Column:
        return unescape(
            substring("text", span["start"] + 1, span["end"] - span["start"])
        )

    parts = split("text", re.escape(TURN_START))
    content_turns = F.filter(parts, lambda _, index: index > col("n_context"))
    return windows.withColumns(
        {
            "turns": transform(content_turns, parse_turn),
            "targets": transform("loss_spans", extract_target),
        }
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of the parsed turns and targets per conversation.

    Unlike formatting, this audit collects all of a conversation's windows into a single row.
    """
    lines = transform(
        "turns", lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    part = struct(
        col("section").isNull(),
        "section",
        "window",
        array_join(lines, "").alias("turns"),
        array_join("targets", "").alias("targets"),
    )
    totals = (
        parse_windows(windows)
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            F.sum(length("text")).alias("formatted_chars"),
            sort_array(collect_list(part)).alias("parts"),
        )
    )
    targets = array_join("parts.targets", "")
    return totals.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.turns", ""), 256).alias("turns_sha256"),
        length(targets).cast("long").alias("loss_chars"),
        sha2(targets, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def escape(text: Column) -> Column:
    """Reversibly escape special tokens, leaving all other text unchanged."""
    return regexp_replace(text, rf"<{AFTER_ANGLE}|\[{AFTER_SQUARE}", r"$0\\")


def unescape(text: Column) -> Column:
    """Restore the original text from the output of ``escape``."""
    return regexp_replace(text, rf"(<)\\{AFTER_ANGLE}|(\[)\\{AFTER_SQUARE}", "$1$2")


def _render_turns(conversations: DataFrame, token_count: Column | None) -> DataFrame:
    """Render each row as ``conv_id``, ``turn`` and an ``entry`` struct that sorts in turn order."""
    role = coalesce("role", lit(""))
    text = sanitized_text()
    text_tokens = (
        regexp_count(text, lit(TOKEN_ESTIMATE)) if token_count is None else token_count
    )
    escaped = conversations.select(
        "conv_id",
        col("turn").cast("long"),
        role.alias("role"),
        escape(text).alias("body"),
        (greatest(text_tokens, lit(0)) + TOKENS_PER_TURN).cast("long").alias("tokens"),
    )
    parts = (
        lit(TURN_START),
        escape(col("role")),
        lit(TEXT_START),
        "body",
        lit(TURN_END),
    )
    entry = struct(
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        "role",
        concat(*parts).alias("rendered"),
        length("body").alias("text_chars"),
        "tokens",
    )
    return escaped.select("conv_id", "turn", entry.alias("entry"))


def _section_index(budget: WindowBudget, turn_offset: int = 0) -> Column:
    return floor((col("turn").cast("double") + turn_offset) / budget.section_turns)


def _limit_section_size(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Bound section size by renumbering the turns of conversations with oversized sections."""
    section_sizes = turns.groupBy("conv_id", _section_index(budget)).count()
    skewed_ids = section_sizes.filter(
        col("count") > MAX_OVERFILL * budget.section_turns
    ).select("conv_id")
    if skewed_ids.isEmpty():
        return turns
    skewed_turns, other_turns = (
        join_lookup(turns, skewed_ids, "conv_id", how, null_safe=True)
        for how in ("left_semi", "left_anti")
    )
    return other_turns.unionByName(
        run_materialized_steps(
            turns.sparkSession, lambda: _renumber_turns(skewed_turns)
        )
    )


def _renumber_turns(turns: DataFrame) -> DataFrame:
    """Renumber each conversation from 0, using range partitions that can split duplicate rows."""
    turns_with_id = materialize(
        turns.drop("turn").withColumn("copy", monotonically_increasing_id())
    )
    partitioned = turns_with_id.repartitionByRange("conv_id", "entry", "copy")
    turns_with_range = materialize(
        partitioned.withColumn("range", spark_partition_id())
    )
    numbered = with_row_number(
        turns_with_range, "number", ["conv_id"], section="range", order=["entry"]
    )
    turn = (col("number").cast("long") - 1).alias("turn")
    entry = col("entry").withField("is_unnumbered", lit(False)).withField("turn", turn)
    return numbered.select("conv_id", turn, entry.alias("entry"))


def _assign_turns_to_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Key turns by section (``place``), copying trailing turns to the next section as history."""
    section_ids = array_distinct(
        array(_section_index(budget), _section_index(budget, budget.history_turns))
    )
    return turns.withColumn("section", explode(section_ids)).select(
        struct("conv_id", "section").alias("place"),
        "entry",
        (_section_index(budget) < col("section")).alias("is_borrowed"),
    )


def _system_turns(turns: DataFrame, assigned_turns: DataFrame) -> DataFrame:
    """Return the ``system`` entry per ``place``, so joining it does not reshuffle the sections."""
    system_turns = turns.filter(col("entry.role") == "system")
    first_system_turns = system_turns.groupBy("conv_id").agg(
        F.min("entry").alias("system")
    )
    section_keys = (
        assigned_turns.select("place").distinct().select("place", "place.conv_id")
    )
    return join_lookup(
        section_keys, first_system_turns, "conv_id", "inner", null_safe=True
    ).drop("conv_id")


def _aggregate_sections(assigned_turns: DataFrame) -> DataFrame:
    """Return one row per section with sorted ``entries``; the first ``n_borrowed`` are history.

    ``tokens`` and ``chars`` are prefix sums: element ``n`` is the total before entry ``n``.
    """
    running_window = Window.partitionBy("place").orderBy("entry")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        assigned_turns.withColumn("tokens", F.sum("entry.tokens").over(running_window))
        .withColumn("chars", F.sum(length("entry.rendered")).over(running_window))
        .groupBy("place")
        .agg(
            sort_array(collect_list("entry")).alias("entries"),
            count_if("is_borrowed").cast("int").alias("n_borrowed"),
            *(
                array_prepend(sort_array(collect_list(name)), 0).alias(name)
                for name in ("tokens", "chars")
            ),
        )
        .filter(col("n_borrowed") < size("entries"))
    )


def _window_boundaries(budget: WindowBudget) -> Column:
    """Compute the entries where each window's context (``shown``) and content (``first``) start."""
    prefix_sums = col("tokens")

    def start_window(content_start: Column) -> Column:
        valid_starts = F.filter(
            sequence(
                greatest(content_start - budget.history_turns, lit(0)), content_start
            ),
            lambda start: (
                prefix_sums[content_start] - prefix_sums[start] <= budget.history_tokens
            )
            & (_tokens_between(start, content_start + 1) <= budget.tokens),
        )
        return struct(
            coalesce(get(valid_starts, 0), content_start).alias("shown"),
            content_start.alias("first"),
        )

    def add_turn(boundaries: Column, index: Column) -> Column:
        current_window = try_element_at(boundaries, lit(-1))
        fits_budget = (
            _tokens_between(current_window["shown"], index + 1) <= budget.tokens
        )
        return when(fits_budget, boundaries).otherwise(
            array_append(boundaries, start_window(index))
        )

    indices = sequence("n_borrowed", size("entries") - 1)
    return aggregate(
        indices, array().cast("array<struct<shown int, first int>>"), add_turn
    )


def _needs_system_turn(context_start: Column) -> Column:
    """Check whether a window starting at entry ``context_start`` must repeat the system turn."""
    return coalesce(col("entries")[context_start] > col("system"), lit(False))


def _tokens_between(context_start: Column, stop: Column) -> Column:
    system_tokens = when(
        _needs_system_turn(context_start), col("system.tokens")
    ).otherwise(0)
    return col("tokens")[stop] - col("tokens")[context_start] + system_tokens
