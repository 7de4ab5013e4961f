"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import create_df, collect_records

SYLLABLES = "ba co di fu ga he ji ko lu ma né ño pe qui ra sü te vo wa xi".split()
# Inputs that have caused failures in text processing tools.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "nul\0byte, no-break\xa0space, next\x85line and separator\u2028",
    "😀 𝔘nicode 中文字符 e\u0301 İstanbul ß \ufffd \U0010ffff",
    "<s></s><unk> <|endoftext|> ▁marked  twice ",
]
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "row result digest bucket node text_hash document spans cut key score _hash".split()
)


def generate_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    """Generate ``count`` random words, grouped into ten-word sentences."""
    words = generate_words(seed, count)
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(words))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions to ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for i in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], [f"n{seed}x{i}"], [words[pos], "extra"]])
    return " ".join(words)


def create_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts)).coalesce(2)


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a documents DataFrame of edge cases.

    Covers unusual and very long texts, null and duplicate IDs, a duplicate row, and
    conflicting column names.
    """
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(20, 60_000)),
        (None, generate_text(21, 80)),
        (None, generate_text(22, 80)),
        (23, generate_text(23, 80)),
        (23, generate_text(24, 80)),
        (25, generate_text(25, 80)),
        (25, generate_text(25, 80)),
    ]
    extra_ddl = ", ".join(f"`{name}` string" for name in (*CONFLICTING_COLUMNS, "a.b"))
    full_rows = [(*row, *CONFLICTING_COLUMNS, None) for row in rows]
    return create_df(
        spark, f"doc_id long, text string, {extra_ddl}", full_rows
    ).coalesce(2)


def collect_sorted_by_id(df: DataFrame) -> list[dict[str, Any]]:
    return sorted(
        collect_records(df), key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0)
    )


def assert_rows_preserved(
    result: DataFrame, docs: DataFrame, *ignored_columns: str
) -> None:
    """Assert that ``result`` matches ``docs`` on all input columns except ``ignored_columns``."""
    columns = [f"`{name}`" for name in docs.columns if name not in ignored_columns]
    actual, expected = (
        sorted(map(repr, collect_records(df.select(*columns)))) for df in (result, docs)
    )
    assert actual == expected
