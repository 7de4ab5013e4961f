"""Tests for repeated substrings against brute-force window counts and maximal repeat enumeration."""

import random
from collections import Counter, defaultdict

import pytest

from schoolsignal.llm import repeats
from schoolsignal.llm.repeats import remove_repeats, repeat_groups
from tests.helpers import collect_records, values, without_broadcasts
from tests.llm.corpus import (
    assert_rows_preserved,
    create_edge_case_documents,
    collect_sorted_by_id,
    create_documents,
    apply_random_edits,
    generate_text,
)


def find_repeated_offsets(texts, length):
    """Return each text's byte offsets that fall within a repeated window of ``length`` bytes."""
    encoded_texts = [(text or "").encode() for text in texts]
    windows = [
        [data[pos : pos + length] for pos in range(len(data) - length + 1)]
        for data in encoded_texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    return [
        {
            pos + n
            for pos, window in enumerate(doc_windows)
            if counts[window] > 1
            for n in range(length)
        }
        for doc_windows in windows
    ]


def assert_only_repeats_removed(rows, length):
    for row, offsets in zip(
        rows, find_repeated_offsets([row["text"] for row in rows], length)
    ):
        data, spans = (row["text"] or "").encode(), row["removed"]
        assert [
            pos for span in spans for pos in range(span["start"], span["end"])
        ] == sorted(offsets)
        assert all(
            span["end"] < next_span["start"]
            for span, next_span in zip(spans, spans[1:])
        )
        assert row["kept"] == bytes(
            byte for pos, byte in enumerate(data) if pos not in offsets
        )


def generate_overlapping_repeats():
    """Generate texts with nested and overlapping repeats from shared blocks and periodic strings."""
    rng = random.Random(0)
    blocks = ["".join(rng.choices("abé", k=rng.randint(5, 60))) for _ in range(12)]
    texts = ["".join(rng.choices(blocks, k=rng.randint(0, 6))) for _ in range(40)]
    return [
        *(text[rng.randint(0, 4) :] for text in texts),
        "a" * 40,
        "xyz" * 15,
        "q" * 16,
    ]


@pytest.mark.parametrize("max_bucket", [repeats.MAX_BUCKET, 2])
def test_removed_spans_match_brute_force_with_and_without_bucket_splitting(
    spark, monkeypatch, max_bucket
):
    monkeypatch.setattr(repeats, "MAX_BUCKET", max_bucket)
    with without_broadcasts(spark):
        assert_only_repeats_removed(
            collect_records(
                remove_repeats(
                    create_documents(spark, generate_overlapping_repeats()), 16
                )
            ),
            16,
        )


def test_default_minimum_repeat_length_is_200_bytes(spark):
    long, short, split = (
        generate_text(seed, 90).encode("ascii", "ignore").decode() for seed in range(3)
    )
    texts = [
        *(f"{n}{long[:200]}{n}" for n in range(2)),
        *(f"{n}{short[:199]}{n}" for n in range(2)),
        *(split[:150], split[150:300], split[:300]),
        *("z" * 200, "y" * 201),
    ]
    rows = collect_sorted_by_id(remove_repeats(create_documents(spark, texts)))
    assert [row["kept_text"] for row in rows] == ["00", "11", *texts[2:-1], ""]


def test_removes_only_repeats_from_edge_case_documents_and_near_duplicates(spark):
    near_duplicates = create_documents(
        spark,
        [apply_random_edits(generate_text(1, 400), 4, seed) for seed in range(30)],
    )
    docs = create_edge_case_documents(spark).unionByName(
        near_duplicates, allowMissingColumns=True
    )
    deduplicated = remove_repeats(docs)
    assert_only_repeats_removed(collect_records(deduplicated), 200)
    assert_rows_preserved(deduplicated, docs)


def test_every_group_is_a_maximal_repeat_with_all_its_occurrences(spark):
    texts = generate_overlapping_repeats()
    encoded_texts = [text.encode() for text in texts]
    groups = defaultdict(list)
    covered_offsets = set()
    for row in collect_records(repeat_groups(create_documents(spark, texts), 16)):
        groups[row["group_id"], row["length"]].append((row["doc_id"], row["start"]))

    substrings = set()
    for (_, length), occurrences in groups.items():
        substring = encoded_texts[occurrences[0][0]][occurrences[0][1] :][:length]
        substrings.add(substring)
        starts = (
            (n, pos) for n, data in enumerate(encoded_texts) for pos in range(len(data))
        )
        assert sorted(occurrences) == [
            (n, pos) for n, pos in starts if encoded_texts[n].startswith(substring, pos)
        ]
        for offset in (-1, length):
            adjacent_bytes = {
                encoded_texts[n][pos + offset : pos + offset + 1] or (n, pos)
                for n, pos in occurrences
            }
            assert len(adjacent_bytes) > 1
        covered_offsets |= {
            (n, pos + shift) for n, pos in occurrences for shift in range(length)
        }
    assert len(substrings) == len(groups)
    assert covered_offsets == {
        (n, pos)
        for n, offsets in enumerate(find_repeated_offsets(texts, 16))
        for pos in offsets
    }


def test_long_repeat_is_not_split_by_nested_repeat(spark):
    text = generate_text(5, 600).encode("ascii", "ignore").decode()[:3000]
    groups = repeat_groups(
        create_documents(spark, [f"A{text}A", f"BB{text}", f"CCC{text[1000:2000]}C"])
    )
    assert values(groups, "length", "doc_id", "start") == [
        (1000, 0, 1001),
        (1000, 1, 1002),
        (1000, 2, 3),
        (3000, 0, 1),
        (3000, 1, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_records(remove_repeats(create_documents(spark, []))) == []
    assert collect_records(repeat_groups(create_documents(spark, []))) == []
