"""Tests for the NumPy primitives against naive reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from schoolsignal.llm import alignment, merging
from schoolsignal.llm.arrays import (
    RaggedArray,
    SpanHashes,
    concat_ranges,
    union_of_spans,
)
from schoolsignal.llm.batches import rebatch_by_group
from schoolsignal.llm.suffix_array import find_lcp_intervals

fast_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
symbol_lists = st.lists(st.integers(0, 2), max_size=40)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def smith_waterman(left, right):
    best_score, row = 0, [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for j, right_word in enumerate(right):
            diagonal_score = prev_row[j] + (2 if left_word == right_word else -1)
            row.append(max(0, diagonal_score, prev_row[j + 1] - 1, row[-1] - 1))
        best_score = max(best_score, *row)
    return best_score


@fast_settings
@given(st.lists(st.binary(max_size=3), max_size=12))
def test_ragged_rows_can_be_summed_deduplicated_and_hashed(rows):
    ragged = RaggedArray.of_bytes(rows)
    unique_rows, inverse_indices = ragged.distinct()
    hashes = SpanHashes(ragged.values).between(ragged.offsets[:-1], ragged.offsets[1:])
    assert ragged.sums(ragged.values).tolist() == [sum(row) for row in rows]
    assert [row.tobytes() for row in unique_rows.take(inverse_indices)] == rows
    assert (
        len(unique_rows)
        == len(set(hashes))
        == len(set(zip(hashes, rows)))
        == len(set(rows))
    )


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6)), max_size=8))
def test_union_of_spans_merges_overlapping_and_adjacent_spans(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = union_of_spans(starts, starts + lengths)
    assert concat_ranges(merged_starts, merged_ends - merged_starts).tolist() == sorted(
        set(concat_ranges(starts, lengths))
    )
    assert all(merged_starts[1:] > merged_ends[:-1])


def test_rebatching_never_splits_groups():
    keys = [[1, 2, 2], [], [2, 2], [2, 3, 4, 5]]
    batches = [
        pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
        for batch_keys in keys
    ]
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key", 2)
    ]
    assert rebatched_keys == [[1], [2, 2, 2, 2, 2], [3, 4], [5]]


def test_banded_edit_distance_is_exact_at_threshold(monkeypatch):
    monkeypatch.setattr(alignment, "NARROWEST_BAND", 2)
    monkeypatch.setattr(alignment, "WIDEST_BLOCK", 7)
    rng = np.random.default_rng(0)
    for _ in range(400):
        original = rng.integers(4, size=rng.integers(60))
        edited = np.delete(
            original, np.flatnonzero(rng.random(len(original)) < rng.random() / 2)
        )
        edited = np.insert(
            edited, rng.integers(len(edited) + 1, size=rng.integers(12)), 1
        )
        distance = edit_distance(original.tolist(), edited.tolist())
        assert alignment.is_within_edit_distance(original, edited, distance)
        assert distance == 0 or not alignment.is_within_edit_distance(
            original, edited, distance - 1
        )


@fast_settings
@given(symbol_lists, symbol_lists)
def test_local_alignment_returns_optimal_score_and_span(pattern, passage):
    score, start, end = alignment.local_alignment(np.array(pattern), np.array(passage))
    assert (
        score
        == smith_waterman(pattern, passage)
        == smith_waterman(pattern, passage[start:end])
    )


def test_round_and_heap_based_merges_match_naive_bpe(monkeypatch):
    def merge_naively(word, merges):
        while candidates := [
            (merges[p][1], n) for n, p in enumerate(zip(word, word[1:])) if p in merges
        ]:
            pos = min(candidates)[1]
            word[pos : pos + 2] = [merges[word[pos], word[pos + 1]][0]]
        return word

    rng = np.random.default_rng(0)
    for trial in range(60):
        # Odd trials cover tied ranks and merges that enable higher-priority merges.
        ranks = rng.integers(4, size=12) if trial % 2 else range(12)
        merges = {
            tuple(rng.integers(n + 2, size=2)): (n + 2, r) for n, r in enumerate(ranks)
        }
        table = merging.MergeTable((*pair, *result) for pair, result in merges.items())
        lengths = rng.integers(25, size=12)
        words = RaggedArray.of_lengths(rng.integers(2, size=lengths.sum()), lengths)
        monkeypatch.setattr(merging, "ROUNDS_BEFORE_HEAP", (0, 2, 50)[trial % 3])
        expected = [merge_naively(word.tolist(), merges) for word in words]
        assert [word.tolist() for word in table.merge(words)] == expected


def test_nested_lcp_intervals_are_returned_in_post_order():
    # The sorted suffixes of "banana": a, ana, anana, banana, na, nana.
    intervals = find_lcp_intervals(np.array([1, 3, 0, 0, 2]))
    assert list(zip(*intervals)) == [(1, 3, 3), (0, 3, 1), (4, 6, 2)]
