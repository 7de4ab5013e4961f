"""Task-local operations for a distributed enhanced suffix array.

Suffixes that share their first ``min_length`` bytes also share an anchor: the minimizer, or
lowest-hashed substring, of those bytes. Partitioning suffixes by anchor therefore gives each task
complete subtrees of the longest common prefix (LCP) interval tree. Adjacent suffixes usually have
the same anchor and are shuffled together as one text segment.

Each segment includes one byte of context on each side, or ``BOUNDARY_SENTINEL`` at a text boundary.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

from schoolsignal.llm.arrays import (
    RaggedArray,
    SpanHashes,
    group_offsets,
    concat_ranges,
    lengths_to_offsets,
    find_runs,
    iter_bounded_slices,
)
from schoolsignal.llm.batches import Columns

# A byte that never occurs in UTF-8. It is treated as unequal to every byte, including itself.
BOUNDARY_SENTINEL = 0xFF
# Approximate number of suffixes sorted per batch.
SORT_ROWS = 2**13


def anchored_segments(
    texts: Sequence[str], min_length: int
) -> tuple[np.ndarray, Columns]:
    """Return each segment's source text index and its ``start``, ``size``, ``bucket`` and ``content``.

    Every window of ``min_length`` bytes starts in exactly one segment. ``bucket`` is a hash of the
    anchor, and ``content`` is a hash of the segment's bytes.
    """
    sentinel = bytes([BOUNDARY_SENTINEL])
    padded = RaggedArray.of_bytes(
        [sentinel + text.encode() + sentinel for text in texts]
    )
    anchor_length = (min_length + 1) // 2
    hashes = SpanHashes(padded.values).sliding(anchor_length)
    # Pack the position into the low 32 bits so that hash ties resolve to the leftmost anchor.
    packed_keys = hashes & ~np.uint64(0xFFFFFFFF) | np.arange(
        len(hashes), dtype=np.uint64
    )
    anchors = np.zeros(len(padded.values), np.uint32)
    minimizers = _sliding_minimum(packed_keys, min_length - anchor_length + 1)
    anchors[: len(minimizers)] = minimizers.astype(np.uint32)
    tail_lengths = np.minimum(padded.lengths(), min_length)
    anchors[concat_ranges(padded.offsets[1:] - tail_lengths, tail_lengths)] = 0
    anchors[padded.offsets[:-1]] = 0

    starts, stops = find_runs(anchors, padded.offsets)
    ends = stops + min_length - 1
    text_indices = padded.owners_at(starts)
    data = padded.values.tobytes()
    bounds = zip((starts - 1).tolist(), (ends + 1).tolist())
    content_hashes = [
        xxhash.xxh3_64_intdigest(data[start:end]) for start, end in bounds
    ]
    return text_indices, {
        "start": (starts - padded.offsets[text_indices] - 1).astype(np.int32),
        "size": (ends - starts).astype(np.int32),
        "bucket": hashes[anchors[starts]].view(np.int64),
        "content": np.array(content_hashes, np.uint64).view(np.int64),
    }


@dataclass(frozen=True)
class Repeats:
    """Sorted suffixes and the LCP intervals that are maximal repeats, children before parents.

    Suffix ``i`` starts ``shifts[i]`` bytes into segment ``segments[i]``. Repeat ``j`` is
    ``lengths[j]`` bytes long and occurs at every suffix in ``firsts[j]:stops[j]``. It is open on a
    side if all its occurrences extend identically into the adjacent segment, where it is also found.
    """

    segments: np.ndarray
    shifts: np.ndarray
    firsts: np.ndarray
    stops: np.ndarray
    lengths: np.ndarray
    open_left: np.ndarray
    open_right: np.ndarray

    def longest(self) -> np.ndarray:
        """Return the length of the longest repeat starting at each suffix."""
        lengths = np.zeros(len(self.segments), np.int64)
        top_down_intervals = np.column_stack([self.firsts, self.stops, self.lengths])[
            ::-1
        ]
        for start, stop, length in top_down_intervals.tolist():
            lengths[start:stop] = length
        return lengths


def maximal_repeats(
    segments: RaggedArray, counts: np.ndarray, min_length: int
) -> Iterator[Repeats]:
    """Yield the maximal repeats in distinct ``segments``, given their ``counts`` in the corpus."""
    all_positions, group_bounds = _find_candidate_suffixes(segments, counts, min_length)
    width = int(segments.lengths().max())
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(segments.values, (0, width)), width
    )
    for batch in iter_bounded_slices(group_bounds, SORT_ROWS):
        positions = all_positions[group_bounds[batch.start] : group_bounds[batch.stop]]
        segment_ids = segments.owners_at(positions)
        sizes = segments.offsets[segment_ids + 1] - positions
        suffixes = np.where(
            np.arange(width) < sizes[:, None], windows[positions], BOUNDARY_SENTINEL
        )
        order = np.argsort(suffixes.view(f"S{width}").ravel())
        positions = positions[order]
        segment_ids = segment_ids[order]
        sizes = sizes[order]
        suffixes = suffixes[order]
        lcp = (
            (suffixes[1:] != suffixes[:-1]) | (suffixes[1:] == BOUNDARY_SENTINEL)
        ).argmax(axis=1)
        starts, stops, lengths = find_lcp_intervals(np.where(lcp >= min_length, lcp, 0))

        suffix_offsets = positions - segments.offsets[segment_ids] - 1
        is_diverse = _is_left_diverse(segments.values[positions - 1], starts, stops)
        keep_mask = is_diverse | (suffix_offsets[starts] == 0)
        starts = starts[keep_mask]
        stops = stops[keep_mask]
        lengths = lengths[keep_mask]
        open_right = lengths == sizes[starts]
        yield Repeats(
            segment_ids,
            suffix_offsets,
            starts,
            stops,
            lengths,
            ~is_diverse[keep_mask],
            open_right,
        )


def find_lcp_intervals(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, stop and depth of each non-root internal node of the LCP interval tree.

    ``lcp[i]`` is the common prefix length of sorted suffixes ``i`` and ``i + 1``. Uses the traversal
    from Abouelhoda et al., "Replacing suffix trees with enhanced suffix arrays" (2004).
    """
    stack, intervals = [(0, 0)], []
    for i, prefix_length in enumerate([*lcp.tolist(), 0]):
        start = i
        while prefix_length < stack[-1][0]:
            depth, start = stack.pop()
            intervals.append((start, i + 1, depth))
        if prefix_length > stack[-1][0]:
            stack.append((prefix_length, start))
    return tuple(np.array(intervals, np.int64).reshape(-1, 3).T)


def _find_candidate_suffixes(
    segments: RaggedArray, counts: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix positions grouped by the hash of their first window, and the group offsets.

    Groups whose suffixes all follow the same byte contain no left-diverse interval and are dropped.
    Suffixes of a duplicated segment are listed twice, which suffices for any number of copies.
    """
    segment_ids = np.repeat(np.arange(len(segments)), np.minimum(counts, 2))
    starts = segments.offsets[segment_ids] + 1
    positions = concat_ranges(starts, segments.lengths()[segment_ids] - min_length - 1)
    window_hashes = SpanHashes(segments.values).sliding(min_length)[positions]
    order = np.argsort(window_hashes)
    groups = RaggedArray(positions[order], group_offsets(window_hashes[order]))
    preceding_bytes = segments.values.copy()
    preceding_bytes[starts - 1] = BOUNDARY_SENTINEL
    is_diverse = _is_left_diverse(
        preceding_bytes[groups.values - 1], groups.offsets[:-1], groups.offsets[1:]
    )
    diverse_groups = groups.take(np.flatnonzero(is_diverse))
    return diverse_groups.values, diverse_groups.offsets


def _is_left_diverse(
    preceding_bytes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return whether each interval's suffixes are preceded by at least two distinct bytes."""
    changes = lengths_to_offsets(
        (preceding_bytes[1:] != preceding_bytes[:-1])
        | (preceding_bytes[1:] == BOUNDARY_SENTINEL)
    )
    return changes[stops - 1] > changes[starts]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
