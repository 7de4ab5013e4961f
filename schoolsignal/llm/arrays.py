"""Ragged arrays backed by flat NumPy buffers, for vectorized processing of text batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, rows: Sequence[bytes]) -> RaggedArray:
        return cls.of_lengths(
            np.frombuffer(b"".join(rows), np.uint8), [len(row) for row in rows]
        )

    @classmethod
    def of_texts(cls, texts: Sequence[str]) -> RaggedArray:
        """Build an array with one row of Unicode code points per text."""
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<i4")
        return cls.of_lengths(code_points, [len(text) for text in texts])

    @classmethod
    def of_arrow(cls, list_array: pa.ListArray) -> RaggedArray:
        """Convert an Arrow list array, treating null lists as empty rows."""
        lengths = list_array.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(list_array.flatten().to_numpy(), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self[row] for row in range(len(self)))

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def owners_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row indices of the values at ``positions``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def sums(self, per_value: np.ndarray) -> np.ndarray:
        """Return the per-row sums of an array aligned with ``values``."""
        totals = np.zeros(len(self), np.result_type(per_value, np.int64))
        non_empty = self.lengths() > 0
        totals[non_empty] = np.add.reduceat(
            per_value, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def take(self, indices: np.ndarray) -> RaggedArray:
        lengths = self.lengths()[indices]
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Return the distinct rows and the inverse indices that reconstruct the original array."""
        itemsize = self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(self.offsets * itemsize),
            pa.py_buffer(self.values),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
        inverse_indices = encoded.indices.to_numpy().astype(np.int64)
        unique_indices = np.empty(len(encoded.dictionary), np.int64)
        unique_indices[inverse_indices] = np.arange(len(self))
        return self.take(unique_indices), inverse_indices

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(labels: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of equal non-zero labels, split at ``offsets``."""
    is_boundary = np.ones(len(labels) + 1, bool)
    is_boundary[1:-1] = labels[1:] != labels[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    nonzero_runs = np.flatnonzero(labels[boundaries[:-1]])
    return boundaries[nonzero_runs], boundaries[nonzero_runs + 1]


def group_offsets(sorted_keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each group of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(sorted_keys) + 1, bool)
    is_boundary[1:-1] = sorted_keys[1:] != sorted_keys[:-1]
    return np.flatnonzero(is_boundary)


def union_of_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def iter_bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices of at most ``limit`` values. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer so that any subset of the bits can be used as a hash."""
    mixed = hashes ^ (hashes >> 32)
    mixed *= HASH_BASE
    mixed ^= mixed >> 29
    mixed *= HASH_BASE
    return mixed ^ (mixed >> 32)


class SpanHashes:
    """Polynomial rolling hashes of arbitrary array spans, in constant time per span."""

    def __init__(self, values: np.ndarray) -> None:
        terms = _powers(HASH_BASE, len(values))
        np.multiply(terms, values, out=terms, dtype=np.uint64, casting="unsafe")
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._unshift = _powers(pow(HASH_BASE, -1, 2**64), len(values) + 1)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = (self._sums[ends] - self._sums[starts]) * self._unshift[starts]
        return mix_hashes(hashes + ((ends - starts).astype(np.uint64) << 32))

    def sliding(self, width: int) -> np.ndarray:
        """Return the hash of each sliding window of ``width`` values."""
        hashes = self._sums[width:] - self._sums[:-width]
        hashes *= self._unshift[: len(hashes)]
        return hashes


def _powers(base: int, count: int) -> np.ndarray:
    """Return ``base`` raised to the powers 1 through ``count``, modulo 2^64."""
    low = np.cumprod(np.full(1024, base, np.uint64))
    high = np.full(count // 1024 + 1, low[-1])
    high[0] = 1
    return np.outer(np.cumprod(high), low).ravel()[:count]
