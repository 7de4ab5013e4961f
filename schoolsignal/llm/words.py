"""Batch tokenization of texts into hashed words and word n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np

from schoolsignal.llm.arrays import (
    HASH_BASE,
    RaggedArray,
    SpanHashes,
    find_runs,
    mix_hashes,
)

ASCII_WHITESPACE = " \t\n\v\f\r"


def is_visible(character: str) -> bool:
    """Return whether the character is anything other than ASCII whitespace."""
    return character not in ASCII_WHITESPACE


def is_alphanumeric(character: str) -> bool:
    """Return whether the character is a Unicode letter, combining mark or number."""
    return unicodedata.category(character)[0] in "LMN"


def map_code_points(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map ``func`` over code points, using a lookup table to call it once per distinct value."""
    alphabet = np.concatenate(
        [np.arange(128), np.unique(code_points[code_points > 127])]
    )
    lookup = np.zeros(alphabet[-1] + 1, dtype)
    lookup[alphabet] = [func(chr(code_point)) for code_point in alphabet]
    return lookup.take(code_points)


class TokenizedTexts:
    """A batch of texts split into words: runs of characters with the same non-zero class.

    ``classify_char`` assigns each character its class.
    ``starts`` and ``ends`` are offsets into ``characters``, which holds the concatenated texts.
    ``hashes`` has one row of word hashes per text.
    """

    def __init__(
        self,
        texts: Sequence[str],
        classify_char: Callable[[str], int],
        *,
        fold_case: bool,
    ) -> None:
        self.characters = RaggedArray.of_texts(texts)
        code_points = self.characters.values
        offsets = self.characters.offsets
        self.starts, self.ends = find_runs(
            map_code_points(code_points, classify_char, np.uint8), offsets
        )
        self.spans = SpanHashes(
            map_code_points(code_points, _lowercase_code_point, np.uint32)
            if fold_case
            else code_points
        )
        self.hashes = RaggedArray(
            self.spans.between(self.starts, self.ends),
            np.searchsorted(self.starts, offsets),
        )


def hash_ngrams(words: RaggedArray, n: int) -> RaggedArray:
    """Hash the word n-grams of each row. Rows with fewer than ``n`` words produce no hashes."""
    ngram_counts = np.maximum(words.lengths() - n + 1, 0)
    num_windows = max(len(words.values) - n + 1, 0)
    hashes = words.values[:num_windows].copy()
    for shift in range(1, n):
        hashes *= HASH_BASE
        hashes += words.values[shift : shift + num_windows]
    row_idx = words.owners()
    return RaggedArray.of_lengths(
        mix_hashes(hashes[row_idx[:num_windows] == row_idx[n - 1 :]]), ngram_counts
    )


def _lowercase_code_point(character: str) -> int:
    return ord(character.lower()[0])
