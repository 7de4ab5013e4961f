"""Byte-level BPE token counting without materializing per-document token lists."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from schoolsignal.llm.arrays import RaggedArray
from schoolsignal.llm.batches import Columns, apply_text_udf, with_struct_fields
from schoolsignal.llm.merging import MergeTable
from schoolsignal.llm.words import map_code_points

LETTER, DIGIT, SIGN, SPACE = range(4)
# English contraction suffixes that form a separate pre-token with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Pre-tokens are deduplicated per chunk before BPE merging, so larger chunks save work.
CHUNK_BYTES = 2**21


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` to every document.

    Counts match the ``tokenizers`` library with ``add_special_tokens=False``, so a special token
    within the text counts as one token. Null or empty text has zero bytes and tokens. No shuffle is
    required. See the package documentation for how ties, duplicate rows and other columns are handled.

    Args:
        tokenizer_file: Path to a byte-level BPE ``tokenizer.json``, readable by the calling process.
        limit: Maximum token count. Documents that exceed it are flagged as ``over_limit``.
    """
    tokenizer = ByteLevelBpe(tokenizer_file)

    def count_batch(texts: list[str]) -> Columns:
        token_counts = tokenizer.count(texts)
        byte_counts = [len(text.encode()) for text in texts]
        return {
            "n_bytes": byte_counts,
            "n_tokens": token_counts,
            "over_limit": token_counts > limit,
        }

    schema = "n_bytes long, n_tokens long, over_limit boolean"
    return with_struct_fields(docs, apply_text_udf(count_batch, schema, CHUNK_BYTES))


class ByteLevelBpe:
    """A token counter loaded from a tokenizer file. Memory use scales with the vocabulary size."""

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(spec, path)
        vocab = spec["model"]["vocab"]
        pairs = (
            p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]
        )
        self._merges = MergeTable(
            (vocab[left], vocab[right], vocab[left + right], rank)
            for rank, (left, right) in enumerate(pairs)
        )
        self._byte_ids = np.array(
            [vocab[character] for character in _byte_alphabet()], np.int32
        )
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len
        )[::-1]
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def count(self, texts: Sequence[str]) -> np.ndarray:
        split_texts = [self._special.split(text) for text in texts]
        pre_tokens, part_offsets = _pre_tokenize(
            [part for parts in split_texts for part in parts]
        )
        unique_pre_tokens, inverse_indices = pre_tokens.distinct()
        merged = self._merges.merge(
            RaggedArray(
                self._byte_ids[unique_pre_tokens.values], unique_pre_tokens.offsets
            )
        )
        tokens_per_part = RaggedArray(inverse_indices, part_offsets).sums(
            merged.lengths()[inverse_indices]
        )
        # Count one special token between each pair of adjacent parts of a text.
        return (
            RaggedArray.of_lengths(
                tokens_per_part, [len(parts) for parts in split_texts]
            ).sums(tokens_per_part + 1)
            - 1
        )


def _pre_tokenize(texts: Sequence[str]) -> tuple[RaggedArray, np.ndarray]:
    """Return the UTF-8 bytes of each pre-token and the index of each text's first pre-token.

    Pre-tokens are contractions, whitespace runs, and runs of any other single character class with
    an optional leading space. BPE merges never cross pre-token boundaries.
    """
    characters = RaggedArray.of_texts(texts)
    code_points = characters.values
    char_classes = map_code_points(code_points, _classify_character, np.uint8)
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[characters.offsets] = True
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    ends_whitespace_run = (
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_start[:-2] |= ends_whitespace_run
    is_start[1:-1] &= ~(ends_whitespace_run & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True

    pre_token_offsets = np.flatnonzero(is_start)
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    byte_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
    return RaggedArray(data, byte_offsets[pre_token_offsets]), np.searchsorted(
        pre_token_offsets, characters.offsets
    )


def _classify_character(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    for char_class, example in ((LETTER, "a"), (DIGIT, "1"), (SIGN, "!")):
        if (
            len(ByteLevel(add_prefix_space=False).pre_tokenize_str(example + character))
            == 1
        ):
            return char_class
    return SPACE


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable, otherwise the next unused from U+0100."""
    alphabet = set(ByteLevel.alphabet())
    replacements = iter(
        sorted(character for character in alphabet if ord(character) > 255)
    )
    return [
        chr(byte) if chr(byte) in alphabet else next(replacements)
        for byte in range(256)
    ]


def _require_plain_byte_level(spec: dict, path: str) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer without further options"
        )
