"""Text encoding and decoding with a SentencePiece BPE model."""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from schoolsignal.llm.arrays import RaggedArray, concat_ranges, iter_bounded_slices
from schoolsignal.llm.batches import Columns, apply_text_udf, with_struct_fields
from schoolsignal.llm.merging import MergeTable
from schoolsignal.llm.words import map_code_points

# SentencePiece protobuf enum values for the piece types and the BPE model type.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE = 2
# The symbol that represents a space within a piece.
SPACE_MARK = "▁"
# Words are deduplicated per chunk before BPE merging, so larger chunks save work.
CHUNK_BYTES = 2**20
CHUNK_IDS = 2**17
# Matches the surrogates that Python's "surrogateescape" handler emits for invalid UTF-8 bytes.
INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(
    docs: DataFrame, model: SentencePieceModel, *, add_ends: bool = True
) -> DataFrame:
    """Add ``ids`` and ``n_tokens`` columns that exactly match the ``sentencepiece`` library.

    With ``add_ends``, each sequence is wrapped in BOS and EOS IDs; null or empty text yields only
    those two. Score ties are broken by merging the leftmost pair first. No shuffle is required. See
    the package documentation for how duplicate rows and other columns are handled.
    """

    def encode_batch(texts: list[str]) -> Columns:
        ids = model.encode(texts, add_ends)
        return {"ids": ids.to_arrow(), "n_tokens": ids.lengths()}

    return with_struct_fields(
        docs, apply_text_udf(encode_batch, "ids array<int>, n_tokens long", CHUNK_BYTES)
    )


def decode(encoded_df: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode the ``ids`` column into a new ``decoded`` column, matching the library's ``decode``.

    Null or empty arrays yield an empty string. Null or out-of-vocabulary IDs decode as unknown.
    """

    @arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        ids = RaggedArray.of_lengths(
            id_lists.flatten().fill_null(-1).to_numpy(), lengths
        )
        return pa.array(model.decode(ids), pa.string())

    return encoded_df.withColumn("decoded", decode_batch("ids"))


def encode_with_round_trip_check(
    docs: DataFrame, model: SentencePieceModel
) -> DataFrame:
    """Encode as ``encode`` does, and add ``is_lossless``: whether the IDs decode back to the text.

    The round trip is lossless unless the text contains a literal ``SPACE_MARK``. Both steps run in
    the same Python worker.
    """

    def round_trip_batch(texts: list[str]) -> Columns:
        ids = model.encode(texts, add_ends=True)
        is_lossless = [
            text == decoded for text, decoded in zip(texts, model.decode(ids))
        ]
        return {
            "ids": ids.to_arrow(),
            "n_tokens": ids.lengths(),
            "is_lossless": is_lossless,
        }

    schema = "ids array<int>, n_tokens long, is_lossless boolean"
    return with_struct_fields(
        docs, apply_text_udf(round_trip_batch, schema, CHUNK_BYTES)
    )


def load_model(path: str) -> SentencePieceModel:
    """Load a ``.model`` file, which must be lossless: BPE with byte fallback and no normalisation."""
    proto = ModelProto.FromString(Path(path).read_bytes())
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    if (
        trainer.model_type != BPE
        or not trainer.byte_fallback
        or trainer.treat_whitespace_as_suffix
        or normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or not normalizer.escape_whitespaces
        or any(
            piece.type not in (NORMAL, UNKNOWN, CONTROL, BYTE) for piece in proto.pieces
        )
        or any(SPACE_MARK in piece.piece.lstrip(SPACE_MARK) for piece in proto.pieces)
    ):
        raise ValueError(
            f"{path} is not a lossless BPE model whose pieces lie within words"
        )
    return SentencePieceModel(proto)


class SentencePieceModel:
    """Lookup tables for encoding and decoding. Memory use scales with the vocabulary size."""

    def __init__(self, proto: ModelProto) -> None:
        trainer, pieces = proto.trainer_spec, proto.pieces
        self._begin = trainer.bos_id
        self._end = trainer.eos_id
        self._unknown = trainer.unk_id
        self._prefix = " " if proto.normalizer_spec.add_dummy_prefix else ""
        self._kinds = np.array([piece.type for piece in pieces], np.uint8)
        self._surfaces = RaggedArray.of_bytes(
            [_decode_piece(piece, trainer.unk_surface) for piece in pieces]
        )
        byte_piece_ids = np.flatnonzero(self._kinds == BYTE)
        self._byte_ids = np.zeros(256, np.int32)
        self._byte_ids[self._surfaces.take(byte_piece_ids).values] = byte_piece_ids

        normal_ids = np.flatnonzero(self._kinds == NORMAL).tolist()
        vocab = {
            pieces[piece_id].piece.replace(SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }
        self._characters = {
            text: piece_id for text, piece_id in vocab.items() if len(text) == 1
        }
        symbols = {
            character: self._symbol_of(character) for character in set("".join(vocab))
        } | vocab
        ranks = np.unique([-piece.score for piece in pieces], return_inverse=True)[1]
        # Two symbols can merge whenever their concatenation is in the vocabulary.
        self._merges = MergeTable(
            (
                symbols[text[:split_pos]],
                symbols[text[split_pos:]],
                piece_id,
                ranks[piece_id],
            )
            for text, piece_id in vocab.items()
            for split_pos in range(1, len(text))
            if text[:split_pos] in symbols and text[split_pos:] in symbols
        )

    def encode(self, texts: Sequence[str], add_ends: bool) -> RaggedArray:
        prefixed_texts = [
            text and self._prefix + text.replace(SPACE_MARK, " ") for text in texts
        ]
        characters = RaggedArray.of_texts(prefixed_texts)
        is_space = characters.values == ord(" ")
        is_word_start = np.zeros(len(is_space) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[characters.offsets] = True
        word_offsets = np.flatnonzero(is_word_start)

        unique_words, inverse_indices = RaggedArray(
            characters.values, word_offsets
        ).distinct()
        symbols = map_code_points(unique_words.values, self._symbol_of, np.int32)
        merged = self._merges.merge(RaggedArray(symbols, unique_words.offsets))
        words = self._with_byte_fallback(merged).take(inverse_indices)
        ids = RaggedArray(
            words.values,
            words.offsets[np.searchsorted(word_offsets, characters.offsets)],
        )
        return self._enclosed(ids) if add_ends else ids

    def decode(self, ids: RaggedArray) -> list[str]:
        chunks = (
            np.arange(len(ids))[chunk]
            for chunk in iter_bounded_slices(ids.offsets, CHUNK_IDS)
        )
        return [
            text
            for row_indices in chunks
            for text in self._texts_of(ids.take(row_indices))
        ]

    def _texts_of(self, ids: RaggedArray) -> list[str]:
        in_vocab = (ids.values >= 0) & (ids.values < len(self._kinds))
        piece_ids = np.where(in_vocab, ids.values, self._unknown)
        piece_types = self._kinds[piece_ids]
        surfaces = self._surfaces.take(piece_ids)
        data = surfaces.values.tobytes()
        byte_offsets = surfaces.offsets
        texts = []
        for row_start, row_end in zip(ids.offsets, ids.offsets[1:]):
            is_control = piece_types[row_start:row_end] == CONTROL
            # Split at control pieces so that bytes on either side cannot form one UTF-8 character.
            bounds = byte_offsets[
                [row_start, *(row_start + np.flatnonzero(is_control)), row_end]
            ]
            text = "".join(
                _decode_utf8_lenient(data[start:end])
                for start, end in zip(bounds, bounds[1:])
            )
            if text and piece_types[row_start + is_control.argmin()] == NORMAL:
                text = text.removeprefix(self._prefix)
            texts.append(text)
        return texts

    def _symbol_of(self, character: str) -> int:
        """Return the character's ID, or vocabulary size plus code point if it is out of vocabulary."""
        return self._characters.get(character, len(self._kinds) + ord(character))

    def _with_byte_fallback(self, words: RaggedArray) -> RaggedArray:
        """Replace out-of-vocabulary characters with the piece IDs of their UTF-8 bytes."""
        oov_indices = np.flatnonzero(words.values >= len(self._kinds))
        code_points = words.values[oov_indices] - len(self._kinds)
        oov_bytes = RaggedArray.of_bytes(
            [chr(code_point).encode() for code_point in code_points]
        )
        widths = np.ones(len(words.values), np.int64)
        widths[oov_indices] = oov_bytes.lengths()
        ids = RaggedArray.of_lengths(np.repeat(words.values, widths), widths)
        ids.values[concat_ranges(ids.offsets[oov_indices], widths[oov_indices])] = (
            self._byte_ids[oov_bytes.values]
        )
        return RaggedArray(ids.values, ids.offsets[words.offsets])

    def _enclosed(self, ids: RaggedArray) -> RaggedArray:
        insert_positions = np.repeat(ids.offsets, 2)[1:-1]
        values = np.insert(
            ids.values, insert_positions, np.tile([self._begin, self._end], len(ids))
        )
        return RaggedArray.of_lengths(values, ids.lengths() + 2)


def _decode_piece(piece: ModelProto.SentencePiece, unk_surface: str) -> bytes:
    """Return the piece's decoded surface form as bytes."""
    if piece.type == BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    surface = {UNKNOWN: unk_surface, CONTROL: ""}.get(piece.type, piece.piece)
    return surface.replace(SPACE_MARK, " ").encode()


def _decode_utf8_lenient(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
