"""A SentencePiece model wrapper that maps each piece to its byte span in the source text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from frostbay.llm.normalizer import SPACE, SPACE_MARKER, CharacterMap, Normalizer
from frostbay.llm.ragged import RaggedArray
from frostbay.llm.word_cache import WordCache

# Field numbers and enum values from the model file's protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_KIND = 1, 3
_MODEL_TYPE, _SPACE_IS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_SQUEEZES_SPACES = 4
_MARKS_SPACES = 5
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
_BPE_MODEL_TYPE = 2
# Appending this to a serialised model disables its character map, leading space and space collapsing.
_NO_NORMALIZATION = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])


class PieceModel:
    """Normalises text with offset tracking and delegates segmentation to SentencePiece."""

    def __init__(self, serialized: bytes) -> None:
        fields = list(_iter_protobuf_fields(serialized))
        trainer_spec, normalizer_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_number)
                )
            )
            for spec_number in (_TRAINER, _NORMALIZER)
        )
        if trainer_spec.get(_SPACE_IS_SUFFIX) or not normalizer_spec.get(
            _MARKS_SPACES, True
        ):
            raise ValueError(
                "only models that mark spaces at the start of a piece are supported"
            )
        entries = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECE
        ]
        pieces = [
            (entry[_PIECE_TEXT], entry.get(_PIECE_KIND, _NORMAL)) for entry in entries
        ]
        self._normalizer = Normalizer(
            CharacterMap(normalizer_spec.get(_CHARACTER_MAP, b"")),
            [text for text, kind in pieces if kind == _USER_DEFINED],
            bool(normalizer_spec.get(_ADDS_SPACE, True)),
            bool(normalizer_spec.get(_SQUEEZES_SPACES, True)),
        )
        self._surfaces = [
            b"?" if kind == _BYTE else text.replace(SPACE_MARKER, b" ")
            for text, kind in pieces
        ]
        self._sizes = np.array([len(surface) for surface in self._surfaces], np.int32)
        self._library = SentencePieceProcessor(model_proto=serialized)
        self._segmenter = SentencePieceProcessor(
            model_proto=serialized + _NO_NORMALIZATION
        )
        self._words = WordCache(self._segment)
        # Without byte fallback, consecutive unknown characters are merged into one piece.
        self._only_merges = (
            trainer_spec.get(_MODEL_TYPE) == _BPE_MODEL_TYPE
            and _BYTE in dict(pieces).values()
        )
        self._keeps_words_apart = self._only_merges and not any(
            b" " in surface.lstrip(b" ") for surface in self._surfaces
        )

    @property
    def has_stable_boundaries(self) -> bool:
        """Whether `is_stable_boundary` can ever return True for this model."""
        return self._only_merges and self._normalizer.is_context_free

    def is_stable_boundary(self, left_char: str, right_char: str) -> bool:
        """Return whether text on either side of this boundary is always encoded independently.

        This holds if no piece contains the character pair, because no BPE merge can then cross it.
        """
        pair = (left_char + right_char).replace(SPACE_MARKER.decode(), " ")
        return self.has_stable_boundaries and pair not in self._joined_pairs

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each UTF-8 text as piece ids."""
        rows = RaggedArray.of_bytes(texts)
        return self._ids(
            RaggedArray.of_rows([self._normalizer.normalize(row)[0] for row in rows])
        )

    def encode_with_spans(
        self, texts: pa.Array
    ) -> tuple[RaggedArray, RaggedArray, RaggedArray]:
        """Return the piece ids of each UTF-8 text, with their start and end byte offsets."""
        normalized, source_offsets = zip(
            *map(self._normalizer.normalize, RaggedArray.of_bytes(texts))
        )
        ids = self._ids(RaggedArray.of_rows(normalized))
        boundaries = [
            offsets[np.append(0, np.cumsum(self._piece_sizes(text, row)))]
            for text, offsets, row in zip(normalized, source_offsets, ids)
        ]
        starts = [row[:-1] for row in boundaries]
        ends = [row[1:] for row in boundaries]
        return ids, RaggedArray.of_rows(starts), RaggedArray.of_rows(ends)

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of piece ids to text."""
        return pa.array(
            [self._library.decode(row.tolist()) or "" for row in ids], pa.string()
        )

    @cached_property
    def _joined_pairs(self) -> set[str]:
        return {
            a + b for surface in self._surfaces for a, b in pairwise(surface.decode())
        }

    def _ids(self, normalized: RaggedArray) -> RaggedArray:
        if not self._keeps_words_apart:
            return RaggedArray.of_lists(self._segment(normalized.to_bytes()))
        is_space = np.append(normalized.values == SPACE, False)
        is_boundary = is_space & np.diff(is_space, prepend=False)
        is_boundary[normalized.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = RaggedArray(normalized.values, boundaries).to_bytes()
        return self._words.encode(
            words, np.searchsorted(boundaries, normalized.offsets)
        )

    def _segment(self, normalized: pa.Array) -> pa.Array:
        ids = self._segmenter.encode(normalized.to_pylist(), num_threads=1)
        return pa.array(ids, pa.list_(pa.int32()))

    def _piece_sizes(self, normalized: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the size of each piece in normalised bytes.

        An unknown piece's size cannot be looked up by id, so text containing one is re-encoded.
        """
        if self._segmenter.unk_id() not in ids:
            return self._sizes[ids]
        pieces = self._segmenter.encode(normalized.tobytes().decode(), out_type=str)
        return np.array(
            [len(piece.encode().replace(SPACE_MARKER, b" ")) for piece in pieces]
        )


@lru_cache(maxsize=1)
def load_piece_model(serialized: bytes) -> PieceModel:
    """Load a serialised model. Each worker reuses the model and its word cache across tasks."""
    return PieceModel(serialized)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield `(field_number, value)` for each field of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
