"""Parse the parts of a SentencePiece ``.model`` file that are needed for encoding and decoding."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _WHITESPACE_AS_SUFFIX, _UNKNOWN_SURFACE = 3, 24, 44
_CHARACTER_MAP, _ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES = (
    2,
    3,
    4,
    5,
)
_UNIGRAM, _BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

# The character that represents a space in pieces and in normalised text.
SPACE_MARK = "▁".encode()


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]


@dataclass(frozen=True)
class PieceModel:
    """A parsed model: the raw file ``content``, and each piece's type, score and surface (decoded bytes), indexed by id."""

    content: bytes
    surfaces: list[bytes]
    scores: list[float]
    kinds: np.ndarray
    is_bpe: bool
    adds_space: bool
    trims_spaces: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a unigram or BPE model. Raises ``ValueError`` if it uses features that the encoder does not support."""
        content = Path(path).read_bytes()
        model_fields = list(_fields(content))
        pieces = [
            dict(_fields(value)) for number, value in model_fields if number == _PIECES
        ]
        trainer, normalizer, denormalizer = (
            dict(_fields(dict(model_fields).get(number, b"")))
            for number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        kinds = [piece.get(_KIND, NORMAL) for piece in pieces]
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or not set(kinds) <= {
            NORMAL,
            UNKNOWN,
            CONTROL,
            BYTE,
        }:
            raise ValueError(
                "only unigram and BPE models without user-defined or unused pieces are supported"
            )
        if trainer.get(_WHITESPACE_AS_SUFFIX) or not normalizer.get(
            _ESCAPE_WHITESPACES, True
        ):
            raise ValueError(
                "only models that mark spaces at the start of words are supported"
            )
        if denormalizer.get(_CHARACTER_MAP):
            raise ValueError("denormalization rules are not supported")
        normal_pieces = {
            piece[_TEXT].decode()
            for piece, kind in zip(pieces, kinds, strict=True)
            if kind == NORMAL
        }
        if (
            not {
                SPACE_MARK.decode(),
                *("".join(normal_pieces) if model_type == _BPE else ""),
            }
            <= normal_pieces
        ):
            raise ValueError(
                "the space mark, and for BPE every character of a piece, must be a piece itself"
            )

        def decode_piece(text: bytes, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(text[1:-1], 16)])
            if kind == UNKNOWN:
                return trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
            return text.replace(SPACE_MARK, b" ") if kind == NORMAL else b""

        return cls(
            content,
            surfaces=[
                decode_piece(piece[_TEXT], kind)
                for piece, kind in zip(pieces, kinds, strict=True)
            ],
            scores=[
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ],
            kinds=np.array(kinds, np.int8),
            is_bpe=model_type == _BPE,
            adds_space=bool(normalizer.get(_ADD_DUMMY_PREFIX, True)),
            trims_spaces=bool(normalizer.get(_REMOVE_EXTRA_WHITESPACES, True)),
        )

    def ids_of(self, kind: int) -> np.ndarray:
        """Return the ids of all pieces of the given type."""
        return np.flatnonzero(self.kinds == kind)

    @property
    def unknown_id(self) -> int:
        """Id of the unknown token, used for out-of-vocabulary text."""
        return int(self.ids_of(UNKNOWN)[0])
