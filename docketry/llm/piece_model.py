"""Parse the vocabulary of a SentencePiece model from its protocol buffer."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

from docketry.settings import require

SPACE_MARK = "▁"

# Piece types, field numbers and the BPE model type value from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary indexed by piece id, with ``SPACE_MARK`` replaced by a regular space."""

    texts: list[str]
    scores: list[float]
    types: list[int]
    adds_leading_space: bool
    unknown_surface: bytes

    @classmethod
    def parse(cls, content: bytes) -> Self:
        """Parse a BPE model with byte fallback and no normalization. Reject others, which would encode differently."""
        fields = list(_fields(content))
        trainer, normalizer = (
            dict(_fields(dict(fields).get(number, b"")))
            for number in (_TRAINER, _NORMALIZER)
        )
        pieces = [dict(_fields(value)) for number, value in fields if number == _PIECES]
        require(
            trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
            "only merge-type (BPE) SentencePiece models are supported",
        )
        require(trainer.get(_BYTE_FALLBACK), "the model must have byte fallback")
        normalizes_text = normalizer.get(_CHARACTER_MAP) or normalizer.get(
            _REMOVE_EXTRA_SPACES, True
        )
        marks_word_starts = normalizer.get(_ESCAPE_SPACES, True) and not trainer.get(
            _SPACE_AS_SUFFIX
        )
        require(
            marks_word_starts and not normalizes_text,
            "the model must leave text unchanged but for its space marks",
        )
        types = [piece.get(_TYPE, NORMAL) for piece in pieces]
        require(
            set(types) <= {NORMAL, UNKNOWN, CONTROL, BYTE},
            "user-defined and unused pieces are not supported",
        )
        return cls(
            texts=[piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces],
            scores=[
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ],
            types=types,
            adds_leading_space=bool(normalizer.get(_ADD_DUMMY_PREFIX, True)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        )

    def ids_of_type(self, piece_type: int) -> dict[str, int]:
        return {
            self.texts[piece_id]: piece_id
            for piece_id, kind in enumerate(self.types)
            if kind == piece_type
        }

    def byte_ids(self) -> list[int]:
        """Return the fallback piece id for each byte value."""
        ids = self.ids_of_type(BYTE)
        return [ids[f"<0x{value:02X}>"] for value in range(256)]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protocol buffer message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
