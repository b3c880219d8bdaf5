"""Load SentencePiece BPE model files with byte fallback."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

# Protobuf field numbers, grouped by message, followed by the piece type and model type enum values.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_SPELLING, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = range(1, 7)
_BPE_MODEL_TYPE = 2
# Protobuf wire types: varint, length-delimited, and the byte size of each fixed-width type.
_VARINT = 0
_DELIMITED = 2
_FIXED_BYTES = {1: 8, 5: 4}


@dataclass(frozen=True)
class PieceModel:
    """The SentencePiece vocabulary and settings needed for encoding and decoding.

    Attributes:
        ids: The token id of each mergeable piece.
        scores: The merge priority of each of these pieces; the highest is merged first.
        byte_ids: The fallback token id of each byte, used for out-of-vocabulary characters.
        surfaces: The decoded bytes, indexed by token id. Empty for control tokens.
        dummy_prefix: Whether a space is prepended to the text before encoding.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    dummy_prefix: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a local model file. Raise ``ValueError`` if it uses unsupported features."""
        fields = list(_fields(Path(path).read_bytes()))
        trainer, normalizer, denormalizer = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        entries = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        ids, scores, byte_ids, surfaces = {}, {}, {}, []
        for piece_id, entry in enumerate(entries):
            piece, piece_type, surface = (
                entry[_SPELLING].decode(),
                entry.get(_KIND, _NORMAL),
                b"",
            )
            if piece_type == _NORMAL:
                (scores[piece],) = struct.unpack("<f", entry.get(_SCORE, bytes(4)))
                ids[piece], surface = (
                    piece_id,
                    piece.replace(SPACE_MARKER, " ").encode(),
                )
            elif piece_type == _BYTE:
                surface = bytes([int(piece.strip("<>"), 16)])
                byte_ids[surface[0]] = piece_id
            elif piece_type == _UNKNOWN:
                surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
            surfaces.append(surface)

        piece_types = {entry.get(_KIND) for entry in entries}
        unsupported = {
            "a type other than BPE": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "no byte fallback": not trainer.get(_BYTE_FALLBACK) or len(byte_ids) < 256,
            "a character map": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "squeezed spaces": normalizer.get(_SQUEEZE_SPACES, True),
            "unescaped spaces": not normalizer.get(_ESCAPE_SPACES, True),
            "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
            "user-defined or unused pieces": piece_types & {_USER_DEFINED, _UNUSED},
            "pieces across words": any(
                SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in ids
            ),
            "parts of pieces that are no piece": not {SPACE_MARKER, *"".join(ids)}
            <= ids.keys(),
        }
        if errors := [name for name, is_present in unsupported.items() if is_present]:
            raise ValueError(f"{path} has {', '.join(errors)}")
        ordered_byte_ids = [byte_ids[byte] for byte in range(256)]
        return cls(
            ids,
            scores,
            ordered_byte_ids,
            surfaces,
            bool(normalizer.get(_DUMMY_PREFIX, True)),
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field in a serialized protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            is_fixed_width = wire_type != _DELIMITED
            size, offset = (
                (_FIXED_BYTES[wire_type], offset)
                if is_fixed_width
                else _read_varint(message, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value, offset = 0, start
    while True:
        value |= (message[offset] & 0x7F) << 7 * (offset - start)
        offset += 1
        if message[offset - 1] < 0x80:
            return value, offset
