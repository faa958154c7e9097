"""Load pieces and scores from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Represents a space within a piece.
WORD_BOUNDARY_MARKER = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _MARKER_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES = 2, 3, 4
_NORMAL, _USER_DEFINED, _UNUSED, _BYTE = 1, 4, 5, 6
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary of a lossless model: one with byte fallback and no text normalization."""

    size: int
    # Normal pieces only, with the word boundary marker replaced by a space.
    ids: dict[str, int]
    scores: dict[str, float]
    # The id of each of the 256 byte pieces.
    byte_ids: list[int]
    # If true, scores are BPE merge priorities. Otherwise they are log probabilities.
    is_bpe: bool
    # Whether a space is prepended to each text so that its first word is tokenized like any other.
    dummy_prefix: bool

    @classmethod
    def load(cls, model_path: str) -> Vocabulary:
        """Load a unigram or BPE model. Raise ``ValueError`` if it is not lossless."""
        model = list(_parse_protobuf_fields(Path(model_path).read_bytes()))
        pieces = [
            dict(_parse_protobuf_fields(value))
            for field, value in model
            if field == _PIECES
        ]
        trainer_spec, normalizer_spec = (
            dict(_parse_protobuf_fields(dict(model).get(field, b"")))
            for field in (_TRAINER, _NORMALIZER)
        )
        piece_types = [piece.get(_KIND, _NORMAL) for piece in pieces]
        byte_ids = [
            index for index, piece_type in enumerate(piece_types) if piece_type == _BYTE
        ]
        unsupported = {
            "no byte fallback": len(byte_ids) != 256,
            "a character map": normalizer_spec.get(_CHARACTER_MAP),
            "squeezed spaces": normalizer_spec.get(_SQUEEZE_SPACES, True),
            "markers after words": trainer_spec.get(_MARKER_AS_SUFFIX),
            "user-defined or unused pieces": {_USER_DEFINED, _UNUSED}
            & set(piece_types),
        }
        if violations := [
            feature for feature, present in unsupported.items() if present
        ]:
            raise ValueError(
                f"Models with {', '.join(violations)} are not supported: {model_path}"
            )
        ids = {
            piece[_TEXT].decode().replace(WORD_BOUNDARY_MARKER, " "): index
            for index, piece in enumerate(pieces)
            if piece_types[index] == _NORMAL
        }
        return cls(
            size=len(pieces),
            ids=ids,
            scores={
                text: pieces[index].get(_SCORE, 0.0) for text, index in ids.items()
            },
            byte_ids=sorted(byte_ids, key=lambda index: pieces[index][_TEXT]),
            is_bpe=trainer_spec.get(_MODEL_TYPE, _UNIGRAM) == _BPE,
            dummy_prefix=bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
        )

    def prefixed(self, text: Column) -> Column:
        """Prepend the dummy prefix if enabled. Null or empty text becomes empty (no pieces)."""
        return F.when(
            text != "", F.concat(F.lit(" " * self.dummy_prefix), text)
        ).otherwise("")

    def unjoined_pairs(self) -> np.ndarray:
        """Return a ``Words.cut`` mask of byte pairs that never occur inside a piece or character."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {pair for piece in self.ids for pair in pairwise(piece.encode())}:
            can_split[pair] = False
        return can_split.ravel()


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield the number and value of each varint, float or length-delimited protobuf field."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        byte = message[offset]
        offset += 1
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 4
            value = message[offset : offset + size]
            offset += size
            yield field_number, (
                value if wire_type == 2 else struct.unpack("<f", value)[0]
            )
