"""Parse a SentencePiece model file into the vocabulary and settings used by the lattice."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
DEFAULT_FILE = "piece_bpe_32k.model"

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TYPE, _NORMAL, _USER_DEFINED, _UNUSED = 3, 1, 4, 5
_MODEL_TYPE, _UNIGRAM, _BPE = 3, 1, 2
_SPACE_AS_SUFFIX, _BYTE_FALLBACK = 24, 35
_CHARACTER_MAP, _ADD_PREFIX, _TRIM_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_VARINT = re.compile(rb"[\x80-\xff]*[\x00-\x7f]")

# A unigram model scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model.

    `ids` maps the pieces that can match text to their ids, with space markers replaced by plain
    spaces. It excludes control and byte pieces.
    """

    serialised: bytes
    is_bpe: bool
    adds_prefix: bool
    ids: dict[str, int]
    scores: list[float]
    unknown_id: int
    first_byte_id: int

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a local model file, defaulting to `DEFAULT_FILE` in $TOKENIZER_DIR."""
        return cls.parse(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
        )

    @classmethod
    def parse(cls, serialised: bytes) -> PieceModel:
        """Parse a unigram or BPE model. It must be lossless: byte fallback, no normalisation."""
        fields = list(_fields(serialised))
        piece_types = [
            dict(_fields(value)).get(_PIECE_TYPE, _NORMAL)
            for num, value in fields
            if num == _PIECES
        ]
        trainer, normaliser = (
            dict(_fields(b"".join(value for num, value in fields if num == spec_field)))
            for spec_field in (_TRAINER, _NORMALISER)
        )
        processor = SentencePieceProcessor(model_proto=serialised)
        normal_ids = (
            i for i, piece_type in enumerate(piece_types) if piece_type == _NORMAL
        )
        ids = {processor.id_to_piece(i).replace(SPACE, " "): i for i in normal_ids}
        first_byte_id = processor.piece_to_id("<0x00>")
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        checks = {
            "is neither unigram nor BPE": model_type not in (_UNIGRAM, _BPE),
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK)
            or processor.piece_to_id("<0xFF>") != first_byte_id + 255,
            "normalises text": normaliser.get(_CHARACTER_MAP)
            or normaliser.get(_TRIM_SPACES, 1),
            "does not mark spaces before words": trainer.get(_SPACE_AS_SUFFIX)
            or not normaliser.get(_ESCAPE_SPACES, 1),
            "has user-defined or unused pieces": _USER_DEFINED in piece_types
            or _UNUSED in piece_types,
            "has no piece for a space": " " not in ids,
        }
        if errors := [message for message, failed in checks.items() if failed]:
            raise ValueError(f"The model {' and '.join(errors)}")
        scores = [processor.get_score(i) for i in range(len(piece_types))]
        adds_prefix = bool(normaliser.get(_ADD_PREFIX, 1))
        return cls(
            serialised,
            model_type == _BPE,
            adds_prefix,
            ids,
            scores,
            processor.unk_id(),
            first_byte_id,
        )

    @property
    def longest_piece(self) -> int:
        return max(map(len, self.ids))

    def inseparable_bytes(self) -> np.ndarray:
        """Return a lookup table of the byte pairs that can occur within a piece or a character.

        The table is indexed by the pair as a 16-bit integer. Splitting a text between any other
        pair of bytes does not change its tokenisation.
        """
        table = np.zeros((256, 256), bool)
        table[:, 0x80:0xC0] = True
        pairs = {pair for piece in self.ids for pair in pairwise(piece.encode())}
        table[tuple(np.array(list(pairs), int).reshape(-1, 2).T)] = True
        return table.reshape(-1)

    def path_scores(self) -> list[float]:
        """Return each id's contribution to the score of a unigram path."""
        scores = list(self.scores)
        scores[self.unknown_id] = (
            min(scores[i] for i in self.ids.values()) - _UNKNOWN_PENALTY
        )
        return scores

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each id. Control tokens decode to empty bytes."""
        surfaces = [b""] * len(self.scores)
        surfaces[self.unknown_id] = " ⁇ ".encode()
        surfaces[self.first_byte_id : self.first_byte_id + 256] = (
            bytes([i]) for i in range(256)
        )
        for piece, piece_id in self.ids.items():
            surfaces[piece_id] = piece.encode()
        return surfaces


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        encoded = _VARINT.match(message, offset)[0]
        offset += len(encoded)
        return sum((byte & 0x7F) << (7 * i) for i, byte in enumerate(encoded))

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[offset : offset + length]
            offset += length
