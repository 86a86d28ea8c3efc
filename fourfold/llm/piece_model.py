"""Parser for the vocabulary and settings in a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# SentencePiece's piece type and model type enum values, and its whitespace marker.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
SPACE_MARK = "▁"


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + length]
            offset += length


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model. Lists are indexed by piece id; ``texts`` uses spaces for ``SPACE_MARK``."""

    serialized: bytes
    texts: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    adds_space: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a model file on the machine that submits the job; executors need no access to it."""
        serialized = Path(path).read_bytes()
        fields = list(_iter_protobuf_fields(serialized))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == 1
        ]
        trainer_spec, normalizer_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (2, 3)
        )
        return cls(
            serialized,
            texts=[piece[1].decode().replace(SPACE_MARK, " ") for piece in pieces],
            scores=[struct.unpack("<f", piece.get(2, bytes(4)))[0] for piece in pieces],
            kinds=[piece.get(3, NORMAL) for piece in pieces],
            algorithm=trainer_spec.get(3, UNIGRAM),
            adds_space=bool(normalizer_spec.get(3, True)),
        )

    def ids_of(self, kind: int) -> list[int]:
        return [
            piece_id
            for piece_id, piece_kind in enumerate(self.kinds)
            if piece_kind == kind
        ]
