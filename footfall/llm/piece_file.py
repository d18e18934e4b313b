"""Parse SentencePiece model metadata that the library's Python API does not expose."""

import io
from collections.abc import Iterator
from typing import NamedTuple

# Field numbers and enum values from the model's protobuf schema.
_MODEL_PIECE, _MODEL_TRAINER = 1, 2
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_TRAINER_TYPE, _UNIGRAM, _BPE = 3, 1, 2
# The varint wire type, and the byte width of each fixed-width wire type.
_VARINT, _WIDTHS = 0, {1: 8, 5: 4}


class ModelSpec(NamedTuple):
    """Whether the model uses BPE `merges`, and its user-defined `symbols`."""

    merges: bool
    symbols: list[str]


def read_model_spec(model_bytes: bytes) -> ModelSpec:
    """Parse a serialized model, raising `ValueError` if it is neither unigram nor BPE."""
    symbols, trainer_spec = [], {}
    for field_number, value in _iter_protobuf_fields(model_bytes):
        if field_number == _MODEL_TRAINER:
            trainer_spec.update(_iter_protobuf_fields(value))
        elif field_number == _MODEL_PIECE:
            piece = dict(_iter_protobuf_fields(value))
            if piece.get(_PIECE_TYPE) == _USER_DEFINED:
                symbols.append(piece[_PIECE_TEXT].decode())
    if (model_type := trainer_spec.get(_TRAINER_TYPE, _UNIGRAM)) not in (
        _UNIGRAM,
        _BPE,
    ):
        raise ValueError("only unigram and BPE models are supported")
    return ModelSpec(model_type == _BPE, symbols)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = io.BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == _VARINT:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                _WIDTHS.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: io.BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 0x80 else byte & 0x7F | _read_varint(stream) << 7
