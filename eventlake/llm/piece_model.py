"""Parse the vocabulary and settings from a SentencePiece model file."""

import os
import struct
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

from eventlake.llm import arrays
from eventlake.llm.normalisation import SPACE_MARK, Normaliser, is_utf8_start_byte

DEFAULT_MODEL = "piece_bpe_32k.model"

# Field numbers and enum values from SentencePiece's published protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL = 1
_USER_DEFINED = 4
_UNUSED = 5
_BYTE = 6
_BPE_MODEL_TYPE = 2


def read_model(path: str | None = None) -> bytes:
    """Validate a model file and return its bytes. Defaults to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a model file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    content = Path(path).read_bytes()
    PieceModel(content)
    return content


class PieceModel:
    """A BPE model with byte fallback. Pieces are stored with ``SPACE_MARK`` replaced by a space.

    ``ids`` and ``ranks`` are keyed by piece, and pieces with equal scores share a rank. ``byte_ids``
    holds the fallback ids for out-of-vocabulary characters, and ``lengths`` the byte length per id.
    """

    def __init__(self, content: bytes):
        pieces = []
        settings = {_TRAINER: {}, _NORMALISER: {}}
        for field_number, value in _iter_protobuf_fields(content):
            if field_number == _PIECES:
                pieces.append(
                    {
                        _SCORE: bytes(4),
                        _KIND: _NORMAL,
                        **dict(_iter_protobuf_fields(value)),
                    }
                )
            elif field_number in settings:
                settings[field_number].update(_iter_protobuf_fields(value))
        trainer_spec = settings[_TRAINER]
        normaliser_spec = settings[_NORMALISER]
        self.normaliser = Normaliser(
            normaliser_spec.get(_CHARACTER_MAP, b""),
            leading_space=bool(normaliser_spec.get(_LEADING_SPACE, True)),
            squeeze_spaces=bool(normaliser_spec.get(_SQUEEZE_SPACES, True)),
        )

        self.ids, self.byte_ids, scores = {}, {}, {}
        self.lengths = np.ones(len(pieces), np.int64)
        for piece_id, piece in enumerate(pieces):
            text = piece[_TEXT].decode().replace(SPACE_MARK, " ")
            if piece[_KIND] == _NORMAL:
                self.ids[text], self.lengths[piece_id] = piece_id, len(text.encode())
                (scores[text],) = struct.unpack("<f", piece[_SCORE])
            elif piece[_KIND] == _BYTE:
                self.byte_ids[int(text[1:-1], 16)] = piece_id
        rank_by_score = {
            score: rank for rank, score in enumerate(sorted(scores.values())[::-1], 1)
        }
        self.ranks = {text: rank_by_score[score] for text, score in scores.items()}

        if (
            trainer_spec.get(_ALGORITHM) != _BPE_MODEL_TYPE
            or not trainer_spec.get(_BYTE_FALLBACK)
            or trainer_spec.get(_SPACE_AS_SUFFIX)
            or not normaliser_spec.get(_ESCAPE_SPACES, True)
            or any(piece[_KIND] in (_USER_DEFINED, _UNUSED) for piece in pieces)
            or not self.ids.keys() >= set("".join(self.ids))
        ):
            raise ValueError(
                "only plain byte-pair models with byte fallback are supported"
            )

        byte_bigrams = {pair for text in self.ids for pair in pairwise(text.encode())}
        self._separates = np.tile(
            is_utf8_start_byte(np.arange(256, dtype=np.uint8)), 256
        )
        self._separates[[first << 8 | second for first, second in byte_bigrams]] = False

    def segments(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split normalised texts at character boundaries whose byte bigram occurs in no piece.

        BPE merges never cross these boundaries, so each distinct segment only needs merging once.
        """
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separates.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        return arrays.to_string_array(
            data, split_offsets
        ).dictionary_encode(), np.searchsorted(split_offsets, bounds)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            fixed_size = {1: 8, 5: 4}.get(tag & 7)
            size, pos = (fixed_size, pos) if fixed_size else _read_varint(message, pos)
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] >= 0x80:
        value |= (message[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
    return value | message[pos] << shift, pos + 1
